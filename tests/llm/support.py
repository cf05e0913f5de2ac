"""Small test corpora. All texts are synthetic, and some are deliberately unusual or malformed."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words \n\n",
    "no\u00a0break \u00a0 here\u3000\u3000 and\u0085 there\u2028 \x1c \x1f x \u180e \u200b y",
    "It's WE'LL they'Re  'd ' s 12345 3.14 a_b",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 \u0301a ﬁ Å",
    "漢字かな交じり文、한국어 текст نص 😀👩\u200d👩\u200d👧 \U000e0001\U0010ffff",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <s></s><unk> <0x41> ▁ ▁▁a",
    "nul\x00byte \x7f\xad",
    "a" * 3000,
    "ab" * 700 + " " * 300 + "\n" * 300 + "=" * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *[
        "arc",
        "before",
        "block",
        "cell",
        "component_id",
        "count",
        "factors",
        "ids",
        "keep",
        "label",
    ],
    *[
        "n_removed",
        "n_tokens",
        "n_words",
        "node",
        "part",
        "quality",
        "rank",
        "row",
        "score",
        "size",
        "start",
    ],
]


def documents(texts, **columns):
    """Build a documents DataFrame from texts, with ids assigned from 0, or from (id, text) pairs."""
    pairs = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    rows = [
        {"doc_id": key, "text": text, "n_chars": len(text) if text else None, **columns}
        for key, text in pairs
    ]
    return make_df(DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_pairs():
    """Return (id, text) pairs covering ``EDGE_CASE_TEXTS``, a very long text, a duplicate row and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(60_000)),
        *[(-5, "twice the same")] * 2,
        (None, "no id"),
    ]


def generate_text(
    num_words,
    seed=0,
    syllables=(
        "ka",
        "to",
        "mi",
        "ren",
        "sul",
        "é",
        "bo",
        "dra",
        "vin",
        "osh",
        "u",
        "pel",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
