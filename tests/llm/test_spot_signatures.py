"""All test texts are synthetic."""

import random
import zlib
from itertools import combinations, groupby

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.llm import spot_signatures
from duebook.llm.spot_signatures import (
    SpotRule,
    fingerprint_to_hex,
    compare_versions,
    fingerprint_documents,
    fingerprint_from_hex,
    match_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def chains_by_definition(text, rule=SpotRule()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(following_words):
        return following_words[rule.distance - 1 :: rule.distance][: rule.chain_length]

    signatures = set()
    for pos, word in enumerate(words):
        if word in rule.anchors and (
            chain := build_chain(
                [token for token in words[pos:] if token not in rule.anchors]
            )
        ):
            signatures.add((word, *chain))
    content_words = [word for word in words if word not in rule.anchors]
    gaps = [
        len(list(gap))
        for is_anchor, gap in groupby(words, rule.anchors.__contains__)
        if not is_anchor
    ]
    for pos, (word, gap) in enumerate(
        zip(content_words, (gap for gap in gaps for _ in range(gap)))
    ):
        if (
            rule.max_gap is not None
            and gap > rule.max_gap
            and zlib.crc32(word.encode()) % 4 == 0
        ):
            signatures.add((word, *build_chain(content_words[pos + 1 :])))
    return (
        signatures
        or {(word, *build_chain(words[pos + 1 :])) for pos, word in enumerate(words)}
        or {text or ""}
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def generate_words(n_words, seed):
    rng = random.Random(seed)
    stopwords = ["the", "of", "und", "la"]
    return [
        rng.choice(stopwords) if rng.random() < 0.35 else word
        for word in generate_text(n_words, seed).split()
    ]


def mutate_words(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 4)] = generate_words(
            rng.randint(0, 4), rng.random()
        )
    return words


def get_near_duplicate_results(pairs, threshold, rule=SpotRule()):
    df = make_df(
        "doc_id long, text string, other_text string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    return [
        similarity
        for _, similarity in values(
            compare_versions(df, ["other"], threshold, rule), "doc_id", "near_other"
        )
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SpotRule(),
        SpotRule(distance=2, chain_length=3, max_gap=None),
        SpotRule(frozenset({"of"}), 1, 1, 5),
    ],
)
@pytest.mark.parametrize("threshold", [0.05, 0.5, 1])
def test_pruned_similarity_matches_brute_force(rule, threshold):
    rng = random.Random(1)
    originals = [generate_words(rng.randint(1, 80), seed) for seed in range(200)]
    pairs = [
        (" ".join(words), " ".join(mutate_words(words, rng, rng.randrange(6))))
        for words in originals
    ]
    pairs += [
        (" ".join(words), " ".join(words[: len(words) // 2])) for words in originals
    ]
    pairs += combinations(EDGE_CASE_TEXTS, 2)
    exact_scores = [
        jaccard(*(chains_by_definition(text, rule) for text in pair)) for pair in pairs
    ]
    assert get_near_duplicate_results(pairs, threshold, rule) == [
        score if score >= threshold else 0 for score in exact_scores
    ]


def test_fingerprint_ignores_boilerplate_case_and_punctuation():
    article = "The harbour crane lifted a rusty barge onto dry land."
    with_boilerplate = (
        f"Home | News | Login\n{article.upper().replace(' ', ', ')}\nShare Print 2031"
    )
    assert get_near_duplicate_results(
        [
            (article, with_boilerplate),
            (article, "The harbour crane dropped a small boat"),
        ],
        0.05,
    ) == [1, 1 / 3]


def test_distinguishes_texts_without_anchors_or_words():
    pairs = [
        ("red | green | blue", "red | green | blue"),
        ("red | green", "one | two"),
        ("!!!", "???"),
        (None, ""),
    ]
    assert get_near_duplicate_results(pairs, 0.05) == [1, 0, 0, 1]


def test_long_tables_affect_similarity_unless_max_gap_is_disabled():
    table_a, table_b = (
        " | ".join(f"{item}{i}" for i in range(400)) for item in ("nail", "screw")
    )
    pairs = [
        (f"The price list: {table_a}", f"The price list: {table_b}"),
        (table_a, f"{table_a} and so forth"),
    ]
    different_tables_score, same_table_score = get_near_duplicate_results(pairs, 0.05)
    assert (different_tables_score, same_table_score > 0.9) == (0, True)
    assert get_near_duplicate_results(pairs, 0.05, SpotRule(max_gap=None)) == [1, 0]


def test_fingerprint_round_trips_through_hex():
    fingerprints_df = fingerprint_documents(
        documents([*EDGE_CASE_TEXTS, " ".join(generate_words(500, 0))])
    )
    assert values(
        fingerprints_df, fingerprint_from_hex(fingerprint_to_hex(col("fingerprint")))
    ) == values(fingerprints_df, "fingerprint")


def test_fingerprints_large_prose_and_anchor_heavy_texts_in_linear_time():
    docs = documents([" ".join(generate_words(200_000, 0)), "the " * 300_000 + "end"])
    prose_size, anchor_heavy_size = (
        size
        for _, size in values(
            fingerprint_documents(docs), "doc_id", F.size("fingerprint")
        )
    )
    assert (prose_size > 50_000, anchor_heavy_size) == (True, 1)


def test_fingerprints_are_computed_in_jvm_without_shuffle(capsys):
    compare_versions(
        documents(["a b"]).withColumn("new_text", lit("a c")), ["new"], 0.5
    ).explain()
    assert not regex.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("threshold", [0.45, 0.75])
def test_duplicate_classes_match_all_pairs_comparison(threshold):
    rng, texts = random.Random(2), []
    for seed in range(25):
        versions = [generate_words(rng.randint(5, 120), seed)]
        for _ in range(rng.randrange(12)):
            versions.append(mutate_words(rng.choice(versions), rng, rng.randrange(5)))
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    signature_sets, class_ids = list(map(chains_by_definition, texts)), list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(signature_sets[i], signature_sets[j]) >= threshold:
            merged_ids = {class_ids[i], class_ids[j]}
            class_ids = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    assert values(match_documents(documents(texts), threshold)) == list(
        enumerate(class_ids)
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    monkeypatch,
):
    pair_counts = []
    original_verified = spot_signatures._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(spot_signatures, "_verified", verified_spy)
    base_text = " ".join(generate_words(200, 0))
    near_duplicates = [f"{base_text} of copy {i // 2}" for i in range(1200)]
    passage = " ".join(f"the shared {i}" for i in range(40))
    texts_with_passage = [
        passage + "".join(f" the own{i} {j}" for j in range(10)) for i in range(800)
    ]
    assert values(
        match_documents(documents(near_duplicates + texts_with_passage)), "class_id"
    ) == [0] * 1200 + list(range(1200, 2000))
    assert sum(pair_counts) < 5 * 600


def test_handles_edge_cases_conflicting_columns_and_empty_input():
    docs = with_conflicting_columns(documents(make_edge_case_pairs())).withColumn(
        "fingerprint", lit("extra")
    )
    assert values(
        fingerprint_documents(docs).filter(F.size("fingerprint") > 0), "doc_id"
    ) == values(docs, "doc_id")
    doc_ids = values(docs.dropna(subset="doc_id"), "doc_id")
    assert values(match_documents(docs)) == [
        (doc_id, 0 if doc_id == 1 else doc_id) for doc_id in doc_ids
    ]
    assert match_documents(docs.limit(0)).count() == 0
