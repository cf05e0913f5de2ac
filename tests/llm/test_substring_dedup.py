import random
from collections import Counter

import numpy as np
import pytest

from duebook.llm.fingerprints import Entries, find_duplicate_blocks
from duebook.llm.substring_dedup import (
    duplicate_factors,
    factorize,
    remove_duplicate_spans,
)
from duebook.llm.words import Words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def reference_substring_dedup(pairs, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (pair for pair in pairs if pair[0] is not None), key=lambda pair: -pair[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    for doc_id, text in pairs:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ), len(removed_positions)


def outcome(rows):
    return Counter(
        (row.doc_id, tuple(split_words(row.text)), row.n_removed) for row in rows
    )


def test_factorize_finds_matches_spanning_factor_boundaries():
    factors = factorize(b"a b c d e x".split(), b" a b c d \n c d e ", 3)
    assert list(factors) == [(0, 4, 0), (2, 5, 10)]


def test_factorize_matches_only_whole_words_within_one_reference():
    assert list(factorize(b"a b c".split(), b" xa b c \n a b cx \n a \n b c ", 3)) == []


def test_removes_duplicate_spans_from_later_documents_and_preserves_whitespace(spark):
    docs = documents([(7, "x\na b  c d\ny"), (3, "a b c d a b c d"), (9, "A b c\td")])
    expected = [(3, "a b c d a b c d", 0), (7, "x\n\ny", 4), (9, "A ", 3)]
    assert (
        values(remove_duplicate_spans(docs, 3), "doc_id", "text", "n_removed")
        == expected
    )


@pytest.mark.parametrize(("width", "block_words"), [(6, 5), (9, 128)])
def test_dense_duplicates_match_brute_force_and_factors_have_valid_references(
    spark, width, block_words
):
    rng = random.Random(width)
    pairs = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(300))))
        for doc_id in rng.sample(range(-99, 99), 40)
    ]
    docs = documents(pairs).repartition(3)
    assert outcome(
        remove_duplicate_spans(docs, width, block_words).collect()
    ) == Counter(reference_substring_dedup(pairs, width))
    words_by_id = {doc_id: split_words(text) for doc_id, text in pairs}
    for factor in duplicate_factors(docs, width, block_words).collect():
        phrase = words_by_id[factor.doc_id][factor.start : factor.end]
        assert factor.reference_id < factor.doc_id and len(phrase) >= width
        assert (
            words_by_id[factor.reference_id][factor.reference_start :][: len(phrase)]
            == phrase
        )


def test_handles_edge_cases_and_empty_input(spark):
    passage = generate_text(20, seed=5)
    extra_pairs = [
        (101, "new " + generate_text(60_000)),
        (50, passage),
        (50, f"x {passage}"),
        (None, passage),
    ]
    pairs = [
        *make_edge_case_pairs(),
        *extra_pairs,
        (60, passage),
        (60, passage),
        (60, f"{generate_text(200, seed=6)} {passage} end"),
        (60, None),
    ]
    rows = remove_duplicate_spans(with_conflicting_columns(documents(pairs))).collect()
    assert outcome(rows) == Counter(reference_substring_dedup(pairs, 13))
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(pairs)
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name != "n_removed"
    } == {"extra"}
    assert remove_duplicate_spans(documents([])).count() == 0


@pytest.mark.parametrize("max_fan_out", [3, 8192])
def test_index_counts_each_duplicate_once_regardless_of_fan_out(spark, max_fan_out):
    def build_entries(batch):
        words = Words.between_spaces(batch["text"])
        return Entries(
            words.hashes,
            batch["doc_id"].to_numpy()[words.owners],
            np.zeros(len(words), np.int64),
        )

    texts = ["hot " + generate_text(30, seed) for seed in range(60)]
    word_sets = [set(text.split()) for text in texts]
    match_counts = Counter()
    for row in find_duplicate_blocks(
        documents(texts).repartition(7), build_entries, max_fan_out
    ).collect():
        assert row.earlier_id < row.doc_id and row.matches <= len(
            word_sets[row.doc_id] & word_sets[row.earlier_id]
        )
        match_counts[row.doc_id] += row.matches
    assert match_counts == Counter(
        {
            doc_id: len(word_sets[doc_id] & set().union(*word_sets[:doc_id]))
            for doc_id in range(60)
        }
    )
