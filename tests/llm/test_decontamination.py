import math
import re
from collections import Counter

import numpy as np
import pytest

from duebook.llm import bm25, queries
from duebook.llm.decontamination import (
    LeakRule,
    to_question_answer_pairs,
    find_leaks,
    remove_leaks,
)
from tests.llm.support import (
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

# The benchmark items are synthetic test data.
QUESTION = "Which river flows through the old town of Marnholt in spring?"
ANSWER = "The lesser Quill river does."


def items(*rows):
    return with_conflicting_columns(
        make_df("item_id long, question string, answer string", rows)
    )


def relative_bm25_scores(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        impacts = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(impact for term, impact in impacts.items() if term in query) / sum(
            impacts.values()
        )


@pytest.mark.parametrize("threshold", [0.15, 0.5, 1.0])
def test_bm25_retrieval_matches_brute_force(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "_BOUNDS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 300).tolist() for _ in range(90)]
    query_terms = [
        set((rng.zipf(1.3, 60) % 300).tolist()) | set(entry[len(entry) % 3 :])
        for entry in entries
    ]
    index = bm25.Bm25Index(
        np.concatenate(entries).astype(np.uint64),
        np.array(list(map(len, entries))),
        threshold,
    )
    query_ids, hashes = np.array(
        [
            (query_id, term)
            for query_id, query in enumerate(query_terms)
            for term in query
        ]
    ).T
    term_ids = index.term_ids(hashes.astype(np.uint64))
    actual = list(
        zip(*index.retrieve(query_ids[term_ids >= 0], term_ids[term_ids >= 0]))
    )
    expected = {
        (query_id, entry_id): score
        for query_id, query in enumerate(query_terms)
        for entry_id, score in enumerate(relative_bm25_scores(entries, query))
        if score >= threshold - 1e-9
    }
    assert len(actual) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in actual
    } == pytest.approx(expected)


def test_leak_requires_question_and_answer_with_words_in_order(spark):
    full_text = f"{QUESTION} {ANSWER}"
    docs = documents(
        [
            full_text,
            "!! ".join(full_text.upper().split()),
            f"{generate_text(500)} Q: {QUESTION.replace('spring', 'autumn')} {generate_text(10)} A: {ANSWER}",
            f"{QUESTION} {generate_text(500)} {ANSWER}",
            " ".join(sorted(full_text.split())),
            QUESTION,
            ANSWER,
        ]
    )
    benchmark = items((4, QUESTION, ANSWER))
    leaks = values(
        find_leaks(docs, benchmark),
        "doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
    )
    assert leaks == [(0, 4, 1, 1), (1, 4, 1, 1), (2, 4, 8 / 9, 1)]
    assert values(
        remove_leaks(docs, benchmark, LeakRule(min_answer_overlap=0)), "doc_id"
    ) == [4, 6]


def test_finds_items_of_any_length_at_any_offset_across_multiple_indexes(spark):
    texts = [
        generate_text(num_words, seed=num_words) for num_words in (6, 47, 48, 49, 400)
    ]
    benchmark = to_question_answer_pairs(
        make_df("item_id long, text string", [*enumerate(texts), (9, None)])
    )
    docs = documents(
        [
            f"{generate_text(i // 5, 1)} {texts[i % 5]} {generate_text(i % 7, 2)}"
            for i in range(750)
        ]
    )
    leaks = find_leaks(docs, benchmark, LeakRule(min_score=1, index_bytes=1500))
    assert values(leaks) == [(i, i % 5, 1, 1, 1) for i in range(750)]


def test_long_quote_is_a_leak_when_answer_is_derived_from_item_text(spark):
    words = [f"w{i}" for i in range(59)]
    benchmark = to_question_answer_pairs(
        make_df("item_id long, text string", [(7, " ".join(words))])
    )
    quotes = [
        words[:50],
        words[30:],
        words[23:36],
        words[23:35],
        words[35:47],
        words[::-1],
    ]
    docs = documents([" ".join(quote) for quote in quotes])
    assert values(find_leaks(docs, benchmark).selectExpr("doc_id", "score > 0.5")) == [
        (0, True),
        (1, True),
        (2, True),
    ]
    assert values(remove_leaks(docs, benchmark), "doc_id") == [3, 4, 5]
    assert find_leaks(docs, benchmark.drop("stand_in")).count() == 0


def test_short_item_requires_full_match(spark):
    full_text = "Capital of Burkina? Ouagadougou"
    separated = "Capital of Burkina? A: Ouagadougou"
    docs = documents(
        [
            full_text,
            f"{generate_text(94)} {full_text} {generate_text(9)}",
            separated,
            "Capital of Burkina",
        ]
    )
    assert values(
        find_leaks(docs, items((1, "Capital of Burkina?", "Ouagadougou"))), "doc_id"
    ) == [0, 1, 2]
    benchmark = to_question_answer_pairs(
        make_df("item_id long, text string", [(1, full_text), (2, "?!")])
    )
    assert values(find_leaks(docs, benchmark)) == [(0, 1, 1, 1, 1), (1, 1, 1, 1, 1)]


def reference_leaks(texts, benchmark):
    """Score and verify every passage against every ``stand_in`` item of 13 to 48 terms, using the default rule."""

    def ngram_overlap(terms, width, text, low, high):
        text_ngrams = {
            tuple(text[start : start + width]) for start in range(max(low, 0), high)
        }
        ngrams = [
            tuple(terms[start : start + width])
            for start in range(len(terms) - width + 1)
        ]
        return sum(ngram in text_ngrams for ngram in ngrams) / len(ngrams)

    for doc_id, text in enumerate(texts):
        best = {}
        for start in range(0, max(len(text) - 48, 1), 48):
            passage = set(text[start : start + 96])
            for item_id, (item, score) in enumerate(
                zip(benchmark, relative_bm25_scores(benchmark, passage))
            ):
                is_bm25_hit = score >= 0.5
                if is_bm25_hit or any(
                    passage >= set(item[pos : pos + 7])
                    for pos in range(0, len(item) - 6, 7)
                ):
                    window = (text, start - 2 * len(item), start + 96 + 2 * len(item))
                    split_at = len(item) - len(item) // 3
                    overlaps = ngram_overlap(
                        item[:split_at], 3, *window
                    ), ngram_overlap(item[split_at:], 3, *window)
                    if min(overlaps) >= 0.5 or ngram_overlap(item, 13, *window):
                        candidate = (
                            sum(overlaps),
                            is_bm25_hit,
                            round(score, 6) if is_bm25_hit else 1,
                            *overlaps,
                        )
                        best[item_id] = max(candidate, best.get(item_id, candidate))
        yield from ((doc_id, item_id, *best[item_id][2:]) for item_id in sorted(best))


@pytest.mark.parametrize("indexes", [1, 4, 20])
def test_partial_quotes_match_brute_force_for_any_index_count(spark, indexes):
    rng = np.random.default_rng(1)

    def sample_words(count):
        return [f"w{term_id}" for term_id in rng.zipf(1.2, count) % 2000]

    benchmark = [sample_words(rng.integers(13, 49)) for _ in range(60)]
    texts = []
    for item in benchmark * 8:
        start = rng.integers(len(item))
        length = rng.integers(len(item) // 4, 3 * len(item) // 4)
        texts.append(
            sample_words(rng.integers(120))
            + item[:start]
            + sample_words(2)
            + item[start + length :]
            + sample_words(30)
        )
    benchmark_df = to_question_answer_pairs(
        make_df("item_id long, text string", enumerate(map(" ".join, benchmark)))
    )
    rule = LeakRule(
        index_bytes=sum(len(" ".join(item)) + 8 for item in benchmark) // indexes
    )
    expected = list(reference_leaks(texts, benchmark))
    assert sum(score < 0.55 for _, _, score, _, _ in expected) > 10
    assert (
        values(find_leaks(documents(map(" ".join, texts)), benchmark_df, rule))
        == expected
    )


def test_multiple_indexes_are_not_collected_or_retained_in_query_plan(
    spark, monkeypatch
):
    texts = [generate_text(30, seed) for seed in range(10, 40)]
    benchmark = items(*((key, text, None) for key, text in enumerate(texts)))
    rule = LeakRule(index_bytes=1000)
    docs = with_conflicting_columns(
        documents(
            [
                *make_edge_case_pairs(),
                *enumerate(texts),
                (None, texts[3]),
                (0, texts[0]),
            ]
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs), "toArrow", lambda _: pytest.fail("the items were collected")
        )
        leaks = find_leaks(docs, benchmark, rule)
        clean_docs = remove_leaks(docs, benchmark, rule)
    plan = leaks._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    assert values(leaks, "doc_id", "item_id") == [
        (None, 3),
        (0, 0),
        *((key, key) for key in range(30)),
    ]
    assert values(clean_docs) == values(
        with_conflicting_columns(documents(make_edge_case_pairs()))
    )
    assert find_leaks(documents([]), benchmark, rule).count() == 0


def test_handles_edge_case_rows(spark):
    contaminated = [
        (None, QUESTION),
        (20, QUESTION),
        (20, QUESTION),
        (101, f"{generate_text(60_000)} {QUESTION} 42"),
    ]
    docs = with_conflicting_columns(documents([*make_edge_case_pairs(), *contaminated]))
    benchmark = items(
        (1, QUESTION, None),
        (1, QUESTION, None),
        (None, QUESTION, "42"),
        (2, None, None),
        (3, "one", ""),
    )
    leaks = values(find_leaks(docs, benchmark), "doc_id", "item_id")
    assert leaks == [(None, 1), (4, 3), (20, 1), (20, 1), (101, None), (101, 1)]
    clean_docs = documents(
        [pair for pair in make_edge_case_pairs() if pair != (4, "one")]
    )
    assert values(remove_leaks(docs, benchmark)) == values(
        with_conflicting_columns(clean_docs)
    )
    assert find_leaks(docs, items()).count() == 0
    assert (
        find_leaks(documents([]), benchmark).count()
        == remove_leaks(documents([]), benchmark).count()
        == 0
    )


def test_benchmark_leaks_query_finds_items_contained_in_documents(spark, data_dir):
    def read_normalized_texts(table, id_column):
        rows = values(queries.read_table(spark, data_dir, table), id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    benchmark = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item in benchmark
        if item in text
    ]
    assert (
        expected
        and values(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
        == expected
    )
