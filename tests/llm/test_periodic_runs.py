"""All test texts are synthetic."""

import hashlib
import random
from fractions import Fraction

import pytest

from duebook.llm.periodic_runs import find_runs
from duebook.llm.queries import build_periodic_run_report
from tests.llm.support import (
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

pytestmark = pytest.mark.usefixtures("spark")


def reference_runs(words, min_words=6, min_periods=4):
    """Find periodic runs by brute force, trying every period (shortest first) at every position."""
    periods_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos == len(words) - period or words[pos] != words[pos + period]:
                if (length := pos + period - start) >= max(
                    min_words, min_periods * period
                ):
                    periods_by_span.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        (
            (start, length, period)
            for (start, length), period in periods_by_span.items()
        ),
        key=lambda run: run[::2],
    )


def remove_repeated_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def reference_report(doc_id, words):
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(remove_repeated_runs(words, runs)))
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    words = []
    for _ in range(rng.randint(1, 2)):
        unit = generate_nested_repeats(rng, rng.randrange(depth))
        words += (unit * 7)[: rng.randint(1, 6 * len(unit))]
    return words


def generate_repetitive_texts():
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    binary_sequences = (rng.choices("ab", k=rng.randrange(60)) for _ in range(300))
    return [
        " ".join(words)
        for words in (
            *fibonacci,
            *binary_sequences,
            *(generate_nested_repeats(rng) for _ in range(600)),
        )
    ]


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_runs_and_collapsed_texts_match_brute_force(limits):
    texts = generate_repetitive_texts()
    for row in find_runs(documents(texts), *limits).collect():
        words = split_words(texts[row.doc_id])
        runs = reference_runs(words, *limits)
        expected_words = remove_repeated_runs(words, runs)
        assert list(map(tuple, row.runs)) == runs
        assert (row.text, row.n_words, row.n_dropped) == (
            " ".join(expected_words),
            len(words),
            len(words) - len(expected_words),
        )


def test_report_matches_brute_force_and_breaks_ties_by_start():
    texts = ["x " + "a b " * 6 + "c " * 6, *generate_repetitive_texts(), None, ""]
    report = values(build_periodic_run_report(documents(texts)))
    assert report == [
        reference_report(doc_id, split_words(text)) for doc_id, text in enumerate(texts)
    ]
    assert report[0][:6] == (0, 2, 1, 12, 2, 6000)


def test_collapsing_runs_preserves_surrounding_whitespace():
    (row,) = find_runs(documents(["  Title\n\nna na\tna na\nna na é \n"])).collect()
    assert (row.text, row.n_dropped) == ("  Title\n\nna é \n", 5)


def test_runs_require_exact_word_matches_and_do_not_span_documents():
    texts = [
        "a a a",
        "a a a",
        "a a a A a a",
        "a a a a a a",
        "x" * 60 + "1 " + ("x" * 60 + "2 ") * 5,
    ]
    assert values(find_runs(documents(texts).coalesce(1)), "runs") == [[]] * len(texts)


def test_handles_long_periods_and_million_word_runs():
    unit = split_words(generate_text(30_001))
    texts = ["start " + " ".join(unit * 4 + unit[:17]) + " end", "la " * 1_000_000]
    rows_by_id = {row.doc_id: row for row in find_runs(documents(texts)).collect()}
    assert (1, 4 * len(unit) + 17, len(unit)) in map(tuple, rows_by_id[0].runs)
    assert (list(map(tuple, rows_by_id[1].runs)), rows_by_id[1].text) == (
        [(0, 1_000_000, 1)],
        "la ",
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input():
    docs = with_conflicting_columns(documents(make_edge_case_pairs()))
    expected = documents(
        [(doc_id, text or "") for doc_id, text in make_edge_case_pairs()]
    )
    assert values(find_runs(docs), "doc_id", "text") == values(
        expected, "doc_id", "text"
    )
    assert find_runs(docs.limit(0)).count() == 0


def test_rejects_min_periods_below_three():
    with pytest.raises(ValueError, match="three periods"):
        find_runs(documents([]), min_periods=2)
