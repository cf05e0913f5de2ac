"""Detect periodic repetition in text, as produced by looping generators and broken scrapers.

A run is a maximal span of words with a smallest period q: words q positions apart are equal, and the span cannot be
extended in either direction. Runs may overlap and nest, and their periods may have any length.

Detection uses a dictionary of basic factors, which assigns each span of 1, 2, 4, ... words an id shared only by equal
spans of the same text. If a factor of length L occurs again within 2L words of its start, its successive occurrences
form an arithmetic progression whose step is the smallest local period. Each progression with a step above L/2 is
extended in both directions by comparing the ids of successively shorter factors, and progressions that extend to the
same span are deduplicated into one run. Factors that occur only once get no id, nor does any factor containing them,
so for ordinary prose the dictionary is empty after a few levels. No shuffle is required.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from duebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from duebook.llm.tasks import Columns, select_id_and_text, map_slices
from duebook.llm.words import Words

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"
_NO_FACTOR_ID = -1


class _Stretches(NamedTuple):
    """Half-open spans from ``starts`` to ``ends`` in which words ``periods`` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, selection: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[selection] for column in self))


def _assign_word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode words, so that two words share an id if and only if their bytes are equal."""
    boundaries = np.column_stack([words.starts, words.starts + words.lengths]).ravel()
    words_and_gaps = to_binary_array(
        words.texts.data, np.append(boundaries, len(words.texts.data))
    )
    return (
        words_and_gaps.take(np.arange(0, len(boundaries), 2))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


class _BasicFactorDictionary:
    """Basic factors of a batch of texts. ``places`` holds word positions, with a sentinel slot around each text."""

    def __init__(self, words: Words) -> None:
        self._words = words
        self._levels: list[np.ndarray] = []
        self.places = np.arange(len(words)) + words.owners + 1

    def stretches(self, longest_period: int) -> Iterator[_Stretches]:
        """Level by level, all runs of at least three periods and some shorter ones, most of them several times."""
        positions = self.places
        keys = self._words.owners << 32 | _assign_word_ids(self._words)
        length = 1
        while len(positions) and length // 2 < longest_period:
            positions, factor_ids = self._add_level(positions, keys)
            yield self._extended(_find_progressions(positions, factor_ids, length))
            second_half_ids = self._levels[-1][positions + length]
            has_id = second_half_ids != _NO_FACTOR_ID
            positions = positions[has_id]
            keys = factor_ids[has_id] << 32 | second_half_ids[has_id]
            length *= 2

    def _add_level(
        self, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign ids to factors with a repeated key. Positions must ascend per key, and stay ascending per id."""
        order = np.argsort(keys, kind="stable")
        is_first = run_start_mask(keys[order])
        is_repeated = ~(is_first & np.append(is_first[1:], True))
        positions = positions[order[is_repeated]]
        factor_ids = np.cumsum(is_first[is_repeated])
        level = np.full(
            len(self._words) + len(self._words.texts) + 1, _NO_FACTOR_ID, np.int32
        )
        level[positions] = factor_ids
        self._levels.append(level)
        return positions, factor_ids

    def _extended(self, candidates: _Stretches) -> _Stretches:
        """Extend progressions to full runs. Each side lacks less than one period, so each level is tried once."""
        starts, ends, periods = candidates
        for power, factor_ids in reversed(list(enumerate(self._levels[:-1]))):
            starts = starts - (
                _repeats_at_distance(factor_ids, starts - 2**power, periods) << power
            )
            ends = ends + (
                _repeats_at_distance(factor_ids, ends - periods, periods) << power
            )
        return _Stretches(starts, ends, periods)


def _repeats_at_distance(
    factor_ids: np.ndarray, positions: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return 1 where the factor at a position recurs the given distance later, and 0 otherwise."""
    ids = factor_ids.take(positions, mode="clip")
    return (
        (ids != _NO_FACTOR_ID)
        & (ids == factor_ids.take(positions + distances, mode="clip"))
    ).astype(np.int64)


def _find_progressions(
    positions: np.ndarray, factor_ids: np.ndarray, length: int
) -> _Stretches:
    """Return the spans covered by evenly spaced occurrences of a factor, where ``length / 2 < step <= length``.

    Smaller steps are already covered by shorter factors.
    """
    steps = np.diff(positions)
    steps[
        (factor_ids[1:] != factor_ids[:-1]) | (steps > length) | (2 * steps <= length)
    ] = 0
    is_start = run_start_mask(steps)
    first_indices, last_indices = (
        np.flatnonzero(mask & (steps > 0)) for mask in (is_start, np.roll(is_start, -1))
    )
    return _Stretches(
        positions[first_indices],
        positions[last_indices + 1] + length,
        steps[first_indices],
    )


def _compute_runs(words: Words, min_words: int, min_periods: int) -> _Stretches:
    """Return runs sorted by start and period, using batch-wide word indices."""
    factors = _BasicFactorDictionary(words)
    empty = _Stretches(*np.empty((3, 0), np.int64))
    levels = factors.stretches(
        longest_period=words.counts.max(initial=0) // min_periods
    )
    runs = _Stretches(*map(np.concatenate, zip(empty, *levels)))
    runs = runs.take(
        runs.ends - runs.starts >= np.maximum(min_words, min_periods * runs.periods)
    )
    starts, ends, periods = runs.take(
        np.unique(runs.starts << 32 | runs.periods, return_index=True)[1]
    )
    first_words = np.searchsorted(factors.places, starts)
    return _Stretches(first_words, first_words + ends - starts, periods)


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_words(words: Words, drop_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and the whitespace before each. Assumes the first word of a text is never masked."""
    transitions = np.flatnonzero(np.diff(drop_mask, append=False))
    boundaries = np.concatenate(
        [
            [0],
            words.starts[transitions] + words.lengths[transitions],
            [len(words.texts.data)],
        ]
    )
    sizes = np.diff(boundaries)
    retained_bytes = words.texts.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    offset_shifts = lengths_to_offsets(sizes[1::2])[
        np.searchsorted(boundaries[2::2], words.texts.offsets, "right")
    ]
    return to_binary_array(retained_bytes, words.texts.offsets - offset_shifts).cast(
        pa.large_string()
    )


def find_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and its ``text`` with the runs collapsed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the ``start``, ``length``
    and ``period`` of every run of at least ``min_words`` words and ``min_periods`` periods, sorted by start and then
    period. A word and its preceding whitespace are dropped if it falls within any run, after that run's first period.

    A null text is treated as empty and has no runs. Long texts are searched in full, in O(n log n) time and memory.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    if min_periods < 3:
        raise ValueError("only runs of at least three periods are certain to be found")

    def process_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.between_spaces(batch["text"])
        starts, ends, periods = _compute_runs(words, min_words, min_periods)
        fields = starts - words.offsets[words.owners[starts]], ends - starts, periods
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        drop_mask = _coverage_mask(len(words), starts + periods, ends)
        runs_per_doc = to_list_array(runs, np.searchsorted(starts, words.offsets))
        cumulative_dropped = lengths_to_offsets(drop_mask)[words.offsets]
        return (
            batch["doc_id"],
            words.counts,
            runs_per_doc,
            np.diff(cumulative_dropped),
            _remove_words(words, drop_mask),
        )

    schema = f"doc_id long, n_words long, runs array<{_RUN_SCHEMA}>, n_dropped long, text string"
    return map_slices(select_id_and_text(docs), process_batch, schema)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most periods (compared exactly), or null if there are none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
