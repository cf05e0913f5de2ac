"""Span-level language identification for mixed-language text.

A word's script excludes the languages that are not written in it. The remaining languages are scored with naive Bayes
over the word and its byte prefixes and suffixes. Viterbi decoding then finds the highest-scoring label sequence, with
a penalty per language switch. The model is trained on all labelled text, and its size is independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from duebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from duebook.llm.tasks import Columns, select_id_and_text, map_partitions, map_slices
from duebook.llm.words import Words

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x02B0: "other",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0x20000: "Han",
    0x40000: "other",
}
_RANGE_STARTS = np.array(list(_SCRIPT_RANGES))
_SCRIPTS, _RANGE_SCRIPTS = np.unique(list(_SCRIPT_RANGES.values()), return_inverse=True)

_FEATURE_KINDS = 5
_SLOT_BITS = 15
# One table of hash slots per feature type, plus one for script counts.
_WEIGHT_TABLE_SHAPE = (_FEATURE_KINDS + 1, 2**_SLOT_BITS)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Smoothing weight of the mean probability across languages, which limits the influence of any single feature.
_SHARED_PROBABILITY = 0.05
_EXCLUDED_SCORE = -1000.0
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


def _words(texts: pa.Array) -> Words:
    return Words.terms(texts, r"[\p{L}\p{M}]")


def _slots(words: Words) -> list[np.ndarray]:
    features = (
        words.hashes,
        words.heads(2),
        words.heads(4),
        words.tails(2),
        words.tails(4),
    )
    return [(feature >> 64 - _SLOT_BITS).view(np.int64) for feature in features]


def _detect_scripts(words: Words) -> np.ndarray:
    return _RANGE_SCRIPTS[
        np.searchsorted(_RANGE_STARTS, words.texts.characters(words.starts)[0], "right")
        - 1
    ]


def _transition_scores(path_scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return each label's starting score for the next word: relative to the best label, floored at ``-penalty``."""
    return np.maximum(path_scores - path_scores.max(axis=1, keepdims=True), -penalty)


def _viterbi_forward(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial_scores: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, vectorized across the given lanes, and return word indices and their path scores."""
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    word_indices = starts[longest_first][
        concat_ranges(0, active_counts)
    ] + lengths_to_parent_indices(active_counts)
    path_scores = scores[word_indices]
    prev_scores = initial_scores[longest_first]
    for start, stop in pairwise(lengths_to_offsets(active_counts).tolist()):
        path_scores[start:stop] += prev_scores[: stop - start]
        prev_scores = _transition_scores(path_scores[start:stop], penalty)
    return word_indices, path_scores


def _compute_viterbi_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, lane_words: int
) -> np.ndarray:
    """Return the best path score for each word and label, relative to the previous word's best score.

    Texts are split into lanes, each initialized like a new text and recomputed whenever the preceding lane's output
    changes. Score gaps are capped at the penalty, so the initial state soon stops mattering and two passes usually do.
    """
    lane_counts = -(-np.diff(offsets) // lane_words)
    lane_indices = concat_ranges(0, lane_counts)
    starts = np.repeat(offsets[:-1], lane_counts) + lane_indices * lane_words
    lengths = np.diff(starts, append=len(scores))
    has_next_lane = np.append(lane_indices[1:] > 0, False)
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    stale_lanes = np.arange(len(starts))
    while len(stale_lanes):
        word_indices, lane_scores = _viterbi_forward(
            scores,
            starts[stale_lanes],
            lengths[stale_lanes],
            initial_scores[stale_lanes],
            penalty,
        )
        path_scores[word_indices] = lane_scores
        next_lanes = stale_lanes[has_next_lane[stale_lanes]] + 1
        boundary_scores = _transition_scores(
            path_scores[starts[next_lanes] - 1], penalty
        )
        stale_lanes = next_lanes[
            (boundary_scores != initial_scores[next_lanes]).any(axis=1)
        ]
        initial_scores[next_lanes] = boundary_scores
    return path_scores


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, lane_words: int = 1024
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the best label sequence per text and return each span's first word index and label, in order.

    ``scores`` has a row per word and a column per label, and ``offsets`` splits the rows into texts. ``lane_words``
    only affects performance.
    """
    path_scores = _compute_viterbi_scores(scores, offsets, penalty, lane_words)

    # A path switches to a label right after the last word where that label trailed the best by more than the penalty.
    word_indices = np.arange(len(path_scores), dtype=np.int32)
    best_labels = path_scores.argmax(axis=1)
    is_trailing = path_scores < path_scores[word_indices, best_labels, None] - penalty
    switch_points = np.maximum.accumulate(
        is_trailing * (word_indices[:, None] + 1), axis=0
    )
    labels = np.full(len(path_scores), -1)
    text_starts, ends = offsets[:-1], offsets[1:]
    while (is_active := ends > text_starts).any():
        text_starts = text_starts[is_active]
        last_words = ends[is_active] - 1
        ends = np.maximum(
            switch_points[last_words, best_labels[last_words]], text_starts
        )
        labels[ends] = best_labels[last_words]
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


@dataclass(frozen=True)
class LanguageModel:
    """``weights[kind, slot]`` and ``script_weights[script]`` hold a score for each of the ``languages``."""

    languages: list[str]
    weights: np.ndarray
    script_weights: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (
            frequencies[:-1]
            + _SHARED_PROBABILITY * frequencies[:-1].mean(axis=2, keepdims=True)
            + 1e-12
        )
        weights = (
            np.log(smoothed / smoothed.max(axis=2, keepdims=True)) / _FEATURE_KINDS
        )
        is_candidate = frequencies[-1, : len(_SCRIPTS)] >= _MIN_SCRIPT_SHARE
        is_excluded = ~is_candidate & is_candidate.any(axis=1, keepdims=True)
        return cls(
            languages,
            weights.astype(np.float32),
            (is_excluded * _EXCLUDED_SCORE).astype(np.float32),
        )

    def label(self, texts: pa.Array, penalty: float) -> Columns:
        """Return each text's dominant language, its score and all language spans."""
        words = _words(texts)
        scores = self.script_weights.take(_detect_scripts(words), axis=0)
        for table, slots in zip(self.weights, _slots(words)):
            scores += table.take(slots, axis=0)
        starts, labels = viterbi(scores, words.offsets, penalty)
        text_indices = words.owners[starts]
        last_words = np.append(starts, len(words))[1:] - 1

        span_scores = np.add.reduceat(scores, starts, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(starts)), labels] / odds.sum(axis=1)
        continuation_offsets = np.flatnonzero(words.texts.data & 0xC0 == 0x80)
        extra_bytes = np.diff(
            np.searchsorted(
                continuation_offsets, [words.starts, words.starts + words.lengths]
            ),
            axis=0,
        )[0]
        sizes = np.add.reduceat(words.lengths - extra_bytes, starts)
        shares = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            shares,
            (text_indices, labels),
            confidence * sizes / np.bincount(text_indices, sizes)[text_indices],
        )

        lang_codes = pa.array(self.languages)
        ends = words.starts[last_words] + words.lengths[last_words]
        byte_offsets = np.stack(
            [words.texts.offsets[text_indices], words.starts[starts], ends]
        )
        text_starts, *bounds = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        spans = pa.StructArray.from_arrays(
            [lang_codes.take(labels), *(bounds - text_starts)], ["lang", "start", "end"]
        )

        has_letters = np.logical_or.reduceat(
            words.texts.matches(r"\p{L}"), byte_offsets[1]
        )
        is_known = (np.bincount(text_indices, has_letters, len(texts)) > 0) & (
            self.languages != [UNDETERMINED]
        )
        return (
            pc.if_else(is_known, lang_codes.take(shares.argmax(axis=1)), UNDETERMINED),
            shares.max(axis=1).round(6) * is_known,
            to_list_array(
                spans.filter(is_known[text_indices]),
                lengths_to_offsets(
                    np.bincount(text_indices, minlength=len(texts)) * is_known
                ),
            ),
        )


def train(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    Every language is learned. Each uses 0.8 MB per task, so exceeding ``max_languages`` raises an error.
    """
    labelled = examples.select("text", col("lang").cast("string")).dropna()
    top_languages = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
    )
    languages = [row.lang for row in top_languages.collect()] or [UNDETERMINED]
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; clean it, or raise max_languages"
        )
    shape = (*_WEIGHT_TABLE_SHAPE, len(languages))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape, np.uint32)
        for batch in batches:
            words = _words(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                words.owners
            ]
            for table, slots in zip(counts, [*_slots(words), _detect_scripts(words)]):
                np.add.at(table.ravel(), slots * len(languages) + labels, np.uint32(1))
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        labelled.filter(col("lang").isin(languages)),
        count_features,
        "slot int, count long",
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape, np.float32)
    counts.flat[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 6.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, using only its full text and no shuffle.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` character offsets. ``score`` is the fraction of
    letters in ``lang_pred`` spans, with each span weighted by its confidence; ties go to the language with more
    training rows. Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model had no training data. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *model.label(batch["text"], switch_penalty)

    return map_slices(
        select_id_and_text(docs),
        label_batch,
        _RESULT_SCHEMA,
        size=2**24 // max(len(model.languages), 8),
    )
