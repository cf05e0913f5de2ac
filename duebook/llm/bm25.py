"""A BM25 inverted index with batched threshold retrieval using block-max WAND.

Each entry's BM25 score is normalised by its self-score, so one threshold works for entries of any length. Entries are
grouped into blocks by ID, and each posting list stores its maximum impact per block. A query skips blocks whose upper
bound is below the threshold, and advances its cursors from pivot to pivot through the remaining blocks.

An entry's lowest-impact ("weak") terms, whose combined impact is well below the threshold, are pruned from the
postings. They contribute their maximum to the upper bounds and are looked up only for candidate entries. This keeps
the posting lists of common words short.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
)

_BLOCK_ENTRIES = 8
_WEAK_SHARE_OF_THRESHOLD = 0.3
_BOUNDS_AT_ONCE = 2**18
_ROUNDING = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Statistics(NamedTuple):
    """Corpus totals of ``entries`` and ``terms``, and document frequencies (``holders``) for a sorted vocabulary."""

    entries: int
    terms: int
    vocabulary: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Statistics":
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        doc_freqs = np.bincount(
            sorted_distinct(term_ids << 32 | lengths_to_parent_indices(lengths)) >> 32
        )
        return cls(len(lengths), len(hashes), vocabulary, doc_freqs)


class Bm25Index:
    """An inverted index built from the concatenated term hashes of all entries and each entry's term count.

    An index over a subset of entries gives the same scores as the full index if passed the corpus-wide ``statistics``.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        statistics: Statistics | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ) -> None:
        self._threshold = threshold - _ROUNDING
        self._blocks = len(lengths) // _BLOCK_ENTRIES + 1
        self.vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        stride = self._blocks * _BLOCK_ENTRIES
        keys, term_freqs = np.unique(
            term_ids * stride + lengths_to_parent_indices(lengths), return_counts=True
        )
        terms, entries = np.divmod(keys, stride)

        corpus_stats = statistics or Statistics.of(hashes, lengths)
        doc_freqs = corpus_stats.holders[
            np.searchsorted(corpus_stats.vocabulary, self.vocabulary)
        ][terms]
        idf = np.log1p((corpus_stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = (
            lengths[entries] * corpus_stats.entries / max(corpus_stats.terms, 1)
        )
        impacts = (
            idf
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * relative_length))
        )
        impacts /= np.bincount(entries, impacts)[entries]

        impact_order = np.lexsort((impacts, entries))
        prefix_sums = np.concatenate([[0], np.cumsum(impacts[impact_order])])
        entry_start_sums = prefix_sums[
            lengths_to_offsets(np.bincount(entries))[entries[impact_order]]
        ]
        weak_indices = impact_order[
            prefix_sums[1:] - entry_start_sums <= _WEAK_SHARE_OF_THRESHOLD * threshold
        ]
        self._weak_terms = terms[weak_indices]
        self._weak_impacts = impacts[weak_indices]
        self._weak_offsets = lengths_to_offsets(
            np.bincount(entries[weak_indices], minlength=stride)
        )
        weak_maxima = (
            np.bincount(entries[weak_indices], impacts[weak_indices], stride)
            .reshape(-1, _BLOCK_ENTRIES)
            .max(axis=1)
        )
        self._needed = self._threshold - weak_maxima

        self._postings = np.delete(keys, weak_indices)
        self._impacts = np.delete(impacts, weak_indices)
        run_starts = np.flatnonzero(run_start_mask(self._postings // _BLOCK_ENTRIES))
        self._run_offsets = np.append(run_starts, len(self._postings))
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)
        run_terms, self._run_blocks = np.divmod(
            self._postings[run_starts] // _BLOCK_ENTRIES, self._blocks
        )
        self._term_offsets = lengths_to_offsets(
            np.bincount(run_terms, minlength=len(self.vocabulary))
        )

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each hash, or -1 if it is out of vocabulary."""
        return find_sorted_indices(self.vocabulary, hashes)

    def _walk(
        self, probes: np.ndarray, runs: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[Matches]:
        """Run WAND for each probe: a (query, block) pair with one cursor per term's run of postings in that block.

        The pivot is the first entry at which the cursors' cumulative maximum impact reaches ``min_scores``. Lagging
        cursors skip ahead, and the pivot is scored once none lag. Yields probe IDs, in-block offsets and scores.
        """
        positions = self._run_offsets[runs]
        num_probes = len(min_scores)
        while len(probes):
            offsets_in_block = self._postings[positions] % _BLOCK_ENTRIES
            upper_bounds = np.bincount(
                offsets_in_block * num_probes + probes,
                self._run_maxima[runs],
                _BLOCK_ENTRIES * num_probes,
            )
            pivots = np.count_nonzero(
                upper_bounds.reshape(-1, num_probes).cumsum(axis=0) < min_scores, axis=0
            )
            lag = pivots[probes] - offsets_in_block
            lagging = np.flatnonzero((lag > 0) & (pivots[probes] < _BLOCK_ENTRIES))
            should_score = (lag == 0) & (
                np.bincount(probes[lagging], minlength=num_probes) == 0
            )[probes]
            scores = np.bincount(
                probes[should_score], self._impacts[positions[should_score]], num_probes
            )
            candidates = np.flatnonzero(scores >= min_scores)
            yield candidates, pivots[candidates], scores[candidates]

            positions[lagging] = np.searchsorted(
                self._postings, self._postings[positions[lagging]] + lag[lagging]
            )
            positions += should_score
            active = np.flatnonzero(
                (pivots[probes] < _BLOCK_ENTRIES)
                & (positions < self._run_offsets[runs + 1])
            )
            probes = probes[active]
            runs = runs[active]
            positions = positions[active]

    def _retrieve_batch(self, query_term_keys: np.ndarray) -> Iterator[Matches]:
        first_query = query_term_keys[0] >> 32
        terms = query_term_keys & 0xFFFFFFFF
        run_counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        runs = concat_ranges(self._term_offsets[terms], run_counts)
        query_block_ids = (
            np.repeat(
                ((query_term_keys >> 32) - first_query) * self._blocks, run_counts
            )
            + self._run_blocks[runs]
        )
        upper_bounds = np.bincount(query_block_ids, self._run_maxima[runs])
        should_probe = (
            upper_bounds >= self._needed[np.arange(len(upper_bounds)) % self._blocks]
        )
        probe_queries, probe_blocks = np.divmod(
            np.flatnonzero(should_probe), self._blocks
        )
        cursors = np.flatnonzero(should_probe[query_block_ids])
        probes = (np.cumsum(should_probe) - 1)[query_block_ids[cursors]]

        for candidates, offsets_in_block, scores in self._walk(
            probes, runs[cursors], self._needed[probe_blocks]
        ):
            queries = first_query + probe_queries[candidates]
            entries = probe_blocks[candidates] * _BLOCK_ENTRIES + offsets_in_block
            weak_counts = self._weak_offsets[entries + 1] - self._weak_offsets[entries]
            weak_indices = concat_ranges(self._weak_offsets[entries], weak_counts)
            parent_indices = lengths_to_parent_indices(weak_counts)
            in_query = (
                find_sorted_indices(
                    query_term_keys,
                    queries[parent_indices] << 32 | self._weak_terms[weak_indices],
                )
                >= 0
            )
            scores = scores + np.bincount(
                parent_indices,
                self._weak_impacts[weak_indices] * in_query,
                len(entries),
            )
            is_match = scores >= self._threshold
            yield queries[is_match], entries[is_match], scores[is_match]

    def retrieve(self, queries: np.ndarray, terms: np.ndarray) -> Matches:
        """Return the query, entry and score of all pairs that meet the threshold. Terms are deduplicated per query."""
        query_term_keys = sorted_distinct(queries << 32 | terms)
        batch_starts = np.flatnonzero(
            run_start_mask(
                (query_term_keys >> 32) // max(_BOUNDS_AT_ONCE // self._blocks, 1)
            )
        )
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in np.split(query_term_keys, batch_starts)[1:]:
            matches += self._retrieve_batch(batch)
        return tuple(np.concatenate(column) for column in zip(*matches))
