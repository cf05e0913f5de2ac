"""Benchmark decontamination: BM25 retrieval for each training passage, then question and answer verification.

Terms are lowercased alphanumeric sequences, so matching ignores case, punctuation and layout. Long items are indexed
in chunks of at most half a passage, and passages overlap by half, so each chunk is fully contained in some passage.
Retrieval ignores word order; verification then measures how many word trigrams of the question and of the answer
occur in or near that passage. The search never shuffles the corpus.

An item with a synthetic answer (``stand_in``) also matches on any long run of its terms. Such an item is therefore
indexed a second time, in excerpts of half that length, so that every long run contains a complete excerpt.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    xxhash64,
)

from duebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
)
from duebook.llm.bm25 import Bm25Index, Statistics
from duebook.llm.tasks import (
    Columns,
    computed_column,
    select_id_and_text,
    map_groups,
    map_slices,
    iter_batch_slices,
)
from duebook.llm.words import Words, rolling_hashes
from duebook.sources.scratch import materialize

_LEAK_MATCH_SCHEMA = (
    "item_id long, score double, question_overlap double, answer_overlap double"
)
_CHECK_BATCH_SIZE = 2**12
_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage contains a benchmark item.

    The passage must reach ``min_score`` times the BM25 self-score of the item or one of its chunks, and contain the
    given fractions of the question and answer n-grams; a ``min_answer_overlap`` of 0 also matches questions without
    answers. For items with a synthetic answer, ``min_run_terms`` consecutive terms are enough. Items with fewer than
    ``min_terms`` terms would produce false positives, so they must match in full.

    Benchmarks with more than ``index_bytes`` of text are sharded across indexes, which bounds the size of each search.
    All shards weight terms using statistics from the whole benchmark, so the shard count does not affect results.
    """

    min_score: float = 0.5
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    gram_terms: int = 3
    min_terms: int = 5
    half_passage: int = 48
    index_bytes: int = 4 * 2**20
    min_run_terms: int = 13

    def __post_init__(self) -> None:
        term_counts = (
            self.gram_terms,
            self.min_terms,
            self.half_passage,
            self.min_run_terms,
        )
        if not 0 < self.min_score <= 1 or min(term_counts) < 1:
            raise ValueError(
                "min_score must be above 0 and at most 1, and numbers of terms must be positive"
            )


class _ItemChunks:
    """Item terms split into evenly sized chunks of at most half a passage."""

    def __init__(self, items: pa.Table | pa.RecordBatch, rule: LeakRule) -> None:
        self.parts = Words.terms(pc.list_flatten(items["parts"]))
        self.item_terms = np.diff(self.parts.offsets[::2])
        chunk_counts = -(-self.item_terms // rule.half_passage)
        self.items = lengths_to_parent_indices(chunk_counts)
        self.lengths = (
            self.item_terms[self.items] + concat_ranges(0, chunk_counts)
        ) // chunk_counts[self.items]


class _ItemIndex:
    """BM25 and n-gram index over benchmark items.

    For item i, part ``3 * i`` is the question, ``3 * i + 1`` is the answer, and ``3 * i + 2`` is the full term
    sequence (populated only when the answer is synthetic).
    """

    def __init__(
        self, items: pa.Table, rule: LeakRule, statistics: Statistics | None = None
    ) -> None:
        chunks = _ItemChunks(items, rule)
        is_synthetic = items["stand_in"].to_numpy()
        hashes = chunks.parts.hashes
        item_starts = chunks.parts.offsets[:-1:2]
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._item_terms = chunks.item_terms
        self._is_short = self._item_terms < rule.min_terms
        self._stand_in = is_synthetic

        width = min((rule.min_run_terms + 1) // 2, rule.half_passage)
        excerpt_counts = (
            self._item_terms
            // width
            * (is_synthetic & (self._item_terms >= rule.min_run_terms))
        )
        excerpt_terms = hashes[concat_ranges(item_starts, excerpt_counts * width)]
        self._indexes = [
            (
                Bm25Index(hashes, chunks.lengths, rule.min_score, statistics),
                chunks.items,
            ),
            (
                Bm25Index(
                    excerpt_terms, np.full(excerpt_counts.sum(), width), threshold=1
                ),
                lengths_to_parent_indices(excerpt_counts),
            ),
        ]

        qa_lengths = chunks.parts.counts.reshape(-1, 2)
        run_lengths = np.where(
            self._is_short, np.maximum(self._item_terms, 1), rule.min_run_terms
        )
        widths = np.column_stack(
            [np.clip(qa_lengths, 1, rule.gram_terms), run_lengths]
        ).ravel()
        part_starts = np.column_stack(
            [item_starts, item_starts + qa_lengths[:, 0], item_starts]
        ).ravel()
        self._gram_counts = np.maximum(
            np.column_stack([qa_lengths, self._item_terms * is_synthetic]).ravel()
            - widths
            + 1,
            0,
        )
        self._gram_offsets = lengths_to_offsets(self._gram_counts)
        starts = concat_ranges(part_starts, self._gram_counts)
        ngram_widths = np.repeat(widths, self._gram_counts)
        self._widths = np.unique(ngram_widths).tolist()
        ngrams = np.zeros(len(starts), np.uint64)
        for width in self._widths:
            ngrams[ngram_widths == width] = rolling_hashes(hashes, width)[
                starts[ngram_widths == width]
            ]
        self._grams, self._gram_ids = np.unique(ngrams, return_inverse=True)

    def _retrieve(
        self, words: Words, term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each index's candidate matches as arrays of passage start, item index, score and index number."""
        stride = self._rule.half_passage
        segment_counts = -(-words.counts // stride)
        passage_starts = (
            np.repeat(words.offsets[:-1], segment_counts)
            + concat_ranges(0, segment_counts) * stride
        )
        known_pos = np.flatnonzero(term_ids >= 0)
        doc_idx = words.owners[known_pos]
        segment_idx = (known_pos - words.offsets[doc_idx]) // stride
        passages = lengths_to_offsets(segment_counts)[doc_idx] + segment_idx
        # Each half-passage segment starts one passage and ends the previous one. The last segment of a
        # multi-segment text does not start a passage.
        is_start = (segment_idx == 0) | (segment_idx < segment_counts[doc_idx] - 1)
        is_end = segment_idx > 0
        query_ids = np.append(passages[is_start], passages[is_end] - 1)
        query_pos = np.append(known_pos[is_start], known_pos[is_end])
        vocabulary = self._indexes[0][0].vocabulary
        for index_no, (index, items) in enumerate(self._indexes):
            local_term_ids = index.term_ids(vocabulary)[term_ids[query_pos]]
            passages, entries, scores = index.retrieve(
                query_ids[local_term_ids >= 0], local_term_ids[local_term_ids >= 0]
            )
            yield passage_starts[passages], items[entries], scores.round(6), np.full(
                len(scores), index_no
            )

    def _occurrences(self, words: Words, term_ids: np.ndarray) -> np.ndarray:
        """Return the sorted occurrences of item n-grams in the texts, packed as ``ngram_id << 32 | word_position``."""
        known_cumsum = lengths_to_offsets(term_ids >= 0)
        matches = [np.empty(0, np.int64)]
        for width in self._widths:
            starts = np.flatnonzero(
                known_cumsum[width:] - known_cumsum[:-width] == width
            )
            ngram_ids = find_sorted_indices(
                self._grams, rolling_hashes(words.hashes, width)[starts]
            )
            in_same_doc = words.owners[starts] == words.owners[starts + width - 1]
            matches.append((ngram_ids << 32 | starts)[(ngram_ids >= 0) & in_same_doc])
        return np.sort(np.concatenate(matches))

    def _overlaps(
        self,
        occurrences: np.ndarray,
        parts: np.ndarray,
        window_starts: np.ndarray,
        window_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each part's n-grams that start within its word window, or 1 for an empty part."""
        ratios = np.ones(len(parts))
        for start in range(0, len(parts), _CHECK_BATCH_SIZE):
            batch = slice(start, start + _CHECK_BATCH_SIZE)
            counts = self._gram_counts[parts[batch]]
            ngram_ids, part_idx = self._gram_ids[
                concat_ranges(self._gram_offsets[parts[batch]], counts)
            ], lengths_to_parent_indices(counts)
            left, right = (
                np.searchsorted(occurrences, ngram_ids << 32 | bound[batch][part_idx])
                for bound in (window_starts, window_ends)
            )
            np.divide(
                np.bincount(part_idx, left < right, len(counts)),
                counts,
                out=ratios[batch],
                where=counts > 0,
            )
        return ratios

    def _verified(self, texts: pa.Array) -> list[np.ndarray]:
        """Return text index, item index, score and both overlaps for the best passage of each verified pair."""
        words, rule = Words.terms(texts), self._rule
        term_ids = self._indexes[0][0].term_ids(words.hashes)
        starts, items, scores, is_excerpt_match = map(
            np.concatenate, zip(*self._retrieve(words, term_ids))
        )
        doc_idx = words.owners[starts]
        margins = 2 * self._item_terms[items]
        window_starts = np.maximum(starts - margins, words.offsets[doc_idx])
        window_ends = np.minimum(
            starts + 2 * rule.half_passage + margins, words.offsets[doc_idx + 1]
        )
        occurrences = self._occurrences(words, term_ids)
        question_overlap, answer_overlap, run_overlap = (
            self._overlaps(occurrences, 3 * items + part, window_starts, window_ends)
            for part in range(3)
        )
        meets_threshold = np.where(
            self._is_short[items],
            (question_overlap + answer_overlap == 2) & ~self._stand_in[items],
            (question_overlap >= rule.min_question_overlap)
            & (answer_overlap >= rule.min_answer_overlap),
        )
        verified = np.flatnonzero(
            meets_threshold | (run_overlap * self._gram_counts[3 * items + 2] > 0)
        )
        sort_keys = (
            doc_idx,
            items,
            -(question_overlap + answer_overlap),
            is_excerpt_match,
            -scores,
            -question_overlap,
        )
        verified = verified[np.lexsort([key[verified] for key in reversed(sort_keys)])]
        best = verified[run_start_mask(doc_idx[verified], items[verified])]
        return [
            column[best]
            for column in (doc_idx, items, scores, question_overlap, answer_overlap)
        ]

    def leaks(self, docs: pa.RecordBatch) -> Columns:
        doc_idx, items, *metrics = self._verified(docs["text"])
        return docs["doc_id"].take(doc_idx), self._item_ids.take(items), *metrics

    def is_clean(self, docs: pa.RecordBatch) -> pa.Array:
        return pa.array(
            np.bincount(self._verified(docs["text"])[0], minlength=len(docs)) == 0
        )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    is_synthetic = (
        col("stand_in").eqNullSafe(True) if "stand_in" in items.columns else lit(False)
    )
    parts = array("question", "answer").alias("parts")
    return items.select(
        col("item_id").cast("long"), parts, is_synthetic.alias("stand_in")
    ).distinct()


def _count_indexes(items: DataFrame, rule: LeakRule) -> int:
    total_bytes = (
        _deduplicate_items(items)
        .agg(F.sum(octet_length(array_join("parts", "")) + 8))
        .first()[0]
        or 1
    )
    return math.ceil(total_bytes / rule.index_bytes)


def _build_single_index(items: DataFrame, rule: LeakRule) -> _ItemIndex:
    return _ItemIndex(_deduplicate_items(items).toArrow(), rule)


def _add_term_statistics(
    sharded_items: DataFrame, rule: LeakRule
) -> tuple[DataFrame, int, int]:
    """Append a row per ``index_no`` and ``term`` with its global document frequency (``holders``).

    Also return the total entry and term counts across all shards.
    """

    def compute_shard_stats(items: pa.Table) -> Columns:
        chunks = _ItemChunks(items, rule)
        stats = Statistics.of(chunks.parts.hashes, chunks.lengths)
        return (
            items["index_no"][:1],
            [stats.entries],
            [stats.terms],
            [stats.vocabulary.view(np.int64)],
            [stats.holders],
        )

    schema = (
        "index_no long, entries long, terms long, term array<long>, holders array<long>"
    )
    shard_stats = materialize(
        map_groups(sharded_items, ["index_no"], compute_shard_stats, schema)
    )
    shard_freqs = shard_stats.select("index_no", inline(arrays_zip("term", "holders")))
    global_freqs = shard_freqs.drop("holders").join(
        shard_freqs.groupBy("term").agg(F.sum("holders").alias("holders")), "term"
    )
    return (
        sharded_items.unionByName(global_freqs, allowMissingColumns=True),
        *shard_stats.agg(F.sum("entries"), F.sum("terms")).first(),
    )


def _search_sharded_indexes(
    texts: DataFrame, items: DataFrame, rule: LeakRule, num_shards: int
) -> DataFrame:
    """Build ``num_shards`` indexes on the executors, one per row, and search every block of texts against each.

    The ``doc_id`` of ``texts`` may have any type.
    """

    def build_shard(rows: pa.Table) -> Columns:
        is_item = pc.is_valid(rows["parts"])
        term_hashes, doc_freqs = (
            rows.filter(pc.invert(is_item))[name].to_numpy()
            for name in ("term", "holders")
        )
        vocabulary, first_idx = np.unique(
            term_hashes.view(np.uint64), return_index=True
        )
        index = _ItemIndex(
            rows.filter(is_item),
            rule,
            Statistics(num_entries, num_terms, vocabulary, doc_freqs[first_idx]),
        )
        return [[pickle.dumps(index)]]

    def pack_block(docs: pa.RecordBatch) -> Columns:
        return [
            to_list_array(column, lengths_to_offsets([len(docs)]))
            for column in docs.columns
        ]

    def search_block(pair: pa.RecordBatch) -> Columns:
        index = pickle.loads(pair["index"][0].as_buffer())
        block = pa.record_batch(
            {name: pair[name].flatten() for name in ("doc_id", "text")}
        )
        return [
            pa.chunked_array(chunks)
            for chunks in zip(*map(index.leaks, iter_batch_slices(block)))
        ]

    sharded_items = _deduplicate_items(items).withColumn(
        "index_no", pmod(xxhash64("item_id", "parts"), lit(num_shards))
    )
    items_with_stats, num_entries, num_terms = _add_term_statistics(sharded_items, rule)
    indexes = materialize(
        map_groups(
            items_with_stats.repartition(num_shards, "index_no"),
            ["index_no"],
            build_shard,
            "index binary",
        )
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = map_slices(
        texts,
        pack_block,
        f"doc_id array<{id_type}>, text array<string>",
        size=_BLOCK_BYTES,
    )
    pairs = blocks.crossJoin(indexes.hint("shuffle_replicate_nl"))
    return map_slices(
        pairs,
        search_block,
        f"doc_id {id_type}, {_LEAK_MATCH_SCHEMA}",
        column="index",
        size=0,
    )


def to_question_answer_pairs(
    items: DataFrame, answer_fraction: float = 1 / 3
) -> DataFrame:
    """Convert ``text``-only items to completion tasks, using the last words as a synthetic answer (``stand_in``)."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    question_len = size(words) - floor(size(words) * answer_fraction).cast("int")
    parts = {
        "question": F.slice(words, 1, question_len),
        "answer": F.slice(words, question_len + 1, size(words)),
    }
    text_columns = (array_join(part, " ").alias(name) for name, part in parts.items())
    return items.select("item_id", *text_columns, lit(True).alias("stand_in"))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` per document-item match.

    ``items`` has ``item_id``, ``question`` and ``answer``. A null or empty question or answer has an overlap of 1,
    and items are deduplicated. Texts are searched in full; null and empty texts never match. Null ids are preserved,
    and duplicate documents are reported once per row. Other columns are ignored. If either input is empty, so is the
    result.

    An optional boolean ``stand_in`` column marks items that also match on a long run of terms. Items with no terms
    never match. Metrics come from the passage with the highest overlap. Ties prefer chunk matches over excerpt
    matches, which always score 1, and then the higher score.
    """
    texts = select_id_and_text(docs)
    num_shards = _count_indexes(items, rule)
    if num_shards == 1:
        return map_slices(
            texts,
            _build_single_index(items, rule).leaks,
            f"doc_id long, {_LEAK_MATCH_SCHEMA}",
        )
    return _search_sharded_indexes(texts, items, rule, num_shards)


def remove_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns.

    With a sharded index, the anti-join key is a digest of the text, since ids may be null or duplicated.
    """
    text = col("text").cast("string")
    num_shards = _count_indexes(items, rule)
    if num_shards == 1:
        return docs.filter(
            computed_column(
                docs.sparkSession,
                _build_single_index(items, rule).is_clean,
                "boolean",
                text=text,
            )
        )
    digest = sha2(text, 256)
    matches = _search_sharded_indexes(
        docs.select(digest.alias("doc_id"), text.alias("text")), items, rule, num_shards
    )
    contaminated_digests = materialize(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_digests, digest == contaminated_digests["doc_id"], "left_anti"
    )
