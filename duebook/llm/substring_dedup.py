"""Substring deduplication using relative Lempel-Ziv parsing.

Documents are split into blocks that overlap by ``min_words - 1`` words, and each block is indexed by the
fingerprints of its sliding windows of ``min_words`` words. A block's dictionary consists of the blocks of earlier
documents that it matches in the index. The block is greedily factorized into the longest phrases found in that
dictionary by exact word comparison, and factors of at least ``min_words`` words are its duplicate spans.

Words are delimited by U+0020 and U+0009 to U+000D and compared without normalisation. Matches are verified before
removal, so a 64-bit fingerprint collision can cause a missed duplicate but never a false positive.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duebook.llm.arrays import concat_ranges
from duebook.llm.fingerprints import Entries, find_duplicate_blocks
from duebook.llm.tasks import Columns, computed_column, select_id_and_text, map_slices
from duebook.llm.words import Words
from duebook.operators.joins import lookup, bloom_prefilter
from duebook.sources.scratch import materialize, materialized

_BLOCK_SCHEMA = "doc_id long, text_hash long, block long, words binary"
_FACTOR_SCHEMA = "doc_id long, text_hash long, start long, end long, reference_id long, reference_start long"


def factorize(
    words: list[bytes], dictionary: bytes, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, exclusive end and ``dictionary`` byte offset of each factor of at least ``min_words`` words.

    Every dictionary word must have a single space on each side. A plain greedy parse would miss a duplicate that
    crosses a factor boundary, so parsing resumes at the first window that extends past the end of the factor.
    Factors may therefore overlap.
    """
    text = b" " + b" ".join(words) + b" "
    space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
    start = 0

    def find_phrase(end: int) -> int:
        return dictionary.find(text[space_offsets[start] : space_offsets[end] + 1])

    while (end := start + min_words) <= len(words):
        if find_phrase(end) >= 0:
            end += bisect_left(
                range(end + 1, len(words) + 1),
                True,
                key=lambda next_end: find_phrase(next_end) < 0,
            )
            yield start, end, find_phrase(end)
        start = end - min_words + 1


def _build_window_entries(
    rows: pa.RecordBatch, min_words: int, block_words: int
) -> Entries:
    keys, counts = Words.between_spaces(rows["text"]).windows(min_words)
    return Entries(
        keys,
        np.repeat(rows["doc_id"].to_numpy(), counts),
        concat_ranges(0, counts) // block_words,
    )


def _split_into_blocks(
    rows: pa.RecordBatch, min_words: int, block_words: int
) -> Columns:
    words = Words.between_spaces(rows["text"])
    row_indices = pc.list_parent_indices(rows["blocks"]).to_numpy()
    blocks = rows["blocks"].flatten().to_numpy()
    in_bounds = blocks * block_words < words.counts[row_indices]
    row_indices = row_indices[in_bounds]
    blocks = blocks[in_bounds]
    first_words = words.offsets[row_indices] + blocks * block_words
    last_words = (
        np.minimum(
            first_words + block_words + min_words - 1, words.offsets[row_indices + 1]
        )
        - 1
    )
    byte_ranges = zip(
        words.starts[first_words], words.starts[last_words] + words.lengths[last_words]
    )
    contents = [
        b" ".join(words.texts.data[start:stop].tobytes().split())
        for start, stop in byte_ranges
    ]
    return (
        rows["doc_id"].take(row_indices),
        rows["text_hash"].take(row_indices),
        blocks,
        contents,
    )


def _factorize_blocks(
    rows: pa.RecordBatch, min_words: int, block_words: int
) -> Columns:
    factors = []
    for row in rows.to_pylist():
        dictionary = b"\n".join(
            b" " + reference["words"] + b" " for reference in row["references"]
        )
        block_start = row["block"] * block_words
        for start, end, position in factorize(
            row["words"].split(), dictionary, min_words
        ):
            reference = row["references"][dictionary.count(b"\n", 0, position)]
            word_offset = dictionary.count(
                b" ", dictionary.rfind(b"\n", 0, position) + 1, position
            )
            source = (
                reference["earlier_id"],
                reference["earlier_block"] * block_words + word_offset,
            )
            factors.append(
                (
                    row["doc_id"],
                    row["text_hash"],
                    block_start + start,
                    block_start + end,
                    *source,
                )
            )
    return np.array(factors, np.int64).reshape(-1, 6).T


def duplicate_factors(
    docs: DataFrame, min_words: int = 13, block_words: int = 128
) -> DataFrame:
    """Find word spans ``[start, end)`` that also occur at ``reference_start`` in an earlier document, ``reference_id``.

    The spans cover exactly the windows of ``min_words`` words that also occur in a document with a smaller id.
    Word positions are zero-based, and ``text_hash`` distinguishes rows that share a ``doc_id``. A dictionary holds
    at most one block per window, regardless of how often a passage is repeated.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("min_words and block_words must be positive")
    sizes = {"min_words": min_words, "block_words": block_words}
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with materialized(
        find_duplicate_blocks(texts, partial(_build_window_entries, **sizes))
        .drop("matches")
        .distinct()
    ) as block_pairs:
        block_keys = block_pairs.selectExpr(
            "stack(2, doc_id, block, earlier_id, earlier_block) AS (doc_id, block)"
        )
        blocks_by_doc = block_keys.groupBy("doc_id").agg(
            collect_set("block").alias("blocks")
        )
        candidate_docs = lookup(
            bloom_prefilter(texts, block_keys, ["doc_id"]),
            blocks_by_doc,
            ["doc_id"],
            "inner",
        )
        candidate_blocks = map_slices(
            candidate_docs.withColumn("text_hash", xxhash64("text")),
            partial(_split_into_blocks, **sizes),
            _BLOCK_SCHEMA,
        )
        with materialized(candidate_blocks) as blocks:
            reference_blocks = blocks.selectExpr(
                "doc_id AS earlier_id", "block AS earlier_block", "words"
            )
            dictionaries = (
                lookup(
                    block_pairs,
                    reference_blocks,
                    ["earlier_id", "earlier_block"],
                    "inner",
                )
                .groupBy("doc_id", "block")
                .agg(
                    sort_array(collect_set(struct(*reference_blocks.columns))).alias(
                        "references"
                    )
                )
            )
            to_parse = blocks.join(dictionaries, ["doc_id", "block"])
            factors = map_slices(
                to_parse,
                partial(_factorize_blocks, **sizes),
                _FACTOR_SCHEMA,
                column="words",
            )
            return materialize(factors.distinct())


def _remove_spans(rows: pa.RecordBatch) -> pa.Array:
    words = Words.between_spaces(rows["text"])
    data = words.texts.data
    texts = [None] * len(rows)
    n_removed = np.zeros(len(rows), np.int64)
    for row, spans in enumerate(rows["spans"].to_pylist()):
        if spans is None:
            continue
        fragments = []
        cursor = words.texts.offsets[row]
        previous_end = 0
        for span in spans:
            first = words.offsets[row] + span["start"]
            last = words.offsets[row] + span["end"] - 1
            fragments.append(data[cursor : words.starts[first]])
            n_removed[row] += span["end"] - max(span["start"], previous_end)
            cursor = words.starts[last] + words.lengths[last]
            previous_end = span["end"]
        texts[row] = b"".join([*fragments, data[cursor : words.texts.offsets[row + 1]]])
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()), pa.array(n_removed)], ["text", "n_removed"]
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 13, block_words: int = 128
) -> DataFrame:
    """Remove the ``duplicate_factors`` spans from each ``text`` and add the removed word count as ``n_removed``.

    Duplicates are detected on the original input. Repeats within a document and whitespace around removed spans are
    kept. Null, empty and short texts are unchanged, as are rows with a null id, which are never used as references.
    Rows that share an id are deduplicated independently, not against each other. Other columns are preserved, but an
    existing ``n_removed`` is overwritten. Long texts are parsed in full, block by block. Empty input returns no rows.
    """
    spans = (
        duplicate_factors(docs, min_words, block_words)
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    affected_text = when(col("spans").isNotNull(), col("row.text"))
    result_type = "struct<text: binary, n_removed: long>"
    dedup_result = computed_column(
        docs.sparkSession,
        _remove_spans,
        result_type,
        text=affected_text,
        spans=col("spans"),
    )
    updated_row = (
        col("row")
        .withField("text", coalesce(col("cut.text").cast("string"), "row.text"))
        .withField("n_removed", col("cut.n_removed"))
    )
    joined = lookup(rows, spans, ["doc_id", "text_hash"]).withColumn(
        "cut", dedup_result
    )
    return joined.select(updated_row.alias("row")).select("row.*")
