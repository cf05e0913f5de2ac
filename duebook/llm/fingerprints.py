"""A corpus-wide fingerprint index for finding content duplicated from a document with a smaller id.

There is about one fingerprint per word, too many for a Spark row each. They are instead packed into binary cells, at
about nine bytes per fingerprint, and shuffled to fixed-size groups. Before each shuffle, occurrences in later
documents are replaced by links to the earliest one. This limits skew: even a very common passage sends its group only
one entry per slice of text. When there are too many groups to keep cells full, entries are routed over several
shuffle rounds, one digit of the group id per round.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from duebook.llm.arrays import (
    to_binary_array,
    from_binary,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from duebook.llm.tasks import Columns, map_groups, map_slices

_LINK_KEY = ("doc_id", "block", "earlier_id", "earlier_block")
_LINK_SCHEMA = (
    "doc_id long, block long, earlier_id long, earlier_block long, matches long"
)
_CELL_SCHEMA = "node long, keys binary, holders binary, links binary"
# Target bytes of input text per slice and per group.
_TEXT_BYTES = 4 * 2**20


class Entries(NamedTuple):
    """Parallel arrays of fingerprints and the document and block where each occurs."""

    keys: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray

    def take(self, rows: np.ndarray) -> "Entries":
        return Entries(*(column[rows] for column in self))


def _link_duplicates(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Return the entries from each fingerprint's earliest document, and ``_LINK_SCHEMA`` rows for later documents."""
    order = np.argsort(entries.keys)
    equals_previous = ~run_start_mask(entries.keys[order])
    duplicate_rows = order[equals_previous | np.roll(equals_previous, -1)]
    duplicate_rows = duplicate_rows[np.lexsort(entries.take(duplicate_rows)[::-1])]
    keys, doc_ids, blocks = entries.take(duplicate_rows)
    is_first = run_start_mask(keys)
    is_distinct = run_start_mask(keys, doc_ids, blocks)
    first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_later_doc = doc_ids != doc_ids[first_idx]

    pairs = pa.table(
        [doc_ids, blocks, doc_ids[first_idx], blocks[first_idx]], _LINK_KEY
    ).filter(is_later_doc & is_distinct)
    pair_counts = pairs.group_by(_LINK_KEY, use_threads=False).aggregate(
        [([], "count_all")]
    )
    keep_mask = np.ones(len(order), bool)
    keep_mask[duplicate_rows[is_later_doc | ~is_distinct]] = False
    return entries.take(keep_mask), np.column_stack(
        [pair_counts[name].to_numpy() for name in (*_LINK_KEY, "count_all")]
    )


def _pack_cells(
    entries: Entries, links: np.ndarray, node: int, place: int, fan_out: int
) -> Columns:
    """Partition entries and links into one packed cell per destination node.

    Destination ids differ from ``node`` only in the base-``fan_out`` digit with place value ``place``.
    """

    def partition_by_digit(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        digits = (keys // place % fan_out).astype(np.uint16)
        return np.argsort(digits, kind="stable"), lengths_to_offsets(
            np.bincount(digits, minlength=fan_out)
        )

    order, offsets = partition_by_digit(entries.keys)
    keys, doc_ids, blocks = entries.take(order)
    postings = np.column_stack([doc_ids, blocks])
    deltas = np.diff(postings, axis=0, prepend=0)
    cell_starts = offsets[offsets < len(keys)]
    deltas[cell_starts] = postings[cell_starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(deltas[start:stop].tobytes())
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
    ]

    link_order, link_offsets = partition_by_digit(mix64(links[:, 0].astype(np.uint64)))
    nodes = node + (np.arange(fan_out) - node // place % fan_out) * place
    return (
        nodes,
        to_binary_array(keys, offsets),
        compressed,
        to_binary_array(links[link_order].ravel(), link_offsets * links.shape[1]),
    )


def _merge_cells(cells: pa.Table) -> tuple[Entries, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    deltas = (
        np.frombuffer(decompress(cell), np.int64).reshape(-1, 2)
        for cell in cells["holders"].to_pylist()
    )
    postings = np.concatenate([cell.cumsum(axis=0) for cell in deltas])
    entries, links = _link_duplicates(
        Entries(from_binary(cells["keys"], np.uint64)[0], *postings.T)
    )
    return entries, np.concatenate(
        [links, from_binary(cells["links"], np.int64)[0].reshape(-1, links.shape[1])]
    )


def _merge_and_route_cells(cells: pa.Table, place: int, fan_out: int) -> Columns:
    return _pack_cells(*_merge_cells(cells), cells["node"][0].as_py(), place, fan_out)


def find_duplicate_blocks(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    max_fan_out: int = 8192,
) -> DataFrame:
    """Return links from ``doc_id`` and ``block`` to an ``earlier_id`` and ``earlier_block`` with shared fingerprints.

    Each fingerprint of a block that also occurs in a document with a smaller id is counted in the ``matches`` of
    exactly one link; a pair of blocks may have several links. ``texts`` must have ``text`` and a non-null ``doc_id``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = max(
        total_bytes / _TEXT_BYTES,
        2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_rounds = math.ceil(math.log(num_groups, max_fan_out))
    fan_out = math.ceil(num_groups ** (1 / num_rounds))

    def build_cells(batch: pa.RecordBatch) -> Columns:
        return _pack_cells(
            *_link_duplicates(extract_entries(batch)),
            batch["part"][0].as_py() * fan_out % fan_out**num_rounds,
            1,
            fan_out
        )

    # Sort for determinism, so a retried task produces the same slices and emits the same cells.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "part", spark_partition_id()
    )
    cells = map_slices(sorted_texts, build_cells, _CELL_SCHEMA, size=_TEXT_BYTES)
    for round_idx in range(1, num_rounds):
        cells = map_groups(
            cells,
            ["node"],
            partial(_merge_and_route_cells, place=fan_out**round_idx, fan_out=fan_out),
            _CELL_SCHEMA,
        )
    return map_groups(
        cells, ["node"], lambda group: _merge_cells(group)[1].T, _LINK_SCHEMA
    )
