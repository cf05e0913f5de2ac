"""Streaming digests of id lists that may be too large to collect."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, shiftright, sort_array

from duebook.llm.tasks import Columns, map_partitions

_DIGESTS_PER_BATCH = 10_000


def _iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
    )
    for key, group in groupby(chunks, itemgetter(0)):
        hasher = hashlib.sha256(next(group)[1].encode())
        for _, chunk in group:
            hasher.update(f",{chunk}".encode())
        yield key, hasher.hexdigest()


def digest_ids(
    df: DataFrame, key_col: str, id_col: str, piece_bits: int = 12
) -> DataFrame:
    """Return the ``sha256`` of each key's distinct integer ids, sorted ascending and joined by commas.

    Ids that differ only in their lowest ``piece_bits`` bits are concatenated into one chunk by a single task. Each
    key's chunks are then hashed incrementally in order, so no task holds more than a few of them in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = _iter_digests(batches)
        while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield [list(column) for column in zip(*batch)]

    ids_csv = array_join(
        sort_array(collect_set(id_col)).cast("array<string>"), ","
    ).alias("text")
    chunks = df.groupBy(
        col(key_col).alias("key"), shiftright(id_col, piece_bits).alias("piece")
    ).agg(ids_csv)
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "piece")
    return map_partitions(
        sorted_chunks,
        hash_partition,
        f"{key_col} {df.schema[key_col].dataType.simpleString()}, sha256 string",
    )
