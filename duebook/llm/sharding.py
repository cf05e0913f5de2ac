"""Sharding by consistent hashing with virtual nodes and bounded loads, using only DataFrame functions.

Each shard owns many points on a hash ring, and a key maps to the first point at or after its hash. If that shard is
full, the key overflows clockwise to the next point whose shard has capacity. Assignment depends only on the row
count of each arc, so it is planned from those counts, and each row then needs only its rank within its arc.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duebook.sources.scratch import materialize

_RING_BITS = 48


class _SlotAssignment(NamedTuple):
    """Maps an arc's rows with rank in ``[low, high)`` to consecutive slots of a shard, starting at ``slot``."""

    arc: int
    low: int
    high: int
    shard: int
    slot: int


def ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the ring's (point, shard) pairs in clockwise order. Adding shards never moves existing points."""
    return sorted(
        (
            int.from_bytes(
                hashlib.blake2b(
                    f"{shard}/{node}".encode(), digest_size=_RING_BITS // 8
                ).digest()
            ),
            shard,
        )
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(demand: Sequence[int], slack: float) -> list[int]:
    total_rows, n_shards = sum(demand), len(demand)
    if slack:
        return [math.ceil((1 + slack) * total_rows / n_shards)] * n_shards
    largest_shards = set(
        sorted(range(n_shards), key=lambda shard: -demand[shard])[
            : total_rows % n_shards
        ]
    )
    return [
        total_rows // n_shards + (shard in largest_shards) for shard in range(n_shards)
    ]


def _plan_slot_assignments(
    arc_shards: Sequence[int], arc_sizes: Sequence[int], slack: float
) -> Iterator[_SlotAssignment]:
    """Plan slots, giving each arc its share of its home shard first so that overflow never displaces other rows."""
    demand = [0] * (max(arc_shards) + 1)
    for shard, size in zip(arc_shards, arc_sizes):
        demand[shard] += size
    capacities = _compute_shard_capacities(demand, slack)
    loads = [0] * len(demand)
    assigned_counts = [0] * len(arc_sizes)

    def allocate_slots(
        arc: int, shard: int, n_requested: int
    ) -> Iterator[_SlotAssignment]:
        if count := min(n_requested, capacities[shard] - loads[shard]):
            yield _SlotAssignment(
                arc,
                assigned_counts[arc],
                assigned_counts[arc] + count,
                shard,
                loads[shard],
            )
            assigned_counts[arc] += count
            loads[shard] += count

    for arc, (shard, size) in enumerate(zip(arc_shards, arc_sizes)):
        if size:
            yield from allocate_slots(
                arc, shard, min(size, -(-size * capacities[shard] // demand[shard]))
            )
    for arc, size in enumerate(arc_sizes):
        point = arc
        while assigned_counts[arc] < size:
            point = (point + 1) % len(arc_shards)
            yield from allocate_slots(
                arc, arc_shards[point], size - assigned_counts[arc]
            )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _find_ring_arc(key: Column, points: Sequence[int]) -> Column:
    """Find the index of the first ring point at or after the key's hash, using binary search."""
    key_hash = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    ring_points = _json_literal(points, "array<bigint>")
    steps = array(
        *(lit(2**power) for power in reversed(range(len(points).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(ring_points, index + step - 1) < key_hash, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance) % len(points)


def assign_shards(
    docs_df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
    cells_per_arc: int = 64,
) -> DataFrame:
    """Add each row's ``shard``, its contiguous 0-based ``slot`` in that shard, and the ``home_shard`` of its key.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, row counts differ by
    at most one. Duplicate texts are assigned by their own keys, so a large group of duplicates is spread evenly.

    Rows are shuffled once, with each arc salted into cells by a hash of ``doc_id`` so that a hot key is spread over
    many tasks. Only tables with one row per arc or per cell are collected or broadcast. ``docs_df`` is read twice.

    A null key is treated as a regular key, and no other column matters. Duplicate rows each get a slot. Empty input
    gives empty output. Existing columns with the three output names are overwritten, and all others are preserved.
    """
    if min(n_shards, virtual_nodes, cells_per_arc) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual_nodes and cells_per_arc must be positive, and slack not negative"
        )
    points, arc_shards = zip(*ring(n_shards, virtual_nodes))
    salted_df = docs_df.select(
        struct("*").alias("row"),
        _find_ring_arc(col(key), points).alias("arc"),
        pmod(F.hash("doc_id"), lit(cells_per_arc)).alias("cell"),
    )
    cell_counts_df = materialize(salted_df.groupBy("arc", "cell").count())
    arc_sizes = dict(cell_counts_df.groupBy("arc").sum("count").collect())
    assignments = [
        assignment._asdict()
        for assignment in _plan_slot_assignments(
            arc_shards, [arc_sizes.get(arc, 0) for arc in range(len(points))], slack
        )
    ]
    plan_df = docs_df.sparkSession.range(1).select(
        inline(
            _json_literal(
                assignments,
                "array<struct<arc:int, low:bigint, high:bigint, shard:int, slot:bigint>>",
            )
        )
    )

    cell_offset = F.sum("count").over(Window.partitionBy("arc").orderBy("cell")) - col(
        "count"
    )
    cell_window = Window.partitionBy("arc", "cell").orderBy(
        "row.doc_id", xxhash64(col("row").cast("string"))
    )
    ranked_df = (
        salted_df.withColumn("place", row_number().over(cell_window) - 1)
        .join(
            broadcast(
                cell_counts_df.select("arc", "cell", cell_offset.alias("before"))
            ),
            ["arc", "cell"],
        )
        .withColumn("rank", col("before") + col("place"))
    )
    output_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("slot") + col("rank") - col("low"))
        .withField(
            "home_shard", get(_json_literal(arc_shards, "array<int>"), col("arc"))
        )
    )
    assigned_df = ranked_df.join(broadcast(plan_df), "arc").filter(
        "rank >= low AND rank < high"
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard, with a contiguous slot range per file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
