import bisect
import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from duebook.llm import queries
from duebook.llm.sharding import assign_shards, ring, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)


def make_skewed_documents(spark, count):
    return spark.range(count).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS source"
    )


def assert_balanced(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    assert set(loads) <= set(range(n_shards))
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(loads) for n in range(loads[s])
    ]


@pytest.mark.parametrize(("count", "shards"), [(3, 8), (1003, 8), (50, 1)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, count, shards):
    rows = assign_shards(make_skewed_documents(spark, count), shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(count))
    assert_balanced(rows, shards)


def test_clockwise_probing_skips_only_full_shards(spark):
    points, owners = zip(*ring(6, 3))
    position = shiftrightunsigned(xxhash64("doc_id"), 16).alias("position")
    rows = (
        assign_shards(make_skewed_documents(spark, 3000), 6, slack=0.1, virtual_nodes=3)
        .select("*", position)
        .collect()
    )
    loads = Counter(row.shard for row in rows)
    capacity = math.ceil(1.1 * 3000 / 6)
    assert max(loads.values()) == capacity
    assert any(row.shard != row.home_shard for row in rows)
    for row in rows:
        start = bisect.bisect_left(points, row.position)
        probe_order = [*owners[start:], *owners[:start]]
        assert probe_order[0] == row.home_shard
        assert all(
            loads[shard] == capacity
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        {
            row.doc_id: row
            for row in assign_shards(make_skewed_documents(spark, 9000), n).collect()
        }
        for n in (8, 9)
    )
    assert all(
        after[doc_id].home_shard in (row.home_shard, 8)
        for doc_id, row in before.items()
    )
    assert (
        sum(after[doc_id].shard != row.shard for doc_id, row in before.items())
        < 0.2 * 9000
    )


def test_hot_key_assignment_is_balanced_and_independent_of_partitioning(spark):
    rows = assign_shards(make_skewed_documents(spark, 900), 8, key="source").collect()
    assert_balanced(rows, 8)
    assert sorted(rows) == sorted(
        assign_shards(
            make_skewed_documents(spark, 900).repartition(5), 8, key="source"
        ).collect()
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(make_edge_case_pairs())).withColumn(
        "shard", lit("old")
    )
    rows = assign_shards(docs, 4).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_pairs()
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
    assert_balanced(rows, 4)
    assert assign_shards(documents([]), 4).count() == 0


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    write_shards(
        assign_shards(make_skewed_documents(spark, 100), 3), str(tmp_path / "shards")
    )
    assert_balanced(spark.read.parquet(str(tmp_path / "shards")).collect(), 3)


def test_query_matches_sequential_hash_ring_assignment(spark, tmp_path):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(3, seed) for seed in range(500))])
    )
    documents(texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    position = shiftrightunsigned(xxhash64("doc_id"), 16).alias("position")
    rows = queries.document_shards(spark, str(tmp_path)).select("*", position).collect()
    encoded_texts = [(texts[row.doc_id] or "").encode() for row in rows]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]

    points, owners = zip(*ring(8, 128))
    arcs = [bisect.bisect_left(points, row.position) % len(points) for row in rows]
    demand = Counter(owners[arc] for arc in arcs)
    arc_counts = Counter(arcs)
    shards_by_demand = sorted(range(8), key=lambda shard: -demand[shard])
    capacity = {
        shard: (len(rows) + 7 - rank) // 8
        for rank, shard in enumerate(shards_by_demand)
    }
    free_slots = dict(capacity)
    assigned_counts = Counter()
    overflow = []
    for arc in sorted(arcs):
        if (
            free_slots[home_shard := owners[arc]]
            and assigned_counts[arc, home_shard] * demand[home_shard]
            < arc_counts[arc] * capacity[home_shard]
        ):
            assigned_counts[arc, home_shard] += 1
            free_slots[home_shard] -= 1
        else:
            overflow.append(arc)
    for arc in overflow:
        shard = next(shard for shard in owners[arc + 1 :] + owners if free_slots[shard])
        assigned_counts[arc, shard] += 1
        free_slots[shard] -= 1
    assert (
        overflow and Counter(zip(arcs, (row.shard for row in rows))) == assigned_counts
    )


def test_query_plan_has_no_python_operators(spark, small_data_dir):
    result = queries.document_shards(spark, small_data_dir)
    assert_balanced(result.collect(), 8)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
