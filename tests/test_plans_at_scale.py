"""Use small datasets to check physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.catalog import discover_queries
from duebook.operators.constraints import check_constraints
from duebook.operators.joins import lookup
from duebook.operators.merge import insert_missing, upsert
from duebook.schemas import ITEM_MASTER
from duebook.sources.tables import ParquetSources

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def query_plan(spark, small_data_dir, plan_of, configure):
    configure(NO_BROADCAST_SETTINGS)
    return lambda name: plan_of(discover_queries()[name](spark, small_data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "open_items",
        "settlements_days",
        "ledger_customers",
        "overlay_customers",
        "hierarchy_cycles",
        "select_statement_files",
        "unbilled_transactions",
        "cash_due_by_period",
        "family_exposure",
        "customer_payment_days",
        "customer_running_balance",
        "monthly_rollforward",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(query_plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", query_plan(name)
    )


def test_item_delta_pushes_down_filters_and_broadcasts_only_bounded_tables(query_plan):
    plan = query_plan("item_delta")
    assert "GreaterThanOrEqual(moddate,2016-06-01" in plan
    assert "EqualTo(status,78)" in plan
    assert "ref6" not in plan
    assert all(
        re.search("_word|company", line)
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


@pytest.mark.parametrize("name", ["open_items", "item_delta"])
def test_item_queries_scan_lines_at_most_twice_and_aggregate_before_element_shuffle(
    spark, data_dir, plan_of, configure, name
):
    configure(NO_BROADCAST_SETTINGS)
    df = discover_queries()[name](spark, data_dir)
    df.collect()
    plan = plan_of(df)
    assert len(re.findall("FileScan.*ledger_lines", plan)) <= 2
    element_shuffle_subplan = re.split(
        r"Exchange hashpartitioning\(xxhash64\(cmpcode#\d+, el5", plan
    )[1]
    assert (
        re.search("partial_min_by|FileScan", element_shuffle_subplan)[0]
        == "partial_min_by"
    )


@pytest.mark.parametrize("name", ["collections_worklist", "ledger_customers"])
def test_top_n_limit_is_applied_before_shuffle(query_plan, name):
    assert re.search("WindowGroupLimit .* Partial", query_plan(name))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, plan_of, how
):
    configure(NO_BROADCAST_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS)
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS k", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(2000).groupBy((col("id") % 1000).alias("k")).count()
    result_df = (
        lookup(skewed_df, lookup_df, ["k"], how)
        .groupBy("k")
        .agg(F.max("v"), F.sum("count"))
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in plan_of(result_df)


def test_check_constraints_scans_input_once(spark, small_data_dir, plan_of):
    master_df = ParquetSources(spark, small_data_dir).items
    checked_df = check_constraints(
        master_df.withColumn("docnum", col("docnum") % 3), ITEM_MASTER
    )
    checked_df.collect()
    assert plan_of(checked_df).count("FileScan") == 1


def count_shuffled_rows(plan):
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.mark.parametrize(
    ("merge", "on_a_match"), [(upsert, "new"), (insert_missing, "old")]
)
def test_merging_one_percent_delta_shuffles_small_fraction_of_master(
    spark, configure, merge, on_a_match
):
    configure(NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    master_df = spark.range(50_000).withColumn("state", lit("old"))
    merged_df = merge(
        master_df,
        spark.range(-100, 50_000, 100).withColumn("state", lit("new")),
        ["id"],
    )
    expected = [
        (-100, "new"),
        *((key, "old" if key % 100 else on_a_match) for key in range(50_000)),
    ]
    assert sorted(merged_df.collect()) == expected
    # Allow 1% each for the Bloom filter's bitset words, the source keys and the matching master rows.
    assert (
        0
        < count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan())
        < 0.035 * 50_000
    )
