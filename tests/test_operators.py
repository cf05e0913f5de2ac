import math
import random
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, inline, lit

from duebook.operators import constraints, merge, ranking
from duebook.operators.columns import conform_schema
from duebook.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    salted_lookup,
    bloom_prefilter,
    bloom_split,
)
from duebook.operators.periods import period_lookup
from duebook.schemas import DATE, FISCAL_CALENDAR, INT, Field, Table
from tests.support import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

ROW_SCHEMA = "id int, a string, b string"
PEOPLE = Table(
    "people",
    (Field("id", INT, required=True), Field("name", width=3), Field("born", DATE)),
    key=("id",),
)


def test_conform_by_name_cleans_casts_fills_and_drops():
    df = make_df(
        "extra int, NAME string, ID string", [(0, "\tAl ", " 7"), (0, "  ", "seven")]
    )
    conformed_df = conform_schema(df, PEOPLE)
    assert conformed_df.schema == PEOPLE.schema
    assert values(conformed_df) == [(None, None, None), (7, "Al", None)]


def test_conform_by_position():
    df = make_df(
        "x bigint, y int, z string, w int",
        [(7, 12, "2016-02-30", 0), (2**40, None, "2016-02-29", 0)],
    )
    assert values(conform_schema(df, PEOPLE, by_position=True)) == [
        (None, None, "2016-02-29"),
        (7, "12", None),
    ]


def test_constraints_reject_all_conflicting_rows_for_duplicate_key():
    rows = [
        (1, "𝔞𝔟𝔠", None),
        (1, "𝔞𝔟𝔠", None),
        (2, "a", None),
        (2, "long", None),
        (None, "x", None),
        (None, "y", None),
    ]
    checked_df = constraints.check_constraints(make_df(PEOPLE, rows), PEOPLE)
    assert values(constraints.get_valid_rows(checked_df)) == [(1, "𝔞𝔟𝔠", None)]
    assert values(
        constraints.get_rejected_rows(checked_df, PEOPLE), "name", inline("violations")
    ) == [
        ("a", "repeated_key", None, 2),
        ("long", "repeated_key", None, 2),
        ("long", "too_wide", "name", 4),
        ("x", "missing", "id", None),
        ("y", "missing", "id", None),
    ]


def test_select_valid_columns_returns_only_valid_rows():
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, "a", None),
        (2, None, None),
        (3, "long", None),
        (None, "a", None),
    ]
    assert values(
        constraints.select_valid_columns(make_df(PEOPLE, rows), PEOPLE, ["born"])
    ) == [(1, None)]


def test_lookup_matches_null_keys_only_when_enabled():
    df = make_df("k string, id int", [("a", 1), (None, 2)])
    lookup_df = make_df("k string, v int", [("a", 10), (None, 20)])
    assert values(lookup(df, lookup_df, ["k"]), "id", "v") == [(1, 10), (2, None)]
    assert values(lookup(df, lookup_df, ["k"], spread_nulls_by=["id"]), "id", "v") == [
        (1, 10),
        (2, None),
    ]
    assert values(lookup(df, lookup_df, ["k"], nulls_match=True), "id", "v") == [
        (1, 10),
        (2, 20),
    ]


def test_lookup_matches_keys_of_different_integer_types():
    assert values(
        lookup(make_df("k int", [(1,)]), make_df("k bigint, v int", [(1, 10)]), ["k"])
    ) == [(1, 10)]


def test_semi_and_anti_joins_do_not_duplicate_rows():
    left_df = make_df("k int", [(1,), (1,), (2,), (None,)])
    right_df = make_df("k int", [(1,), (1,), (1,), (None,)])
    assert values(semi_join(left_df, right_df, ["k"])) == [1, 1]
    assert values(anti_join(left_df, right_df, ["k"])) == [None, 2]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_500


def test_bloom_prefilter_beats_single_hash_false_positive_rate_at_ten_million_keys(
    spark,
):
    unmatched_df = spark.range(-200_000, 0)
    single_hash_fpp = 1 - math.exp(-10_000_000 / 2**26)
    assert (
        bloom_prefilter(unmatched_df, spark.range(10_000_000), ["id"]).count()
        / unmatched_df.count()
        < 0.055
        < single_hash_fpp / 2
    )


def test_bloom_split_outputs_each_row_once_with_null_keys_and_mismatched_types():
    df = make_df("k bigint", [(1,), (1,), (2,), (None,)])
    keys_df = make_df("k int", [(1,), (None,)])
    assert list(map(values, bloom_split(df, keys_df, ["k"]))) == [[None, 1, 1], [2]]
    assert list(map(values, bloom_split(df, keys_df.limit(0), ["k"]))) == [
        [],
        [None, 1, 1, 2],
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_lookup(spark, how):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS k"
    )
    lookup_df = spark.range(40).selectExpr("id % 30 AS k", "id AS found")
    assert values(salted_lookup(df, lookup_df, ["k"], "id", how)) == values(
        lookup(df, lookup_df, ["k"], how)
    )


def test_upsert_overwrites_existing_values_with_nulls():
    target_df = make_df(ROW_SCHEMA, [(1, "a", "b"), (2, "a", "b")])
    source_df = make_df(ROW_SCHEMA, [(2, None, "B"), (3, "A", "B")])
    assert values(merge.upsert(target_df, source_df, ["id"])) == [
        (1, "a", "b"),
        (2, None, "B"),
        (3, "A", "B"),
    ]
    assert values(merge.upsert(target_df, source_df, ["id"], ["a"])) == [
        (1, "a", "b"),
        (2, None, "b"),
        (3, "A", "B"),
    ]


def test_insert_missing_preserves_existing_rows_and_is_idempotent():
    target_df = make_df(ROW_SCHEMA, [(1, "a", "b")])
    source_df = make_df(ROW_SCHEMA, [(1, "A", "B"), (2, "A", "B")])
    merged_df = merge.insert_missing(target_df, source_df, ["id"])
    assert (
        values(merged_df)
        == values(merge.insert_missing(merged_df, source_df, ["id"]))
        == [(1, "a", "b"), (2, "A", "B")]
    )


def test_update_from_changes_only_matched_rows_satisfying_condition():
    target_df = make_df(ROW_SCHEMA, [(1, "a", "yes"), (2, "a", "no"), (3, "a", "yes")])
    source_df = make_df("id int, a string", [(1, None), (2, "A"), (4, "A")])
    updated_df = merge.update_from(
        target_df, source_df, ["id"], ["a"], where=col("b") == "yes"
    )
    assert values(updated_df) == [(1, None, "yes"), (2, "a", "no"), (3, "a", "yes")]


def test_update_where_evaluates_expressions_against_original_row():
    df = make_df(ROW_SCHEMA, [(1, "x", "y"), (2, None, "y")])
    swapped_df = merge.update_where(df, col("a") == "x", {"a": col("b"), "b": col("a")})
    assert values(swapped_df) == [(1, "y", "x"), (2, None, "y")]


def test_diff_and_apply_changes():
    old_df = make_df(
        f"{ROW_SCHEMA}, stamp int",
        [(1, None, None, 0), (2, "", "b", 0), (3, "a", "b", 0), (5, "a", "b", 0)],
    )
    new_df = make_df(
        ROW_SCHEMA, [(1, None, None), (2, None, "b "), (4, None, None), (5, None, None)]
    )
    diff_df = merge.diff_tables(old_df, new_df, ["id"], ["a", "b"])
    assert values(diff_df, "id", "flag", "changed_columns") == [
        (1, "identical", None),
        (2, "changed", "a,b"),
        (3, "deleted", None),
        (4, "new", None),
        (5, "changed", "a,b"),
    ]
    assert values(merge.apply_changes(diff_df, {"stamp": lit(1)})) == [
        (1, None, None, 0),
        (2, None, "b ", 1),
        (3, "a", "b", 0),
        (4, None, None, 1),
        (5, None, None, 1),
    ]


def test_retention_keeps_null_timestamps_and_rows_at_cutoff():
    df = make_df(
        "at timestamp_ntz",
        [(None,), ("2016-06-24 06:00",), ("2016-06-24 05:59:59.999999",)],
    )
    assert values(merge.apply_retention(df, "at", datetime(2016, 6, 24, 6))) == [
        None,
        "2016-06-24 06:00:00",
    ]


def test_period_lookup_at_cutoffs_gaps_and_overlaps():
    calendar_df = make_df(
        FISCAL_CALENDAR,
        [
            (2016, 2, "2016-01-20", "2016-02-25", "2016-02-29", None),
            (2016, 1, "2016-01-01", "2016-01-25", "2016-01-29", None),
            (2016, 3, "2016-03-10", "2016-03-10", "2016-03-31", None),
        ],
    )
    dates_df = make_df(
        "day date",
        [(None,), ("2016-01-24",), ("2016-01-25",), ("2016-02-25",), ("2016-03-10",)],
    )
    assert values(
        period_lookup(dates_df, "day", calendar_df), "day", "fiscal_period"
    ) == [
        (None, None),
        ("2016-01-24", 1),
        ("2016-01-25", 2),
        ("2016-02-25", None),
        ("2016-03-10", None),
    ]


def test_running_totals_accumulate_across_partitions_for_skewed_key(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "hot", "hot", "hot", "z"]), index, rng.randint(-50, 50))
        for index in range(600)
    ]
    totals = {"position": lit(1), "balance": "amount"}
    result_df = ranking.with_running_totals(
        make_df("k string, at int, amount int", rows), ["k"], ["at"], totals
    )

    expected = []
    for key in (None, "a", "hot", "z"):
        key_rows = [row for row in rows if row[0] == key]
        balances = accumulate(amount for _, _, amount in key_rows)
        expected += [
            (row[1], position, balance)
            for position, (row, balance) in enumerate(zip(key_rows, balances), 1)
        ]
    assert values(result_df, "at", "position", "balance") == sorted(expected)


@pytest.mark.parametrize(("max_rows", "kept"), [(2, 2), (0, 40), (10**9, 40)])
def test_limit_rows_assigns_consecutive_row_numbers(spark, configure, max_rows, kept):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    limited_df = ranking.limit_rows(spark.range(40), [desc("id")], max_rows)
    assert values(limited_df, "row_no", "id") == [
        (row_no, 40 - row_no) for row_no in range(1, kept + 1)
    ]
