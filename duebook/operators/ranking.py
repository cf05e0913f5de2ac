"""Skew-resistant ranking, running totals and quantiles that avoid sending a whole group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from duebook.functions import ColumnOrName
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

# Limits up to this size are computed by merging the top rows of each partition in a single task.
_SMALL_LIMIT = 100_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    # Sorting is faster with a high-cardinality leading column, so lead with the key hash rather than the company.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running totals per key, including the current row. ``totals`` maps output names to non-null values to sum.

    Rows are evenly range-partitioned by key and sort order, so a hot key is spread across many partitions.
    Totals are computed within each partition, then offset by the key's total from the preceding partitions.
    """
    # Range boundaries are sampled. Materialize so that both branches below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_cols = (*keys, "_slice")

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *group_cols,
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna(subset=[f"_carried_{name}" for name in totals])
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    # Only a partition's first key can continue from an earlier one, so there is at most one offset row per partition.
    joined = lookup(local_totals, broadcast(offsets), group_cols, nulls_match=True)
    total_exprs = {
        name: expr(f"coalesce({name} + _carried_{name}, {name})") for name in totals
    }
    return joined.withColumns(total_exprs).select(*df.columns, *totals)


def limit_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    max_rows: int,
    row_num_col: str = "row_no",
) -> DataFrame:
    """Return the first ``max_rows`` rows (all rows if 0), with a 1-based row number in ``row_num_col``."""
    if 0 < max_rows <= _SMALL_LIMIT:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.orderBy(*order_by).limit(max_rows).withColumn(row_num_col, row_number)
    numbered = with_running_totals(df, [], order_by, {row_num_col: lit(1)})
    return numbered.filter(col(row_num_col) <= max_rows) if max_rows else numbered


def with_cumulative_positions(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative counts used by ``value_at_position`` to a histogram with one row per key and value.

    ``last_position`` is the position of a value's last occurrence in its key's sorted values, and ``group_size`` is
    the key's total count. This gives exact quantiles at a cost that depends only on the distinct values per key.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_position": F.sum(count_col).over(window.orderBy(value_col)),
            "group_size": F.sum(count_col).over(window),
        }
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Return an aggregate that selects the value at a 1-based position from ``with_cumulative_positions`` output."""
    return F.min(when(col("last_position") >= position, col(value_col)))
