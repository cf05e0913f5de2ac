"""Days-to-pay statistics for invoices.

Days to pay has low cardinality, so exact medians and quantiles can be computed from a histogram regardless of
the number of invoices in a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, datediff, expr, floor, to_date

from duebook.functions.dates import month_start
from duebook.operators.ranking import value_at_position, with_cumulative_positions


def get_paid_invoices(invoices: DataFrame) -> DataFrame:
    """Return cleared invoices with a positive amount and a non-null customer, adding days to pay as ``days``."""
    valid_invoices = invoices.filter("orgval_doc > 0 AND custid IS NOT NULL")
    return valid_invoices.withColumn(
        "days", datediff(to_date("cleardate"), "docdate")
    ).filter("days IS NOT NULL")


def summarize_payment_days_by_customer(paid_invoices: DataFrame) -> DataFrame:
    """Compute the mean, median, maximum and USD-weighted mean days to pay for each customer."""
    histogram = paid_invoices.groupBy("custid", "days").agg(
        count("*").alias("invoices"),
        expr("sum(orgval_norm) FILTER (WHERE orgval_norm > 0) AS weight"),
    )
    size = col("group_size")
    middle_values_sum = value_at_position("days", ceil(size / 2)) + value_at_position(
        "days", floor(size / 2) + 1
    )
    return (
        with_cumulative_positions(histogram, ["custid"], "days", "invoices")
        .groupBy("custid")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            expr("sum(days * invoices) / sum(invoices) AS mean_days"),
            (middle_values_sum / 2).alias("median_days"),
            F.max("days").alias("max_days"),
            expr("double(sum(days * weight)) / double(sum(weight)) AS weighted_days"),
        )
    )


def compute_payment_days_quantiles(
    paid_invoices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute days-to-pay percentiles by company and invoice month."""
    group_cols = ["cmpcode", "month_start"]
    histogram = (
        paid_invoices.withColumn("month_start", month_start("docdate"))
        .groupBy(*group_cols, "days")
        .count()
    )
    quantiles = [
        value_at_position("days", ceil(col("group_size") * percentile / 100)).alias(
            f"p{percentile}_days"
        )
        for percentile in percentiles
    ]
    cumulative_histogram = with_cumulative_positions(
        histogram, group_cols, "days", "count"
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("invoice_count"), *quantiles
    )
