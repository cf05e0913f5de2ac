"""Customer account history: running balances, monthly roll-forwards and active customer counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    dayofmonth,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lead,
    lit,
    when,
)

from duebook.functions import money
from duebook.functions.codes import customer_id
from duebook.functions.dates import ONE_DAY, date_spine, month_start
from duebook.functions.documents import is_in_scope, is_invoice, is_receivable_line
from duebook.operators.ranking import with_running_totals
from duebook.schemas import LINE_KEY

# HyperLogLog sketches with 2**14 registers estimate distinct customers with a standard error of 0.8%.
_HLL_PRECISION = 14


def compute_running_balance(postings: DataFrame) -> DataFrame:
    """Build the account statement: each dated posting with its sequence number and the customer's running balance."""
    dated_postings = postings.filter("docdate IS NOT NULL").select(
        *LINE_KEY, "custid", "docdate", "amount_usd"
    )
    running_totals = {"entry_no": lit(1), "balance_usd": "amount_usd"}
    return with_running_totals(
        dated_postings, ["custid"], ["docdate", *LINE_KEY], running_totals
    ).select(
        *LINE_KEY,
        "custid",
        "docdate",
        "entry_no",
        "amount_usd",
        money.as_money("balance_usd").alias("balance_usd")
    )


def monthly_rollforward(postings: DataFrame, today: date) -> DataFrame:
    """Compute opening balance, movements, closing balance and days sales outstanding per customer and month.

    Uses postings dated before ``today``. Months with no activity are filled in from the customer's first posting onward.
    """
    movements = (
        postings.filter(col("docdate") < lit(today))
        .groupBy("custid", month_start("docdate").alias("moved_in"))
        .agg(
            money.sum_money("amount_usd", is_invoice()).alias("invoiced"),
            F.sum("amount_usd").alias("moved"),
        )
    )
    customer_window = Window.partitionBy("custid").orderBy("moved_in")
    valid_to = coalesce(
        date_sub(lead("moved_in").over(customer_window), 1), lit(today - ONE_DAY)
    )
    balances = movements.withColumns(
        {"closing": F.sum("moved").over(customer_window), "holds_until": valid_to}
    )
    monthly_balances = balances.withColumn(
        "month_start", date_spine("moved_in", "holds_until", "1 month")
    )

    has_movements = col("month_start") == col("moved_in")
    invoiced, net_movement = (
        money.or_zero(when(has_movements, col(name))) for name in ("invoiced", "moved")
    )
    closing = col("closing")
    days_in_month = dayofmonth(last_day("month_start"))
    return monthly_balances.select(
        "custid",
        "month_start",
        money.as_money(closing - net_movement).alias("opening"),
        invoiced.alias("invoiced"),
        money.as_money(net_movement - invoiced).alias("other_moves"),
        money.as_money(closing).alias("closing"),
        when(
            invoiced > 0,
            closing.cast("double") / invoiced.cast("double") * days_in_month,
        ).alias("dso"),
    )


def estimate_active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers with modified lines per company, for each month and its trailing 12 months.

    Lines are scanned once to build a HyperLogLog sketch per month; the yearly estimate is the union of 12 sketches.
    """
    activity = lines.filter(is_receivable_line() & is_in_scope()).select(
        "cmpcode",
        month_start("moddate").alias("month"),
        customer_id("el5").alias("custid"),
    )
    monthly_sketches = (
        activity.dropna()
        .groupBy("cmpcode", "month")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("custid", _HLL_PRECISION).alias("sketch"),
        )
    )
    is_reporting_month = col("month_start") == col("month")
    return (
        monthly_sketches.withColumn(
            "month_start", date_spine("month", add_months("month", 11), "1 month")
        )
        .groupBy("cmpcode", "month_start")
        .agg(
            F.max(when(is_reporting_month, col("lines"))).alias("line_count"),
            F.max(when(is_reporting_month, hll_sketch_estimate("sketch"))).alias(
                "month_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_customers"),
        )
        .filter("line_count IS NOT NULL")
    )
