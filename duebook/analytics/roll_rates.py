"""Roll rates: the share of a month-end outstanding balance that is still unpaid a month later.

The ledger stores no historical balances, so they are reconstructed from each line's payment date. Lines are
pre-aggregated by invoice and payment month, reducing an invoice of any size to one row with a small array. That row is
exploded only for the month ends at which the invoice could have had an outstanding balance.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    struct,
    when,
)

from duebook.functions import money
from duebook.functions.dates import date_spine, month_start
from duebook.functions.documents import (
    is_in_scope,
    is_invoice,
    is_open_line,
    is_paid_line,
    is_posted,
    is_receivable_line,
)
from duebook.ledger.items import join_company
from duebook.schemas import DOCUMENT_KEY
from duebook.sources.tables import Sources

# Inclusive upper bound in days for each age bucket except the last, which is open-ended.
_AGE_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}
_SUM_TYPE = "decimal(30, 2)"


def _month_end_balance(month: Column) -> Column:
    """Return an invoice's outstanding balance at the end of ``month``."""
    unpaid_parts = F.filter(
        "parts", lambda part: part.paid_in.isNull() | (part.paid_in > month)
    )
    return aggregate(
        unpaid_parts,
        lit(0).cast(_SUM_TYPE),
        lambda acc, part: (acc + part.usd).cast(_SUM_TYPE),
    )


def get_outstanding_invoices(sources: Sources, end_date: date) -> DataFrame:
    """Return one row per posted invoice and ``month_end`` with a positive USD ``balance``, through ``end_date``.

    ``rolled`` is the portion of that balance still outstanding at the next month end.
    """
    is_in_scope_invoice = is_in_scope() & is_invoice()
    is_eligible_line = is_open_line() | (is_paid_line() & isnotnull("moddate"))
    invoices = (
        join_company(
            sources.lines.filter(
                is_in_scope_invoice & is_receivable_line() & is_eligible_line
            ),
            sources.companies,
            "left",
        )
        .groupBy(
            *DOCUMENT_KEY, when(is_paid_line(), month_start("moddate")).alias("paid_in")
        )
        .agg(
            F.sum(
                money.or_zero(money.normalized_value("valuehome", "valuedual"))
            ).alias("usd")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(struct("paid_in", "usd")).alias("parts"),
            F.max(least(add_months("paid_in", -1), lit(end_date))).alias("last_month"),
        )
        .join(
            sources.heads.filter(is_in_scope_invoice & is_posted()).select(
                *DOCUMENT_KEY, "docdate"
            ),
            list(DOCUMENT_KEY),
        )
    )
    month = col("month")
    return (
        invoices.withColumn(
            "month", date_spine(month_start("docdate"), "last_month", "1 month")
        )
        .withColumns(
            {"month_end": last_day(month), "balance": _month_end_balance(month)}
        )
        .filter((col("balance") > 0) & (col("month_end") <= lit(end_date)))
        .withColumn(
            "rolled",
            greatest(
                lit(0), least("balance", _month_end_balance(add_months(month, 1)))
            ),
        )
        .select(*DOCUMENT_KEY, "docdate", "month_end", "balance", "rolled")
    )


def compute_roll_rates(sources: Sources, end_date: date) -> DataFrame:
    """Aggregate ``get_outstanding_invoices`` into roll rates by company, month end and age bucket."""
    age = datediff("month_end", "docdate")
    bucket = coalesce(
        *(when(age <= max_days, label) for max_days, label in _AGE_BUCKETS.items()),
        lit("over_90")
    )
    return (
        get_outstanding_invoices(sources, end_date)
        .groupBy("cmpcode", "month_end", bucket.alias("age_bucket"))
        .agg(
            count("*").alias("invoice_count"),
            money.sum_money("balance").alias("open_usd"),
            count_if(col("rolled") > 0).alias("rolled_count"),
            money.sum_money("rolled").alias("rolled_usd"),
        )
        .withColumn("roll_rate", expr("double(rolled_usd) / double(open_usd)"))
    )
