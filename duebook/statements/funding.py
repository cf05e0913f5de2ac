"""Funding report: how much of the statement charges was collected from customers by the due date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, every, expr, isnull, to_date

from duebook.functions import money
from duebook.functions.codes import transaction_reference
from duebook.functions.documents import is_paid_line
from duebook.operators.joins import lookup
from duebook.operators.periods import period_lookup
from duebook.statements.audits import get_billing_lines

_STATES = ("unbilled", "uncollected", "collected_late", "collected")


def compute_funding(
    transactions: DataFrame, lines: DataFrame, heads: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate ``cents`` into a ``stated`` total per security ID and fiscal period, split by collection status.

    An amount is ``unbilled`` if no receivable line references its transaction, ``uncollected`` if any such line is
    unpaid, ``collected_late`` if one was paid after the period closed, and otherwise ``collected``. Unparseable
    amounts count as zero. Transactions with no matching period are grouped into one row per security ID.
    """
    lines_by_ref = get_billing_lines(lines, heads).groupBy("xactref")
    payment_summary = lines_by_ref.agg(
        every(is_paid_line().eqNullSafe(True)).alias("all_paid"),
        F.max("moddate").alias("last_paid"),
    )
    enriched = lookup(
        transactions.withColumn("xactref", transaction_reference()),
        payment_summary,
        ["xactref"],
    )
    status = expr("""CASE WHEN all_paid IS NULL THEN 'unbilled'
                WHEN NOT all_paid THEN 'uncollected'
                WHEN to_date(last_paid) > closedate THEN 'collected_late'
                ELSE 'collected' END""")
    amount = expr("cents * 0.01")
    return (
        period_lookup(enriched, to_date("acctdate"), calendar)
        .groupBy("secid", "fiscal_year", "fiscal_period", "closedate")
        .agg(
            count("*").alias("transaction_count"),
            count_if(isnull("cents")).alias("unreadable_count"),
            money.or_zero(F.sum(amount)).alias("stated"),
            *(
                money.or_zero(money.sum_money(amount, status == name)).alias(name)
                for name in _STATES
            ),
        )
    )
