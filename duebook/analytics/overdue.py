"""Due and overdue receivables. Reports that use due dates expect missing ones to be filled in first where possible."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lit

from duebook.functions import money
from duebook.operators.joins import lookup
from duebook.operators.periods import period_lookup
from duebook.operators.ranking import with_running_totals, top_per_key
from duebook.schemas import ITEM_MASTER


def filter_outstanding_items(
    items: DataFrame, amount_col: str = "openval_norm"
) -> DataFrame:
    """Return uncleared items with a non-null open amount. Credits are included and keep their sign."""
    return items.filter(f"cleardate IS NULL AND {amount_col} IS NOT NULL")


def compute_aging(items: DataFrame, today: date) -> DataFrame:
    """Compute each customer's outstanding USD balance, bucketed by days past due."""
    days_past_due = datediff(lit(today), "duedate")
    buckets = {
        "not_due": days_past_due <= 0,
        "days_1_30": days_past_due.between(1, 30),
        "days_31_60": days_past_due.between(31, 60),
        "days_61_90": days_past_due.between(61, 90),
        "over_90": days_past_due > 90,
        "undated": days_past_due.isNull(),
    }
    return (
        filter_outstanding_items(items)
        .groupBy("custid")
        .agg(
            count("*").alias("item_count"),
            *(
                money.or_zero(money.sum_money("openval_norm", condition)).alias(name)
                for name, condition in buckets.items()
            ),
            money.sum_money("openval_norm").alias("total_open"),
        )
    )


def build_collections_worklist(
    items: DataFrame, customers: DataFrame, today: date, per_team: int = 10
) -> DataFrame:
    """Return the top ``per_team`` customers by overdue balance for each service team."""
    overdue_totals = (
        filter_outstanding_items(items)
        .filter(col("duedate") < lit(today))
        .groupBy("custid")
        .agg(
            money.sum_money("openval_norm").alias("overdue_usd"),
            count("*").alias("overdue_items"),
            F.min("duedate").alias("oldest_due"),
        )
        .filter("overdue_usd > 0")
    )
    with_teams = overdue_totals.join(customers.select("custid", "cst"), "custid")
    ranked = top_per_key(
        with_teams, ["cst"], [desc("overdue_usd"), "custid"], per_team, "team_rank"
    )
    return ranked.select("cst", "team_rank", *overdue_totals.columns)


def apply_credits(items: DataFrame) -> DataFrame:
    """Compute each open charge's remaining amount if the customer's open credits were applied in FIFO order.

    Credits apply only within the same company and document currency; a null currency forms its own group.
    """
    account_key = ["cmpcode", "custid", "doccurr"]
    outstanding = filter_outstanding_items(items, "openval_doc").select(
        *ITEM_MASTER.key, "doccurr", "docdate", "openval_doc"
    )
    credits = (
        outstanding.filter("openval_doc < 0")
        .groupBy(*account_key)
        .agg((-F.sum("openval_doc")).alias("credit"))
    )
    charges = lookup(
        outstanding.filter("openval_doc > 0"), credits, account_key, nulls_match=True
    )
    with_totals = with_running_totals(
        charges,
        account_key,
        ["docdate", "doctype", "docnum"],
        {"charged": "openval_doc"},
    )
    remaining = money.as_money(
        expr("greatest(0, least(openval_doc, charged - coalesce(credit, 0)))")
    )
    return with_totals.select(*outstanding.columns, remaining.alias("remaining_doc"))


def compute_cash_due(items: DataFrame, calendar: DataFrame, today: date) -> DataFrame:
    """Sum open amounts in document currency by company, currency and fiscal period of the due date."""
    daily_totals = (
        filter_outstanding_items(items, "openval_doc")
        .groupBy("cmpcode", "doccurr", "duedate")
        .agg(count("*").alias("items"), F.sum("openval_doc").alias("amount"))
    )
    return (
        period_lookup(daily_totals, "duedate", calendar)
        .groupBy("cmpcode", "doccurr", "fiscal_year", "fiscal_period")
        .agg(
            F.sum("items").alias("item_count"),
            money.sum_money("amount").alias("due_doc"),
            money.or_zero(money.sum_money("amount", col("duedate") < lit(today))).alias(
                "overdue_doc"
            ),
        )
    )
