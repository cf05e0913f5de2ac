"""Find and classify discrepancies between the extracts, the master tables and the general ledger."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, to_date, when

from duebook.analytics.overdue import filter_outstanding_items
from duebook.functions import money
from duebook.functions.dates import timestamp
from duebook.functions.documents import is_in_scope, is_open_line, is_posted
from duebook.ledger import items as ledger_items
from duebook.operators.joins import lookup
from duebook.operators.periods import explode_calendar_days, period_lookup
from duebook.schemas import DOCUMENT_KEY, ITEM_MASTER
from duebook.sources.tables import Sources


def find_master_drift(open_items: DataFrame, master: DataFrame) -> DataFrame:
    """Return the item keys whose open amounts differ between the ledger and the item master."""
    key_cols = list(ITEM_MASTER.key)
    ledger_amounts = (
        open_items.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(money.sum_money("openval_doc").alias("ledger_open"))
    )
    master_amounts = filter_outstanding_items(master, "openval_doc").selectExpr(
        *key_cols, "openval_doc AS master_open"
    )
    drift_expr = """CASE WHEN master_open IS NULL THEN 'ledger_only'
                    WHEN in_ledger IS NULL THEN 'master_only'
                    ELSE 'amount_differs' END AS drift"""
    return (
        ledger_amounts.withColumn("in_ledger", lit(True))
        .join(master_amounts, key_cols, "full_outer")
        .filter("(ledger_open = master_open) IS NOT TRUE")
        .selectExpr(*key_cols, drift_expr, "ledger_open", "master_open")
    )


def reconcile_balances(open_items: DataFrame, net_balances: DataFrame) -> DataFrame:
    """Compare each customer's ledger balance with its open-item total, summing both in a single aggregation."""
    combined = open_items.selectExpr(
        "custid", "openval_norm", "true AS is_item"
    ).unionByName(
        net_balances.selectExpr("acct AS custid", "net_bal"), allowMissingColumns=True
    )
    totals = (
        combined.filter("custid IS NOT NULL")
        .groupBy("custid")
        .agg(
            money.or_zero(F.sum("net_bal")).alias("net_bal"),
            money.or_zero(F.sum("openval_norm")).alias("open_usd"),
            count("is_item").alias("item_count"),
        )
    )
    difference = col("net_bal") - col("open_usd")
    return totals.withColumns(
        {"difference": money.as_money(difference), "balanced": difference == 0}
    )


def summarize_dropped_receivables(sources: Sources, today: date) -> DataFrame:
    """Summarize all open receivable lines by company and the first open-item extract filter they fail, if any."""
    aggregated_items = ledger_items.aggregate_matching_items(
        ledger_items.item_lines(sources.lines), sources.elements, is_open_line()
    )
    with_headers = lookup(
        aggregated_items,
        sources.heads.withColumn("has_header", lit(True)),
        DOCUMENT_KEY,
    )
    with_companies = ledger_items.join_company(with_headers, sources.companies, "left")
    extract_filters = {
        "out_of_scope": is_in_scope(),
        "no_header": col("has_header"),
        "not_posted": is_posted(),
        "no_company": isnotnull("company"),
        "entered_late": col("inpdate") < timestamp(today),
        "no_valid_group": isnotnull("first_line"),
        "zero_first_line": ledger_items.has_amount(),
    }
    drop_reasons = (
        when(condition, None).otherwise(reason)
        for reason, condition in extract_filters.items()
    )
    return with_companies.groupBy(
        "cmpcode", coalesce(*drop_reasons, lit("extracted")).alias("outcome")
    ).agg(
        F.sum("open_lines").alias("line_count"),
        count("*").alias("item_count"),
        money.sum_money("open_home").alias("open_home"),
    )


def find_calendar_gaps_and_overlaps(
    headers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find document dates that fall in no fiscal period or in more than one. Both cases distort due dates."""
    grouped_by_day = headers.filter("docdate IS NOT NULL").groupBy(
        col("docdate").alias("day")
    )
    with_periods = lookup(
        grouped_by_day.agg(count("*").alias("document_count")),
        explode_calendar_days(calendar),
        ["day"],
    )
    return with_periods.filter("periods IS DISTINCT FROM 1").selectExpr(
        "day", "IF(periods IS NULL, 'gap', 'overlap') AS fault", "document_count"
    )


def assign_document_periods(headers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Assign each document to its fiscal period and flag those entered after the period closed."""
    entered_late = (to_date("inpdate") > col("closedate")).alias("entered_late")
    with_periods = period_lookup(headers, "docdate", calendar)
    return with_periods.select(
        *DOCUMENT_KEY,
        "docdate",
        "fiscal_year",
        "fiscal_period",
        "closedate",
        entered_late
    )
