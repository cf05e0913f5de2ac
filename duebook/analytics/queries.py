"""Report entry points that read from a directory of Parquet tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from duebook.analytics import (
    accounts,
    exposure,
    matches,
    overdue,
    payments,
    reconciliation,
    roll_rates,
)
from duebook.defaults import OLDEST_STATEMENT_DAY, TODAY
from duebook.enrichment.due_dates import set_due_dates
from duebook.ledger import balances, items
from duebook.sources.tables import ParquetSources, Sources


def _get_items_with_due_dates(
    sources: Sources, today: date, oldest_statement_day: date
) -> DataFrame:
    as_of = datetime.combine(today, time())
    return set_due_dates(
        sources.items, sources.customers, sources.calendar, oldest_statement_day, as_of
    )


def _postings(sources: Sources) -> DataFrame:
    return balances.get_postings(sources.lines, sources.heads, sources.companies)


def aging_report(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Return each customer's outstanding USD balance, bucketed by days past due."""
    return overdue.compute_aging(
        _get_items_with_due_dates(
            ParquetSources(spark, data_dir), today, oldest_statement_day
        ),
        today,
    )


def collections_worklist(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Return the top ten customers by overdue balance for each service team."""
    sources = ParquetSources(spark, data_dir)
    return overdue.build_collections_worklist(
        _get_items_with_due_dates(sources, today, oldest_statement_day),
        sources.customers,
        today,
    )


def cash_due_by_period(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Return cash due by company, currency and fiscal period."""
    sources = ParquetSources(spark, data_dir)
    return overdue.compute_cash_due(
        _get_items_with_due_dates(sources, today, oldest_statement_day),
        sources.calendar,
        today,
    )


def credit_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate applying each customer's unapplied credits to its open charges in FIFO order."""
    return overdue.apply_credits(ParquetSources(spark, data_dir).items)


def credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's outstanding balance, including its accounts, with its credit limit."""
    sources = ParquetSources(spark, data_dir)
    return exposure.compute_credit_exposure(sources.items, sources.customers)


def family_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receivables and revenue by corporate family."""
    sources = ParquetSources(spark, data_dir)
    return exposure.family_exposure(sources.items, sources.customers)


def subtree_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll receivables up the customer hierarchy so that each customer's total includes all its descendants."""
    sources = ParquetSources(spark, data_dir)
    return exposure.compute_subtree_exposure(sources.items, sources.customers)


def open_balance_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return dashboard totals of open receivables by company, source system and currency, with subtotals."""
    return exposure.summarize_balances(
        items.open_items(ParquetSources(spark, data_dir), today)
    )


def customer_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days-to-pay statistics for each customer over the full ledger history."""
    paid_invoices = payments.get_paid_invoices(
        items.extract_invoices(ParquetSources(spark, data_dir))
    )
    return payments.summarize_payment_days_by_customer(paid_invoices)


def payment_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of days to pay by company and invoice month."""
    paid_invoices = payments.get_paid_invoices(
        items.extract_invoices(ParquetSources(spark, data_dir))
    )
    return payments.compute_payment_days_quantiles(paid_invoices)


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account statement: each receivable posting with the customer's running balance."""
    return accounts.compute_running_balance(_postings(ParquetSources(spark, data_dir)))


def monthly_rollforward(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each customer's monthly receivables roll-forward, with days sales outstanding."""
    return accounts.monthly_rollforward(
        _postings(ParquetSources(spark, data_dir)), today
    )


def active_customers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with receivables activity in each month and its trailing 12 months."""
    return accounts.estimate_active_customers(ParquetSources(spark, data_dir).lines)


def receivable_roll_rates(
    spark: SparkSession, data_dir: str, end_date: date = date(2016, 5, 31)
) -> DataFrame:
    """Return historical month-end balances by age bucket, with the share still unpaid a month later."""
    return roll_rates.compute_roll_rates(ParquetSources(spark, data_dir), end_date)


def master_drift(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Where the item master's open amounts differ from the ledger's, which tells if a resync is needed."""
    sources = ParquetSources(spark, data_dir)
    return reconciliation.find_master_drift(
        items.open_items(sources, today), sources.items
    )


def balance_reconciliation(
    spark: SparkSession,
    data_dir: str,
    year: int = 2016,
    period: int = 6,
    today: date = TODAY,
) -> DataFrame:
    """Reconcile each customer's open items with its general ledger balance."""
    sources = ParquetSources(spark, data_dir)
    ledger_balances = balances.compute_net_balances(sources.balances, year, period)
    return reconciliation.reconcile_balances(
        items.open_items(sources, today), ledger_balances
    )


def dropped_receivables(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize the counts and amounts of open ledger lines excluded from the open-item extract, by reason."""
    return reconciliation.summarize_dropped_receivables(
        ParquetSources(spark, data_dir), today
    )


def assign_fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger document to its fiscal period and flag those entered after the period closed."""
    sources = ParquetSources(spark, data_dir)
    return reconciliation.assign_document_periods(sources.heads, sources.calendar)


def fiscal_calendar_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the fiscal calendar, with the document count for each affected date."""
    sources = ParquetSources(spark, data_dir)
    return reconciliation.find_calendar_gaps_and_overlaps(
        sources.heads, sources.calendar
    )


def unbalanced_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose payments and settled charges do not net to zero."""
    sources = ParquetSources(spark, data_dir)
    return matches.find_unbalanced_matches(sources.paylines, sources.lines)


def settlement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matches that share items into settlement chains, for tracing short payments."""
    sources = ParquetSources(spark, data_dir)
    return matches.find_settlement_chains(sources.paylines, sources.lines)


def payment_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount allocated from each payment or credit to each charge within a match."""
    sources = ParquetSources(spark, data_dir)
    return matches.allocate_payments(sources.paylines, sources.lines, sources.heads)
