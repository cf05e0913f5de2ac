"""Ledger query entry points over a directory of Parquet tables. Jobs run in a temporary workspace."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from duebook.defaults import LAST_MONTH_END, LAST_MONTH_START, RUN_TIME, TODAY
from duebook.functions.dates import DayWindow
from duebook.ledger import balances, items, jobs, revaluation
from duebook.ledger.settlements import settlements
from duebook.rules import HISTORY_DAYS
from duebook.schemas import ITEM_MASTER, SETTLEMENT_MASTER
from duebook.sources.tables import ParquetSources
from duebook.workspace import open_temp_workspace


def open_items(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return open items by customer and document, with original, open and paid amounts in four currency views."""
    return items.open_items(ParquetSources(spark, data_dir), today)


def item_delta(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_MONTH_START,
    days: int = -1,
    today: date = TODAY,
) -> DataFrame:
    """Return the current state of every open or cleared item that changed within the date window."""
    return items.item_delta(
        ParquetSources(spark, data_dir), DayWindow.of_days(start, days, today)
    )


def closed_items(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2016, 5, 1),
    days: int = 31,
    today: date = TODAY,
) -> DataFrame:
    """Return fully cleared items that changed within the date window."""
    return items.closed_items(
        ParquetSources(spark, data_dir), DayWindow.of_days(start, days, today)
    )


def item_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and paid totals for every ledger item, before header and scope filters are applied."""
    return items.compute_status_totals(
        items.item_lines(ParquetSources(spark, data_dir).lines)
    )


def first_posting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line that determines each item's customer, original amount, source system and alternate currency."""
    sources = ParquetSources(spark, data_dir)
    return items.get_first_lines(items.item_lines(sources.lines), sources.elements)


def changed_item_lines(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2016, 6, 20),
    days: int = 7,
    today: date = TODAY,
) -> DataFrame:
    """Stage and return all receivable lines of the items that changed within the date window."""
    return jobs.stage_changed_lines(
        *open_temp_workspace(spark, data_dir), DayWindow.of_days(start, days, today)
    )


def validate_item_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_MONTH_START,
    days: int = -1,
    today: date = TODAY,
) -> DataFrame:
    """Return constraint violations for changed items: missing values, overlong strings and duplicate keys."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    jobs.stage_items(sources, workspace, DayWindow.of_days(start, days, today))
    return workspace.quarantine.read("items").select(
        *ITEM_MASTER.key, inline("violations")
    )


def settlements_days(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_MONTH_START,
    days: int = -1,
    today: date = TODAY,
) -> DataFrame:
    """Return settled amounts per document, customer, match and day within the date window."""
    return settlements(
        ParquetSources(spark, data_dir), DayWindow.of_days(start, days, today)
    )


def settlements_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2016, 3, 31),
) -> DataFrame:
    """Return settled amounts for an inclusive date range, with ``doctype`` renamed to the ledger's ``doccode``."""
    settlements_df = settlements(
        ParquetSources(spark, data_dir), DayWindow.through(first_day, last_day)
    )
    return settlements_df.withColumnRenamed("doctype", "doccode")


def net_balances(
    spark: SparkSession, data_dir: str, year: int = 2016, period: int = 5
) -> DataFrame:
    """Return each customer's receivable balance in USD at the end of a ledger period."""
    return balances.compute_net_balances(
        ParquetSources(spark, data_dir).balances, year, period
    )


def refresh_receivables(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Run the nightly incremental load, drop expired cleared items and return the item master."""
    return jobs.refresh_items(
        *open_temp_workspace(spark, data_dir), as_of, history_days
    )


def refresh_settlements(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = (datetime(2016, 6, 29, 6), RUN_TIME),
) -> DataFrame:
    """Run a settlement load for each timestamp in ``runs`` and return the settlement master."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    for as_of in runs:
        jobs.refresh_settlements(sources, workspace, as_of)
    return workspace.master(SETTLEMENT_MASTER)


def rebuild_receivables(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """The item master after both receivables masters have been rebuilt from the ledger alone."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    jobs.rebuild_receivables(sources, workspace, as_of, history_days)
    return workspace.master(ITEM_MASTER)


def repair_alt_amounts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Repair the alternate currency and amounts of open items, and return those columns for all stored items."""
    repaired_df = jobs.repair_alternate_amounts(
        *open_temp_workspace(spark, data_dir), as_of
    )
    return repaired_df.select(*ITEM_MASTER.key, *jobs.ALTERNATE_COLUMNS, "lastmod")


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Apply the retention period to the item master and return the result."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.trim_items(workspace, as_of, history_days)


def revalue_receivables(
    spark: SparkSession, data_dir: str, last_month_end: date = LAST_MONTH_END
) -> DataFrame:
    """Return the unrealised gain or loss on every unpaid foreign-currency document at each month end."""
    return revaluation.revalue_receivables(
        *open_temp_workspace(spark, data_dir), last_month_end
    )
