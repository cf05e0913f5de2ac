"""Predefined enrichment queries over a directory of tables. Jobs run in a temporary workspace."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import OLDEST_STATEMENT_DAY, RUN_TIME, WEEK_AGO
from duebook.enrichment import accounting_dates, activity, jobs
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER
from duebook.sources.tables import ParquetSources
from duebook.statements.files import StatementArchive
from duebook.statements.jobs import load_staged_statements, stage_statements
from duebook.statements.queries import read_archived_details
from duebook.statements.records import deduplicate_transactions
from duebook.workspace import open_temp_workspace


def last_activity(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_AGO
) -> DataFrame:
    """Return each customer's latest item change time after ``since``, including customers not in the master."""
    return activity.last_activity(ParquetSources(spark, data_dir).items, since)


def stamp_customer_activity(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_AGO
) -> DataFrame:
    """Return all customers with the timestamp of their latest item change."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    enriched = activity.stamp_activity(sources.customers, sources.items, since)
    return workspace.replace_master(CUSTOMER_MASTER, enriched).select(
        "custid", "lastaract", "lastmod"
    )


def reactivate_customers(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_AGO,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Reactivate dormant customers with new activity and return every customer's timestamps."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.enrich_customers(workspace, since, as_of).select(
        "custid", "lastaract", "lastmod", "reactivated"
    )


def stamp_accounting_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return every item's accounting date after filling missing values from all statements."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    enriched = accounting_dates.stamp_accounting_dates(
        sources.items, deduplicate_transactions(read_archived_details(sources)), as_of
    )
    return workspace.replace_master(ITEM_MASTER, enriched).select(
        *ITEM_MASTER.key, "k84acctdate", "lastmod"
    )


def due_dates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Return every item's due date after deriving missing values."""
    _, workspace = open_temp_workspace(spark, data_dir)
    jobs.update_due_dates(workspace, as_of, oldest_statement_day)
    return workspace.master(ITEM_MASTER).select(*ITEM_MASTER.key, "duedate", "lastmod")


def rebuild_due_dates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Recompute all due dates from current terms and return each with its rule and previous value."""
    _, workspace = open_temp_workspace(spark, data_dir)
    rebuilt = jobs.update_due_dates(
        workspace, as_of, oldest_statement_day, rebuild=True
    )
    return rebuilt.select(
        *ITEM_MASTER.key, "due_rule", "old_duedate", "duedate", "lastmod"
    )


def enrich_masters(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_AGO,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Load all statements, enrich the customer and item masters, and return the item dates."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    stage_statements(StatementArchive(sources.statement_files), workspace)
    load_staged_statements(workspace, as_of)
    return jobs.enrich_masters(workspace, since, as_of).select(
        *ITEM_MASTER.key, "k84acctdate", "duedate", "lastmod"
    )


def resync_days(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    days: int = 1,
    oldest_statement_day: date = OLDEST_STATEMENT_DAY,
) -> DataFrame:
    """Return the item master after reloading the last ``days`` days to backfill changes the nightly load missed."""
    return jobs.resync_days(
        *open_temp_workspace(spark, data_dir), as_of, days, oldest_statement_day
    )
