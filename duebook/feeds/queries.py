"""Predefined feeds and reports over a directory of tables, written to a temporary workspace and read back."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import RUN_TIME, WEEK_AGO
from duebook.feeds import jobs
from duebook.feeds.layouts import CUSTOMER_FEED, ITEM_FEED, SETTLEMENT_FEED
from duebook.ledger.queries import refresh_settlements
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER
from duebook.workspace import open_temp_workspace


def feed_items(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_AGO,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the delta feed of changed items, both open and cleared."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    return jobs.read_text_fields(
        jobs.write_feed(workspace, ITEM_FEED, sources.items, since, as_of),
        ITEM_FEED.columns,
    )


def feed_settlements(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2016, 6, 29, 6),
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the delta feed linking payments to settled documents, after loads at ``since`` and ``as_of``."""
    _, workspace = open_temp_workspace(spark, data_dir)
    settlements = refresh_settlements(spark, data_dir, runs=[since, as_of])
    folder = jobs.write_feed(workspace, SETTLEMENT_FEED, settlements, since, as_of)
    return jobs.read_text_fields(folder, SETTLEMENT_FEED.columns)


def feed_customers(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_AGO,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the delta feed of changed customers, excluding dormant ones."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    folder = jobs.write_feed(workspace, CUSTOMER_FEED, sources.customers, since, as_of)
    return jobs.read_text_fields(folder, CUSTOMER_FEED.columns)


def feed_customers_since(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2016, 6, 20),
    name: str = "CUST_RESEND",
) -> DataFrame:
    """Return a resend feed of the non-dormant customers changed on or after ``day``."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.read_text_fields(
        jobs.resend_customers_since(workspace, day, name), CUSTOMER_FEED.columns
    )


def report_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily full report of uncleared items."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.read_text_fields(jobs.report_open_items(workspace), ITEM_MASTER.columns)


def report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily full report of customers."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.read_text_fields(
        jobs.report_customers(workspace), CUSTOMER_MASTER.columns
    )
