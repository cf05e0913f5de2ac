"""Predefined runs that process a directory of tables in a temporary workspace."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from duebook.defaults import PREVIOUS_RUN, RUN_TIME
from duebook.feeds.jobs import get_feed_folder, read_text_fields
from duebook.feeds.layouts import FEEDS, Feed
from duebook.functions.dates import timestamp
from duebook.ledger.jobs import refresh_settlements
from duebook.plans import status
from duebook.plans.drill import simulate_restart
from duebook.plans.nightly import NightlyRun
from duebook.rules import HISTORY_DAYS, STATEMENT_HISTORY_MONTHS
from duebook.schemas import (
    CUSTOMER_MASTER,
    ITEM_MASTER,
    SETTLEMENT_MASTER,
    STATEMENT_MASTER,
)
from duebook.session import run_concurrently
from duebook.statements.files import StatementArchive
from duebook.statements.jobs import refresh_statements
from duebook.workspace import open_temp_workspace

LOADED_MASTERS = {
    "items": ITEM_MASTER,
    "settlements": SETTLEMENT_MASTER,
    "statements": STATEMENT_MASTER,
    "customers": CUSTOMER_MASTER,
}


def create_trial_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    previous_run: datetime = PREVIOUS_RUN,
    history_days: int = HISTORY_DAYS,
    history_months: int = STATEMENT_HISTORY_MONTHS,
) -> NightlyRun:
    """Create a nightly run over the tables in ``data_dir`` without starting it."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    statements = StatementArchive(sources.statement_files)
    return NightlyRun(
        sources,
        statements,
        workspace,
        as_of,
        previous_run,
        history_days,
        history_months,
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Execute a full nightly run and return the resulting item master."""
    pipeline = create_trial_run(spark, data_dir, as_of, previous_run)
    pipeline.run()
    return pipeline.workspace.master(ITEM_MASTER)


def read_feed_lines(pipeline: NightlyRun, columns: Sequence[str]) -> DataFrame:
    """Read and union the given columns from a run's three feeds, with a leading ``feed`` name column."""

    def read_feed(feed: Feed) -> DataFrame:
        label = next(
            name for name, table in LOADED_MASTERS.items() if table is feed.master
        )
        select_exprs = (
            name if name in feed.columns else f"string(NULL) AS {name}"
            for name in columns
        )
        feed_df = read_text_fields(
            get_feed_folder(pipeline.workspace, feed, pipeline.as_of), feed.columns
        )
        return feed_df.selectExpr(f"'{label}' AS feed", *select_exprs)

    return reduce(DataFrame.union, map(read_feed, FEEDS))


def nightly_run_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the key of every record in the three feeds after a nightly run is interrupted twice and resumed."""
    pipeline = create_trial_run(spark, data_dir, as_of, previous_run)
    simulate_restart(pipeline)
    return read_feed_lines(pipeline, [*ITEM_MASTER.key, "matchref"])


def load_rejects(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly load and count quarantined rows by extract, violation and column."""
    pipeline = create_trial_run(spark, data_dir, as_of)
    pipeline.load()
    return status.quarantine_summary(pipeline.workspace)


def high_water_marks(
    spark: SparkSession, data_dir: str, as_of: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return the high-water marks for the stored items and an initial load of settlements and statements."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    jobs = [
        lambda: refresh_settlements(sources, workspace, as_of),
        lambda: refresh_statements(
            StatementArchive(sources.statement_files), workspace, as_of
        ),
    ]
    run_concurrently(spark, jobs)
    return status.high_water_marks(workspace)


def _load_counts(
    name: str, before_df: DataFrame, after_df: DataFrame, as_of: datetime
) -> DataFrame:
    is_modified = col("lastmod").eqNullSafe(timestamp(as_of)).alias("stamped")
    combined_df = before_df.selectExpr("boolean(NULL) AS stamped").union(
        after_df.select(is_modified)
    )
    return combined_df.select(
        lit(name).alias("master"),
        count_if(isnull("stamped")).alias("rows_before"),
        count("stamped").alias("rows_after"),
        count_if("stamped").alias("rows_stamped"),
    )


def master_delta_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    history_days: int = HISTORY_DAYS,
    history_months: int = STATEMENT_HISTORY_MONTHS,
) -> DataFrame:
    """Run the nightly load and count each master's rows before, after, and with ``lastmod`` set to ``as_of``."""
    pipeline = create_trial_run(
        spark, data_dir, as_of, history_days=history_days, history_months=history_months
    )
    before = {
        name: pipeline.workspace.master_so_far(table)
        for name, table in LOADED_MASTERS.items()
    }
    pipeline.load()
    after = {
        name: pipeline.workspace.master(table) for name, table in LOADED_MASTERS.items()
    }
    return reduce(
        DataFrame.union,
        (
            _load_counts(name, before[name], after[name], as_of)
            for name in LOADED_MASTERS
        ),
    )
