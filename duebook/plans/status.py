"""Workspace status for operators: high-water marks, quarantine counts and obsolete folders."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, lit

from duebook.archive import history
from duebook.archive.snapshots import Snapshots
from duebook.schemas import ITEM_MASTER, SETTLEMENT_MASTER, STATEMENT_MASTER
from duebook.sources.files import Location
from duebook.sources.store import TableStore
from duebook.streaming.ledger import LOOKUPS
from duebook.workspace import Workspace

# Workspace folders where each new table version supersedes all earlier ones.
_FULL_REFRESH_FOLDERS = (
    "masters",
    "staging",
    "reports",
    "warehouse",
    "dashboards",
    "forecasts",
    "models",
    "revaluation",
)


def high_water_marks(workspace: Workspace) -> DataFrame:
    """Return one row with the next load's start dates for items and settlements, and the stored statement date range."""
    date_dfs = (
        workspace.master_so_far(ITEM_MASTER).select("postdate"),
        workspace.master_so_far(SETTLEMENT_MASTER).select("paydate"),
        workspace.master_so_far(STATEMENT_MASTER).select("acctdate"),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), date_dfs
    ).selectExpr(
        "max(postdate) + 1 AS next_item_day",
        "to_date(max(paydate)) + 1 AS next_settlement_day",
        "to_date(max(acctdate)) AS last_statement_day",
        "to_date(min(acctdate)) AS oldest_statement_day",
    )


def quarantine_summary(workspace: Workspace) -> DataFrame:
    """Count rejected rows across all runs by quarantine, violation and column. A row counts once per violated rule."""
    columns = ["quarantine", "violation", "column_name"]
    violations_df = workspace.spark.createDataFrame(
        [], ", ".join(f"{name} string" for name in columns)
    ).limit(0)
    for name, df in workspace.quarantine.read_all().items():
        violations_df = violations_df.union(
            df.select(lit(name), inline("violations")).drop("found")
        )
    return violations_df.groupBy(*columns).agg(count("*").alias("row_count"))


def find_obsolete_folders(workspace: Workspace) -> list[Location]:
    """List folders that no job will read again. Jobs never delete them; cleanup is left to the storage administrator."""
    folders = [
        folder
        for name in _FULL_REFRESH_FOLDERS
        for folder in workspace.store(name).obsolete()
    ]
    for stream_dir in (workspace.root / "streams").children():
        folders += TableStore(stream_dir / LOOKUPS).obsolete()
    return (
        folders
        + workspace.quarantine.obsolete()
        + Snapshots.of(workspace).obsolete()
        + history.obsolete(workspace)
    )
