"""Jobs that sync the item and settlement master tables with the ledger.

Each job quarantines invalid extracted rows, atomically replaces its master, and returns the stored master.
The nightly loads lay out each master by its retention date column, so the next run can skip expired rows,
except for the columns needed to find the high-water mark and the existing keys.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.functions.dates import ONE_DAY, DayWindow
from duebook.ledger import items
from duebook.ledger.settlements import settlements
from duebook.operators.marks import latest_day
from duebook.operators.merge import (
    apply_retention,
    insert_missing,
    stamp_lastmod,
    update_from,
    upsert,
)
from duebook.rules import HISTORY_DAYS
from duebook.schemas import (
    ITEM_EXTRACT,
    ITEM_MASTER,
    LINE_KEY,
    SETTLEMENT_EXTRACT,
    SETTLEMENT_MASTER,
    Table,
)
from duebook.session import run_concurrently
from duebook.sources.layouts import StorageLayout
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

ALTERNATE_COLUMNS = ("altcurr", "orgval_alt", "openval_alt", "payval_alt")
CLEAR_DATE_LAYOUT = StorageLayout(dated_by="cleardate")


def as_master_items(extract: DataFrame, as_of: datetime) -> DataFrame:
    """Convert extracted items to master rows. Derived dates are set to null so that enrichment recomputes them."""
    null_date = lit(None).cast("date")
    return stamp_lastmod(
        extract.withColumns({"k84acctdate": null_date, "duedate": null_date}), as_of
    )


def _validate_items(
    workspace: Workspace, name: str, extract: DataFrame, as_of: datetime
) -> DataFrame:
    return as_master_items(workspace.admit(name, extract, ITEM_EXTRACT), as_of)


def _extract_valid_settlements(
    sources: Sources, workspace: Workspace, window: DayWindow, as_of: datetime
) -> DataFrame:
    return stamp_lastmod(
        workspace.admit(
            "settlements", settlements(sources, window), SETTLEMENT_EXTRACT
        ),
        as_of,
    )


def upsert_changed_items(
    sources: Sources,
    workspace: Workspace,
    window: DayWindow,
    as_of: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert items changed in the window into the master, read with the ``since`` cutoff. The result is not stored."""
    changed_items = _validate_items(
        workspace, "items", items.item_delta(sources, window), as_of
    )
    return upsert(workspace.master(ITEM_MASTER, since), changed_items, ITEM_MASTER.key)


def refresh_items(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    layout: StorageLayout = CLEAR_DATE_LAYOUT,
) -> DataFrame:
    """Load changes after the master's latest posting date, and drop items cleared before the retention period.

    An empty master has no high-water mark and is rebuilt instead.
    """
    last_posted = latest_day(workspace.master_so_far(ITEM_MASTER), "postdate")
    if last_posted is None:
        return rebuild_items(sources, workspace, as_of, history_days)
    window = DayWindow(last_posted + ONE_DAY, as_of.date())
    cutoff = as_of - timedelta(days=history_days)
    retained = apply_retention(
        upsert_changed_items(sources, workspace, window, as_of, cutoff),
        "cleardate",
        cutoff,
    )
    return workspace.replace_master(ITEM_MASTER, retained, layout=layout)


def refresh_settlements(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Insert settlements after the master's latest payment date, and drop those older than the retention period."""
    master = workspace.master_so_far(SETTLEMENT_MASTER)
    last_paid = latest_day(master, "paydate")
    today = as_of.date()
    cutoff = as_of - timedelta(days=history_days)
    window = (
        DayWindow(last_paid + ONE_DAY, today)
        if last_paid
        else DayWindow.before(today, history_days)
    )
    new_rows = _extract_valid_settlements(sources, workspace, window, as_of)
    merged = insert_missing(
        workspace.master_so_far(SETTLEMENT_MASTER, cutoff),
        new_rows,
        SETTLEMENT_MASTER.key,
        master,
    )
    retained = apply_retention(merged, "paydate", cutoff)
    return workspace.replace_master(
        SETTLEMENT_MASTER, retained, layout=StorageLayout(dated_by="paydate")
    )


def rebuild_items(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Replace the item master with all open items and those closed within the retention period."""
    window = DayWindow.before(as_of.date(), history_days)
    open_df, closed_df = run_concurrently(
        workspace.spark,
        [
            lambda: _validate_items(
                workspace, "open_items", items.open_items(sources, as_of.date()), as_of
            ),
            lambda: _validate_items(
                workspace, "closed_items", items.closed_items(sources, window), as_of
            ),
        ],
    )
    return workspace.replace_master(
        ITEM_MASTER, upsert(open_df, closed_df, ITEM_MASTER.key)
    )


def rebuild_settlements(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Replace the settlement master with the settlements within the retention period."""
    window = DayWindow.before(as_of.date(), history_days)
    return workspace.replace_master(
        SETTLEMENT_MASTER, _extract_valid_settlements(sources, workspace, window, as_of)
    )


def rebuild_receivables(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> None:
    """Rebuild both masters from the ledger alone."""
    run_concurrently(
        workspace.spark,
        [
            lambda: rebuild_items(sources, workspace, as_of, history_days),
            lambda: rebuild_settlements(sources, workspace, as_of, history_days),
        ],
    )


def trim_items(
    workspace: Workspace, as_of: datetime, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Drop items cleared before the retention period. Uncleared items are retained regardless of age."""
    cutoff = as_of - timedelta(days=history_days)
    retained = apply_retention(
        workspace.master(ITEM_MASTER, cutoff), "cleardate", cutoff
    )
    return workspace.replace_master(ITEM_MASTER, retained)


def repair_alternate_amounts(
    sources: Sources, workspace: Workspace, as_of: datetime
) -> DataFrame:
    """Overwrite the alternate currency and amounts of stored open items with the ledger's values."""
    extract = items.open_items(sources, as_of.date()).filter("altcurr IS NOT NULL")
    key_only_schema = Table("alternate_corrections", fields=(), key=ITEM_MASTER.key)
    corrections = stamp_lastmod(
        workspace.admit(key_only_schema.name, extract, key_only_schema), as_of
    )
    repaired = update_from(
        workspace.master(ITEM_MASTER),
        corrections,
        ITEM_MASTER.key,
        [*ALTERNATE_COLUMNS, "lastmod"],
    )
    return workspace.replace_master(ITEM_MASTER, repaired)


def stage_items(sources: Sources, workspace: Workspace, window: DayWindow) -> DataFrame:
    """Stage valid items changed in the window and quarantine invalid ones, without modifying the master."""
    return workspace.staging.write(
        "items",
        workspace.admit("items", items.item_delta(sources, window), ITEM_EXTRACT),
    )


def stage_changed_lines(
    sources: Sources, workspace: Workspace, window: DayWindow
) -> DataFrame:
    """Stage all receivable lines of items changed in the window, flagging the modified lines with ``in_window``."""
    in_window = window.contains("moddate")
    lines = items.get_lines_of_matching_items(
        items.item_lines(sources.lines), in_window
    )
    staged = lines.select(
        *LINE_KEY,
        "el1",
        "el5",
        "statpay",
        "valuedoc",
        "valuehome",
        "valuedual",
        "moddate"
    )
    return workspace.staging.write(
        "item_lines", staged.withColumn("in_window", in_window.eqNullSafe(True))
    )
