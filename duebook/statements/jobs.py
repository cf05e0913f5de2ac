"""Jobs that load statement files. Incomplete detail records are quarantined with their file and line number."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from duebook.functions.dates import DayWindow, months_before
from duebook.operators.marks import latest_day
from duebook.operators.merge import apply_retention, insert_missing, stamp_lastmod
from duebook.rules import STATEMENT_HISTORY_MONTHS
from duebook.schemas import STATEMENT_MASTER
from duebook.sources.layouts import StorageLayout
from duebook.sources.tables import Sources
from duebook.statements import records, selection
from duebook.statements.files import StatementSource
from duebook.statements.funding import compute_funding
from duebook.workspace import Workspace

TRANSACTIONS_TABLE = "statement_transactions"


def _validate_transactions(workspace: Workspace, lines: DataFrame) -> DataFrame:
    details = records.read_details(lines)
    workspace.quarantine.write(
        TRANSACTIONS_TABLE, records.find_incomplete_details(details)
    )
    return records.deduplicate_transactions(details)


def _merge_into_master(
    workspace: Workspace, transactions: DataFrame, as_of: datetime, history_months: int
) -> DataFrame:
    """Merge into the month-partitioned master. Expired months are read only for keys, which still block inserts."""
    new_rows = stamp_lastmod(transactions.drop("file_path"), as_of)
    cutoff = months_before(as_of, history_months)
    recent_master = workspace.master_so_far(STATEMENT_MASTER, cutoff)
    full_master = workspace.master_so_far(STATEMENT_MASTER)
    retained = apply_retention(
        insert_missing(recent_master, new_rows, STATEMENT_MASTER.key, full_master),
        "acctdate",
        cutoff,
    )
    return workspace.replace_master(
        STATEMENT_MASTER,
        retained,
        layout=StorageLayout(dated_by="acctdate", monthly=True),
    )


def refresh_statements(
    source: StatementSource,
    workspace: Workspace,
    as_of: datetime,
    history_months: int = STATEMENT_HISTORY_MONTHS,
) -> DataFrame:
    """Incrementally load new transactions into the master, and drop those outside the retention period.

    A file that arrives after a later date has been loaded is skipped; use ``backfill_statements`` to pick it up.
    """
    last_loaded = latest_day(workspace.master_so_far(STATEMENT_MASTER), "acctdate")
    lines = source.lines(selection.is_new(last_loaded, as_of, history_months))
    return _merge_into_master(
        workspace, _validate_transactions(workspace, lines), as_of, history_months
    )


def stage_statements(source: StatementSource, workspace: Workspace) -> DataFrame:
    """Overwrite the staging table with transactions from all files, regardless of name or age."""
    return workspace.staging.write(
        TRANSACTIONS_TABLE, _validate_transactions(workspace, source.lines())
    )


def backfill_statements(
    source: StatementSource, workspace: Workspace, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the staging table from files whose names match an inclusive range of accounting dates."""
    lines = source.lines(
        selection.file_name_matches_days(DayWindow.through(start_date, end_date))
    )
    return workspace.staging.write(
        TRANSACTIONS_TABLE, _validate_transactions(workspace, lines)
    )


def load_staged_statements(
    workspace: Workspace,
    as_of: datetime,
    history_months: int = STATEMENT_HISTORY_MONTHS,
) -> DataFrame:
    """Insert new staged transactions into the master, and drop those outside the retention period."""
    return _merge_into_master(
        workspace, workspace.staging.read(TRANSACTIONS_TABLE), as_of, history_months
    )


def load_backfill(
    source: StatementSource,
    workspace: Workspace,
    start_date: date,
    end_date: date,
    as_of: datetime,
    history_months: int = STATEMENT_HISTORY_MONTHS,
) -> DataFrame:
    """Insert new transactions from late or missed files into the master. Existing rows are never updated."""
    return _merge_into_master(
        workspace,
        backfill_statements(source, workspace, start_date, end_date),
        as_of,
        history_months,
    )


def report_funding(
    source: StatementSource, sources: Sources, workspace: Workspace
) -> DataFrame:
    """Run ``compute_funding`` over all files, using the first reported amount of each transaction."""
    details = records.read_details(source.lines(), with_cents=True)
    workspace.quarantine.write(
        TRANSACTIONS_TABLE, records.find_incomplete_details(details.drop("cents"))
    )
    return compute_funding(
        records.get_first_detail_lines(details),
        sources.lines,
        sources.heads,
        sources.calendar,
    )
