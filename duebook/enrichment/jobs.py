"""Enrichment jobs for the master tables. Each job atomically replaces one table."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from duebook.enrichment.accounting_dates import stamp_accounting_dates
from duebook.enrichment.activity import reactivate_dormant_customers, stamp_activity
from duebook.enrichment.due_dates import set_due_dates
from duebook.functions.dates import DayWindow
from duebook.ledger.jobs import upsert_changed_items
from duebook.operators.marks import earliest_day
from duebook.schemas import (
    CUSTOMER_MASTER,
    FISCAL_CALENDAR,
    ITEM_MASTER,
    STATEMENT_MASTER,
)
from duebook.sources.layouts import StorageLayout
from duebook.sources.tables import Sources
from duebook.workspace import Workspace


def _fill_missing_dates(
    items: DataFrame, needs_date: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` only to items matching ``needs_date``, so the remaining items bypass its joins."""
    return transform(items.filter(needs_date)).unionByName(
        items.filter(~needs_date), allowMissingColumns=True
    )


def _make_due_date_transform(
    workspace: Workspace,
    as_of: datetime,
    oldest_statement_day: date | None = None,
    rebuild: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    oldest_day = oldest_statement_day or earliest_day(
        workspace.master(STATEMENT_MASTER), "acctdate"
    )
    customers = workspace.master(CUSTOMER_MASTER)
    calendar = workspace.master(FISCAL_CALENDAR)
    return lambda items: set_due_dates(
        items, customers, calendar, oldest_day, as_of, rebuild
    )


def enrich_customers(
    workspace: Workspace, since: datetime, as_of: datetime
) -> DataFrame:
    """Record activity after ``since``, reactivate dormant customers and return all customers with ``reactivated``."""
    customers = stamp_activity(
        workspace.master(CUSTOMER_MASTER), workspace.master(ITEM_MASTER), since
    )
    return workspace.replace_master(
        CUSTOMER_MASTER,
        reactivate_dormant_customers(customers, as_of),
        notes=["reactivated"],
    )


def enrich_items(
    workspace: Workspace, as_of: datetime, layout: StorageLayout | None = None
) -> DataFrame:
    """Fill missing accounting dates, then missing due dates, which may depend on them."""
    transactions = workspace.master(STATEMENT_MASTER)
    with_due_dates = _make_due_date_transform(workspace, as_of)
    enriched = _fill_missing_dates(
        workspace.master(ITEM_MASTER),
        expr("duedate IS NULL OR (k84acctdate IS NULL AND xactref IS NOT NULL)"),
        lambda items: with_due_dates(
            stamp_accounting_dates(items, transactions, as_of)
        ),
    )
    return workspace.replace_master(ITEM_MASTER, enriched, layout=layout)


def enrich_masters(workspace: Workspace, since: datetime, as_of: datetime) -> DataFrame:
    """Enrich customers before items, so that filling an item's dates does not count as customer activity."""
    enrich_customers(workspace, since, as_of)
    return enrich_items(workspace, as_of)


def update_due_dates(
    workspace: Workspace,
    as_of: datetime,
    oldest_statement_day: date | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Fill or rebuild the stored due dates. Return all items, with ``due_rule`` set on those evaluated.

    ``oldest_statement_day`` defaults to the earliest accounting date in the statement master.
    """
    with_due_dates = _make_due_date_transform(
        workspace, as_of, oldest_statement_day, rebuild
    )
    enriched = _fill_missing_dates(
        workspace.master(ITEM_MASTER), lit(rebuild) | isnull("duedate"), with_due_dates
    )
    return workspace.replace_master(
        ITEM_MASTER, enriched, notes=["due_rule", "old_duedate"]
    )


def resync_days(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    days: int = 1,
    oldest_statement_day: date | None = None,
) -> DataFrame:
    """Upsert items changed in the last ``days`` full days and fill missing due dates. No items are deleted."""
    upserted = upsert_changed_items(
        sources, workspace, DayWindow.before(as_of.date(), days), as_of
    )
    enriched = _fill_missing_dates(
        upserted,
        isnull("duedate"),
        _make_due_date_transform(workspace, as_of, oldest_statement_day),
    )
    return workspace.replace_master(ITEM_MASTER, enriched)
