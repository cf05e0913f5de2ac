"""Synchronize the customer master with its two sources.

The customer snapshot is a staging table between the sources and the master that retains every customer ever
ingested. Parents are repaired there, so a source error that recurs every night never appears as a change
in the master and is not exported again.

The snapshot and the master are bucketed identically by customer id, so they are compared without a shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.customers import extracts, hierarchy
from duebook.customers.merge import merge_customers
from duebook.functions.dates import timestamp
from duebook.operators.merge import apply_changes, diff_tables, upsert
from duebook.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_EXTRACT,
    CUSTOMER_MASTER,
    OVERLAY_EXTRACT,
)
from duebook.session import run_concurrently
from duebook.sources.layouts import StorageLayout
from duebook.sources.scratch import materialize
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

SNAPSHOT = "customer_snapshot"
HIERARCHY_ERRORS = "hierarchy_errors"
OVERLAY = "overlay_customers"


def validate_extracts(
    sources: Sources, workspace: Workspace, staged_overlay: bool = False
) -> list[DataFrame]:
    """Return the valid ledger customers and the valid overlay rows, and quarantine the invalid rows of each.

    With ``staged_overlay``, use the overlay last loaded from a file instead of reading its source.
    """

    def load_ledger() -> DataFrame:
        deduplicated = extracts.ledger_customers(sources.elements)
        return workspace.admit(
            "ledger_customers", deduplicated, CUSTOMER_EXTRACT.without_key()
        )

    def load_overlay() -> DataFrame:
        if staged_overlay:
            return workspace.staging.read(OVERLAY)
        rows = extracts.overlay_customers(
            sources.clients, sources.accounts, keep_repeats=False
        )
        return workspace.admit(
            OVERLAY, rows.selectExpr(*OVERLAY_EXTRACT.columns), OVERLAY_EXTRACT
        )

    return run_concurrently(workspace.spark, [load_ledger, load_overlay])


def diff_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    return diff_tables(old, new, CUSTOMER_MASTER.key, CUSTOMER_ATTRIBUTES)


def _repair_hierarchy(
    workspace: Workspace, customers: DataFrame, edges: DataFrame
) -> DataFrame:
    cycles = workspace.staging.write(
        HIERARCHY_ERRORS,
        hierarchy.find_short_cycles(hierarchy.clear_self_parents(edges)),
    )
    return hierarchy.repair_parents(customers, cycles, edges)


def _build_snapshot(workspace: Workspace) -> DataFrame:
    if SNAPSHOT in workspace.staging:
        return workspace.staging.read_for_join(SNAPSHOT)
    return workspace.master_so_far(CUSTOMER_MASTER).selectExpr(
        *CUSTOMER_EXTRACT.columns, "string(NULL) AS laststate"
    )


def get_pending_changes(workspace: Workspace) -> DataFrame:
    """Return the diff between the master and the stored snapshot."""
    if CUSTOMER_MASTER.name in workspace.masters:
        master = workspace.masters.read_for_join(
            CUSTOMER_MASTER.name, CUSTOMER_MASTER.schema
        )
    else:
        master = workspace.master_so_far(CUSTOMER_MASTER)
    return diff_customers(master, _build_snapshot(workspace))


def refresh_customers(
    sources: Sources,
    workspace: Workspace,
    as_of: datetime,
    by_field: bool = False,
    staged_overlay: bool = False,
) -> DataFrame:
    """Merge both sources into the snapshot, repair its hierarchy and apply the changes to the master."""
    merged = merge_customers(
        *validate_extracts(sources, workspace, staged_overlay), by_field
    )
    snapshot = _build_snapshot(workspace)
    edges = materialize(
        upsert(
            snapshot.select("custid", "parent"),
            merged.select("custid", "parent"),
            ["custid"],
        )
    )
    updated = apply_changes(
        diff_customers(snapshot, merged), {"laststate": col("flag")}
    )
    repaired = _repair_hierarchy(workspace, updated, edges).drop("old_parent", "action")
    bucketed_layout = StorageLayout.bucketed(workspace.spark, CUSTOMER_MASTER.key)
    workspace.staging.write(
        SNAPSHOT, bucketed_layout.arrange(repaired), layout=bucketed_layout
    )
    # The diff preserves the bucket partitioning, so no repartition is needed.
    master = apply_changes(
        get_pending_changes(workspace), {"lastmod": timestamp(as_of)}
    )
    return workspace.replace_master(CUSTOMER_MASTER, master, layout=bucketed_layout)


def clean_hierarchy(workspace: Workspace) -> DataFrame:
    """Repair parents directly in the master and return the customers with ``old_parent`` and ``action``."""
    master = workspace.master(CUSTOMER_MASTER)
    repaired = _repair_hierarchy(workspace, master, master)
    return workspace.replace_master(
        CUSTOMER_MASTER, repaired, notes=["old_parent", "action"]
    )
