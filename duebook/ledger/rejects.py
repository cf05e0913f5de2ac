"""Reprocess quarantined items.

The nightly load detects changes by a line's ``moddate``. Correcting a text field, header or element does not always
update it, so without a retry a corrected item would be missing from the master until its next payment.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.ledger.items import extract_items_for_documents
from duebook.ledger.jobs import as_master_items
from duebook.operators.columns import empty_table
from duebook.operators.constraints import (
    check_constraints,
    get_valid_rows,
    get_rejected_rows,
)
from duebook.operators.joins import lookup, bloom_prefilter
from duebook.operators.merge import upsert
from duebook.schemas import ITEM_EXTRACT, ITEM_MASTER
from duebook.sources.scratch import materialize
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

ITEM_QUARANTINES = ("items", "open_items", "closed_items")


def get_quarantined_documents(workspace: Workspace) -> DataFrame:
    """Return the distinct ``cmpcode``, ``doctype`` and ``docnum`` of items rejected by a load or rebuild."""
    key_columns = ["cmpcode", "doctype", "docnum"]
    quarantine = workspace.quarantine
    documents_df = empty_table(workspace.spark, ITEM_EXTRACT).select(*key_columns)
    for name in ITEM_QUARANTINES:
        if name in quarantine:
            documents_df = documents_df.union(
                quarantine.read(name).select(*key_columns)
            )
    return documents_df.distinct()


def retry_items(sources: Sources, workspace: Workspace, as_of: datetime) -> DataFrame:
    """Re-extract quarantined documents and upsert the valid items that differ from the master.

    Whole documents are extracted because a correction may change an item's customer. Returns each distinct item with
    its ``outcome``: ``loaded``, ``unchanged``, or ``rejected`` with its current ``violations``. Unchanged items keep
    their dates and ``lastmod``, so a repeated retry produces no feed updates. The quarantine is not modified.
    """
    master_df = workspace.master(ITEM_MASTER)
    columns = ITEM_EXTRACT.columns
    extract_df = extract_items_for_documents(
        sources, materialize(get_quarantined_documents(workspace))
    )
    checked_df = materialize(check_constraints(extract_df, ITEM_EXTRACT))
    valid_df = get_valid_rows(checked_df)
    existing_df = (
        bloom_prefilter(master_df, valid_df, ITEM_MASTER.key)
        .selectExpr(*columns, "'unchanged' AS outcome")
        .distinct()
    )
    outcomes_df = materialize(
        lookup(valid_df, existing_df, columns, nulls_match=True).fillna(
            {"outcome": "loaded"}
        )
    )
    updates_df = outcomes_df.filter("outcome = 'loaded'").drop("outcome")
    if not updates_df.isEmpty():
        workspace.replace_master(
            ITEM_MASTER,
            upsert(master_df, as_master_items(updates_df, as_of), ITEM_MASTER.key),
        )
    rejected_df = get_rejected_rows(checked_df, ITEM_EXTRACT).withColumn(
        "outcome", lit("rejected")
    )
    return outcomes_df.unionByName(rejected_df, allowMissingColumns=True)
