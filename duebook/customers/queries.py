"""Predefined customer queries over a directory of tables. Jobs run in a temporary workspace."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from duebook.customers import duplicates, extracts, hierarchy, jobs, merge, overlay_file
from duebook.defaults import RUN_TIME
from duebook.operators.ranking import limit_rows
from duebook.schemas import CUSTOMER_EXTRACT, LEDGER_ELEMENTS
from duebook.sources.scratch import new_scratch_location
from duebook.sources.tables import ParquetSources
from duebook.workspace import open_temp_workspace


def decode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger element with its customer id, parent, terms and statuses as customer master codes."""
    decoded = extracts.decode_elements(ParquetSources(spark, data_dir).elements)
    return decoded.select(
        *LEDGER_ELEMENTS.key, "custid", "parent", "terms", "acctstat", "bondtype"
    )


def ledger_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per customer id from the ledger, with its billing address and sales contacts."""
    return extracts.ledger_customers(ParquetSources(spark, data_dir).elements)


def capped_customer_extract(
    spark: SparkSession, data_dir: str, max_rows: int = 500
) -> DataFrame:
    """Return the first ``max_rows`` ledger customers by id, with row numbers, for a trial load. 0 means no limit."""
    limited = limit_rows(
        ledger_customers(spark, data_dir), [asc_nulls_last("custid")], max_rows
    )
    return limited.selectExpr("row_no", *CUSTOMER_EXTRACT.columns)


def overlay_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlay clients that have a revenue row, in the customer schema."""
    return extracts.overlay_clients(ParquetSources(spark, data_dir).clients)


def overlay_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlay accounts with the attributes inherited from their clients, in the customer schema."""
    sources = ParquetSources(spark, data_dir)
    return extracts.overlay_accounts(sources.accounts, sources.clients)


def overlay_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlay clients and their accounts, cleaned and cast to the customer schema."""
    sources = ParquetSources(spark, data_dir)
    return extracts.overlay_customers(sources.clients, sources.accounts)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger customers, replacing the entire row wherever a matching overlay row exists."""
    return merge.merge_customers(
        *jobs.validate_extracts(*open_temp_workspace(spark, data_dir))
    )


def merge_customers_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger customers with overlay values applied, falling back to the ledger value for nulls."""
    return merge.merge_customers(
        *jobs.validate_extracts(*open_temp_workspace(spark, data_dir)), by_field=True
    )


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts between the ledger and the overlay per attribute, to help decide which source to trust."""
    return merge.count_source_conflicts(
        *jobs.validate_extracts(*open_temp_workspace(spark, data_dir))
    )


def diff_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newly merged customers with the master, flagging each as new, changed, deleted or identical."""
    master = ParquetSources(spark, data_dir).customers.selectExpr(
        *CUSTOMER_EXTRACT.columns
    )
    return jobs.diff_customers(master, merge_customers(spark, data_dir))


def refresh_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the customer master after one nightly run that merges both sources and repairs the hierarchy."""
    return jobs.refresh_customers(*open_temp_workspace(spark, data_dir), as_of)


def export_overlay(
    spark: SparkSession, data_dir: str, separator: str = "|"
) -> DataFrame:
    """Write the overlay as quoted delimited text and read it back."""
    path = new_scratch_location(spark).path
    overlay_file.export_overlay(ParquetSources(spark, data_dir), path, separator)
    return overlay_file.read_overlay(spark, path, separator)


def clean_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's parent before and after removing self-parents, missing parents and short cycles."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.clean_hierarchy(workspace).select(
        "custid", "old_parent", "parent", "action"
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose parent is not in the master, for their service team to correct at the source."""
    return hierarchy.find_orphans(
        ParquetSources(spark, data_dir).customers.select(
            "custid", "name", "cst", "parent"
        )
    )


def ancestor_chain(
    spark: SparkSession, data_dir: str, depth: int = hierarchy.AUDIT_DEPTH
) -> DataFrame:
    """Return each customer with up to ``depth`` ancestors, stopping before an unknown parent id."""
    return hierarchy.build_ancestor_chain(
        ParquetSources(spark, data_dir).customers, depth
    )


def flatten_hierarchy(
    spark: SparkSession, data_dir: str, levels: int = len(hierarchy.LEVEL_COLUMNS)
) -> DataFrame:
    """Return each customer's top-down hierarchy path, with up to five levels."""
    flattened = hierarchy.flatten(ParquetSources(spark, data_dir).customers, levels)
    return flattened.select("custid", *hierarchy.LEVEL_COLUMNS)


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a cycle among themselves and their first five ancestors."""
    return hierarchy.find_short_cycles(ParquetSources(spark, data_dir).customers)


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's root and depth, for hierarchies of any depth."""
    return hierarchy.find_roots(ParquetSources(spark, data_dir).customers)


def hierarchy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parent cycles of any length, including those too long for the five-ancestor audit."""
    return hierarchy.rings(ParquetSources(spark, data_dir).customers)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely duplicate clients in the master, each with the id of its surviving record."""
    return duplicates.find_duplicate_clients(ParquetSources(spark, data_dir).customers)
