"""Jobs that refresh the warehouse and the dashboard extracts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, DecimalType

from duebook.customers import hierarchy
from duebook.operators.joins import lookup
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER
from duebook.session import run_concurrently
from duebook.sources.scratch import materialize
from duebook.sources.store import TableSink, TableStore
from duebook.workspace import Workspace

HIERARCHY_TABLE = "customer_hierarchy"

_DASHBOARD_TYPES = {DecimalType: "DOUBLE", DateType: "TIMESTAMP_NTZ"}


def _overwrite_tables(
    spark: SparkSession, target: TableSink, tables: Mapping[str, DataFrame]
) -> None:
    run_concurrently(
        spark, [partial(target.write, name, df) for name, df in tables.items()]
    )


def replicate_tables(source: TableStore, target: TableSink) -> None:
    """Copy every table currently in ``source`` to ``target``, regardless of its schema."""
    _overwrite_tables(source.root.spark, target, source.read_all())


def _compare_replica(
    name: str, source_df: DataFrame, replica_df: DataFrame
) -> DataFrame:
    combined = source_df.selectExpr("*", "1 AS _original", "0 AS _copy").unionByName(
        replica_df.selectExpr("*", "0 AS _original", "1 AS _copy"),
        allowMissingColumns=True,
    )
    counts = combined.groupBy(*source_df.columns).agg(
        *(F.sum(side).alias(side) for side in ("_original", "_copy"))
    )
    return counts.select(
        lit(name).alias("table_name"),
        expr("coalesce(sum(_original), 0) AS source_rows"),
        expr("coalesce(sum(_copy), 0) AS warehouse_rows"),
        lit(len(replica_df.columns)).alias("column_count"),
        expr("coalesce(sum(abs(_original - _copy)), 0) AS differing_rows"),
    )


def compare_replicas(source: TableStore, target: TableStore) -> DataFrame:
    """Return both row counts, the replica's column count and the number of unmatched rows for each source table."""
    comparisons = (
        _compare_replica(name, df, target.read(name))
        for name, df in source.read_all().items()
    )
    return reduce(DataFrame.union, comparisons)


def update_warehouse(
    masters: TableStore, warehouse: TableSink, levels: int = 5
) -> DataFrame:
    """Replicate the master tables, enriching customers with their ancestors, and write the hierarchy table.

    Returns each customer's ancestors and hierarchy levels.
    """
    tables = masters.read_all()
    customers = tables[CUSTOMER_MASTER.name]
    flattened = materialize(hierarchy.flatten(customers, levels))
    ancestors = flattened.select("custid", *hierarchy.ANCESTOR_COLUMNS)
    tables[CUSTOMER_MASTER.name] = lookup(
        customers.drop("parent"), ancestors, ["custid"]
    ).selectExpr(*customers.columns, *hierarchy.ANCESTOR_COLUMNS[1:])
    tables[HIERARCHY_TABLE] = flattened.select("custid", *hierarchy.LEVEL_COLUMNS)
    _overwrite_tables(masters.root.spark, warehouse, tables)
    return flattened


def cast_for_dashboards(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and dates to timestamps for compatibility with dashboard tools."""
    casts = {
        field.name: _DASHBOARD_TYPES.get(type(field.dataType)) for field in df.schema
    }
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}" if dtype else name
            for name, dtype in casts.items()
        )
    )


def publish_dashboard_extracts(workspace: Workspace, target: TableSink) -> None:
    """Overwrite the full extracts of the item master and the customer master."""
    extracts = {
        table.name: cast_for_dashboards(workspace.master(table))
        for table in (ITEM_MASTER, CUSTOMER_MASTER)
    }
    _overwrite_tables(workspace.spark, target, extracts)
