"""Readers that load the source tables with their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from duebook import schemas
from duebook.schemas import Table
from duebook.sources.files import Location
from duebook.sources.store import Seed


def _lazy_table_property(table: Table) -> cached_property[DataFrame]:
    return cached_property(lambda sources: sources.read(table))


class Sources(ABC):
    """Input tables for jobs. Each table is loaded lazily on first access."""

    spark: SparkSession

    companies = _lazy_table_property(schemas.LEDGER_COMPANIES)
    heads = _lazy_table_property(schemas.LEDGER_HEADS)
    lines = _lazy_table_property(schemas.LEDGER_LINES)
    paylines = _lazy_table_property(schemas.LEDGER_PAYLINES)
    balances = _lazy_table_property(schemas.LEDGER_BALANCES)
    elements = _lazy_table_property(schemas.LEDGER_ELEMENTS)
    clients = _lazy_table_property(schemas.OVERLAY_CLIENTS)
    accounts = _lazy_table_property(schemas.OVERLAY_ACCOUNTS)
    statement_files = _lazy_table_property(schemas.STATEMENT_FILES)
    calendar = _lazy_table_property(schemas.FISCAL_CALENDAR)
    items = _lazy_table_property(schemas.ITEM_MASTER)
    customers = _lazy_table_property(schemas.CUSTOMER_MASTER)

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a full table with exactly its declared columns."""

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL, resolving ``{name}`` to a table and binding ``:name`` from ``parameters``."""
        declared_tables = (*schemas.SOURCE_TABLES, *schemas.MASTERS)
        tables = {
            table.name: self.read(table)
            for table in declared_tables
            if f"{{{table.name}}}" in statement
        }
        return self.spark.sql(statement, dict(parameters or {}), **tables)

    def master_seeds(self) -> dict[str, Seed]:
        """Return the master tables available in these sources for seeding a new workspace."""
        return {}


class ParquetSources(Sources):
    """Sources backed by a folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str | PathLike) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, table: Table) -> Location:
        return self.folder / f"{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table).path)

    def master_seeds(self) -> dict[str, Seed]:
        locations = {table.name: self.location(table) for table in schemas.MASTERS}
        return {
            name: location.path
            for name, location in locations.items()
            if location.exists()
        }
