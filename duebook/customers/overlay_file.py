"""Export and load the overlay as quoted delimited text, a fallback for when its source system is unavailable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, size

from duebook.customers.extracts import overlay_customers
from duebook.customers.jobs import OVERLAY
from duebook.functions.money import as_money
from duebook.schemas import OVERLAY_EXTRACT
from duebook.sources.delimited import (
    MALFORMED_RECORD,
    Dialect,
    read_delimited,
    read_quoted,
    write_delimited,
)
from duebook.sources.scratch import materialize
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

# Decimal places to round each amount column to on export.
_DECIMALS = {"creditlim": 0, "ttmrev": 1}


def build_export_rows(sources: Sources) -> DataFrame:
    """Return all overlay clients and accounts in the export schema, with amounts rounded half to even."""
    rows = overlay_customers(sources.clients, sources.accounts).selectExpr(
        *OVERLAY_EXTRACT.columns
    )
    return rows.withColumns(
        {name: as_money(bround(name, scale)) for name, scale in _DECIMALS.items()}
    )


def export_overlay(sources: Sources, path: str, separator: str = "|") -> None:
    """Write the overlay to a new directory."""
    write_delimited(build_export_rows(sources), path, Dialect(separator, quoted=True))


def read_overlay(spark: SparkSession, path: str, separator: str) -> DataFrame:
    return read_delimited(
        spark, path, OVERLAY_EXTRACT.schema, Dialect(separator, quoted=True)
    )


def load_overlay_file(
    workspace: Workspace, path: str, separator: str = ";"
) -> DataFrame:
    """Overwrite the staged overlay with the records from a file or directory.

    Malformed records are quarantined with their file, line and violations, without affecting other records. Records
    that fail validation are quarantined in the same way as those from the source system.
    """
    records = materialize(
        read_quoted(
            workspace.spark,
            path,
            OVERLAY_EXTRACT.schema,
            Dialect(separator, quoted=True),
        )
    )
    is_well_formed = size("violations") == 0
    malformed = (
        records.filter(~is_well_formed)
        .drop("row")
        .withColumnRenamed("record", MALFORMED_RECORD)
    )
    workspace.quarantine.write("overlay_file", malformed)
    valid_records = workspace.admit(
        OVERLAY, records.filter(is_well_formed).select("row.*"), OVERLAY_EXTRACT
    )
    return workspace.staging.write(OVERLAY, valid_records)
