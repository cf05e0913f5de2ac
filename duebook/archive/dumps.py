"""Unquoted, pipe-delimited text dumps of the master tables, with ``-`` as the null marker."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from duebook.operators.constraints import Rule, with_violations
from duebook.schemas import (
    BIGINT,
    CUSTOMER_MASTER,
    DATE,
    ITEM_MASTER,
    MONEY,
    SETTLEMENT_MASTER,
    TEXT,
    TIMESTAMP,
    Table,
)
from duebook.sources.delimited import (
    Dialect,
    breaks_layout,
    build_delimiter_rules,
    read_delimited,
    write_delimited,
)
from duebook.sources.files import Location
from duebook.workspace import Workspace


class DumpError(ValueError):
    """Raised when a dump contains duplicate keys or nulls in required columns."""


@dataclass(frozen=True)
class DumpFormat:
    """Column order and dialect of a master table's dump files."""

    master: Table
    columns: tuple[str, ...]
    dialect: Dialect = Dialect(null="-")


def _sort_columns_by_type(table: Table) -> tuple[str, ...]:
    type_order = (TEXT, TIMESTAMP, MONEY, BIGINT, DATE)
    return tuple(
        field.name
        for field in sorted(
            table.fields, key=lambda field: type_order.index(field.type)
        )
    )


ITEM_DUMP = DumpFormat(
    ITEM_MASTER,
    _sort_columns_by_type(ITEM_MASTER),
    Dialect(null="-", time_format="HH:mm:ss.SSS"),
)
SETTLEMENT_DUMP = DumpFormat(
    SETTLEMENT_MASTER, _sort_columns_by_type(SETTLEMENT_MASTER)
)
CUSTOMER_DUMP = DumpFormat(CUSTOMER_MASTER, tuple(CUSTOMER_MASTER.columns))

DUMPS = {dump.master.name: dump for dump in (ITEM_DUMP, SETTLEMENT_DUMP, CUSTOMER_DUMP)}


def write_dump(df: DataFrame, dump: DumpFormat, path: str) -> DataFrame:
    """Write a master table to a new dump folder and return the rejected rows with their violations.

    A row is rejected if a text value contains a pipe or line break, or if its key would be read back as null.
    """
    text_keys = [
        field.name
        for field in dump.master.fields
        if field.name in dump.master.key and field.type == TEXT
    ]
    null_key_rules = [
        Rule("missing", name, f"{name} IN ('', '{dump.dialect.null}')")
        for name in text_keys
    ]
    is_rejected = breaks_layout(df, dump.dialect) | expr(
        " OR ".join(rule.test for rule in null_key_rules)
    )
    write_delimited(
        df.filter(~is_rejected).selectExpr(*dump.columns), path, dump.dialect
    )
    return with_violations(
        df.filter(is_rejected), null_key_rules + build_delimiter_rules(df, dump.dialect)
    )


def _validate_restored_rows(table: Table, restored: DataFrame) -> None:
    null_check = " OR ".join(
        f"{field.name} IS NULL" for field in table.fields if field.required
    )
    key_stats = restored.groupBy(*table.key).agg(
        expr("count(*) AS lines"), expr(f"any({null_check}) AS incomplete")
    )
    if violation := key_stats.filter("lines > 1 OR incomplete").first():
        reason = (
            "lacks a required value"
            if violation.incomplete
            else f"occurs in {violation.lines} lines"
        )
        raise DumpError(
            f"{table.name}: the row with key {tuple(violation[name] for name in table.key)} {reason}"
        )


def restore_dump(
    workspace: Workspace, dump: DumpFormat, path: str, file_pattern: str = "*.txt"
) -> DataFrame:
    """Overwrite a master table with the unmodified rows of all matching dump files.

    The restore fails on missing files, a header mismatch, a malformed line or a duplicate key, leaving the table unchanged.
    """
    if not Location(workspace.spark, path).exists():
        raise FileNotFoundError(f"no dump folder {path}")
    schema = StructType([dump.master.schema[name] for name in dump.columns])
    df = read_delimited(
        workspace.spark,
        path,
        schema,
        dump.dialect,
        file_pattern=file_pattern,
        check_headers=True,
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"no files like {file_pattern} in {path}")
    master_df = df.selectExpr(*dump.master.columns)
    return workspace.masters.write(
        dump.master.name,
        master_df,
        verify=partial(_validate_restored_rows, dump.master),
    )
