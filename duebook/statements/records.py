"""Parsing statement lines into transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    last,
    length,
    max_by,
    posexplode,
    split,
    struct,
    substring,
    transform,
    when,
)

from duebook.functions import ColumnOrName
from duebook.functions.text import parse_compact_date, parse_integer, clean
from duebook.operators.constraints import Rule, with_violations
from duebook.operators.joins import lookup
from duebook.operators.ranking import first_per_key
from duebook.schemas import STATEMENT_MASTER
from duebook.sources.scratch import materialize

# Fixed-width layout: record codes, and the (1-based start, length) of each field in a cleaned line.
HEADER_CODE = "AK10"
DETAIL_CODE = "AK20"
STATEMENT_DATE_FIELD = (69, 8)
ACCOUNTING_DATE_FIELD = (77, 8)
SECURITY_ID_FIELD = (85, 5)
TRANSACTION_ID_FIELD = (44, 9)
TOTAL_CENTS_FIELD = (118, 13)

TRANSACTION_COLUMNS = ("secid", "xactid", "rptdate", "acctdate")


def _parse_header(line: ColumnOrName) -> Column:
    return struct(
        parse_integer(substring(line, *SECURITY_ID_FIELD), "int").alias("secid"),
        parse_compact_date(substring(line, *STATEMENT_DATE_FIELD))
        .cast("timestamp_ntz")
        .alias("rptdate"),
        parse_compact_date(substring(line, *ACCOUNTING_DATE_FIELD))
        .cast("timestamp_ntz")
        .alias("acctdate"),
    )


def _parse_transaction_id(line: ColumnOrName) -> Column:
    return clean(substring(line, *TRANSACTION_ID_FIELD))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its record ``code`` (null for blank lines) and its parsed ``header`` or ``xactid``.

    Missing or unparseable fields are null.
    """
    code = substring("line", 1, len(HEADER_CODE))
    fields = {
        "code": code,
        "header": when(code == HEADER_CODE, _parse_header("line")),
        "xactid": when(code == DETAIL_CODE, _parse_transaction_id("line")),
    }
    return lines.withColumn("line", clean("line")).withColumns(fields).drop("line")


def extract_whole_file_details(files: DataFrame) -> DataFrame:
    """Like ``extract_details``, but for one input row per file. Needs no shuffle, so it suits streaming."""
    line_arrays = files.select(
        "file_path",
        "modified_at",
        transform(split("file_text", "\n"), clean).alias("lines"),
    )
    last_header = F.slice(
        F.filter("lines", lambda line: line.startswith(HEADER_CODE)), -1, 1
    )
    with_header = line_arrays.select("*", inline(transform(last_header, _parse_header)))
    lines = with_header.select("*", posexplode("lines").alias("place", "line"))
    details = lines.filter(col("line").startswith(DETAIL_CODE))
    parsed_details = details.withColumns(
        {"line_no": expr("place + 1L"), "xactid": _parse_transaction_id("line")}
    )
    return parsed_details.select(
        "file_path", "line_no", *TRANSACTION_COLUMNS, "modified_at"
    )


def read_details(lines: DataFrame, with_cents: bool = False) -> DataFrame:
    """Read and parse the lines once, materialize them as narrow records, and apply ``extract_details``.

    ``with_cents`` adds each detail's total as ``cents``, which is null if the field is truncated or non-numeric.
    """
    if not with_cents:
        return extract_details(materialize(parse_lines(lines)))
    raw_cents = substring(clean("line"), *TOTAL_CENTS_FIELD)
    cents = when(length(raw_cents) == TOTAL_CENTS_FIELD[1], parse_integer(raw_cents))
    return extract_details(
        materialize(parse_lines(lines.withColumn("cents", cents))), "cents"
    )


def extract_details(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each detail record from ``parse_lines`` with its ``line_no`` and the fields of its file's last header.

    Files without a header produce no rows. Lines are pre-aggregated per block, so the per-file window
    runs only over the block summaries.
    """
    running_window = Window.partitionBy("file_path").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_summaries = (
        records.groupBy("file_path", "block")
        .agg(
            count("*").alias("lines"),
            F.max("position").alias("last_position"),
            max_by("header", when(isnotnull("header"), col("position"))).alias(
                "header"
            ),
        )
        .select(
            "file_path",
            "block",
            (F.sum("lines").over(running_window) - col("last_position")).alias(
                "line_offset"
            ),
            last("header", ignorenulls=True).over(file_window).alias("header"),
        )
        .filter("header IS NOT NULL")
    )
    details = records.filter(col("code") == DETAIL_CODE).drop("header")
    return lookup(details, block_summaries, ["file_path", "block"], "inner").selectExpr(
        "file_path",
        "position + line_offset AS line_no",
        "header.secid",
        "xactid",
        "header.rptdate",
        "header.acctdate",
        "modified_at",
        *extra_columns,
    )


def is_complete() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS))


def find_incomplete_details(details: DataFrame) -> DataFrame:
    """Return incomplete detail records with their file and line number, listing missing fields in ``violations``."""
    rules = [Rule("missing", name, f"{name} IS NULL") for name in TRANSACTION_COLUMNS]
    return with_violations(details.filter(~is_complete()), rules)


def deduplicate_transactions(details: DataFrame) -> DataFrame:
    """Return one row per transaction, from the earliest-arriving file with a complete record of it."""
    complete_details = details.filter(is_complete()).select(
        *TRANSACTION_COLUMNS, "file_path", "modified_at"
    )
    return first_per_key(
        complete_details, STATEMENT_MASTER.key, ["modified_at", "file_path"]
    ).drop("modified_at")


def get_first_detail_lines(details: DataFrame) -> DataFrame:
    """Like ``deduplicate_transactions``, but keep all columns of the transaction's first line in the earliest file."""
    return first_per_key(
        details.filter(is_complete()),
        STATEMENT_MASTER.key,
        ["modified_at", "file_path", "line_no"],
    )
