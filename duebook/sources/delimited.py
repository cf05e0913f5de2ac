"""Read and write the delimited text format (header line, CRLF line endings) used by feeds, reports and dumps."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    size,
    struct,
    to_timestamp_ntz,
    transform,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from duebook.functions.formats import money_text, timestamp_text
from duebook.functions.text import clean
from duebook.operators.columns import text_columns
from duebook.operators.constraints import Rule, with_violations
from duebook.schemas import DATE, MONEY, TEXT, TIMESTAMP
from duebook.sources.quoted import read_records, split_fields, unquote
from duebook.sources.scratch import materialize

LINE_END = "\r\n"
MALFORMED_RECORD = "malformed_record"

# Reject thousands separators and fractional cents. Spark's parser would strip the former and round the latter.
_AMOUNT_PATTERN = r"\A[-+]?(?=\.?[0-9])[0-9]*(\.[0-9]{0,2}0*)?\z"
_INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"

# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Dialect:
    """File format options. ``quoted`` enables quoting where needed, and ``cleaned`` applies ``clean`` on write."""

    separator: str = "|"
    quoted: bool = False
    cleaned: bool = False
    null: str = ""
    date_format: str = "yyyy-MM-dd"
    time_format: str = "HH:mm:ss"


def _needs_quoting(text: Column, dialect: Dialect) -> Column:
    return text.contains(dialect.separator) | text.contains("\r") | text.contains("\n")


def breaks_layout(df: DataFrame, dialect: Dialect) -> Column:
    """Return whether any string column of a row would contain the separator or a line break when written."""
    text_values = expr(f"array({', '.join(text_columns(df))})")
    has_delimiter = _needs_quoting(array_join(text_values, ""), dialect)
    if dialect.cleaned:
        # Only the few rows that fail on their raw values are cleaned and checked again.
        has_delimiter &= _needs_quoting(
            array_join(transform(text_values, clean), ""), dialect
        )
    return has_delimiter


def build_delimiter_rules(df: DataFrame, dialect: Dialect) -> list[Rule]:
    """Build rules that identify the columns with a separator or line break in rows flagged by ``breaks_layout``."""
    delimiter_pattern = f"[{re.escape(dialect.separator)}{LINE_END}]"
    return [
        Rule("breaks_layout", name, f"{name} RLIKE r'{delimiter_pattern}'")
        for name in text_columns(df)
    ]


def _format_field(field: StructField, dialect: Dialect) -> Column:
    value = expr(field.name)
    if field.dataType == MONEY:
        return money_text(value)
    if field.dataType == DATE:
        return F.date_format(value, dialect.date_format)
    if field.dataType == TIMESTAMP:
        return timestamp_text(value, dialect.date_format, dialect.time_format)
    return value if field.dataType == TEXT else value.cast("string")


def _quote(text: Column, dialect: Dialect) -> Column:
    quote_char = lit('"')
    quoted = concat(quote_char, replace(text, quote_char, lit('""')), quote_char)
    return when(
        _needs_quoting(text, dialect) | text.contains(quote_char), quoted
    ).otherwise(text)


def format_header(df: DataFrame, dialect: Dialect) -> str:
    return dialect.separator.join(name.upper() for name in df.columns)


def format_record(df: DataFrame, dialect: Dialect) -> Column:
    """Serialize each row as a delimited record.

    The record is built manually because Spark's CSV writer cannot fully disable quoting and rewrites line breaks
    inside values.
    """
    fields = array(*(_format_field(field, dialect) for field in df.schema))
    if dialect.cleaned:
        fields = transform(fields, clean)
    if dialect.quoted:
        fields = transform(fields, lambda text: _quote(text, dialect))
    return array_join(fields, dialect.separator, dialect.null)


def write_lines(
    lines_df: DataFrame, header: str, path: str, compression: str | None = None
) -> None:
    """Write a single string column to a new folder of part files, each starting with the header."""
    # Add a partition with one null row so the header is written even when the input is empty.
    header_only_df = lines_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS line"
    )
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    output_df = header_only_df.union(lines_df).select(
        concat_ws(LINE_END, when(is_first_row, header), "line")
    )
    output_df.toDF("line").write.option("maxRecordsPerFile", 0).text(
        path, compression, lineSep=LINE_END
    )


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect, compression: str | None = None
) -> None:
    """Write a DataFrame to a new folder as delimited text with an uppercase header.

    For unquoted dialects, the caller must filter out the rows flagged by ``breaks_layout``.
    """
    write_lines(
        df.select(format_record(df, dialect).alias("line")),
        format_header(df, dialect),
        path,
        compression,
    )


def _parse_field(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    """Parse text as ``data_type``, returning null on failure. This is the inverse of ``_format_field``."""
    if data_type == MONEY or isinstance(data_type, IntegralType):
        return regexp_extract(
            text, _AMOUNT_PATTERN if data_type == MONEY else _INTEGER_PATTERN, 0
        ).try_cast(data_type)
    if data_type == DATE:
        return try_to_date(text, dialect.date_format)
    if data_type == TIMESTAMP:
        timestamp_format = lit(f"{dialect.date_format} {dialect.time_format}")
        return when(
            try_to_timestamp(text, timestamp_format).isNotNull(),
            to_timestamp_ntz(text, timestamp_format),
        )
    return text.try_cast(data_type)


def _parse_amounts(
    df: DataFrame, schema: StructType, dialect: Dialect, keep_malformed: bool
) -> DataFrame:
    """Parse the money columns from strings to decimals."""
    money_columns = [field.name for field in schema if field.dataType == MONEY]
    amounts = {name: _parse_field(col(name), MONEY, dialect) for name in money_columns}
    parse_failed = {
        name: isnotnull(name) & isnull(amounts[name]) for name in money_columns
    }
    if keep_malformed:
        record = array_join(
            array(*(col(name).cast("string") for name in schema.names)),
            dialect.separator,
            "",
        )
        malformed = coalesce(
            MALFORMED_RECORD,
            *(when(condition, record) for condition in parse_failed.values()),
        )
        return df.withColumns({**amounts, MALFORMED_RECORD: malformed})

    def parse_or_raise(name: str) -> Column:
        error_message = concat(
            lit(f"[MALFORMED_RECORD] {name} is not an amount: "), name
        )
        return when(parse_failed[name], raise_error(error_message)).otherwise(
            amounts[name]
        )

    return df.select(
        *(
            parse_or_raise(name).alias(name) if name in amounts else name
            for name in schema.names
        )
    )


def read_quoted(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect,
    file_pattern: str | None = None,
    check_headers: bool = False,
) -> DataFrame:
    """Read quoted files into ``file_path``, ``line_no``, ``record``, typed ``row`` and ``violations`` columns.

    Valid records have no violations. Invalid records report ``bad_quote``, ``field_count`` or a ``malformed``
    column. With ``check_headers``, a header that does not match the schema is reported as ``wrong_header``.
    """
    records_df = read_records(spark, path, dialect.separator, len(schema), file_pattern)
    header_mismatch = (
        lower(replace("record", lit('"')))
        != dialect.separator.join(schema.names).lower()
    )
    fields = transform(split_fields(col("record"), dialect.separator), unquote)
    values = transform(fields, lambda text: when(~text.isin("", dialect.null), text))
    split_df = records_df.filter(
        ~col("is_header") | (header_mismatch & lit(check_headers))
    ).withColumn("texts", values)

    parsed_fields = []
    rules = [
        Rule("wrong_header", None, "is_header"),
        Rule("bad_quote", None, "texts IS NULL"),
        Rule(
            "field_count",
            None,
            f"array_size(texts) != {len(schema)}",
            "array_size(texts)",
        ),
    ]
    for index, field in enumerate(schema):
        text = f"get(texts, {index})"
        parsed_fields.append(
            _parse_field(expr(text), field.dataType, dialect).alias(field.name)
        )
        if field.dataType != TEXT:
            parse_failed = f"array_size(texts) = {len(schema)} AND {text} IS NOT NULL AND row.{field.name} IS NULL"
            rules.append(Rule("malformed", field.name, parse_failed))
    return with_violations(
        split_df.withColumn("row", struct(*parsed_fields)), rules
    ).drop("is_header", "texts")


def _extract_valid_rows(records_df: DataFrame, keep_malformed: bool) -> DataFrame:
    is_valid = size("violations") == 0
    if keep_malformed:
        return records_df.select(
            "row.*", when(~is_valid, col("record")).alias(MALFORMED_RECORD)
        )
    materialized_df = materialize(records_df.drop("record"))
    if (
        first_invalid := materialized_df.filter(~is_valid)
        .orderBy("file_path", "line_no")
        .first()
    ):
        location = f"line {first_invalid.line_no} of {first_invalid.file_path}"
        raise ValueError(
            f"[MALFORMED_RECORD] {first_invalid.violations[0].violation} in {location}"
        )
    return materialized_df.select("row.*")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect,
    *,
    file_pattern: str | None = None,
    keep_malformed: bool = False,
    check_headers: bool = False,
) -> DataFrame:
    """Read a file or folder, mapping columns by position. Headers and blank lines are skipped; nothing is trimmed.

    A malformed record fails the read. With ``keep_malformed``, its text is returned in an extra ``MALFORMED_RECORD``
    column instead. With ``check_headers``, each file must start with a header listing the columns in schema order.

    Lines may end in CRLF, LF or CR. Files remain splittable across tasks even when quoted values span lines.
    """
    if dialect.quoted:
        return _extract_valid_rows(
            read_quoted(spark, path, schema, dialect, file_pattern, check_headers),
            keep_malformed,
        )
    fields = [
        StructField(field.name, TEXT) if field.dataType == MONEY else field
        for field in schema
    ]
    if keep_malformed:
        fields.append(StructField(MALFORMED_RECORD, TEXT))
    reader = spark.read.schema(StructType(fields)).options(
        sep=dialect.separator,
        header=True,
        enforceSchema=not check_headers,
        nullValue=dialect.null,
        dateFormat=dialect.date_format,
        timestampNTZFormat=f"{dialect.date_format} {dialect.time_format}",
        mode="PERMISSIVE" if keep_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED_RECORD,
        # The CSV reader requires a quote character, so use one that cannot occur within a line.
        quote="\n",
    )
    return _parse_amounts(
        reader.csv(path, pathGlobFilter=file_pattern), schema, dialect, keep_malformed
    )
