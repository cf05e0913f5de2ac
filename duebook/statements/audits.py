"""Data quality checks for statement files, and reconciliation against receivables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from duebook.functions.codes import transaction_reference
from duebook.functions.documents import (
    is_in_scope,
    is_invoice,
    is_posted,
    is_receivable_line,
)
from duebook.functions.text import clean
from duebook.operators.joins import anti_join, lookup
from duebook.schemas import DOCUMENT_KEY, ITEM_MASTER
from duebook.statements.records import (
    DETAIL_CODE,
    HEADER_CODE,
    is_complete,
    parse_lines,
)
from duebook.statements.selection import file_name, build_statement_file_name


def audit_files(lines: DataFrame) -> DataFrame:
    """Return line counts by category for each file, with its most severe issue as ``verdict``."""
    code = col("code")
    has_null_header_field = (
        isnull("header.secid") | isnull("header.rptdate") | isnull("header.acctdate")
    )
    count_conditions = {
        "headers": code == HEADER_CODE,
        "details": code == DETAIL_CODE,
        "other_lines": ~code.isin(HEADER_CODE, DETAIL_CODE),
        "cut_details": (code == DETAIL_CODE) & isnull("xactid"),
        "bad_headers": (code == HEADER_CODE) & has_null_header_field,
    }
    counts = (
        parse_lines(lines)
        .groupBy("file_path")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            (count("xactid") - count_distinct("xactid")).alias("repeated_details"),
        )
    )
    verdict = expr("""CASE WHEN headers + details + other_lines = 0 THEN 'empty'
                WHEN headers = 0 THEN 'no_header'
                WHEN headers > 1 THEN 'many_headers'
                WHEN bad_headers > 0 THEN 'bad_header'
                WHEN cut_details + repeated_details > 0 THEN 'bad_details'
                ELSE 'ok' END""")
    return counts.withColumn("verdict", verdict).drop("bad_headers")


def find_misdated_files(lines: DataFrame) -> DataFrame:
    """Return misdated files, flagged as ``after_arrival``, ``not_in_name`` or ``arrived_late``.

    The nightly load resumes after the latest accounting date, so a future date makes it skip
    files, and a late-arriving file may need a backfill.
    """
    headers = parse_lines(lines).filter("header IS NOT NULL")
    last_header_date = to_date(
        max_by("header.acctdate", struct("block", "position"))
    ).alias("acctday")
    arrival_lag_days = datediff(to_date("modified_at"), "acctday")
    fault = (
        when(arrival_lag_days < 0, "after_arrival")
        .when(build_statement_file_name("acctday") != file_name(), "not_in_name")
        .when(arrival_lag_days > 1, "arrived_late")
    )
    return (
        headers.groupBy("file_path", "modified_at")
        .agg(last_header_date)
        .withColumn("fault", fault)
        .dropna()
    )


def find_date_mismatches(items: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per item and reported accounting date that differs from the item's stored date."""
    reported_dates = (
        details.filter(is_complete())
        .groupBy(
            transaction_reference().alias("xactref"),
            to_date("acctdate").alias("reported_date"),
        )
        .agg(count_distinct("file_path").alias("file_count"))
    )
    return (
        lookup(items, reported_dates, ["xactref"], "inner")
        .filter("reported_date != k84acctdate")
        .withColumn("days_apart", datediff("reported_date", "k84acctdate"))
        .select(
            *ITEM_MASTER.key, "reported_date", "k84acctdate", "days_apart", "file_count"
        )
    )


def get_billing_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Return posted, in-scope receivable lines that have a candidate transaction reference, added as ``xactref``."""
    lines_with_ref = lines.filter(
        is_receivable_line() & is_in_scope() & isnotnull("ref1")
    )
    posted_lines = lookup(
        lines_with_ref,
        heads.filter(is_posted()).select(*DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_semi",
    )
    return posted_lines.withColumn("xactref", clean("ref1"))


def unbilled(
    transactions: DataFrame, lines: DataFrame, heads: DataFrame, today: date
) -> DataFrame:
    """Return transactions that no posted, in-scope receivable line references, with their age in days."""
    transactions_with_ref = transactions.withColumn("xactref", transaction_reference())
    unmatched = anti_join(
        transactions_with_ref, get_billing_lines(lines, heads), ["xactref"]
    )
    age_days = datediff(lit(today), to_date("acctdate"))
    return unmatched.select(
        "secid", "xactid", "acctdate", "file_path", age_days.alias("age_days")
    )


def find_double_billed(
    transactions: DataFrame, lines: DataFrame, heads: DataFrame
) -> DataFrame:
    """Return transactions referenced by multiple posted documents, with document and invoice counts."""
    documents = (
        get_billing_lines(lines, heads).select("xactref", *DOCUMENT_KEY).distinct()
    )
    duplicate_refs = (
        documents.groupBy("xactref")
        .agg(
            count("*").alias("document_count"),
            count_if(is_invoice()).alias("invoice_count"),
        )
        .filter("document_count > 1")
    )
    transactions_with_ref = transactions.select(
        "secid", "xactid", "acctdate", transaction_reference().alias("xactref")
    )
    return lookup(transactions_with_ref, duplicate_refs, ["xactref"], "inner").drop(
        "xactref"
    )
