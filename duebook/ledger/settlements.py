"""Extract settled amounts per document, customer, match and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from duebook.functions import money
from duebook.functions.codes import customer_id
from duebook.functions.dates import DayWindow, midnight
from duebook.functions.documents import is_in_scope, is_receivable_line
from duebook.functions.text import parse_integer, clean
from duebook.operators.joins import lookup, bloom_prefilter
from duebook.schemas import DOCUMENT_KEY, LINE_KEY
from duebook.sources.tables import Sources

SETTLEMENT_KEY = (*DOCUMENT_KEY, "custid", "paydate", "matchref")


def is_matched() -> Column:
    """Return whether a pay line belongs to a match. The ledger sets ``matchref`` to 0 for unmatched lines."""
    return col("matchref") != 0


def aggregate_settled_amounts(
    paylines_df: DataFrame, lines_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Sum the receivable lines referenced by pay lines into ``payval_doc`` per ``SETTLEMENT_KEY``, in ``curdoc``.

    Pay lines are not deduplicated. The document must be in scope, but need not be posted.
    """
    matched_df = paylines_df.filter(is_matched() & is_in_scope() & isnotnull("moddate"))
    receivables_df = lines_df.filter(is_receivable_line()).select(
        *LINE_KEY, "el5", "valuedoc"
    )
    amounts_df = (
        lookup(
            matched_df,
            bloom_prefilter(receivables_df, matched_df, DOCUMENT_KEY),
            LINE_KEY,
            "inner",
        )
        .withColumns({"custid": customer_id("el5"), "paydate": midnight("moddate")})
        .groupBy(*SETTLEMENT_KEY)
        .agg(money.sum_money("valuedoc").alias("payval_doc"))
    )
    currencies_df = bloom_prefilter(
        headers_df.select(*DOCUMENT_KEY, "curdoc"), matched_df, DOCUMENT_KEY
    )
    return lookup(amounts_df, currencies_df, DOCUMENT_KEY, "inner")


def to_settlement_schema(amounts_df: DataFrame) -> DataFrame:
    """Map the output of ``aggregate_settled_amounts`` to the settlement master's column names and types."""
    return amounts_df.select(
        "cmpcode",
        clean("doccode").alias("doctype"),
        parse_integer("docnum").alias("docnum"),
        "custid",
        "paydate",
        "matchref",
        clean("curdoc").alias("doccurr"),
        "payval_doc",
    )


def settlements(sources: Sources, window: DayWindow) -> DataFrame:
    """Return the settlements matched within the date window."""
    paylines_df = sources.paylines.filter(window.contains("moddate"))
    return to_settlement_schema(
        aggregate_settled_amounts(paylines_df, sources.lines, sources.heads)
    )
