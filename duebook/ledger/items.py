"""Aggregate ledger lines into receivable items.

An item groups receivable lines by document for invoices, and by document and element otherwise. Its customer,
text fields and original amount come from its first line: the lowest-numbered line whose customer has a currency
group. A single aggregation computes the lowest line and the open and paid totals per item and element. Partial
aggregation runs before the shuffle, so even a very large document is spread across many tasks. Only the
aggregated rows are joined to the currency groups.
"""

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from duebook.functions import ColumnOrName, codes, money
from duebook.functions.dates import DayWindow, timestamp
from duebook.functions.documents import (
    has_original,
    is_in_scope,
    is_invoice,
    is_open_line,
    is_paid_line,
    is_posted,
    is_receivable_line,
)
from duebook.functions.text import parse_integer, clean
from duebook.operators.columns import conform_schema, project_columns
from duebook.operators.joins import semi_join, lookup, bloom_prefilter
from duebook.rules import COMPANIES
from duebook.schemas import DOCUMENT_KEY, ITEM_EXTRACT
from duebook.sources.tables import Sources

ITEM_KEY = (*DOCUMENT_KEY, "item_el5")
CURRENCY_GROUP_KEY = ("cmpcode", "el5")

_STORED_CURRENCIES = ("doc", "home", "dual")
_FIRST_LINE_COLUMNS = "doclinenum, el1, valuedoc, valuehome, valuedual, ref1, ref2, ref3, ref4, ref5, descr"


def item_lines(lines: DataFrame) -> DataFrame:
    """Filter to receivable lines and add the item key column ``item_el5``, which is null for invoices."""
    return lines.filter(is_receivable_line()).withColumn(
        "item_el5", when(~is_invoice(), col("el5"))
    )


@cache
def _currency_group_columns() -> tuple[Column, ...]:
    return (
        col("cmpcode"),
        col("code").alias("el5"),
        codes.currency_group("grpcodes").alias("grpcode"),
    )


def get_currency_groups(elements: DataFrame) -> DataFrame:
    """Return the currency group (``grpcode``) for each ``CURRENCY_GROUP_KEY`` that has one at any level."""
    element_groups = elements.select(*_currency_group_columns()).filter(
        "grpcode IS NOT NULL"
    )
    return element_groups.groupBy(*CURRENCY_GROUP_KEY).agg(
        F.expr("min(grpcode) AS grpcode")
    )


def join_company(df: DataFrame, companies: DataFrame, how: str) -> DataFrame:
    """Add ``company``, ``homecur`` and ``dualcur`` for in-scope companies. ``COMPANIES`` bounds the broadcast size."""
    in_scope = companies.filter(col("code").isin(*COMPANIES)).withColumnRenamed(
        "code", "company"
    )
    return df.join(broadcast(in_scope), F.expr("cmpcode = company"), how)


def get_lines_of_matching_items(lines: DataFrame, condition: Column) -> DataFrame:
    """Return all ``item_lines`` of items with at least one line matching ``condition``."""
    matching_lines = lines.filter(condition)
    return semi_join(
        bloom_prefilter(lines, matching_lines, DOCUMENT_KEY),
        matching_lines,
        ITEM_KEY,
        nulls_match=True,
    )


@cache
def _status_total_exprs() -> tuple[Column, ...]:
    is_open, is_paid = is_open_line(), is_paid_line()
    return (
        count_if(is_open).alias("open_lines"),
        *(
            money.sum_money(f"value{view}", is_open).alias(f"open_{view}")
            for view in _STORED_CURRENCIES
        ),
        *(
            money.sum_money(f"value{view}", is_paid).alias(f"paid_{view}")
            for view in _STORED_CURRENCIES
        ),
        F.max(when(is_paid, col("moddate"))).alias("last_paid"),
    )


def compute_status_totals(lines: DataFrame) -> DataFrame:
    """Compute open and paid totals per item from ``item_lines``. A sum over no lines is null, not zero."""
    return lines.groupBy(*ITEM_KEY).agg(*_status_total_exprs())


@cache
def _key_hash() -> Column:
    """Hash the item key. Aggregating a struct forces a sort-based aggregate, and numbers sort faster than strings."""
    return xxhash64(*ITEM_KEY).alias("key_hash")


def aggregate_by_element(
    lines: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Compute the status totals and ``lowest_line`` per item and ``el5``.

    If ``condition`` is given, add a ``wanted`` flag that is true when any line in the group matches it.
    """
    lowest_line = F.expr(
        f"min_by(struct({_FIRST_LINE_COLUMNS}), doclinenum) AS lowest_line"
    )
    match_exprs = [] if condition is None else [bool_or(condition).alias("wanted")]
    return (
        lines.groupBy(_key_hash(), *ITEM_KEY, "el5")
        .agg(*_status_total_exprs(), lowest_line, *match_exprs)
        .drop("key_hash")
    )


def combine_elements(element_aggs: DataFrame, currency_groups: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_element`` rows into items. ``first_line`` is null if no element has a currency group."""
    first_line = F.expr(
        "IF(grpcode IS NULL, NULL, struct(lowest_line.*, el5, grpcode))"
    )
    with_groups = lookup(element_aggs, currency_groups, CURRENCY_GROUP_KEY).withColumn(
        "first_line", first_line
    )
    return merge_partial_aggregates(with_groups.drop("lowest_line", "el5", "grpcode"))


def aggregate_items(lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute each item's status totals and its ``first_line``, which is null if no line has a currency group."""
    return combine_elements(aggregate_by_element(lines), get_currency_groups(elements))


def aggregate_grouped_lines(lines: DataFrame) -> DataFrame:
    """Compute the ``aggregate_items`` result in one aggregation, as streaming requires. Lines must have ``grpcode``."""
    first_line = f"min_by(struct({_FIRST_LINE_COLUMNS}, el5, grpcode), IF(grpcode IS NULL, NULL, doclinenum)) AS first_line"
    return lines.groupBy(*ITEM_KEY).agg(*_status_total_exprs(), F.expr(first_line))


def aggregate_matching_items(
    lines: DataFrame, elements: DataFrame, condition: Column
) -> DataFrame:
    """Compute the ``aggregate_items`` result for items with at least one line matching ``condition``.

    A Bloom filter drops most other documents at the scan.
    """
    element_aggs = aggregate_by_element(
        bloom_prefilter(lines, lines.filter(condition), DOCUMENT_KEY), condition
    )
    # Only invoice items span multiple elements, so keep all their elements in case another one matches.
    return combine_elements(
        element_aggs.filter(col("wanted") | is_invoice()), get_currency_groups(elements)
    ).filter("wanted")


@cache
def _merged_total_exprs() -> Mapping[str, Column]:
    sum_columns = [
        f"{status}_{view}" for status in ("open", "paid") for view in _STORED_CURRENCIES
    ]
    merge_exprs = {
        "open_lines": F.sum("open_lines"),
        **{name: money.sum_money(name) for name in sum_columns},
        "last_paid": F.max("last_paid"),
        "first_line": min_by("first_line", "first_line.doclinenum"),
        "wanted": bool_or("wanted"),
    }
    return {name: expr.alias(name) for name, expr in merge_exprs.items()}


def merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge ``aggregate_items`` results for disjoint sets of lines into the result for their union."""
    merge_exprs = _merged_total_exprs()
    by_item = partial_aggs.groupBy(
        _key_hash(), *(name for name in partial_aggs.columns if name not in merge_exprs)
    )
    return by_item.agg(
        *(merge_exprs[name] for name in partial_aggs.columns if name in merge_exprs)
    ).drop("key_hash")


def get_first_lines(lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Return each item's first line and the item attributes derived from it."""
    first_lines = (
        aggregate_items(lines, elements)
        .filter("first_line IS NOT NULL")
        .select(*ITEM_KEY, "first_line.*")
    )
    return first_lines.select(
        *ITEM_KEY, "doclinenum", "el5", "valuedoc", "grpcode"
    ).withColumns(
        {
            "custid": codes.customer_id("el5"),
            "sourcesys": codes.source_system("doccode", "el5"),
            "equivcur": money.equivalent_currency("cmpcode", "grpcode"),
            "has_original": has_original(),
        }
    )


def join_documents(
    df: DataFrame, headers: DataFrame, companies: DataFrame
) -> DataFrame:
    """Join the header and company columns, keeping only rows of posted, in-scope documents."""
    with_headers = lookup(
        df, headers.filter(is_posted() & is_in_scope()), DOCUMENT_KEY, "inner"
    )
    return join_company(with_headers, companies, "inner").drop("company")


def has_amount() -> Column:
    """Check that an aggregated item's first line is non-zero, to exclude placeholders posted by billing systems."""
    return col("first_line.valuedoc") != 0


@cache
def _item_columns(alternate_is_dual: bool) -> Mapping[str, ColumnOrName]:
    has_alternate = isnotnull(money.equivalent_currency("cmpcode", "grpcode"))
    use_dual = lit(True) if alternate_is_dual else col("curdoc") == col("homecur")
    mask = money.original_mask()
    amounts = {
        "orgval": [col(f"value{view}") * mask for view in _STORED_CURRENCIES],
        "openval": [f"open_{view}" for view in _STORED_CURRENCIES],
        "payval": [f"paid_{view}" for view in _STORED_CURRENCIES],
    }
    columns = {
        "cmpcode": "cmpcode",
        "custid": codes.customer_id("el5"),
        "doctype": "doccode",
        "docsubtype": "ref4",
        "docnum": "docnum",
        "sourcesys": codes.source_system("doccode", "el5"),
        "invoiceref": "ref3",
        "glacct": "el1",
        "docdate": "docdate",
        "postdate": "inpdate",
        "cleardate": when(isnull("open_doc"), col("last_paid")),
        "docdesc": "descr",
        "xactref": "ref1",
        "custref": "ref2",
        "extref5": "ref5",
        "doccurr": "curdoc",
        "homecurr": "homecur",
        "altcurr": money.alternate_value(has_alternate, use_dual, "homecur", "dualcur"),
    }
    for prefix, (doc, home, dual) in amounts.items():
        columns[f"{prefix}_doc"] = doc
        columns[f"{prefix}_home"] = home
        columns[f"{prefix}_alt"] = money.alternate_value(
            has_alternate, use_dual, home, dual
        )
        columns[f"{prefix}_norm"] = money.normalized_value(home, dual)
    return columns


def project_item_columns(
    item_aggs: DataFrame, alternate_is_dual: bool = False
) -> DataFrame:
    """Project aggregated items and their documents to the master's columns: three amounts in four currency views.

    The alternate view uses the dual currency for documents issued in the home currency, and the home currency
    otherwise. With ``alternate_is_dual`` it always uses the company's dual currency.
    """
    projected = project_columns(
        item_aggs.select("*", "first_line.*"), _item_columns(alternate_is_dual)
    )
    return conform_schema(projected, ITEM_EXTRACT)


def _get_matching_items(sources: Sources, condition: Column) -> DataFrame:
    """Return items with at least one line matching ``condition``, joined to their documents."""
    lines = item_lines(sources.lines.filter(is_in_scope()))
    item_aggs = aggregate_matching_items(lines, sources.elements, condition).filter(
        has_amount()
    )
    return join_documents(
        item_aggs,
        bloom_prefilter(sources.heads, lines.filter(condition), DOCUMENT_KEY),
        sources.companies,
    )


def extract_items(sources: Sources, document_filter: Column | None = None) -> DataFrame:
    """Extract the current state of all items. ``document_filter`` optionally filters on company and document type."""
    condition = (
        is_in_scope() if document_filter is None else is_in_scope() & document_filter
    )
    item_aggs = aggregate_items(
        item_lines(sources.lines.filter(condition)), sources.elements
    ).filter(has_amount())
    return project_item_columns(
        join_documents(item_aggs, sources.heads.filter(condition), sources.companies)
    )


def extract_invoices(sources: Sources) -> DataFrame:
    return extract_items(sources, is_invoice())


def extract_items_for_documents(sources: Sources, documents: DataFrame) -> DataFrame:
    """Extract the current items of ``documents``, matched on the extracted ``cmpcode``, ``doctype`` and ``docnum``.

    The join is null-safe: a null key column matches every source value that the extract could not parse.
    """
    key_exprs = {
        "named_cmpcode": clean("cmpcode"),
        "named_type": clean("doccode"),
        "named_number": parse_integer("docnum"),
    }
    join_key = list(key_exprs)
    document_keys = documents.select("cmpcode", "doctype", "docnum").toDF(*join_key)

    def filter_to_documents(df: DataFrame) -> DataFrame:
        prefiltered = bloom_prefilter(
            df.filter(is_in_scope()).withColumns(key_exprs), document_keys, join_key
        )
        return semi_join(prefiltered, document_keys, join_key, nulls_match=True).drop(
            *join_key
        )

    item_aggs = aggregate_items(
        filter_to_documents(item_lines(sources.lines)), sources.elements
    ).filter(has_amount())
    return project_item_columns(
        join_documents(item_aggs, filter_to_documents(sources.heads), sources.companies)
    )


def open_items(sources: Sources, today: date) -> DataFrame:
    """Return items that have an open line and were entered before ``today``, so only complete days are included."""
    entered_items = _get_matching_items(sources, is_open_line()).filter(
        col("inpdate") < timestamp(today)
    )
    return project_item_columns(entered_items).withColumn(
        "cleardate", lit(None).cast("timestamp_ntz")
    )


def item_delta(sources: Sources, window: DayWindow) -> DataFrame:
    """Return the current state of items with a line modified in the window, aggregated over all their lines."""
    return project_item_columns(
        _get_matching_items(sources, window.contains("moddate"))
    )


def closed_items(
    sources: Sources, window: DayWindow, alternate_is_dual: bool = True
) -> DataFrame:
    """Return the ``item_delta`` items with no open amount. An item whose open lines net to zero is still open."""
    closed = _get_matching_items(sources, window.contains("moddate")).filter(
        "open_doc IS NULL"
    )
    return project_item_columns(closed, alternate_is_dual)
