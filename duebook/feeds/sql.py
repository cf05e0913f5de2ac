"""DuckDB SQL reference implementations of the feeds and reports, used by the tests."""

from duebook.ledger.sql import REFRESH_SETTLEMENTS
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER, SETTLEMENT_MASTER, Table
from duebook.sqltext import DORMANT_TIMESTAMP_SQL, has_no_delimiters, format_as_text


def _exclude_line_breaks(query: str) -> str:
    return f"SELECT * FROM ({query}) WHERE {has_no_delimiters(['COLUMNS(*)'])}"


def _select_formatted_fields(fields: str, query: str, table: Table) -> str:
    return (
        f"SELECT {fields} FROM ({format_as_text(query, table, '%Y-%m-%d', '%Y-%m-%d')})"
    )


def _feed_sql(fields: str, query: str, table: Table) -> str:
    return _exclude_line_breaks(_select_formatted_fields(fields, query, table))


def _report(query: str, table: Table) -> str:
    return _exclude_line_breaks(
        format_as_text(query, table, "%m/%d/%Y", "%m/%d/%Y %H:%M:%S")
    )


def item_fields_sql(query: str) -> str:
    fields = """
        cmpcode, custid, doctype, docsubtype, docnum, sourcesys, invoiceref, glacct, docdate, postdate,
        k84acctdate AS k84date, cleardate, docdesc, xactref, custref, extref5, doccurr, homecurr,
        altcurr AS dualcurr, 'USD' AS normcurr, orgval_doc, orgval_home, orgval_alt AS orgval_dual, orgval_norm,
        openval_doc, openval_home, openval_alt AS openval_dual, openval_norm"""
    return _select_formatted_fields(fields, query, ITEM_MASTER)


def item_feed_sql(query: str) -> str:
    return _exclude_line_breaks(item_fields_sql(query))


def settlement_feed_sql(query: str) -> str:
    return _feed_sql(
        "cmpcode, doctype, docnum, custid, paydate, matchref, doccurr, payval_doc",
        query,
        SETTLEMENT_MASTER,
    )


def customer_feed_sql(query: str) -> str:
    return _feed_sql(
        "* EXCLUDE (lastaract, lastmod) RENAME (invcurr AS altcurr)",
        query,
        CUSTOMER_MASTER,
    )


FEED_ITEMS = item_feed_sql(
    "FROM item_master WHERE lastmod > TIMESTAMP '2016-06-24 06:00:00'"
)
FEED_SETTLEMENTS = settlement_feed_sql(
    f"FROM ({REFRESH_SETTLEMENTS}) WHERE lastmod > TIMESTAMP '2016-06-29 06:00:00'"
)
FEED_CUSTOMERS = customer_feed_sql(
    "FROM customer_master WHERE lastmod > TIMESTAMP '2016-06-24 06:00:00'"
)
FEED_CUSTOMERS_SINCE = customer_feed_sql(
    f"FROM customer_master WHERE lastmod >= DATE '2016-06-20' AND lastmod > {DORMANT_TIMESTAMP_SQL}"
)

REPORT_OPEN_ITEMS = _report("FROM item_master WHERE cleardate IS NULL", ITEM_MASTER)
REPORT_CUSTOMERS = _report("FROM customer_master", CUSTOMER_MASTER)
