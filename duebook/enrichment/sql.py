"""DuckDB SQL reference implementations of the enrichment queries, used by the tests."""

from duebook.ledger.sql import reload_master_sql
from duebook.sqltext import DORMANT_TIMESTAMP_SQL, ITEM_KEY, RUN_TIME, TODAY
from duebook.statements.sql import STATEMENT_TRANSACTIONS

_OLDEST_STATEMENT_DAY = "DATE '2016-01-04'"


def fiscal_period_lookup(column: str, day: str) -> str:
    return f"""(
        SELECT arg_min(fiscal.{column}, (fiscal.year, fiscal.period)) FROM fiscal_calendar fiscal
        WHERE fiscal.startdate <= {day} AND {day} < fiscal.cutoffdate)"""


LAST_ACTIVITY = """
    SELECT custid, max(lastmod) AS lastaract FROM item_master
    WHERE lastmod > TIMESTAMP '2016-06-24 06:00:00' GROUP BY custid"""

STAMP_CUSTOMER_ACTIVITY = f"""
    SELECT custid, coalesce(active.lastaract, stored.lastaract) AS lastaract, lastmod
    FROM customer_master stored LEFT JOIN ({LAST_ACTIVITY}) active USING (custid)"""

REACTIVATE_CUSTOMERS = f"""
    SELECT custid, if(wakes, lastmod, lastaract) AS lastaract, if(wakes, {RUN_TIME}, lastmod) AS lastmod,
        wakes AS reactivated
    FROM (
        SELECT *, coalesce(lastmod = {DORMANT_TIMESTAMP_SQL} AND lastaract > lastmod, false) AS wakes
        FROM ({STAMP_CUSTOMER_ACTIVITY})
    )"""


def _with_accounting_dates(items: str, transactions: str) -> str:
    return f"""
        SELECT item.* REPLACE (
            coalesce(k84acctdate, reported) AS k84acctdate,
            if(k84acctdate IS NULL AND reported IS NOT NULL, {RUN_TIME}, lastmod) AS lastmod
        )
        FROM ({items}) item
        LEFT JOIN (SELECT secid || xactid AS quoted, min(acctdate)::DATE AS reported FROM ({transactions}) GROUP BY 1)
            ON quoted = xactref"""


def _derive_due_dates_sql(items: str, customers: str, oldest_statement_day: str) -> str:
    return f"""
        SELECT * EXCLUDE (terms),
            CASE due_rule WHEN 'month_end' THEN {fiscal_period_lookup("closedate", "docdate")}
                          WHEN 'statement' THEN {fiscal_period_lookup("closedate", "k84acctdate")}
                          WHEN 'old_document' THEN make_date(year(docdate), month(docdate), 28)
                          WHEN 'net_days' THEN docdate + terms END AS derived
        FROM (
            SELECT item.*, terms,
                CASE WHEN known.custid IS NULL THEN 'unknown_customer'
                     WHEN terms IS NULL OR terms = -1 THEN 'no_terms'
                     WHEN terms IN (95, 96, 98) THEN 'month_end'
                     WHEN terms IN (22, 97, 99) AND k84acctdate IS NOT NULL THEN 'statement'
                     WHEN terms IN (22, 97, 99) AND docdate < {oldest_statement_day} THEN 'old_document'
                     WHEN terms IN (22, 97, 99) THEN 'awaiting_statement'
                     ELSE 'net_days' END AS due_rule
            FROM ({items}) item LEFT JOIN ({customers}) known ON known.custid = item.custid
        )"""


def _with_due_dates(
    items: str,
    customers: str = "FROM customer_master",
    oldest_statement_day: str = _OLDEST_STATEMENT_DAY,
) -> str:
    return f"""
        SELECT * EXCLUDE (due_rule, derived) REPLACE (
            coalesce(duedate, derived) AS duedate,
            if(duedate IS NULL AND derived IS NOT NULL, {RUN_TIME}, lastmod) AS lastmod
        )
        FROM ({_derive_due_dates_sql(items, customers, oldest_statement_day)})"""


def enrich_items_sql(items: str, customers: str, statements: str) -> str:
    enriched_items = _with_accounting_dates(items, "FROM statement_master")
    return f"""
        WITH statement_master AS MATERIALIZED ({statements})
        {_with_due_dates(enriched_items, customers, "(SELECT min(acctdate) FROM statement_master)")}"""


ITEMS_WITH_ACCOUNTING_DATES = _with_accounting_dates(
    "FROM item_master", STATEMENT_TRANSACTIONS
)
STAMP_ACCOUNTING_DATES = (
    f"SELECT {ITEM_KEY}, k84acctdate, lastmod FROM ({ITEMS_WITH_ACCOUNTING_DATES})"
)

ITEMS_WITH_DUE_DATES = _with_due_dates("FROM item_master")
DUE_DATES = f"SELECT {ITEM_KEY}, duedate, lastmod FROM ({ITEMS_WITH_DUE_DATES})"

REBUILD_DUE_DATES = f"""
    SELECT {ITEM_KEY}, due_rule, duedate AS old_duedate, coalesce(derived, duedate) AS duedate,
        if(derived IS NULL, lastmod, {RUN_TIME}) AS lastmod
    FROM ({_derive_due_dates_sql("FROM item_master", "FROM customer_master", _OLDEST_STATEMENT_DAY)})"""

_RETAINED_TRANSACTIONS = (
    f"FROM ({STATEMENT_TRANSACTIONS}) WHERE acctdate >= TIMESTAMP '2016-01-01 06:00:00'"
)

ENRICH_MASTERS = f"""
    SELECT {ITEM_KEY}, k84acctdate, duedate, lastmod
    FROM ({enrich_items_sql("FROM item_master", "FROM customer_master", _RETAINED_TRANSACTIONS)})"""

RESYNC_DAYS = _with_due_dates(reload_master_sql(f"{TODAY} - 1"))
