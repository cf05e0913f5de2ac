"""DuckDB reference SQL for the nightly run, used to compute expected results in tests."""

from duebook.customers.sql import LEDGER_CUSTOMERS, REFRESH_CUSTOMERS, UNDATED_OVERLAY
from duebook.enrichment.sql import enrich_items_sql
from duebook.feeds.sql import customer_feed_sql, item_feed_sql, settlement_feed_sql
from duebook.ledger.sql import (
    LAST_WEEKS_SETTLEMENTS,
    NIGHTLY_ITEMS,
    REFRESH_RECEIVABLES,
    initial_settlement_load_sql,
)
from duebook.schemas import CUSTOMER_EXTRACT, ITEM_EXTRACT, SETTLEMENT_EXTRACT
from duebook.sqltext import DORMANT_TIMESTAMP_SQL, RUN_TIME, violations
from duebook.statements.sql import DETAILS, select_initial_statement_load, is_new_file


def _counts(master: str, before_count_sql: str, after_sql: str) -> str:
    return f"""
        SELECT '{master}' AS master, ({before_count_sql})::BIGINT AS rows_before, count(*) AS rows_after,
            count(*) FILTER (lastmod = {RUN_TIME}) AS rows_stamped
        FROM ({after_sql})"""


MASTER_DELTA_LOAD = f"""
    {_counts("items", "SELECT count(*) FROM item_master", REFRESH_RECEIVABLES)}
    UNION ALL {_counts("settlements", "0", initial_settlement_load_sql(RUN_TIME))}
    UNION ALL {_counts("statements", "0", select_initial_statement_load(RUN_TIME))}
    UNION ALL {_counts("customers", "SELECT count(*) FROM customer_master", REFRESH_CUSTOMERS)}"""

_EXTRACTS = {
    "items": violations(NIGHTLY_ITEMS, ITEM_EXTRACT),
    "settlements": violations(LAST_WEEKS_SETTLEMENTS, SETTLEMENT_EXTRACT),
    "ledger_customers": violations(LEDGER_CUSTOMERS, CUSTOMER_EXTRACT),
    "overlay_customers": violations(UNDATED_OVERLAY, CUSTOMER_EXTRACT),
    "statement_transactions": " UNION ALL ".join(
        f"""SELECT 'missing' AS violation, '{name}' AS column_name FROM ({DETAILS})
            WHERE {is_new_file(RUN_TIME)} AND {name} IS NULL"""
        for name in ("secid", "xactid", "rptdate", "acctdate")
    ),
}

LOAD_REJECTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS quarantine, violation, column_name, count(*) AS row_count
        FROM ({violations_sql}) GROUP BY violation, column_name"""
    for name, violations_sql in _EXTRACTS.items()
)

_PREVIOUS_RUN = "TIMESTAMP '2016-06-27 06:00:00'"

HIGH_WATER_MARKS = f"""
    SELECT (SELECT max(postdate) + 1 FROM item_master) AS next_item_day,
        (SELECT max(paydate)::DATE + 1 FROM ({initial_settlement_load_sql(_PREVIOUS_RUN)})) AS next_settlement_day,
        max(acctdate)::DATE AS last_statement_day, min(acctdate)::DATE AS oldest_statement_day
    FROM ({select_initial_statement_load(_PREVIOUS_RUN)})"""

NIGHTLY_RUN = enrich_items_sql(
    REFRESH_RECEIVABLES, REFRESH_CUSTOMERS, select_initial_statement_load(RUN_TIME)
)

_IS_UNSENT = f"lastmod > {_PREVIOUS_RUN}"
_SHOULD_REACTIVATE = f"lastmod = {DORMANT_TIMESTAMP_SQL} AND (lastaract > lastmod OR custid IN (SELECT custid FROM loaded WHERE {_IS_UNSENT}))"

# The expected result after a restart is the feed output of an uninterrupted run.
NIGHTLY_RUN_RESTART = f"""
    WITH loaded AS MATERIALIZED ({REFRESH_RECEIVABLES}),
    customers AS MATERIALIZED ({REFRESH_CUSTOMERS}),
    enriched AS MATERIALIZED ({enrich_items_sql("FROM loaded", "FROM customers", select_initial_statement_load(RUN_TIME))})
    SELECT 'items' AS feed, cmpcode, doctype, docnum, custid, NULL::VARCHAR AS matchref
    FROM ({item_feed_sql(f"FROM enriched WHERE {_IS_UNSENT}")})
    UNION ALL
    SELECT 'settlements', cmpcode, doctype, docnum, custid, matchref
    FROM ({settlement_feed_sql(initial_settlement_load_sql(RUN_TIME))})
    UNION ALL
    SELECT 'customers', NULL, NULL, NULL, custid, NULL
    FROM ({customer_feed_sql(f"FROM customers WHERE {_IS_UNSENT} OR ({_SHOULD_REACTIVATE})")})"""
