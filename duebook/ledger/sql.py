"""DuckDB SQL reference implementations of the ledger queries, used to compute expected results in tests."""

from duebook.schemas import ITEM_EXTRACT, SETTLEMENT_EXTRACT
from duebook.sqltext import (
    DOCUMENT_KEY_SQL,
    INVOICE_TYPES,
    IS_IN_SCOPE,
    IS_RECEIVABLE,
    ITEM_KEY,
    RUN_TIME,
    TODAY,
    trim_to_null,
    customer_id,
    select_distinct_valid_rows,
    listed,
    cast_money,
    parse_integer,
    violations,
)

ITEM_LINES = f"""
    SELECT *, if(doccode IN {INVOICE_TYPES}, NULL, el5) AS item_el5, coalesce('=' || item_el5, '') AS part
    FROM ledger_lines WHERE {IS_RECEIVABLE}"""

CURRENCY_GROUPS = """
    SELECT cmpcode, code, min(grpcode) AS grpcode
    FROM (SELECT cmpcode, code, unnest(grpcodes) AS grpcode FROM ledger_elements)
    WHERE grpcode IN ('CAD', 'USD', 'USE') GROUP BY ALL"""

_TOTALS = f"""
    SELECT {DOCUMENT_KEY_SQL}, item_el5, part, count(*) FILTER (statpay = 84) AS open_lines,
        {listed(("doc", "home", "dual"), cast_money("sum(value{0}) FILTER (statpay = 84)") + " AS open_{0}")},
        {listed(("doc", "home", "dual"), cast_money("sum(value{0}) FILTER (statpay = 89)") + " AS paid_{0}")},
        max(moddate) FILTER (statpay = 89) AS last_paid
    FROM ({ITEM_LINES}) GROUP BY {DOCUMENT_KEY_SQL}, item_el5, part"""

ITEM_STATUS_TOTALS = f"SELECT * EXCLUDE (part) FROM ({_TOTALS})"

FIRST_LINES = f"""
    SELECT line.*, grpcode, {customer_id("el5")} AS custid,
        if(doccode IN {INVOICE_TYPES}, coalesce(billing.label, 'Unknown'), 'CODA') AS sourcesys,
        if(starts_with(line.cmpcode, 'U'), if(grpcode = 'CAD', 'CAD', NULL), if(grpcode = 'USE', 'USD', NULL))
            AS equivcur,
        doccode IN {INVOICE_TYPES} OR doccode = 'K84 GST CDN' OR starts_with(doccode, 'AR ') AS has_original
    FROM ({ITEM_LINES}) line
    JOIN ({CURRENCY_GROUPS}) valid ON valid.cmpcode = line.cmpcode AND valid.code = line.el5
    LEFT JOIN (
        VALUES ('CLO', 'LOCUS'), ('CAL', 'Alliance'), ('CSB', 'SmartBorder'), ('CJN', 'Jensen'), ('CAS', 'AS400')
    ) billing(prefix, label) ON billing.prefix = el5[1:3]
    QUALIFY doclinenum = min(doclinenum) OVER (PARTITION BY line.cmpcode, doccode, docnum, part)"""

FIRST_POSTING_LINES = f"""
    SELECT {DOCUMENT_KEY_SQL}, item_el5, doclinenum, el5, valuedoc, grpcode, custid, sourcesys, equivcur, has_original
    FROM ({FIRST_LINES})"""


def _currency_amounts_sql(
    output_prefix: str, source_prefix: str, factor: str = "1"
) -> str:
    view_exprs = {
        "doc": f"{source_prefix}doc",
        "home": f"{source_prefix}home",
        "alt": f"CASE alternate WHEN 'home' THEN {source_prefix}home WHEN 'dual' THEN {source_prefix}dual END",
        "norm": f"if(homecur = 'USD', {source_prefix}home, {source_prefix}dual)",
    }
    return ", ".join(
        f"{cast_money(f'{expr} * {factor}')} AS {output_prefix}_{view}"
        for view, expr in view_exprs.items()
    )


def _items_sql(
    line_filter: str, item_filter: str = "true", use_dual: str = "curdoc = homecur"
) -> str:
    return f"""
        SELECT cmpcode, custid, {trim_to_null("doccode")} AS doctype, {trim_to_null("ref4")} AS docsubtype,
            {parse_integer("docnum")} AS docnum, sourcesys, {trim_to_null("ref3")} AS invoiceref, el1::BIGINT AS glacct,
            docdate, inpdate::DATE AS postdate, if(open_doc IS NULL, last_paid, NULL) AS cleardate,
            {trim_to_null("descr")} AS docdesc, {trim_to_null("ref1")} AS xactref, {trim_to_null("ref2")} AS custref,
            {trim_to_null("ref5")} AS extref5, {trim_to_null("curdoc")} AS doccurr, {trim_to_null("homecur")} AS homecurr,
            {trim_to_null("CASE alternate WHEN 'home' THEN homecur WHEN 'dual' THEN dualcur END")} AS altcurr,
            {_currency_amounts_sql("orgval", "value", "has_original::TINYINT")},
            {_currency_amounts_sql("openval", "open_")},
            {_currency_amounts_sql("payval", "paid_")}
        FROM (
            SELECT *, if(equivcur IS NULL, NULL, if({use_dual}, 'dual', 'home')) AS alternate
            FROM ({FIRST_LINES}) first_line
            JOIN ({_TOTALS}) USING ({DOCUMENT_KEY_SQL}, part)
            JOIN (SELECT DISTINCT {DOCUMENT_KEY_SQL}, part FROM ({ITEM_LINES}) WHERE {line_filter}) USING ({DOCUMENT_KEY_SQL}, part)
            JOIN ledger_heads USING ({DOCUMENT_KEY_SQL})
            JOIN ledger_companies ON code = first_line.cmpcode
        )
        WHERE status = 78 AND valuedoc != 0 AND {IS_IN_SCOPE} AND {item_filter}"""


def _changed_between(start: str, end: str) -> str:
    return f"moddate >= {start} AND moddate < {end}"


ALL_ITEMS = _items_sql("true")

OPEN_ITEMS = f"""
    SELECT * REPLACE (NULL::TIMESTAMP AS cleardate) FROM ({_items_sql("statpay = 84", f"inpdate < {TODAY}")})"""

ITEM_DELTA = _items_sql(_changed_between("DATE '2016-06-01'", TODAY))


def _closed_items_sql(start: str, end: str) -> str:
    return _items_sql(_changed_between(start, end), "open_doc IS NULL", use_dual="true")


CLOSED_ITEMS = _closed_items_sql("DATE '2016-05-01'", "DATE '2016-06-01'")

CHANGED_ITEM_LINES = f"""
    SELECT {DOCUMENT_KEY_SQL}, doclinenum, el1, el5, statpay, valuedoc, valuehome, valuedual, moddate,
        coalesce(moddate::DATE BETWEEN DATE '2016-06-20' AND DATE '2016-06-26', false) AS in_window
    FROM ({ITEM_LINES}) QUALIFY bool_or(in_window) OVER (PARTITION BY {DOCUMENT_KEY_SQL}, part)"""

VALIDATE_ITEM_EXTRACT = violations(ITEM_DELTA, ITEM_EXTRACT)


def _settlements_sql(date_filter: str) -> str:
    return f"""
        SELECT cmpcode, {trim_to_null("doccode")} AS doctype, {parse_integer("stored_number")} AS docnum, custid, paydate,
            matchref, {trim_to_null("curdoc")} AS doccurr, {cast_money("sum(valuedoc)")} AS payval_doc
        FROM (
            SELECT cmpcode, doccode, docnum AS stored_number, {customer_id("el5")} AS custid, matchref, curdoc,
                pay.moddate::DATE::TIMESTAMP AS paydate, valuedoc
            FROM (FROM ledger_paylines WHERE matchref != 0 AND {date_filter}) pay
            JOIN ledger_lines USING ({DOCUMENT_KEY_SQL}, doclinenum) JOIN ledger_heads USING ({DOCUMENT_KEY_SQL})
            WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE}
        )
        GROUP BY cmpcode, doccode, stored_number, custid, paydate, matchref, curdoc"""


ALL_SETTLEMENTS = _settlements_sql("moddate IS NOT NULL")
SETTLEMENTS_DAYS = _settlements_sql(_changed_between("DATE '2016-06-01'", TODAY))
LAST_WEEKS_SETTLEMENTS = _settlements_sql(_changed_between(f"{TODAY} - 7", TODAY))
SETTLEMENTS_RANGE = f"""
    SELECT * RENAME (doctype AS doccode)
    FROM ({_settlements_sql("moddate::DATE BETWEEN DATE '2016-01-01' AND DATE '2016-03-31'")})"""


def net_balances_sql(year: int, period: int) -> str:
    return f"""
        SELECT {year} AS bal_yr, {period} AS bal_period, {customer_id("el5")} AS acct, curcode,
            {cast_money("sum(full_value)")} AS net_bal
        FROM ledger_balances
        WHERE yr = {year} AND period <= {period} AND balcode = 'ACTUAL' AND repbasis = 0 AND curcode = 'USD'
            AND cmpcode IN ('C165', 'C310', 'U125') AND el1 IN ('112111', '112121') AND starts_with(el5, 'C')
        GROUP BY acct, curcode"""


NET_BALANCES = net_balances_sql(2016, 5)


def _master_rows_sql(extract_sql: str) -> str:
    return f"""
        SELECT *, NULL::DATE AS k84acctdate, NULL::DATE AS duedate, {RUN_TIME} AS lastmod
        FROM ({select_distinct_valid_rows(extract_sql, ITEM_EXTRACT)})"""


def _upsert_items_sql(target_sql: str, extract_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (is_new)
        FROM (SELECT *, false AS is_new FROM ({target_sql}) UNION ALL SELECT *, true FROM ({_master_rows_sql(extract_sql)}))
        QUALIFY is_new = max(is_new) OVER (PARTITION BY {ITEM_KEY})"""


def reload_master_sql(start: str) -> str:
    return _upsert_items_sql(
        "FROM item_master", _items_sql(_changed_between(start, TODAY))
    )


_IS_RETAINED = f"coalesce(cleardate >= {RUN_TIME} - INTERVAL 7 DAY, true)"

APPLY_RETENTION = f"SELECT * FROM item_master WHERE {_IS_RETAINED}"

NIGHTLY_ITEMS = _items_sql(
    _changed_between("(SELECT max(postdate) + 1 FROM item_master)", TODAY)
)
REFRESH_RECEIVABLES = f"SELECT * FROM ({_upsert_items_sql('FROM item_master', NIGHTLY_ITEMS)}) WHERE {_IS_RETAINED}"

REBUILD_RECEIVABLES = _upsert_items_sql(
    _master_rows_sql(OPEN_ITEMS), _closed_items_sql(f"{TODAY} - 7", TODAY)
)

_ALT_CURRENCY_COLUMNS = ("altcurr", "orgval_alt", "openval_alt", "payval_alt")

REPAIR_ALT_AMOUNTS = f"""
    SELECT {ITEM_KEY}, {listed(_ALT_CURRENCY_COLUMNS, "if(fix.altcurr IS NULL, item.{0}, fix.{0}) AS {0}")},
        if(fix.altcurr IS NULL, lastmod, {RUN_TIME}) AS lastmod
    FROM item_master item
    LEFT JOIN (
        FROM (SELECT DISTINCT * FROM ({OPEN_ITEMS}) WHERE altcurr IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY {ITEM_KEY}) = 1
    ) fix USING ({ITEM_KEY})"""


def new_settlements_sql(start: str, run_time: str) -> str:
    extract_sql = _settlements_sql(_changed_between(start, f"{run_time}::DATE"))
    return f"""
        SELECT {listed(SETTLEMENT_EXTRACT.columns)}, {run_time} AS lastmod
        FROM ({select_distinct_valid_rows(extract_sql, SETTLEMENT_EXTRACT)})"""


def initial_settlement_load_sql(run_time: str) -> str:
    return f"""
        SELECT * FROM ({new_settlements_sql(f"{run_time}::DATE - 7", run_time)})
        WHERE paydate >= {run_time} - INTERVAL 7 DAY"""


REFRESH_SETTLEMENTS = f"""
    WITH first_night AS MATERIALIZED ({initial_settlement_load_sql("TIMESTAMP '2016-06-29 06:00:00'")}),
    both_nights AS (
        FROM first_night UNION ALL
        {new_settlements_sql(f"(SELECT coalesce(max(paydate)::DATE + 1, {TODAY} - 7) FROM first_night)", RUN_TIME)}
    )
    SELECT * FROM both_nights
    QUALIFY lastmod = min(lastmod) OVER (PARTITION BY {ITEM_KEY}, matchref)
        AND paydate >= {RUN_TIME} - INTERVAL 7 DAY"""

REVALUE_RECEIVABLES = f"""
    WITH abroad AS MATERIALIZED (
        FROM ledger_lines JOIN ledger_heads USING ({DOCUMENT_KEY_SQL}) JOIN ledger_companies ON code = cmpcode
        WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE} AND status = 78 AND docdate IS NOT NULL AND curdoc != homecur
    ),
    rates AS (
        SELECT curdoc, homecur, docdate AS rate_date, (100 * sum(valuedoc))::HUGEINT AS cents,
            ((100 * sum(valuehome))::HUGEINT * 2000000 + cents) // (2 * cents) AS millionths
        FROM abroad WHERE doccode IN {INVOICE_TYPES} AND valuedoc > 0 AND valuehome > 0
        GROUP BY curdoc, homecur, docdate
    ),
    unpaid AS (
        SELECT {DOCUMENT_KEY_SQL}, last_day(month) AS month_end, curdoc, homecur,
            sum(valuedoc) AS open_doc, coalesce(sum(valuehome), 0) AS booked_home
        FROM abroad, generate_series(date_trunc('month', docdate), DATE '2016-06-01', INTERVAL 1 MONTH) months(month)
        WHERE statpay = 84 OR (statpay = 89 AND moddate::DATE > last_day(month))
        GROUP BY ALL HAVING open_doc != 0
    )
    SELECT unpaid.*, rate_date, millionths::DECIMAL(28, 0) * 0.000001 AS rate,
        round(open_doc * rate, 2) - booked_home AS gain_home
    FROM unpaid ASOF LEFT JOIN rates
        ON unpaid.curdoc = rates.curdoc AND unpaid.homecur = rates.homecur AND month_end >= rate_date"""
