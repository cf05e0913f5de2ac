"""DuckDB reference implementations of the statement queries, used for comparison in tests."""

from duebook.sqltext import (
    DOCUMENT_KEY_SQL,
    INVOICE_TYPES,
    IS_IN_SCOPE,
    IS_RECEIVABLE,
    ITEM_KEY,
    RUN_TIME,
    TODAY,
    trim_to_null,
    parse_integer,
)


def _day(text: str) -> str:
    is_well_formed = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
    return f"if({is_well_formed}, try_strptime({text}, '%Y%m%d'), NULL)"


def _build_file_name(accounting_date: str) -> str:
    return f"strftime({accounting_date} + INTERVAL 1 DAY, 'lik84%m%d.txt')"


def file_name_matches_days(start_date: str, end_date: str) -> str:
    days = f"generate_series(({start_date})::TIMESTAMP, ({end_date})::TIMESTAMP, INTERVAL 1 DAY)"
    return f"string_split(file_path, '/')[-1] IN (SELECT {_build_file_name(f'unnest({days})')})"


LINES = f"""
    SELECT file_path, modified_at, line_no, {trim_to_null("raw")} AS line, line[1:4] AS code,
        if(code = 'AK20', {trim_to_null("line[44:52]")}, NULL) AS xactid
    FROM (
        SELECT file_path, modified_at, unnest(pieces) AS raw, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT *, string_split(file_text, chr(10)) AS pieces FROM statement_files)
    )"""

_LAST_HEADERS = f"""
    SELECT file_path, {parse_integer("line[85:89]", "INT")} AS secid, {_day("line[69:76]")} AS rptdate,
        {_day("line[77:84]")} AS acctdate
    FROM ({LINES}) WHERE code = 'AK10' QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path)"""

DETAILS = f"""
    SELECT file_path, line_no, secid, xactid, rptdate, acctdate, modified_at
    FROM ({LINES}) JOIN ({_LAST_HEADERS}) USING (file_path) WHERE code = 'AK20'"""

COMPLETE_DETAILS = f"SELECT * FROM ({DETAILS}) WHERE COLUMNS(*) IS NOT NULL"


def select_transactions(file_filter: str) -> str:
    return f"""
        SELECT secid, xactid, rptdate, acctdate, file_path FROM ({COMPLETE_DETAILS}) WHERE {file_filter}
        QUALIFY row_number() OVER (PARTITION BY secid, xactid ORDER BY modified_at, file_path) = 1"""


def is_new_file(run_time: str, last_loaded: str = "NULL::TIMESTAMP") -> str:
    cutoff = f"({run_time} - INTERVAL 6 MONTH)"
    start_date = f"if({last_loaded} >= {cutoff}, {last_loaded}, {cutoff})::DATE + 1"
    end_date = f"{run_time}::DATE - if({last_loaded} >= {cutoff}, 0, 1)"
    return f"modified_at BETWEEN {cutoff} AND {run_time} AND {file_name_matches_days(start_date, end_date)}"


def select_new_transactions(run_time: str, last_loaded: str = "NULL::TIMESTAMP") -> str:
    return f"SELECT * EXCLUDE (file_path), {run_time} AS lastmod FROM ({select_transactions(is_new_file(run_time, last_loaded))})"


def select_initial_statement_load(run_time: str) -> str:
    return f"SELECT * FROM ({select_new_transactions(run_time)}) WHERE acctdate >= {run_time} - INTERVAL 6 MONTH"


STATEMENT_TRANSACTIONS = select_transactions("true")

NEW_STATEMENTS = f"""SELECT * FROM ({DETAILS}) WHERE {is_new_file(RUN_TIME, "TIMESTAMP '2016-06-24'")}"""

SELECT_STATEMENT_FILES = f"""
    WITH listing AS (
        SELECT string_split(file_path, '/') AS steps, coalesce(array_to_string(steps[:-2], '/'), '') AS folder,
            steps[-1] AS file_name, if(modified_at < TIMESTAMP '2016-01-01 06:00:00', 'stale', 'selected') AS state
        FROM statement_files
    ),
    expected AS (
        SELECT folder, unnest(range(DATE '2016-01-02', {TODAY}, INTERVAL 1 DAY))::DATE AS acctday
        FROM (SELECT DISTINCT folder FROM listing)
    )
    SELECT folder, acctday, file_name, coalesce(state, 'missing') AS file_state
    FROM (SELECT *, {_build_file_name("acctday")} AS file_name FROM expected) LEFT JOIN listing USING (folder, file_name)"""

STATEMENT_FILE_AUDIT = f"""
    SELECT file_path, headers, details, other_lines, cut_details, repeated_details,
        CASE WHEN filled = 0 THEN 'empty' WHEN headers = 0 THEN 'no_header' WHEN headers > 1 THEN 'many_headers'
             WHEN secid IS NULL OR rptdate IS NULL OR acctdate IS NULL THEN 'bad_header'
             WHEN cut_details > 0 OR repeated_details > 0 THEN 'bad_details' ELSE 'ok' END AS verdict
    FROM (
        SELECT file_path, count(line) AS filled, count(*) FILTER (code = 'AK10') AS headers,
            count(*) FILTER (code = 'AK20') AS details, filled - headers - details AS other_lines,
            details - count(xactid) AS cut_details, count(xactid) - count(DISTINCT xactid) AS repeated_details
        FROM ({LINES}) GROUP BY file_path
    )
    LEFT JOIN ({_LAST_HEADERS}) USING (file_path)"""

MISDATED_STATEMENTS = f"""
    SELECT file_path, modified_at, acctdate::DATE AS acctday,
        CASE WHEN acctdate > modified_at THEN 'after_arrival'
             WHEN NOT ends_with('/' || file_path, '/' || {_build_file_name("acctdate")}) THEN 'not_in_name'
             WHEN modified_at >= acctdate + INTERVAL 2 DAY THEN 'arrived_late' END AS fault
    FROM statement_files JOIN ({_LAST_HEADERS}) USING (file_path) WHERE fault IS NOT NULL"""

STATEMENT_DATE_MISMATCHES = f"""
    SELECT {ITEM_KEY}, acctdate::DATE AS reported_date, k84acctdate,
        (acctdate::DATE - k84acctdate)::INT AS days_apart, count(DISTINCT file_path) AS file_count
    FROM item_master JOIN ({COMPLETE_DETAILS}) ON xactref = secid || xactid
    WHERE acctdate::DATE != k84acctdate GROUP BY ALL"""

_BILLING_DOCUMENTS = f"""
    SELECT DISTINCT {DOCUMENT_KEY_SQL}, {trim_to_null("ref1")} AS billed FROM ledger_lines JOIN ledger_heads USING ({DOCUMENT_KEY_SQL})
    WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE} AND status = 78"""

UNBILLED_TRANSACTIONS = f"""
    SELECT secid, xactid, acctdate, file_path, ({TODAY} - acctdate::DATE)::INT AS age_days
    FROM ({STATEMENT_TRANSACTIONS}) ANTI JOIN ({_BILLING_DOCUMENTS}) ON billed = secid || xactid"""

DOUBLE_BILLED_TRANSACTIONS = f"""
    SELECT secid, xactid, acctdate, count(*) AS document_count,
        count(*) FILTER (doccode IN {INVOICE_TYPES}) AS invoice_count
    FROM ({STATEMENT_TRANSACTIONS}) JOIN ({_BILLING_DOCUMENTS}) ON billed = secid || xactid
    GROUP BY secid, xactid, acctdate HAVING document_count > 1"""
