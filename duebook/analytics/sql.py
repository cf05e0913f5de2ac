"""DuckDB SQL reference implementations of the reports, used to compute expected results in tests."""

from duebook.customers.sql import REACHABLE
from duebook.enrichment.sql import ITEMS_WITH_DUE_DATES, fiscal_period_lookup
from duebook.ledger.sql import (
    ALL_ITEMS,
    FIRST_LINES,
    ITEM_LINES,
    OPEN_ITEMS,
    net_balances_sql,
)
from duebook.sqltext import (
    DOCUMENT_KEY_SQL,
    INVOICE_TYPES,
    IS_IN_SCOPE,
    IS_RECEIVABLE,
    ITEM_KEY,
    TODAY,
    customer_id,
    listed,
    cast_money,
    sum_or_zero,
)
from duebook.warehouse.sql import UPDATE_WAREHOUSE

_IS_OUTSTANDING = "cleardate IS NULL AND openval_norm IS NOT NULL"

AGING_REPORT = f"""
    SELECT custid, count(*) AS item_count,
        {sum_or_zero("openval_norm", "late <= 0")} AS not_due,
        {sum_or_zero("openval_norm", "late BETWEEN 1 AND 30")} AS days_1_30,
        {sum_or_zero("openval_norm", "late BETWEEN 31 AND 60")} AS days_31_60,
        {sum_or_zero("openval_norm", "late BETWEEN 61 AND 90")} AS days_61_90,
        {sum_or_zero("openval_norm", "late > 90")} AS over_90,
        {sum_or_zero("openval_norm", "late IS NULL")} AS undated,
        {sum_or_zero("openval_norm")} AS total_open
    FROM (SELECT *, {TODAY} - duedate AS late FROM ({ITEMS_WITH_DUE_DATES})) WHERE {_IS_OUTSTANDING} GROUP BY custid"""

COLLECTIONS_WORKLIST = f"""
    SELECT cst, (row_number() OVER (PARTITION BY cst ORDER BY overdue_usd DESC, custid))::INT AS team_rank, late.*
    FROM (
        SELECT custid, {sum_or_zero("openval_norm")} AS overdue_usd, count(*) AS overdue_items, min(duedate) AS oldest_due
        FROM ({ITEMS_WITH_DUE_DATES}) WHERE {_IS_OUTSTANDING} AND duedate < {TODAY} GROUP BY custid
    ) late
    JOIN customer_master USING (custid) WHERE overdue_usd > 0 QUALIFY team_rank <= 10"""

CASH_DUE_BY_PERIOD = f"""
    SELECT cmpcode, doccurr, fiscal_year, fiscal_period, count(*) AS item_count, {sum_or_zero("openval_doc")} AS due_doc,
        {sum_or_zero("openval_doc", f"duedate < {TODAY}")} AS overdue_doc
    FROM (
        SELECT *, {fiscal_period_lookup("year", "duedate")} AS fiscal_year,
            {fiscal_period_lookup("period", "duedate")} AS fiscal_period
        FROM ({ITEMS_WITH_DUE_DATES}) WHERE cleardate IS NULL AND openval_doc IS NOT NULL
    )
    GROUP BY ALL"""

CREDIT_APPLICATION = f"""
    SELECT {ITEM_KEY}, doccurr, docdate, openval_doc,
        {cast_money("greatest(0, least(openval_doc, sum(openval_doc) OVER credits_first))")} AS remaining_doc
    FROM item_master WHERE cleardate IS NULL AND openval_doc != 0
    WINDOW credits_first AS (PARTITION BY cmpcode, custid, doccurr ORDER BY openval_doc > 0, docdate, doctype, docnum)
    QUALIFY openval_doc > 0"""

CREDIT_EXPOSURE = f"""
    SELECT owing.*, creditlim, {cast_money("creditlim - open_usd")} AS headroom, open_usd > creditlim AS over_limit
    FROM (
        SELECT if(starts_with(custid, 'CJN'), custid, custid[1:6]) AS client_id,
            count(DISTINCT custid) AS account_count, {sum_or_zero("openval_norm")} AS open_usd
        FROM item_master WHERE {_IS_OUTSTANDING} GROUP BY client_id
    ) owing
    LEFT JOIN customer_master ON custid = client_id"""

_CUSTOMER_BALANCES = f"""
    SELECT custid, ttmrev, count(openval_norm) AS items, {sum_or_zero("openval_norm")} AS own_usd
    FROM customer_master LEFT JOIN (FROM item_master WHERE {_IS_OUTSTANDING}) USING (custid) GROUP BY ALL"""

FAMILY_EXPOSURE = f"""
    SELECT l1, head.name AS family_name, count(*) AS members, sum(items)::BIGINT AS item_count,
        {sum_or_zero("own_usd")} AS open_usd, {cast_money("sum(member.ttmrev)")} AS revenue
    FROM ({_CUSTOMER_BALANCES}) member JOIN ({UPDATE_WAREHOUSE}) USING (custid)
    LEFT JOIN customer_master head ON head.custid = l1 GROUP BY ALL"""

SUBTREE_EXPOSURE = f"""
    SELECT above AS custid, {sum_or_zero("own_usd", "below.custid = above")} AS own_usd, count(*) AS subtree_size,
        {sum_or_zero("below.own_usd")} AS subtree_usd
    FROM ({_CUSTOMER_BALANCES}) below JOIN ({REACHABLE}) USING (custid) GROUP BY above"""

OPEN_BALANCE_SUMMARY = f"""
    SELECT (3 - bit_count(grouping(cmpcode, sourcesys, doccurr)))::INT AS detail_level, cmpcode, sourcesys, doccurr,
        count(*) AS item_count, count(DISTINCT custid) AS customer_count,
        {sum_or_zero("openval_norm", "openval_norm > 0")} AS debit_usd,
        {sum_or_zero("openval_norm", "openval_norm < 0")} AS credit_usd, {sum_or_zero("openval_norm")} AS net_usd
    FROM ({OPEN_ITEMS}) GROUP BY ROLLUP (cmpcode, sourcesys, doccurr)"""

_PAID_INVOICES = f"""
    SELECT *, (cleardate::DATE - docdate)::INT AS days FROM ({ALL_ITEMS})
    WHERE doctype IN {INVOICE_TYPES} AND orgval_doc > 0 AND custid IS NOT NULL AND days IS NOT NULL"""

CUSTOMER_PAYMENT_DAYS = f"""
    SELECT custid, count(*) AS invoice_count, sum(days)::DOUBLE / count(*) AS mean_days,
        median(days)::DOUBLE AS median_days, max(days) AS max_days,
        (sum(days * orgval_norm) FILTER (orgval_norm > 0))::DOUBLE
            / (sum(orgval_norm) FILTER (orgval_norm > 0))::DOUBLE AS weighted_days
    FROM ({_PAID_INVOICES}) GROUP BY custid"""

PAYMENT_DAYS_QUANTILES = f"""
    SELECT cmpcode, date_trunc('month', docdate)::DATE AS month_start, count(*) AS invoice_count,
        {listed(("50", "90", "99"), "list(days ORDER BY days)[(count(*) * {0} + 99) // 100] AS p{0}_days")}
    FROM ({_PAID_INVOICES}) GROUP BY ALL"""

POSTINGS = f"""
    SELECT line.*, {customer_id("el5")} AS custid, docdate,
        {cast_money("coalesce(if(homecur = 'USD', valuehome, valuedual), 0)")} AS amount_usd
    FROM ledger_lines line JOIN ledger_heads USING ({DOCUMENT_KEY_SQL}) LEFT JOIN ledger_companies ON code = cmpcode
    WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE} AND status = 78 AND custid IS NOT NULL"""

CUSTOMER_RUNNING_BALANCE = f"""
    SELECT {DOCUMENT_KEY_SQL}, doclinenum, custid, docdate, row_number() OVER account AS entry_no, amount_usd,
        {cast_money("sum(amount_usd) OVER account")} AS balance_usd
    FROM ({POSTINGS}) WHERE docdate IS NOT NULL
    WINDOW account AS (PARTITION BY custid ORDER BY docdate, {DOCUMENT_KEY_SQL}, doclinenum)"""

MONTHLY_ROLLFORWARD = f"""
    WITH posted AS MATERIALIZED (
        SELECT *, date_trunc('month', docdate)::DATE AS posted_in FROM ({POSTINGS}) WHERE docdate < {TODAY}
    ),
    months AS (
        SELECT custid, unnest(range(min(posted_in), {TODAY}, INTERVAL 1 MONTH))::DATE AS month_start
        FROM posted GROUP BY custid
    )
    SELECT custid, month_start, {sum_or_zero("amount_usd", "posted_in < month_start")} AS opening,
        {sum_or_zero("amount_usd", f"posted_in = month_start AND doccode IN {INVOICE_TYPES}")} AS invoiced,
        {sum_or_zero("amount_usd", f"posted_in = month_start AND doccode NOT IN {INVOICE_TYPES}")} AS other_moves,
        {sum_or_zero("amount_usd", "posted_in <= month_start")} AS closing,
        if(invoiced > 0, closing::DOUBLE / invoiced::DOUBLE * day(last_day(month_start)), NULL) AS dso
    FROM months JOIN posted USING (custid) GROUP BY custid, month_start"""

# Exact distinct counts, which active_customers_estimate approximates.
ACTIVE_CUSTOMERS = f"""
    WITH changes AS MATERIALIZED (
        SELECT cmpcode, date_trunc('month', moddate)::DATE AS changed_in, {customer_id("el5")} AS custid
        FROM ledger_lines WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE} AND moddate IS NOT NULL AND custid IS NOT NULL
    )
    SELECT cmpcode, month_start, count(*) FILTER (changed_in = month_start) AS line_count,
        count(DISTINCT custid) FILTER (changed_in = month_start) AS month_customers,
        count(DISTINCT custid) AS year_customers
    FROM (SELECT DISTINCT cmpcode, changed_in AS month_start FROM changes) JOIN changes USING (cmpcode)
    WHERE date_diff('month', changed_in, month_start) BETWEEN 0 AND 11 GROUP BY cmpcode, month_start"""

MASTER_DRIFT = f"""
    SELECT {ITEM_KEY},
        CASE WHEN in_master IS NULL THEN 'ledger_only' WHEN in_ledger IS NULL THEN 'master_only'
             WHEN ledger_open IS DISTINCT FROM master_open THEN 'amount_differs' END AS drift,
        ledger_open, master_open
    FROM (
        SELECT {ITEM_KEY}, {cast_money("sum(openval_doc)")} AS ledger_open, true AS in_ledger FROM ({OPEN_ITEMS})
        WHERE doctype IS NOT NULL AND docnum IS NOT NULL AND custid IS NOT NULL GROUP BY {ITEM_KEY}
    )
    FULL JOIN (
        SELECT {ITEM_KEY}, openval_doc AS master_open, true AS in_master FROM item_master
        WHERE cleardate IS NULL AND openval_doc IS NOT NULL
    ) USING ({ITEM_KEY})
    WHERE drift IS NOT NULL"""

BALANCE_RECONCILIATION = f"""
    SELECT custid, {cast_money("coalesce(balance, 0)")} AS net_bal, {cast_money("coalesce(owed, 0)")} AS open_usd,
        coalesce(items, 0) AS item_count, {cast_money("net_bal - open_usd")} AS difference, difference = 0 AS balanced
    FROM (SELECT acct AS custid, net_bal AS balance FROM ({net_balances_sql(2016, 6)}))
    FULL JOIN (SELECT custid, sum(openval_norm) AS owed, count(*) AS items FROM ({OPEN_ITEMS}) GROUP BY custid)
        USING (custid)
    WHERE custid IS NOT NULL"""

DROPPED_RECEIVABLES = f"""
    SELECT cmpcode,
        CASE WHEN NOT ({IS_IN_SCOPE}) THEN 'out_of_scope'
             WHEN has_header IS NULL THEN 'no_header'
             WHEN status IS DISTINCT FROM 78 THEN 'not_posted'
             WHEN code IS NULL THEN 'no_company'
             WHEN inpdate IS NULL OR inpdate >= {TODAY} THEN 'entered_late'
             WHEN first_value IS NULL THEN 'no_valid_group'
             WHEN first_value = 0 THEN 'zero_first_line'
             ELSE 'extracted' END AS outcome,
        count(*) AS line_count, count(DISTINCT (doccode, docnum, part)) AS item_count,
        {cast_money("sum(valuehome)")} AS open_home
    FROM ({ITEM_LINES})
    LEFT JOIN (SELECT *, true AS has_header FROM ledger_heads) USING ({DOCUMENT_KEY_SQL})
    LEFT JOIN (SELECT {DOCUMENT_KEY_SQL}, part, coalesce(valuedoc, 0) AS first_value FROM ({FIRST_LINES}))
        USING ({DOCUMENT_KEY_SQL}, part)
    LEFT JOIN ledger_companies ON code = cmpcode
    WHERE statpay = 84 GROUP BY cmpcode, outcome"""

ASSIGN_FISCAL_PERIODS = f"""
    SELECT * EXCLUDE (inpdate), inpdate::DATE > closedate AS entered_late
    FROM (
        SELECT {DOCUMENT_KEY_SQL}, docdate, inpdate, {fiscal_period_lookup("year", "docdate")} AS fiscal_year,
            {fiscal_period_lookup("period", "docdate")} AS fiscal_period,
            {fiscal_period_lookup("closedate", "docdate")} AS closedate
        FROM ledger_heads
    )"""

FISCAL_CALENDAR_FAULTS = """
    SELECT docdate AS day, if(periods = 0, 'gap', 'overlap') AS fault, count(*) AS document_count
    FROM (
        SELECT docdate,
            (SELECT count(*) FROM fiscal_calendar WHERE startdate <= docdate AND docdate < cutoffdate) AS periods
        FROM ledger_heads WHERE docdate IS NOT NULL
    )
    WHERE periods != 1 GROUP BY ALL"""

_MATCH_LINES = f"""
    SELECT {DOCUMENT_KEY_SQL}, doclinenum, part, matchref, valuehome, max(pay.moddate) AS matched_at
    FROM ledger_paylines pay JOIN ({ITEM_LINES}) USING ({DOCUMENT_KEY_SQL}, doclinenum) WHERE matchref != 0 GROUP BY ALL"""

UNBALANCED_MATCHES = f"""
    SELECT cmpcode, matchref, count(*) AS line_count, count(DISTINCT (doccode, docnum)) AS document_count,
        count(*) - count(valuehome) AS null_values, {sum_or_zero("valuehome")} AS net_home, max(matched_at) AS last_matched
    FROM ({_MATCH_LINES}) GROUP BY cmpcode, matchref HAVING net_home != 0"""

SETTLEMENT_CHAINS = f"""
    WITH RECURSIVE touches AS MATERIALIZED (SELECT DISTINCT {DOCUMENT_KEY_SQL}, part, matchref FROM ({_MATCH_LINES})),
    links AS MATERIALIZED (
        SELECT DISTINCT cmpcode, one.matchref, other.matchref AS linked
        FROM touches one JOIN touches other USING ({DOCUMENT_KEY_SQL}, part)
    ),
    reach(cmpcode, matchref, origin) AS (
        SELECT cmpcode, matchref, matchref FROM links GROUP BY cmpcode, matchref HAVING min(linked) = matchref
        UNION
        SELECT cmpcode, linked, origin FROM reach JOIN links USING (cmpcode, matchref) WHERE linked > origin
    ),
    chains AS (SELECT cmpcode, matchref, min(origin) AS chain_id FROM reach GROUP BY ALL)
    SELECT cmpcode, matchref, chain_id, chain_matches, chain_items
    FROM chains
    JOIN (
        SELECT cmpcode, chain_id, count(DISTINCT matchref) AS chain_matches,
            count(DISTINCT (doccode, docnum, part)) AS chain_items
        FROM chains JOIN touches USING (cmpcode, matchref) GROUP BY ALL
    ) USING (cmpcode, chain_id)"""

RECEIVABLE_ROLL_RATES = f"""
    WITH amounts AS (
        SELECT {DOCUMENT_KEY_SQL}, docdate, statpay, moddate::DATE AS paid_on, if(homecur = 'USD', valuehome, valuedual) AS usd,
            last_day(unnest(generate_series(date_trunc('month', docdate), DATE '2016-05-01', INTERVAL 1 MONTH)))
                AS month_end
        FROM ledger_lines JOIN ledger_heads USING ({DOCUMENT_KEY_SQL}) LEFT JOIN ledger_companies ON code = cmpcode
        WHERE {IS_RECEIVABLE} AND {IS_IN_SCOPE} AND doccode IN {INVOICE_TYPES} AND status = 78
    ),
    balances AS (
        SELECT cmpcode, month_end, month_end - docdate AS age,
            {sum_or_zero("usd", "statpay = 84 OR statpay = 89 AND paid_on > month_end")} AS balance,
            {sum_or_zero("usd", "statpay = 84 OR statpay = 89 AND paid_on > last_day(month_end + 1)")} AS later
        FROM amounts GROUP BY {DOCUMENT_KEY_SQL}, docdate, month_end
    )
    SELECT cmpcode, month_end,
        CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END
            AS age_bucket,
        count(*) AS invoice_count, {sum_or_zero("balance")} AS open_usd, count(*) FILTER (later > 0) AS rolled_count,
        {sum_or_zero("least(later, balance)", "later > 0")} AS rolled_usd, rolled_usd::DOUBLE / open_usd::DOUBLE AS roll_rate
    FROM balances WHERE balance > 0 GROUP BY cmpcode, month_end, age_bucket"""

PAYMENT_ALLOCATIONS = f"""
    WITH queued AS MATERIALIZED (
        SELECT *, sum(abs(net)) OVER side AS high, high - abs(net) AS low,
            coalesce(sum(net) FILTER (net > 0) OVER whole, 0) AS charged,
            coalesce(sum(-net) FILTER (net < 0) OVER whole, 0) AS credited
        FROM (SELECT {DOCUMENT_KEY_SQL}, matchref, sum(valuehome) AS net FROM ({_MATCH_LINES}) GROUP BY ALL HAVING net != 0)
        LEFT JOIN ledger_heads USING ({DOCUMENT_KEY_SQL})
        WINDOW whole AS (PARTITION BY cmpcode, matchref),
            side AS (PARTITION BY cmpcode, matchref, net > 0 ORDER BY docdate NULLS LAST, doccode, docnum)
    )
    SELECT cmpcode, matchref,
        credit.doccode AS credit_doccode, credit.docnum AS credit_docnum, credit.docdate AS credit_docdate,
        charge.doccode AS charge_doccode, charge.docnum AS charge_docnum, charge.docdate AS charge_docdate,
        least(credit.high, charge.high) - greatest(credit.low, charge.low) AS amount_home
    FROM queued credit JOIN queued charge USING (cmpcode, matchref)
    WHERE credit.net < 0 AND charge.net > 0 AND amount_home > 0
    UNION ALL
    SELECT cmpcode, matchref, doccode, docnum, docdate, NULL, NULL, NULL, high - greatest(low, charged)
    FROM queued WHERE net < 0 AND high > charged
    UNION ALL
    SELECT cmpcode, matchref, NULL, NULL, NULL, doccode, docnum, docdate, high - greatest(low, credited)
    FROM queued WHERE net > 0 AND high > credited"""
