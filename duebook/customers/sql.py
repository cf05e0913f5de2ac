"""DuckDB SQL reference implementations of the customer queries, used by the tests to verify results."""

from string import ascii_lowercase, ascii_uppercase

from duebook.ledger.sql import CURRENCY_GROUPS
from duebook.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_EXTRACT, TEXT
from duebook.sqltext import (
    RUN_TIME,
    trim_to_null,
    customer_id,
    select_distinct_valid_rows,
    listed,
    cast_money,
    parse_integer,
)


def _in_customer_layout(query: str) -> str:
    """Return SQL that renames, casts and cleans the columns of ``query``, which must be in customer schema order."""
    cast_exprs = (
        (
            f"{trim_to_null(f'{field.name}::VARCHAR')} AS {field.name}"
            if field.type == TEXT
            else f"{field.name}::{field.type.simpleString()} AS {field.name}"
        )
        for field in CUSTOMER_EXTRACT.fields
    )
    return f"SELECT {', '.join(cast_exprs)} FROM ({query}) AS layout({listed(CUSTOMER_EXTRACT.columns)})"


DECODE_ELEMENTS = f"""
    SELECT cmpcode, code, elmlevel, {customer_id("code")} AS custid,
        {trim_to_null("if(starts_with(code, 'CJN') OR code[10:12] = '000', NULL, code[4:9])")} AS parent,
        if(starts_with(terms, 'D'), {parse_integer("terms[2:4]", "INT")}, coalesce(if(terms = '00LL', special, NULL), -1))
            AS terms,
        if(statuses.stored IS NULL, {trim_to_null("elmstat")}, statuses.letter) AS acctstat,
        notes.letter AS bondtype
    FROM ledger_elements
    LEFT JOIN (VALUES ('ACTIVE', NULL), ('CANCEL', 'C'), ('CREDIT HOLD', 'H')) statuses(stored, letter)
        ON statuses.stored = elmstat
    LEFT JOIN (
        VALUES ('Direct Bond without DSL', 'I', 96), ('Direct GST', 'G', 22), ('Self Clear', 'C', NULL),
            ('Open Terms', 'B', NULL), ('Direct Bond', 'D', 22), ('Month End Settlement', 'M', 98)
    ) notes(stored, letter, special) ON notes.stored = crref"""


def _lowest_address(role: str) -> str:
    order_by = listed(
        "add1 add2 add3 add5 add6 country postcode lang".split(), "{0} NULLS FIRST"
    )
    return f"""
        FROM (SELECT cmpcode, code, elmlevel, unnest(addresses, recursive := true) FROM ledger_elements)
        WHERE catagory = '{role}'
        QUALIFY row_number() OVER (PARTITION BY cmpcode, code, elmlevel ORDER BY {order_by}) = 1"""


_CURRENT_ELEMENTS = f"""
    SELECT * FROM (SELECT * EXCLUDE (terms) FROM ledger_elements)
    JOIN ({DECODE_ELEMENTS}) USING (cmpcode, code, elmlevel) JOIN ({CURRENCY_GROUPS}) USING (cmpcode, code)
    WHERE cmpcode IN ('C165', 'C310', 'U125') AND elmlevel = 5 AND deldate IS NULL
        AND starts_with(code, 'C') AND NOT starts_with(code, 'CER')
    QUALIFY row_number() OVER (PARTITION BY custid ORDER BY moddate DESC NULLS FIRST, cmpcode, code) = 1"""

LEDGER_CUSTOMERS = _in_customer_layout(f"""
    SELECT custid, name, bill.add1, bill.add2, bill.add3, bill.add5, bill.add6, bill.country, bill.postcode,
        dateaccopened, terms, if(parent IS NULL, crlim, NULL), NULL, NULL, repcode1, crlimdate, acctstat, statuser,
        bondtype, statmemo, sic, bill.lang, rep.add1, rep.add3, rep.add2, cragency, grpcode, paymentindex, NULL,
        parent, NULL, NULL, NULL
    FROM ({_CURRENT_ELEMENTS})
    LEFT JOIN ({_lowest_address("BILL TO")}) bill USING (cmpcode, code, elmlevel)
    LEFT JOIN ({_lowest_address("SALES REP")}) rep USING (cmpcode, code, elmlevel)""")

_INHERITED_COLUMNS = """
    prev_co_no, sic_code, primary_ccst, cdn_name, cdn_title, us_name, bond_sign_status, inv_currency, credit_code,
    lang_cd"""

OVERLAY_CLIENTS = _in_customer_layout(f"""
    SELECT client_number, client_name, client_address_line_1, client_address_line_2, client_address_line_3,
        client_city, client_province, client_country, client_postal_code, client_start_date,
        {parse_integer("payment_terms", "INT")}, credit_lim_per_client, revenue.roll_12_mth_rev, salesforce_service_id,
        corporate_code, credit_limit_date, NULL, NULL, NULL, {_INHERITED_COLUMNS}, parent_code, NULL, remarks_1, remarks_2
    FROM overlay_clients WHERE revenue IS NOT NULL""")

OVERLAY_ACCOUNTS = _in_customer_layout(f"""
    SELECT client_number || client_account, account.client_name, address_1, address_2, address_3, city, province,
        country, post_code, date_acct_open, {parse_integer("payment_terms", "INT")}, NULL, NULL, salesforce_service_id,
        corporate_code, NULL, account_status, account_type, bond_type, {_INHERITED_COLUMNS}, client_number,
        {parse_integer("remitto_add", "INT")}, NULL, NULL
    FROM overlay_accounts account JOIN overlay_clients USING (client_number)""")

OVERLAY_CUSTOMERS = f"{OVERLAY_CLIENTS} UNION ALL {OVERLAY_ACCOUNTS}"

CAPPED_CUSTOMER_EXTRACT = f"""
    SELECT row_number() OVER (ORDER BY custid NULLS LAST) AS row_no, * FROM ({LEDGER_CUSTOMERS})
    QUALIFY row_no <= 500"""

UNDATED_OVERLAY = f"SELECT * REPLACE (NULL::DATE AS createdate, NULL::DATE AS crlimdate) FROM ({OVERLAY_CUSTOMERS})"
_SOURCE_CTES = f"""
    WITH base AS MATERIALIZED ({select_distinct_valid_rows(LEDGER_CUSTOMERS, CUSTOMER_EXTRACT)}),
    other AS MATERIALIZED ({select_distinct_valid_rows(UNDATED_OVERLAY, CUSTOMER_EXTRACT)})"""

MERGE_CUSTOMERS = f"""
    {_SOURCE_CTES}
    SELECT * REPLACE (coalesce(terms, -1) AS terms)
    FROM (FROM other SEMI JOIN base USING (custid) UNION ALL FROM base ANTI JOIN other USING (custid))"""

MERGE_CUSTOMERS_BY_FIELD = f"""
    {_SOURCE_CTES}
    SELECT * REPLACE (coalesce(terms, -1) AS terms)
    FROM (
        SELECT custid, {listed(CUSTOMER_ATTRIBUTES, "coalesce(other.{0}, base.{0}) AS {0}")}
        FROM base LEFT JOIN other USING (custid)
    )"""

_ATTRIBUTE_CONFLICTS_TEMPLATE = """
    SELECT '{0}' AS attribute, count(*) FILTER (base.{0} = other.{0}) AS agree,
        count(*) FILTER (base.{0} != other.{0}) AS conflict,
        count(base.{0}) FILTER (other.{0} IS NULL) AS ledger_only,
        count(other.{0}) FILTER (base.{0} IS NULL) AS overlay_only,
        count(*) FILTER (coalesce(base.{0}, other.{0}) IS NULL) AS both_null
    FROM base JOIN other USING (custid)"""

CUSTOMER_SOURCE_CONFLICTS = _SOURCE_CTES + listed(
    CUSTOMER_ATTRIBUTES, _ATTRIBUTE_CONFLICTS_TEMPLATE, " UNION ALL "
)

_CHANGED_COLUMNS = listed(
    CUSTOMER_ATTRIBUTES, "if(stored.{0} IS DISTINCT FROM fresh.{0}, '{0}', NULL)"
)

DIFF_CUSTOMERS = f"""
    WITH fresh AS MATERIALIZED ({MERGE_CUSTOMERS}),
    stored AS (SELECT * EXCLUDE (lastaract, lastmod) FROM customer_master),
    paired AS (SELECT fresh.*, concat_ws(',', {_CHANGED_COLUMNS}) AS differing FROM fresh JOIN stored USING (custid))
    SELECT * EXCLUDE (differing), if(differing = '', 'identical', 'changed') AS flag,
        nullif(differing, '') AS changed_columns
    FROM paired
    UNION ALL SELECT *, 'new', NULL FROM fresh ANTI JOIN stored USING (custid)
    UNION ALL SELECT *, 'deleted', NULL FROM stored ANTI JOIN fresh USING (custid)"""


def _ancestors_sql(customers_sql: str) -> str:
    joins = " ".join(
        f"LEFT JOIN nodes n{level} ON n{level}.custid = n{level - 1}.parent"
        for level in range(1, 6)
    )
    return f"""
        WITH nodes AS MATERIALIZED ({customers_sql})
        SELECT n0.custid, {listed("12345", "n{0}.custid AS h{0}")} FROM nodes n0 {joins}"""


def _cycles_sql(customers_sql: str) -> str:
    path = "[custid, h1, h2, h3, h4, h5]"
    return f"SELECT * FROM ({_ancestors_sql(customers_sql)}) WHERE list_unique({path}) < list_count({path})"


def _repair_hierarchy_sql(customers_sql: str) -> str:
    return f"""
        WITH given AS MATERIALIZED ({customers_sql}),
        linked AS MATERIALIZED (
            SELECT child.custid, child.parent AS old_parent, nullif(known.custid, child.custid) AS parent,
                CASE WHEN child.parent = child.custid THEN 'self'
                     WHEN child.parent IS NOT NULL AND known.custid IS NULL THEN 'missing' END AS fault
            FROM given child LEFT JOIN given known ON known.custid = child.parent
        )
        SELECT custid, old_parent, if(h1 IS NULL, parent, NULL) AS parent,
            coalesce(fault, if(h1 IS NULL, 'none', 'cycle')) AS action
        FROM linked LEFT JOIN (FROM ({_cycles_sql("FROM linked")}) WHERE length(custid) <= 6) USING (custid)"""


def flatten_hierarchy_sql(levels: int) -> str:
    return f"""
        WITH links AS (SELECT custid, nullif(parent, custid) AS parent FROM customer_master),
        ancestors AS (
            SELECT own.custid, own.parent, up1.parent AS gparent, up2.parent AS ggparent, up3.parent AS gggparent,
                [own.custid, own.parent, up1.parent, up2.parent, up3.parent] AS upward,
                list_reverse(upward[: least(list_count(upward), {levels})]) AS path
            FROM links own
            LEFT JOIN links up1 ON up1.custid = own.parent
            LEFT JOIN links up2 ON up2.custid = up1.parent
            LEFT JOIN links up3 ON up3.custid = up2.parent
        )
        SELECT * EXCLUDE (upward, path), {listed("12345", "path[{0}] AS l{0}")} FROM ancestors"""


FLATTEN_HIERARCHY = (
    f"SELECT custid, l1, l2, l3, l4, l5 FROM ({flatten_hierarchy_sql(5)})"
)

ORPHAN_ROWS = """
    SELECT custid, name, cst, parent FROM customer_master WHERE parent NOT IN (SELECT custid FROM customer_master)"""

ANCESTOR_CHAIN = _ancestors_sql("FROM customer_master")
HIERARCHY_CYCLES = _cycles_sql("FROM customer_master")
CLEAN_HIERARCHY = _repair_hierarchy_sql("FROM customer_master")

REFRESH_CUSTOMERS = f"""
    WITH merged AS MATERIALIZED (SELECT * EXCLUDE (flag, changed_columns) FROM ({DIFF_CUSTOMERS})),
    fresh AS (
        SELECT merged.* REPLACE (repaired.parent AS parent)
        FROM merged JOIN ({_repair_hierarchy_sql("FROM merged")}) repaired USING (custid)
    )
    SELECT fresh.*, lastaract,
        if(stored.custid IS NULL OR concat({_CHANGED_COLUMNS}) != '', {RUN_TIME}, lastmod) AS lastmod
    FROM fresh LEFT JOIN customer_master stored ON stored.custid = fresh.custid"""

# Transitive closure of the hierarchy: each customer paired with itself and all of its ancestors.
REACHABLE = """
    WITH RECURSIVE reach(custid, above) AS (
        SELECT custid, custid FROM customer_master
        UNION
        SELECT reach.custid, up.custid
        FROM reach JOIN customer_master here ON here.custid = reach.above
        JOIN customer_master up ON up.custid = here.parent
    )
    SELECT * FROM reach"""

HIERARCHY_ROOTS = f"""
    WITH tops AS (
        SELECT custid AS top FROM customer_master
        WHERE parent IS NULL OR parent = custid OR parent NOT IN (SELECT custid FROM customer_master)
    )
    SELECT custid, max(top) AS root_id, if(max(top) IS NULL, NULL, count(*) - 1)::INT AS depth,
        max(top) IS NULL AS unrooted
    FROM ({REACHABLE}) LEFT JOIN tops ON top = above GROUP BY custid"""

HIERARCHY_RINGS = f"""
    SELECT member.custid, member.parent, min(above) AS ring_id, count(*) AS ring_size
    FROM customer_master member JOIN ({REACHABLE}) reach ON reach.custid = member.parent
    GROUP BY member.custid, member.parent HAVING bool_or(above = member.custid)"""


def _round_half_even(amount: str, decimals: int) -> str:
    is_half = f"abs({amount} * {10**decimals} % 1) = 0.5"
    return cast_money(
        f"if({is_half}, round({amount} * 0.5, {decimals}) * 2, round({amount}, {decimals}))"
    )


EXPORT_OVERLAY = f"""
    SELECT * EXCLUDE (createdate, crlimdate)
        REPLACE ({_round_half_even("creditlim", 0)} AS creditlim, {_round_half_even("ttmrev", 1)} AS ttmrev)
    FROM ({OVERLAY_CUSTOMERS})"""


def _normalize_text(column: str) -> str:
    lowercased = f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return rf"nullif(regexp_replace({lowercased}, '[^a-z0-9\x80-\x{{10FFFF}}]', '', 'g'), '') AS {column}"


def _to_single_byte_chars(column: str) -> str:
    """Map the multibyte characters of both names to uppercase ASCII, because DuckDB measures edit distance in bytes."""
    multibyte_chars = "array_to_string(list_sort(list_distinct(regexp_extract_all(one.name || other.name, '[^a-z0-9]'))), '')"
    return f"translate({column}, coalesce({multibyte_chars}, ''), '{ascii_uppercase}')"


DUPLICATE_CUSTOMERS = f"""
    WITH RECURSIVE clients AS MATERIALIZED (
        SELECT custid, lastaract, {", ".join(map(_normalize_text, ["name", "add1", "city", "postcode"]))}
        FROM customer_master WHERE length(custid) = 6 OR starts_with(custid, 'CJN')
    ),
    links AS MATERIALIZED (
        SELECT one.custid, other.custid AS partner FROM clients one JOIN clients other USING (add1, postcode)
        UNION
        SELECT one.custid, other.custid FROM clients one JOIN clients other USING (city)
        WHERE levenshtein({_to_single_byte_chars("one.name")}, {_to_single_byte_chars("other.name")}) <= 2
    ),
    reach(origin, custid) AS (FROM links UNION SELECT origin, partner FROM reach JOIN links USING (custid))
    SELECT origin AS custid, first(reach.custid ORDER BY lastaract DESC NULLS LAST, reach.custid) AS survivor_id,
        count(*) AS group_size, (SELECT count(*) - 1 FROM links WHERE links.custid = origin) AS link_count
    FROM reach JOIN clients USING (custid) GROUP BY origin HAVING group_size > 1"""
