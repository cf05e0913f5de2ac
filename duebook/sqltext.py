"""Helpers for building the DuckDB queries in each package's ``sql`` module.

Those queries are Spark-free reference implementations of the built-in queries with their default
parameters. The tests compare the two. No job depends on them.
"""

from collections.abc import Iterable

from duebook.schemas import DATE, MONEY, TEXT, TIMESTAMP, Table

RUN_TIME = "TIMESTAMP '2016-07-01 06:00:00'"
TODAY = "DATE '2016-07-01'"
DORMANT_TIMESTAMP_SQL = "TIMESTAMP '2013-12-31 00:00:00'"

IS_RECEIVABLE = "el1 IN ('112111', '112121') AND matchlevel = 5"
IS_IN_SCOPE = "cmpcode IN ('C165', 'C310', 'U125') AND doccode != 'DISPERSE' AND NOT starts_with(doccode, 'YB')"
INVOICE_TYPES = "('SALE-INV-CDN', 'SALE-INV-USD')"

DOCUMENT_KEY_SQL = "cmpcode, doccode, docnum"
ITEM_KEY = "cmpcode, doctype, docnum, custid"


def listed(names: Iterable[str], template: str = "{0}", separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def trim_to_null(text: str) -> str:
    return (
        rf"nullif(regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def parse_integer(text: str, integer_type: str = "BIGINT") -> str:
    return f"try_cast(regexp_extract({trim_to_null(text)}, '^-?[0-9]+$') AS {integer_type})"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(20, 2))"


def sum_or_zero(amount: str, where: str = "true") -> str:
    """Build a sum expression that returns 0 instead of null when there are no values."""
    return cast_money(f"coalesce(sum({amount}) FILTER ({where}), 0)")


def customer_id(code: str) -> str:
    return trim_to_null(
        f"if(starts_with({code}, 'CJN'), {code}, {code}[4 : if({code}[10:12] = '000', 9, 12)])"
    )


def select_distinct_valid_rows(query: str, table: Table) -> str:
    """Select the distinct rows of ``query`` that satisfy the table's constraints."""
    conditions = [
        f"{field.name} IS NOT NULL" for field in table.fields if field.required
    ]
    conditions += [
        f"coalesce(length({field.name}), 0) <= {field.width}"
        for field in table.fields
        if field.width
    ]
    return f"""
        SELECT * FROM (SELECT DISTINCT * FROM ({query}))
        QUALIFY count(*) OVER (PARTITION BY {listed(table.key)}) = 1 AND {" AND ".join(conditions)}"""


def violations(query: str, table: Table) -> str:
    """Select the key of each distinct row of ``query``, once per table constraint that it violates."""
    key = listed(table.key)
    checks = [
        f"""SELECT {key}, 'repeated_key' AS violation, NULL::VARCHAR AS column_name,
                count(*) OVER (PARTITION BY {key}) AS found
            FROM checked WHERE {listed(table.key, "{0} IS NOT NULL", " AND ")} QUALIFY found > 1"""
    ]
    for field in table.fields:
        name, length = field.name, f"length({field.name})"
        if field.required:
            checks.append(
                f"SELECT {key}, 'missing', '{name}', NULL FROM checked WHERE {name} IS NULL"
            )
        if field.width:
            checks.append(
                f"SELECT {key}, 'too_wide', '{name}', {length} FROM checked WHERE {length} > {field.width}"
            )
    return f"WITH checked AS MATERIALIZED (SELECT DISTINCT * FROM ({query})) {' UNION ALL '.join(checks)}"


def has_no_delimiters(columns: Iterable[str]) -> str:
    return rf"NOT regexp_matches(concat({listed(columns)}), '[|\r\n]')"


def format_as_text(
    query: str, table: Table, date_format: str, timestamp_format: str
) -> str:
    """Select the table's columns from ``query``, formatted as strings for a feed or report."""
    templates = {
        TEXT: trim_to_null("{0}"),
        MONEY: r"regexp_replace({0}::VARCHAR, '\.00$|0$', '')",
        DATE: f"strftime({{0}}, '{date_format}')",
        TIMESTAMP: f"strftime({{0}}, '{timestamp_format}')",
    }
    fields = (
        f"{templates.get(field.type, '{0}::VARCHAR').format(field.name)} AS {field.name}"
        for field in table.fields
    )
    return f"SELECT {', '.join(fields)} FROM ({query})"
