"""Predicates on ledger documents and their lines. All use simple comparisons to allow predicate pushdown."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col

from duebook import rules


@cache
def is_receivable_line() -> Column:
    return col("el1").isin(*rules.RECEIVABLE_ACCOUNTS) & (
        col("matchlevel") == rules.CUSTOMER_LEVEL
    )


@cache
def is_open_line() -> Column:
    return col("statpay") == rules.OPEN


@cache
def is_paid_line() -> Column:
    return col("statpay") == rules.PAID


@cache
def is_posted() -> Column:
    return col("status") == rules.POSTED


@cache
def is_in_scope() -> Column:
    """Match documents of the reporting companies, excluding dispersals and year-end entries."""
    doccode = col("doccode")
    return (
        col("cmpcode").isin(*rules.COMPANIES)
        & (doccode != rules.DISPERSAL_TYPE)
        & ~doccode.startswith(rules.YEAR_END_TYPE_PREFIX)
    )


@cache
def is_invoice(doccode: str = "doccode") -> Column:
    return col(doccode).isin(*rules.INVOICE_TYPES)


@cache
def has_original(doccode: str = "doccode") -> Column:
    """Check whether a document has an original amount. Journals do not, as they only transfer existing amounts."""
    column = col(doccode)
    is_charge = column.isin(*rules.INVOICE_TYPES, rules.DUTY_CHARGE_TYPE)
    return is_charge | column.startswith(rules.RECEIVABLE_TYPE_PREFIX)
