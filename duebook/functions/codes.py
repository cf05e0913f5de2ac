"""Column expressions that decode the ledger's element codes, payment terms and statuses.

An element code consists of a three-letter prefix, a six-character client number and a three-digit account
number. Account ``000`` identifies the client itself.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, concat, substring, when

from duebook import rules
from duebook.functions import ColumnOrName, to_column
from duebook.functions.documents import is_invoice
from duebook.functions.text import parse_integer, clean, map_values


def _is_whole_id(code: ColumnOrName) -> Column:
    return to_column(code).startswith(rules.WHOLE_CODE_PREFIX)


def _is_client(code: ColumnOrName) -> Column:
    return substring(code, 10, 3) == "000"


def _client_number(code: ColumnOrName) -> Column:
    return substring(code, 4, rules.CLIENT_ID_LENGTH)


def customer_id(code: ColumnOrName) -> Column:
    """Extract the customer ID from an element code. The ID is the same across companies and prefixes."""
    return clean(
        when(_is_whole_id(code), to_column(code))
        .when(_is_client(code), _client_number(code))
        .otherwise(substring(code, 4, 9))
    )


def parent_id(code: ColumnOrName) -> Column:
    """Extract the parent client ID from an account's element code; null for a client-level element."""
    return clean(when(~(_is_whole_id(code) | _is_client(code)), _client_number(code)))


def client_id(custid: ColumnOrName) -> Column:
    """Return the client ID for a client-level or account-level customer ID."""
    client_number = substring(custid, 1, rules.CLIENT_ID_LENGTH)
    return when(_is_whole_id(custid), to_column(custid)).otherwise(client_number)


def source_system(doccode: str, code: ColumnOrName) -> Column:
    """The system that raised a document: invoices come from billing systems, the rest from the ledger."""
    billing_system = map_values(
        substring(code, 1, 3), rules.BILLING_SYSTEMS, rules.UNKNOWN_SYSTEM
    )
    return when(is_invoice(doccode), billing_system).otherwise(rules.LEDGER_SYSTEM)


def terms_code(terms: ColumnOrName, arrangement: ColumnOrName) -> Column:
    """Parse days to pay from terms such as ``D030``, or map the credit arrangement to a code for special terms."""
    raw_terms = to_column(terms)
    special_code = map_values(arrangement, rules.SPECIAL_TERMS, rules.UNKNOWN_TERMS)
    return (
        when(
            raw_terms.startswith("D"), parse_integer(substring(raw_terms, 2, 3), "int")
        )
        .when(raw_terms == rules.SPECIAL_LEDGER_TERMS, special_code)
        .otherwise(rules.UNKNOWN_TERMS)
    )


def account_status(element_status: ColumnOrName) -> Column:
    """Map an element status to the master's status letter. Unmapped statuses are trimmed and passed through."""
    return map_values(element_status, rules.ACCOUNT_STATUSES, clean(element_status))


def bond_type(arrangement: ColumnOrName) -> Column:
    return map_values(arrangement, rules.BOND_TYPES)


def currency_group(group_codes: ColumnOrName) -> Column:
    """Return the alphabetically first currency group in an array of group codes, or null if there is none."""
    groups = sorted(rules.CURRENCY_GROUPS)
    return coalesce(
        *(when(array_contains(group_codes, group), group) for group in groups)
    )


def transaction_reference(
    secid: ColumnOrName = "secid", xactid: ColumnOrName = "xactid"
) -> Column:
    """Build the reference that ledger lines and items use to identify a statement transaction."""
    return concat(to_column(secid).cast("string"), xactid)
