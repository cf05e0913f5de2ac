"""Map ledger elements and overlay clients and accounts to the customer schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, concat, desc_nulls_first, isnull, when

from duebook import rules
from duebook.functions import codes
from duebook.ledger.items import get_currency_groups
from duebook.operators.columns import conform_schema, project_columns
from duebook.operators.joins import lookup
from duebook.operators.ranking import first_per_key
from duebook.schemas import CUSTOMER_EXTRACT

# Mappings from customer attribute to source column. Unmapped attributes are null.
_ELEMENT_COLUMN_MAP = {
    "custid": "custid",
    "name": "name",
    "add1": "billing.add1",
    "add2": "billing.add2",
    "add3": "billing.add3",
    "city": "billing.add5",
    "stateprov": "billing.add6",
    "country": "billing.country",
    "postcode": "billing.postcode",
    "createdate": "dateaccopened",
    "terms": "terms",
    "creditlim": "crlim",
    "corpcode": "repcode1",
    "crlimdate": "crlimdate",
    "acctstat": "acctstat",
    "accttype": "statuser",
    "bondtype": "bondtype",
    "prevco": "statmemo",
    "sic": "sic",
    "cst": "billing.lang",
    "csm": "sales.add1",
    "msd": "sales.add3",
    "sc": "sales.add2",
    "waivertype": "cragency",
    "invcurr": "grpcode",
    "creditcode": "paymentindex",
    "parent": "parent",
}
_CLIENT_COLUMN_MAP = {
    "custid": "client_number",
    "name": "client_name",
    "add1": "client_address_line_1",
    "add2": "client_address_line_2",
    "add3": "client_address_line_3",
    "city": "client_city",
    "stateprov": "client_province",
    "country": "client_country",
    "postcode": "client_postal_code",
    "createdate": "client_start_date",
    "creditlim": "credit_lim_per_client",
    "ttmrev": "revenue.roll_12_mth_rev",
    "crlimdate": "credit_limit_date",
    "parent": "parent_code",
    "remarks1": "remarks_1",
    "remarks2": "remarks_2",
}
_INHERITED_COLUMN_MAP = {
    "terms": "payment_terms",
    "sfid": "salesforce_service_id",
    "corpcode": "corporate_code",
    "prevco": "prev_co_no",
    "sic": "sic_code",
    "cst": "primary_ccst",
    "csm": "cdn_name",
    "msd": "cdn_title",
    "sc": "us_name",
    "waivertype": "bond_sign_status",
    "invcurr": "inv_currency",
    "creditcode": "credit_code",
    "language": "lang_cd",
}
_ACCOUNT_COLUMN_MAP = {
    "custid": "custid",
    "name": "client_name",
    "add1": "address_1",
    "add2": "address_2",
    "add3": "address_3",
    "city": "city",
    "stateprov": "province",
    "country": "country",
    "postcode": "post_code",
    "createdate": "date_acct_open",
    "acctstat": "account_status",
    "accttype": "account_type",
    "bondtype": "bond_type",
    "parent": "client_number",
    "remitto": "remitto_add",
}


def decode_elements(elements: DataFrame) -> DataFrame:
    """Add ``custid``, ``parent``, ``acctstat`` and ``bondtype``, and convert ``terms`` to the master's code."""
    return elements.withColumns(
        {
            "custid": codes.customer_id("code"),
            "parent": codes.parent_id("code"),
            "terms": codes.terms_code("terms", "crref"),
            "acctstat": codes.account_status("elmstat"),
            "bondtype": codes.bond_type("crref"),
        }
    )


def _address_for_role(role: str) -> Column:
    return array_min(F.filter("addresses", lambda address: address["catagory"] == role))


def with_address_roles(elements: DataFrame) -> DataFrame:
    """Add each element's ``billing`` and ``sales`` address, taking the minimum when a role has several."""
    return elements.withColumns(
        {
            "billing": _address_for_role(rules.BILLING_ROLE),
            "sales": _address_for_role(rules.SALES_ROLE),
        }
    )


def ledger_customers(elements: DataFrame) -> DataFrame:
    """Return one row per customer id, from the latest non-deleted element across companies and prefixes.

    An element with a null ``moddate`` is treated as the latest. Credit limits apply to clients, not to accounts.
    """
    code = col("code")
    customer_elements = elements.filter(
        col("cmpcode").isin(*rules.COMPANIES)
        & (col("elmlevel") == rules.CUSTOMER_LEVEL)
        & isnull("deldate")
        & code.startswith(rules.CUSTOMER_PREFIX)
        & ~code.startswith(rules.STAFF_PREFIX)
    )
    currency_groups = get_currency_groups(elements).withColumnRenamed("el5", "code")
    candidates = decode_elements(
        lookup(customer_elements, currency_groups, ["cmpcode", "code"], "inner")
    )
    latest = first_per_key(
        candidates, ["custid"], [desc_nulls_first("moddate"), "cmpcode", "code"]
    )
    enriched = with_address_roles(latest).withColumn(
        "crlim", when(isnull("parent"), col("crlim"))
    )
    return conform_schema(
        project_columns(enriched, _ELEMENT_COLUMN_MAP), CUSTOMER_EXTRACT
    )


def _extract_client_rows(clients: DataFrame) -> DataFrame:
    return project_columns(
        clients.filter("revenue IS NOT NULL"),
        _CLIENT_COLUMN_MAP | _INHERITED_COLUMN_MAP,
    )


def _extract_account_rows(
    accounts: DataFrame, clients: DataFrame, keep_repeats: bool
) -> DataFrame:
    account_rows = project_columns(
        accounts.withColumn("custid", concat("client_number", "client_account")),
        _ACCOUNT_COLUMN_MAP,
    )
    inherited = project_columns(
        clients, {"parent": "client_number", **_INHERITED_COLUMN_MAP}
    )
    return lookup(
        account_rows,
        inherited if keep_repeats else inherited.distinct(),
        ["parent"],
        "inner",
    )


def overlay_clients(clients: DataFrame) -> DataFrame:
    """Return the clients that have a revenue row."""
    return conform_schema(_extract_client_rows(clients), CUSTOMER_EXTRACT)


def overlay_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the accounts that match a parent client, with the terms and contacts inherited from it."""
    return conform_schema(
        _extract_account_rows(accounts, clients, keep_repeats=True), CUSTOMER_EXTRACT
    )


def overlay_customers(
    clients: DataFrame, accounts: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Return the union of ``overlay_clients`` and ``overlay_accounts``.

    The overlay has no primary key, so duplicate clients fan out their accounts in the join. Callers that
    deduplicate identical rows can disable ``keep_repeats`` to avoid generating these duplicates.
    """
    rows = _extract_client_rows(clients).unionByName(
        _extract_account_rows(accounts, clients, keep_repeats), allowMissingColumns=True
    )
    return conform_schema(rows, CUSTOMER_EXTRACT)
