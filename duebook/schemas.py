"""Schemas, keys and constraints for the source and master tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(20, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length in characters."""

    name: str
    type: DataType = TEXT
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    def without(self, *names: str) -> Table:
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in names),
        )

    def without_key(self) -> Table:
        return replace(self, key=())


def _make_fields(
    names: str, data_type: DataType = TEXT, width: int | None = None
) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, width) for name in names.split())


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


DOCUMENT_KEY = ("cmpcode", "doccode", "docnum")
LINE_KEY = (*DOCUMENT_KEY, "doclinenum")

# Each company keeps its books in a home currency and a dual currency.
LEDGER_COMPANIES = Table(
    "ledger_companies", _make_fields("code homecur dualcur"), key=("code",)
)

# Documents are keyed by company, type and a space-padded number. inpdate is the entry timestamp.
LEDGER_HEADS = Table(
    "ledger_heads",
    (
        *_make_fields("cmpcode doccode docnum"),
        Field("docdate", DATE),
        Field("inpdate", TIMESTAMP),
        Field("curdoc"),
        Field("status", INT),
    ),
    key=DOCUMENT_KEY,
)

# el1 is the account, el5 the customer's element code and statpay the payment status. For paid lines, moddate is
# the payment timestamp.
LEDGER_LINES = Table(
    "ledger_lines",
    (
        *_make_fields("cmpcode doccode docnum"),
        Field("doclinenum", BIGINT),
        *_make_fields("el1 el5"),
        *_make_fields("matchlevel statpay", INT),
        *_make_fields("valuedoc valuehome valuedual", MONEY),
        *_make_fields("ref1 ref2 ref3 ref4 ref5 ref6 descr"),
        Field("moddate", TIMESTAMP),
    ),
    key=LINE_KEY,
)

# A pay line records the match reference and settlement time of a ledger line.
LEDGER_PAYLINES = Table(
    "ledger_paylines",
    (
        *_make_fields("cmpcode doccode docnum"),
        *_make_fields("doclinenum matchref", BIGINT),
        Field("moddate", TIMESTAMP),
    ),
)

# Balance movements per account, customer and period. Period 0 holds the opening balance.
LEDGER_BALANCES = Table(
    "ledger_balances",
    (
        *_make_fields("cmpcode el1 el5"),
        *_make_fields("yr period", INT),
        Field("balcode"),
        Field("repbasis", INT),
        Field("curcode"),
        Field("full_value", MONEY),
    ),
)

# catagory (misspelled in the source ledger) is the address role.
ADDRESS_FIELDS = _make_fields("catagory add1 add2 add3 add5 add6 country postcode lang")

# Customer, supplier and employee records per company. crref is the credit arrangement, which qualifies the terms.
LEDGER_ELEMENTS = Table(
    "ledger_elements",
    (
        *_make_fields("cmpcode code"),
        Field("elmlevel", INT),
        Field("name"),
        Field("moddate", TIMESTAMP),
        *_make_fields("deldate dateaccopened", DATE),
        *_make_fields("terms crref"),
        Field("crlim", MONEY),
        Field("crlimdate", DATE),
        *_make_fields(
            "repcode1 elmstat statuser statmemo sic cragency cur paymentindex"
        ),
        Field("grpcodes", ArrayType(TEXT)),
        Field("addresses", ArrayType(_to_struct_type(ADDRESS_FIELDS))),
    ),
    key=("cmpcode", "code", "elmlevel"),
)

# Overlay tables have padded strings and no primary keys. revenue is null for clients without a revenue row.
OVERLAY_CLIENTS = Table(
    "overlay_clients",
    (
        *_make_fields("client_number client_name"),
        *_make_fields(
            "client_address_line_1 client_address_line_2 client_address_line_3"
        ),
        *_make_fields("client_city client_province client_country client_postal_code"),
        Field("client_start_date", DATE),
        Field("payment_terms"),
        Field("credit_lim_per_client", MONEY),
        *_make_fields("salesforce_service_id corporate_code"),
        Field("credit_limit_date", DATE),
        *_make_fields(
            "prev_co_no sic_code primary_ccst cdn_name cdn_title us_name bond_sign_status"
        ),
        *_make_fields(
            "inv_currency credit_code lang_cd parent_code remarks_1 remarks_2"
        ),
        Field("revenue", _to_struct_type(_make_fields("roll_12_mth_rev", MONEY))),
    ),
)

OVERLAY_ACCOUNTS = Table(
    "overlay_accounts",
    (
        *_make_fields("client_number client_account client_name"),
        *_make_fields("address_1 address_2 address_3 city province country post_code"),
        Field("date_acct_open", DATE),
        *_make_fields("account_status account_type bond_type remitto_add"),
    ),
)

# Child tables that hold the nested element and client fields in a relational source.
LEDGER_GROUPS = Table("ledger_groups", _make_fields("cmpcode code grpcode"))
LEDGER_ADDRESSES = Table(
    "ledger_addresses",
    (*_make_fields("cmpcode elmcode"), Field("elmlevel", INT), *ADDRESS_FIELDS),
)
OVERLAY_REVENUE = Table(
    "overlay_revenue", (Field("client_number"), Field("roll_12_mth_rev", MONEY))
)

# One row per statement file with its full text, keyed by path (office folder and file name).
STATEMENT_FILES = Table(
    "statement_files",
    (Field("file_path"), Field("modified_at", TIMESTAMP), Field("file_text")),
    key=("file_path",),
)

# A period covers documents from startdate (inclusive) to cutoffdate (exclusive). They are due on its closedate.
FISCAL_CALENDAR = Table(
    "fiscal_calendar",
    (
        *_make_fields("year period", INT),
        *_make_fields("startdate cutoffdate closedate", DATE),
        Field("lastmod", TIMESTAMP),
    ),
    key=("year", "period"),
)

# Original, open and paid amounts are stored in document, home, alternate and reporting currency, and are null if
# there are no such lines. xactref references a statement transaction, and k84acctdate is its accounting date.
ITEM_MASTER = Table(
    "item_master",
    (
        Field("cmpcode", width=4, required=True),
        Field("custid", width=32, required=True),
        Field("doctype", width=32, required=True),
        Field("docsubtype", width=8),
        Field("docnum", BIGINT, required=True),
        *_make_fields("sourcesys invoiceref", width=32),
        Field("glacct", BIGINT),
        Field("docdate", DATE, required=True),
        Field("postdate", DATE, required=True),
        Field("cleardate", TIMESTAMP),
        Field("docdesc", width=48),
        *_make_fields("xactref custref extref5", width=32),
        *_make_fields("doccurr homecurr altcurr", width=3),
        *_make_fields("orgval_doc orgval_home orgval_alt orgval_norm", MONEY),
        *_make_fields("openval_doc openval_home openval_alt openval_norm", MONEY),
        *_make_fields("payval_doc payval_home payval_alt payval_norm", MONEY),
        *_make_fields("k84acctdate duedate", DATE),
        Field("lastmod", TIMESTAMP),
    ),
    key=("cmpcode", "doctype", "docnum", "custid"),
)

SETTLEMENT_MASTER = Table(
    "settlement_master",
    (
        Field("cmpcode", width=4, required=True),
        Field("custid", width=32, required=True),
        Field("doctype", width=32, required=True),
        Field("docnum", BIGINT, required=True),
        Field("matchref", BIGINT, required=True),
        Field("paydate", TIMESTAMP),
        Field("payval_doc", MONEY),
        Field("doccurr", width=3),
        Field("lastmod", TIMESTAMP),
    ),
    key=("cmpcode", "custid", "doctype", "docnum", "matchref"),
)

# Transactions are keyed by security ID and transaction ID. rptdate is the date of the source statement.
STATEMENT_MASTER = Table(
    "statement_master",
    (
        Field("secid", INT, required=True),
        Field("xactid", width=32, required=True),
        *_make_fields("rptdate acctdate lastmod", TIMESTAMP),
    ),
    key=("secid", "xactid"),
)

# ttmrev is trailing 12-month revenue, cst is the service team, and csm, msd and sc are its contacts. lastaract is
# the last time any of the customer's items changed.
CUSTOMER_MASTER = Table(
    "customer_master",
    (
        Field("custid", width=32, required=True),
        *_make_fields("name add1 add2 add3 city", width=1024),
        Field("stateprov", width=16),
        *_make_fields("country postcode", width=32),
        Field("createdate", DATE),
        Field("terms", INT),
        *_make_fields("creditlim ttmrev", MONEY),
        Field("sfid", width=64),
        Field("corpcode", width=1),
        Field("crlimdate", DATE),
        *_make_fields("acctstat accttype bondtype", width=1),
        Field("prevco", width=2),
        Field("sic", width=4),
        Field("cst", width=32),
        *_make_fields("csm msd sc", width=128),
        Field("waivertype", width=256),
        *_make_fields("invcurr creditcode", width=3),
        *_make_fields("language parent", width=32),
        Field("remitto", INT),
        *_make_fields("remarks1 remarks2", width=128),
        *_make_fields("lastaract lastmod", TIMESTAMP),
    ),
    key=("custid",),
)

SOURCE_TABLES = (
    LEDGER_COMPANIES,
    LEDGER_HEADS,
    LEDGER_LINES,
    LEDGER_PAYLINES,
    LEDGER_BALANCES,
    LEDGER_ELEMENTS,
    OVERLAY_CLIENTS,
    OVERLAY_ACCOUNTS,
    STATEMENT_FILES,
)
MASTERS = (
    ITEM_MASTER,
    SETTLEMENT_MASTER,
    STATEMENT_MASTER,
    CUSTOMER_MASTER,
    FISCAL_CALENDAR,
)

# Source extract schemas: the master schemas without the columns derived by the jobs.
ITEM_EXTRACT = ITEM_MASTER.without("k84acctdate", "duedate", "lastmod")
SETTLEMENT_EXTRACT = SETTLEMENT_MASTER.without("lastmod")
CUSTOMER_EXTRACT = CUSTOMER_MASTER.without("lastaract", "lastmod")
OVERLAY_EXTRACT = CUSTOMER_EXTRACT.without("createdate", "crlimdate")

CUSTOMER_ATTRIBUTES = tuple(CUSTOMER_EXTRACT.without("custid").columns)
