"""Business codes and limits shared across jobs."""

from datetime import datetime

# Ledger codes for in-scope companies, receivable accounts and the customer element level.
COMPANIES = ("C165", "C310", "U125")
RECEIVABLE_ACCOUNTS = ("112111", "112121")
CUSTOMER_LEVEL = 5

# Ledger status codes for posted headers, open lines and paid lines.
POSTED = 78
OPEN = 84
PAID = 89

# Document types: invoices, other types with an original amount, and out-of-scope types.
INVOICE_TYPES = ("SALE-INV-CDN", "SALE-INV-USD")
DUTY_CHARGE_TYPE = "K84 GST CDN"
RECEIVABLE_TYPE_PREFIX = "AR "
DISPERSAL_TYPE = "DISPERSE"
YEAR_END_TYPE_PREFIX = "YB"

# Currency groups that identify an element as a billable customer, and the currency for cross-company totals.
CURRENCY_GROUPS = ("CAD", "USD", "USE")
REPORTING_CURRENCY = "USD"

# Element code prefixes for all customers, staff, and customers whose ID is the full code.
CUSTOMER_PREFIX = "C"
STAFF_PREFIX = "CER"
WHOLE_CODE_PREFIX = "CJN"

# Length of a client ID. The client's account IDs are longer.
CLIENT_ID_LENGTH = 6

# Source system labels for invoices by element prefix, unmatched invoices, and non-invoice documents.
BILLING_SYSTEMS = {
    "CLO": "LOCUS",
    "CAL": "Alliance",
    "CSB": "SmartBorder",
    "CJN": "Jensen",
    "CAS": "AS400",
}
UNKNOWN_SYSTEM = "Unknown"
LEDGER_SYSTEM = "CODA"

# Payment terms are a number of days or one of these codes. Special ledger terms map to a code by credit arrangement.
UNKNOWN_TERMS = -1
MONTH_END_TERMS = (95, 96, 98)
STATEMENT_TERMS = (22, 97, 99)
SPECIAL_LEDGER_TERMS = "00LL"
SPECIAL_TERMS = {
    "Direct Bond without DSL": 96,
    "Month End Settlement": 98,
    "Direct GST": 22,
    "Direct Bond": 22,
}

# Due day of the month for documents that predate all stored statements.
OLD_DOCUMENT_DUE_DAY = 28

# Mappings from ledger element status and credit arrangement to the customer master's one-letter codes.
ACCOUNT_STATUSES = {"ACTIVE": None, "CANCEL": "C", "CREDIT HOLD": "H"}
BOND_TYPES = {
    "Direct Bond without DSL": "I",
    "Direct GST": "G",
    "Self Clear": "C",
    "Open Terms": "B",
    "Direct Bond": "D",
    "Month End Settlement": "M",
}

# Address roles of a ledger element.
BILLING_ROLE = "BILL TO"
SALES_ROLE = "SALES REP"

# Sentinel lastmod value that marks a customer as dormant and excludes it from the customer feed.
DORMANT_TIMESTAMP = datetime(2013, 12, 31)

# Retention periods for cleared items and settlements, statement transactions, and snapshots.
HISTORY_DAYS = 7
STATEMENT_HISTORY_MONTHS = 6
SNAPSHOT_HISTORY_DAYS = 31
