"""Column layouts and file dialects for feeds and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.dates import timestamp
from duebook.rules import DORMANT_TIMESTAMP, REPORTING_CURRENCY
from duebook.schemas import (
    CUSTOMER_EXTRACT,
    CUSTOMER_MASTER,
    ITEM_MASTER,
    SETTLEMENT_MASTER,
    Table,
)
from duebook.sources.delimited import Dialect

FEED_DIALECT = Dialect(cleaned=True)
REPORT_DIALECT = Dialect(cleaned=True, date_format="MM/dd/yyyy")


@dataclass(frozen=True)
class Feed:
    """A delta feed for one master table. Rows with ``lastmod`` at or before ``floor`` are always excluded.

    Each column is selected from the master by name, unless ``derived`` maps it to a SQL expression.
    """

    name: str
    master: Table
    columns: Sequence[str]
    derived: Mapping[str, str]
    floor: datetime = datetime.min

    def lay_out(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"{self.derived.get(name, name)} AS {name}" for name in self.columns)
        )

    def changes(self, df: DataFrame, since: datetime | None) -> DataFrame:
        """Return rows modified after both ``since`` and ``floor``. On the first run, only ``floor`` applies."""
        return df.filter(
            col("lastmod") > timestamp(max(since or self.floor, self.floor))
        )


# Feed names, column names and column order must match what the downstream system expects.
ITEM_FEED = Feed(
    "AR_EXTRACT",
    ITEM_MASTER,
    columns="""
        cmpcode custid doctype docsubtype docnum sourcesys invoiceref glacct docdate postdate k84date cleardate
        docdesc xactref custref extref5 doccurr homecurr dualcurr normcurr
        orgval_doc orgval_home orgval_dual orgval_norm openval_doc openval_home openval_dual openval_norm
    """.split(),
    derived={
        "k84date": "k84acctdate",
        "cleardate": "to_date(cleardate)",
        "dualcurr": "altcurr",
        "normcurr": f"'{REPORTING_CURRENCY}'",
        "orgval_dual": "orgval_alt",
        "openval_dual": "openval_alt",
    },
)
SETTLEMENT_FEED = Feed(
    "Payment_Cross_Reference",
    SETTLEMENT_MASTER,
    columns="cmpcode doctype docnum custid paydate matchref doccurr payval_doc".split(),
    derived={"paydate": "to_date(paydate)"},
)
CUSTOMER_FEED = Feed(
    "CUST_EXTRACT",
    CUSTOMER_MASTER,
    columns=[
        "altcurr" if name == "invcurr" else name for name in CUSTOMER_EXTRACT.columns
    ],
    derived={"altcurr": "invcurr"},
    floor=DORMANT_TIMESTAMP,
)

# Listed in the order the nightly run publishes them.
FEEDS = (SETTLEMENT_FEED, CUSTOMER_FEED, ITEM_FEED)
