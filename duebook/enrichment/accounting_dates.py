"""Enrich items with the accounting date of their matching statement transaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, to_date

from duebook.functions.codes import transaction_reference
from duebook.operators.merge import stamp_lastmod, update_from
from duebook.schemas import ITEM_MASTER


def accounting_dates(transactions: DataFrame) -> DataFrame:
    """Return the earliest non-null accounting date per ``xactref`` as ``k84acctdate``."""
    by_reference = transactions.groupBy(transaction_reference().alias("xactref"))
    return by_reference.agg(to_date(F.min("acctdate")).alias("k84acctdate")).filter(
        "k84acctdate IS NOT NULL"
    )


def stamp_accounting_dates(
    items: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Backfill missing accounting dates from matching transactions and set ``lastmod`` on the updated items."""
    return update_from(
        items,
        stamp_lastmod(accounting_dates(transactions), as_of),
        on=["xactref"],
        columns=["k84acctdate", "lastmod"],
        where=isnull("k84acctdate"),
        spread_nulls_by=ITEM_MASTER.key,
    )
