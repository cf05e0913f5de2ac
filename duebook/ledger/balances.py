"""Customer balances in the reporting currency, derived from ledger balances or postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebook import rules
from duebook.functions import money
from duebook.functions.codes import customer_id
from duebook.functions.documents import is_in_scope, is_posted, is_receivable_line
from duebook.ledger.items import join_company
from duebook.operators.joins import lookup
from duebook.schemas import DOCUMENT_KEY


def compute_net_balances(balances: DataFrame, year: int, period: int) -> DataFrame:
    """Compute each customer's actual period-end balance: the opening balance plus all movements."""
    movements = balances.filter(
        (col("yr") == year)
        & (col("period") <= period)
        & (col("balcode") == "ACTUAL")
        & (col("repbasis") == 0)
        & (col("curcode") == rules.REPORTING_CURRENCY)
        & col("cmpcode").isin(*rules.COMPANIES)
        & col("el1").isin(*rules.RECEIVABLE_ACCOUNTS)
        & col("el5").startswith(rules.CUSTOMER_PREFIX)
    )
    by_account = movements.withColumn("acct", customer_id("el5")).groupBy(
        "acct", "curcode"
    )
    return by_account.agg(money.sum_money("full_value").alias("net_bal")).select(
        lit(year).alias("bal_yr"),
        lit(period).alias("bal_period"),
        "acct",
        "curcode",
        "net_bal",
    )


def get_lines_with_usd_amounts(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the in-scope receivable lines with ``custid`` and ``amount_usd`` added.

    Lines without a customer ID are dropped, and null amounts default to zero.
    """
    receivable_lines = lines.filter(is_receivable_line() & is_in_scope()).withColumn(
        "custid", customer_id("el5")
    )
    return join_company(
        receivable_lines.filter("custid IS NOT NULL"), companies, "left"
    ).withColumn(
        "amount_usd", money.or_zero(money.normalized_value("valuehome", "valuedual"))
    )


def get_postings(
    lines: DataFrame, headers: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the ``get_lines_with_usd_amounts`` rows of posted documents, with ``docdate`` added."""
    posted_headers = headers.filter(is_posted()).select(*DOCUMENT_KEY, "docdate")
    return lookup(
        get_lines_with_usd_amounts(lines, companies),
        posted_headers,
        DOCUMENT_KEY,
        "inner",
    )
