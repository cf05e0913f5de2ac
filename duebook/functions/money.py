"""Column expressions for monetary amounts and their currency views.

The ledger stores every amount in document, home and dual currency. The other views select one of these;
no exchange rate is ever applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from duebook import rules
from duebook.functions import ColumnOrName, to_column
from duebook.functions.documents import has_original
from duebook.schemas import MONEY


def as_money(amount: ColumnOrName) -> Column:
    return to_column(amount).cast(MONEY.simpleString())


def or_zero(amount: ColumnOrName) -> Column:
    return as_money(coalesce(amount, lit(0)))


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``condition``. Return null if there are none."""
    return as_money(
        F.sum(amount if condition is None else when(condition, to_column(amount)))
    )


def normalized_value(
    home: ColumnOrName,
    dual: ColumnOrName,
    home_currency: ColumnOrName = "homecur",
    reporting_currency: str = rules.REPORTING_CURRENCY,
) -> Column:
    """Select the value in the reporting currency, which is either the company's home or dual currency."""
    return when(
        to_column(home_currency) == reporting_currency, to_column(home)
    ).otherwise(to_column(dual))


def equivalent_currency(company: ColumnOrName, group_code: ColumnOrName) -> Column:
    """Return the cross-border currency (CAD or USD) in which a customer may also pay, or null if there is none."""
    is_us_company = to_column(company).startswith("U")
    currency_group = to_column(group_code)
    return when(is_us_company & (currency_group == "CAD"), "CAD").when(
        ~is_us_company & (currency_group == "USE"), "USD"
    )


def alternate_value(
    has_alternate: Column, use_dual: Column, home: ColumnOrName, dual: ColumnOrName
) -> Column:
    """Select the alternate amount or currency code for customers with an equivalent currency; null for others."""
    return when(
        has_alternate, when(use_dual, to_column(dual)).otherwise(to_column(home))
    )


def original_mask(doccode: str = "doccode") -> Column:
    """Return the multiplier for original amounts: 1 if the document has an original amount, otherwise 0."""
    return has_original(doccode).cast("tinyint")
