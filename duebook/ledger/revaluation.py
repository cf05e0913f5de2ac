"""Month-end revaluation: unrealised gains and losses on unpaid foreign-currency documents since booking.

The sources have no exchange rate table, so daily rates are derived from invoices, which are booked in two currencies.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead, to_date, trunc, when

from duebook.functions import money
from duebook.functions.dates import ONE_DAY
from duebook.functions.documents import (
    is_invoice,
    is_open_line,
    is_paid_line,
    is_receivable_line,
)
from duebook.ledger.items import join_documents
from duebook.operators.joins import lookup
from duebook.schemas import DOCUMENT_KEY, MONEY
from duebook.sources.scratch import materialize
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

FOLDER = "revaluation"

_CURRENCY_COLUMNS = ("curdoc", "homecur")


def get_foreign_currency_lines(sources: Sources) -> DataFrame:
    """Return receivable lines of dated, posted, in-scope documents that are not in their company's home currency."""
    lines_df = join_documents(
        sources.lines.filter(is_receivable_line()), sources.heads, sources.companies
    )
    foreign_df = lines_df.filter("docdate IS NOT NULL AND curdoc != homecur")
    return foreign_df.select(
        *DOCUMENT_KEY,
        *_CURRENCY_COLUMNS,
        "docdate",
        "statpay",
        "moddate",
        "valuedoc",
        "valuehome",
    )


def daily_rates(lines_df: DataFrame) -> DataFrame:
    """Compute the weighted average ``rate`` per currency pair and ``rate_date`` from that day's invoice charges."""
    charges_df = lines_df.filter(is_invoice()).filter("valuedoc > 0 AND valuehome > 0")
    # At this precision Spark's decimal division yields scale 6 directly, which avoids double rounding.
    rate_sql = (
        "CAST(sum(valuehome) AS decimal(38, 2)) / CAST(sum(valuedoc) AS decimal(38, 2))"
    )
    daily_groups = charges_df.groupBy(
        *_CURRENCY_COLUMNS, col("docdate").alias("rate_date")
    )
    return daily_groups.agg(expr(f"try_cast({rate_sql} AS decimal(20, 6)) AS rate"))


def _explode_month_ends(
    df: DataFrame, start_col: str, end_col: str, last_day: date
) -> DataFrame:
    """Emit one row per ``month_end`` in ``[start_col, end_col)``, through ``last_day``. A null end is unbounded."""
    month_count_sql = f"int(months_between(trunc(least({end_col}, DATE '{last_day + ONE_DAY}'), 'MM'), trunc({start_col}, 'MM')))"
    month_ends_sql = f"transform(sequence(1, {month_count_sql}), month -> last_day(add_months({start_col}, month - 1)))"
    return df.withColumn(
        "month_end", expr(f"explode(IF({month_count_sql} > 0, {month_ends_sql}, NULL))")
    )


def _get_month_end_rates(rates_df: DataFrame, last_day: date) -> DataFrame:
    """Return the latest rate at each month end. Window partitions are small: at most one row per pair per day."""
    next_date = lead("rate_date").over(
        Window.partitionBy(*_CURRENCY_COLUMNS).orderBy("rate_date")
    )
    return _explode_month_ends(
        rates_df.withColumn("next_date", next_date), "rate_date", "next_date", last_day
    ).drop("next_date")


def revalue(lines_df: DataFrame, rates_df: DataFrame, last_day: date) -> DataFrame:
    """Compute the unrealised ``gain_home`` per document and month end with an outstanding balance.

    Expects the output of ``get_foreign_currency_lines``. A line is unpaid as of a date if it is open or was paid
    later. The gain is null before a currency pair's first rate.
    """
    paid_month = when(is_paid_line(), trunc(to_date("moddate"), "month"))
    open_or_paid_df = lines_df.withColumn("paid_in", paid_month).filter(
        is_open_line() | isnotnull("paid_in")
    )
    subtotals_df = open_or_paid_df.groupBy(
        *DOCUMENT_KEY, *_CURRENCY_COLUMNS, "docdate", "paid_in"
    ).agg(F.sum("valuedoc").alias("open_doc"), F.sum("valuehome").alias("booked_home"))
    unpaid_df = (
        _explode_month_ends(subtotals_df, "docdate", "paid_in", last_day)
        .groupBy(*DOCUMENT_KEY, "month_end", *_CURRENCY_COLUMNS)
        .agg(
            *(
                money.or_zero(F.sum(name)).alias(name)
                for name in ("open_doc", "booked_home")
            )
        )
        .filter("open_doc != 0")
    )
    # Multiply in cents so that the product keeps full precision and is rounded only once.
    gain = expr(
        "round(CAST(open_doc * 100 AS decimal(20, 0)) * rate) * 0.01 - booked_home"
    ).try_cast(MONEY)
    with_rates_df = lookup(
        unpaid_df,
        materialize(_get_month_end_rates(rates_df, last_day)),
        [*_CURRENCY_COLUMNS, "month_end"],
    )
    return with_rates_df.withColumn("gain_home", gain)


def revalue_receivables(
    sources: Sources, workspace: Workspace, last_month_end: date
) -> DataFrame:
    """Overwrite the ``daily_rates`` and ``revalued_documents`` tables, and return the latter."""
    store = workspace.store(FOLDER)
    lines_df = materialize(get_foreign_currency_lines(sources))
    rates_df = store.write("daily_rates", daily_rates(lines_df))
    return store.write(
        "revalued_documents", revalue(lines_df, rates_df, last_month_end)
    )
