"""Map dates to fiscal calendar periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_sub, struct

from duebook.functions import ColumnOrName, to_column
from duebook.functions.dates import date_spine


def explode_calendar_days(calendar: DataFrame) -> DataFrame:
    """Explode the calendar to one row per ``day``, with its fiscal period and the count of ``periods`` covering it.

    A period spans its start date (inclusive) to its cutoff date (exclusive). If periods overlap, the
    earliest one takes precedence.
    """
    period = struct(
        col("year").alias("fiscal_year"),
        col("period").alias("fiscal_period"),
        "closedate",
    )
    return (
        calendar.select(
            date_spine("startdate", date_sub("cutoffdate", 1)).alias("day"),
            period.alias("period"),
        )
        .groupBy("day")
        .agg(F.min("period").alias("period"), count("*").alias("periods"))
        .select("day", "period.*", "periods")
    )


def period_lookup(
    df: DataFrame, date_col: ColumnOrName, calendar: DataFrame
) -> DataFrame:
    """Add ``fiscal_year``, ``fiscal_period`` and ``closedate`` for ``date_col``, or nulls if no period matches.

    Exploding the calendar to days replaces a range join with an equi-join that cannot duplicate rows. The lookup
    table has at most 366 rows per year regardless of data volume, so it is broadcast.
    """
    days_df = (
        explode_calendar_days(calendar).drop("periods").withColumnRenamed("day", "_day")
    )
    return df.join(broadcast(days_df), to_column(date_col) == col("_day"), "left").drop(
        "_day"
    )
