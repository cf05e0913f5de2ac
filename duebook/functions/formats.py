"""Amount and timestamp formatting for text files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, rtrim, to_date

from duebook.functions import ColumnOrName, to_column
from duebook.functions.dates import midnight
from duebook.functions.money import as_money


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount without thousands separators or trailing zeros: ``100``, ``0.5``, ``-3.25``, ``0``."""
    return rtrim(rtrim(as_money(amount).cast("string"), lit("0")), lit("."))


def timestamp_text(
    timestamp_col: ColumnOrName, date_format: str, time_format: str
) -> Column:
    """Format a ``timestamp_ntz`` as a date and a time separated by a space."""
    # Spark formats in the session time zone, so move the time to a fixed date that has no daylight saving gap.
    time_of_day = expr("TIMESTAMP_NTZ '2001-01-10'") + (
        to_column(timestamp_col) - midnight(timestamp_col)
    )
    return concat(
        F.date_format(to_date(timestamp_col), date_format),
        lit(" "),
        F.date_format(time_of_day, time_format),
    )
