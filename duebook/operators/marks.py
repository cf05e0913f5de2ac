"""High-water marks that track how far a table has been loaded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date


def latest_day(df: DataFrame, column: str) -> date | None:
    """Return the latest date in a date or timestamp column, or ``None`` if it has no non-null values."""
    return df.agg(to_date(F.max(column))).first()[0]


def earliest_day(df: DataFrame, column: str) -> date | None:
    """Return the earliest date in a date or timestamp column, or ``None`` if it has no non-null values."""
    return df.agg(to_date(F.min(column))).first()[0]
