"""File selection for statement loads.

File names include the month and day but no year, so last year's file remains until this year's overwrites it.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    expr,
    lit,
    regexp_extract,
    when,
)

from duebook.functions import ColumnOrName
from duebook.functions.dates import (
    ONE_DAY,
    DayWindow,
    date_spine,
    months_before,
    timestamp,
)
from duebook.operators.joins import lookup

# Statement file names have the form <prefix>MMdd<suffix>.
_NAME_PREFIX = "lik84"
_NAME_SUFFIX = ".txt"

_FILE_NAME = "substring_index(file_path, '/', -1)"

# Fallback for the last loaded accounting date when the master is empty.
_DEFAULT_LAST_LOADED = date(2014, 1, 1)


def file_name() -> Column:
    return expr(_FILE_NAME)


def build_statement_file_name(accounting_date: ColumnOrName) -> Column:
    """Build the file name from the statement's issue date, which is the day after its accounting date."""
    return date_format(
        date_add(accounting_date, 1), f"'{_NAME_PREFIX}'MMdd'{_NAME_SUFFIX}'"
    )


def get_pending_days(
    last_loaded: date | None, cutoff: datetime, today: date
) -> DayWindow:
    """Return the accounting dates still to load, excluding any before the retention ``cutoff``."""
    high_water_mark = last_loaded or _DEFAULT_LAST_LOADED
    if datetime.combine(high_water_mark, time()) < cutoff:
        return DayWindow(cutoff.date() + ONE_DAY, today)
    return DayWindow.through(high_water_mark + ONE_DAY, today)


def file_name_matches_days(days: DayWindow) -> Column:
    """Check whether a file name matches one of these accounting dates. There are at most 366 distinct names."""
    names = {
        f"'{_NAME_PREFIX}{day + ONE_DAY:%m%d}{_NAME_SUFFIX}'" for day in days.days()
    }
    return expr(f"{_FILE_NAME} IN ({', '.join(sorted(names))})" if names else "false")


def is_new(last_loaded: date | None, as_of: datetime, history_months: int) -> Column:
    """Check whether a file is for a pending date, arrived by ``as_of`` and is not left over from last year."""
    cutoff = months_before(as_of, history_months)
    is_current = col("modified_at").between(timestamp(cutoff), timestamp(as_of))
    return (
        file_name_matches_days(get_pending_days(last_loaded, cutoff, as_of.date()))
        & is_current
    )


def classify_files(files: DataFrame, days: DayWindow, cutoff: datetime) -> DataFrame:
    """Classify the expected file for each folder and date as ``selected``, ``stale`` or ``missing``."""
    folder = regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    listing = files.select(
        folder.alias("folder"), file_name().alias("file_name"), "modified_at"
    )
    expected_files = (
        listing.select("folder")
        .distinct()
        .withColumn("acctday", date_spine(lit(days.start), lit(days.end - ONE_DAY)))
        .withColumn("file_name", build_statement_file_name("acctday"))
    )
    modified_at = col("modified_at")
    state = (
        when(modified_at.isNull(), "missing")
        .when(modified_at < timestamp(cutoff), "stale")
        .otherwise("selected")
    )
    return (
        lookup(expected_files, listing, ["folder", "file_name"])
        .withColumn("file_state", state)
        .drop("modified_at")
    )
