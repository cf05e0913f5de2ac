"""Helpers for dates, ``timestamp_ntz`` values and day windows. All are independent of the session time zone."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, sequence, to_date, trunc, when

from duebook.functions import ColumnOrName, to_column

ONE_DAY = timedelta(days=1)


@lru_cache
def timestamp(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight on that day."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def midnight(moment: ColumnOrName) -> Column:
    return to_date(moment).cast("timestamp_ntz")


def month_start(moment: ColumnOrName) -> Column:
    return trunc(to_date(moment), "month")


def date_spine(first: ColumnOrName, last: ColumnOrName, step: str = "1 day") -> Column:
    """Generate one row per step from ``first`` through ``last``, or no rows if ``last`` is before ``first``."""
    is_valid_range = to_column(first) <= to_column(last)
    return explode(
        when(is_valid_range, sequence(first, last, expr(f"INTERVAL {step}")))
    )


def months_before(moment: datetime, months: int) -> datetime:
    """Subtract calendar months, keeping the time and clamping the day to the end of the target month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return moment.replace(year=year, month=month + 1, day=min(moment.day, last_day))


def run_id(as_of: datetime) -> str:
    """Format a run timestamp as a filename-safe ID, such as ``20160701T060000``."""
    return as_of.isoformat().replace("-", "").replace(":", "")


def parse_run_id(name: str) -> datetime:
    return datetime.fromisoformat(name)


@dataclass(frozen=True)
class DayWindow:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of_days(cls, start: date, days: int, today: date) -> DayWindow:
        """Create a window of ``days`` days from ``start``. 0 means one day; a negative value ends before ``today``."""
        return cls(start, today if days < 0 else start + max(days, 1) * ONE_DAY)

    @classmethod
    def through(cls, first: date, last: date) -> DayWindow:
        return cls(first, last + ONE_DAY)

    @classmethod
    def before(cls, today: date, days: int) -> DayWindow:
        return cls(today - days * ONE_DAY, today)

    def days(self) -> list[date]:
        return [
            self.start + offset * ONE_DAY
            for offset in range((self.end - self.start).days)
        ]

    def contains(self, moment: ColumnOrName) -> Column:
        """Check whether ``moment`` is in the window, comparing with literals to allow predicate pushdown."""
        column = to_column(moment)
        return (column >= timestamp(self.start)) & (column < timestamp(self.end))
