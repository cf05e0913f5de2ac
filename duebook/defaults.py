"""Default dates and timestamps for the predefined queries.

Jobs take their run time as an argument instead of reading the system clock, so every run is reproducible.
"""

from datetime import date, datetime

RUN_TIME = datetime(2016, 7, 1, 6)
TODAY = RUN_TIME.date()
PREVIOUS_RUN = datetime(2016, 6, 27, 6)
WEEK_AGO = datetime(2016, 6, 24, 6)
LAST_MONTH_START = date(2016, 6, 1)
LAST_MONTH_END = date(2016, 6, 30)
OLDEST_STATEMENT_DAY = date(2016, 1, 4)
