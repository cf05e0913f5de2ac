"""Column expressions for the codes, dates, amounts and text of receivables data. All run inside the JVM.

Each step in building an expression requires a JVM call. Expressions are not bound to a DataFrame, so those
shared by many query plans are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

_cached_col = cache(col)


def to_column(value: ColumnOrName) -> Column:
    return _cached_col(value) if isinstance(value, str) else value
