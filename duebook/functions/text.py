"""String cleaning and parsing. Malformed input returns null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from duebook.functions import ColumnOrName, to_column

_PADDING_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_PADDED_INTEGER_PATTERN = r"\A[\x00-\x20]*(-?[0-9]+)[\x00-\x20]*\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def clean(text: ColumnOrName) -> Column:
    """Trim spaces and control characters from both ends. Return null if the result is empty."""
    return nullif(btrim(text, lit(_PADDING_CHARS)), lit(""))


def parse_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse ASCII digits with optional padding and minus sign. Return null if malformed or out of range."""
    return regexp_extract(text, _PADDED_INTEGER_PATTERN, 1).try_cast(integer_type)


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse exactly eight digits as a ``yyyyMMdd`` date. Return null if the date is invalid."""
    digits = regexp_extract(text, _COMPACT_DATE_PATTERN, 0)
    return regexp_replace(digits, _COMPACT_DATE_PATTERN, "$1-$2-$3").try_cast("date")


def map_values(
    value: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map codes to values. ``default`` applies only to unmapped codes, so a code can explicitly map to null."""
    column = to_column(value)
    case_expr = lit(default)
    for code, mapped_value in mapping.items():
        case_expr = when(column == code, mapped_value).otherwise(case_expr)
    return case_expr
