"""Strict parsers for numbers and dates. Malformed input returns null instead of raising.

Spark's casts alone are too lenient: they trim whitespace and accept `1e3`, `NaN` or `2024-6`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-9]{2}"


def parse_decimal(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and fractional part."""
    return when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_clock_time(text: Column) -> Column:
    """Parse a date with an optional time. Any UTC offset is dropped without conversion."""
    well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}({_TIME_PATTERN}({_ZONE_PATTERN})?)?\z"
    )
    without_zone = substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    return when(well_formed, without_zone.try_cast("timestamp_ntz"))
