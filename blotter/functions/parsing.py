"""Strict timestamp and number parsing. Spark's casts are too permissive for the report format."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Surrounding spaces are allowed."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or null if invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_of_day(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:mm``. ``date_format`` would shift times in a DST gap."""
    return F.substring(timestamp.cast("string"), 12, 5)
