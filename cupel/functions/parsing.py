"""Strict parsing of string columns into typed values.

Spark's casts are lenient: they trim spaces, accept ``1e3`` and interpret timestamps without an
offset in the session time zone. These functions validate the format first and return null for
invalid input, regardless of the session's ANSI mode and time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

# Accepted formats: integer, decimal number and ISO-8601 timestamp with offset.
INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with offset at microsecond precision; return null if invalid."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast(TimestampType())
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string with microseconds and offset."""
    return F.date_format(timestamp, TIMESTAMP_FORMAT)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is empty or invalid for that type."""
    if isinstance(data_type, StringType):
        return empty_to_null(text)
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    if isinstance(data_type, IntegralType):
        return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def cast_as(text: Column, data_type: DataType) -> Column:
    """Like ``parse_as``, but accept any numeric format that Spark writes, such as ``1.0E10``."""
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    return text.try_cast(data_type)
