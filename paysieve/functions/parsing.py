"""Parsing of strings into numbers and timestamps. Unparseable values become null.

Each cast is guarded by a regex, which defines the accepted formats and avoids the exception
that Spark would otherwise throw and catch for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_NUMBER_PATTERN = (
    r"\A *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|-?Infinity|NaN) *\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_EPOCH_SECONDS_PATTERN = r"\A\d+\z"
_ISO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_DATETIME_PATTERN = _ISO_MINUTE_PATTERN + r":\d\d(?:\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number, ``NaN`` or infinity, allowing space padding."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a double. Accepts ``5``, ``+5.00`` and ``500e-2``, but not ``12,50`` or ``$5``."""
    return F.when(is_number(text), text.try_cast("double"))


def to_integer(text: Column, dtype: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``dtype``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp. Seconds are optional, and the time zone defaults to UTC."""
    normalized = (
        F.when(text.rlike(_ISO_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_DATETIME_PATTERN + _ZONE_OFFSET_PATTERN + r"\z"), text)
        .when(text.rlike(_ISO_MINUTE_PATTERN + r"\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(_ISO_MINUTE_PATTERN + _ZONE_OFFSET_PATTERN + r"\z"),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
    )
    return normalized.try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse a string as epoch seconds if it is all digits, otherwise as an ISO timestamp."""
    epoch_ts = from_epoch_seconds(text.try_cast("bigint"))
    return F.when(text.rlike(_EPOCH_SECONDS_PATTERN), epoch_ts).otherwise(
        parse_iso_timestamp(text)
    )


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` from ``source_type`` to ``target_type``."""
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case StringType(), TimestampType():
            return parse_timestamp(value)
        case StringType(), DoubleType():
            return to_number(value)
        case StringType(), IntegralType():
            return to_integer(value, target_type)
        case NumericType(), TimestampType():
            return from_epoch_seconds(value)
        case TimestampNTZType() | DateType(), TimestampType():
            return parse_iso_timestamp(value.cast("timestamp_ntz").cast("string"))
        case _:
            return value.try_cast(target_type)
