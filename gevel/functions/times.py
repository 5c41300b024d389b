"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone and DST transitions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    substring_index,
    when,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_stamp(text: Column) -> Column:
    """Parse a timestamp like '2025-07-20 14:03:59'; null for any other format."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like '2025-07-20 14:03:59', dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor(
        floor(seconds_between(expr(_EPOCH), timestamp)).cast("long") / bucket_seconds
    )


def time_bucket_start(index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return expr(_EPOCH) + expr(f"INTERVAL {bucket_seconds} SECONDS") * index


def month_index(date: Column) -> Column:
    """Return the number of calendar months since year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))
