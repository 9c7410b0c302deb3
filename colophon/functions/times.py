"""Timestamp arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole intervals of `seconds` between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)
