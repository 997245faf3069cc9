"""Arithmetic on wall-clock (`timestamp_ntz`) timestamps.

Spark's `date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone, where daylight saving
transitions skip or repeat an hour. These functions use only intervals, so every day has 24 hours.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit, trunc, weekday

from tripmill.functions.keys import quoted

# Offsets from the minimum datetime are never negative, so truncation is equivalent to flooring.
ORIGIN = datetime.min


def time_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def date_list(days: Collection[date]) -> str:
    """Format dates as a sorted, comma-separated list of SQL `DATE` literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal column. `lit` would attach a time zone."""
    return expr(time_literal(timestamp))


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def date_of(column: str) -> Column:
    """Extract the date from a timestamp."""
    return expr(f"date({quoted(column)})")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(column), "month")


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Return whether a timestamp or date falls on one of `days`."""
    return (
        expr(f"date({quoted(column)}) IN ({date_list(days)})") if days else lit(False)
    )


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct non-null dates to the driver. The result is small: at most one value per day."""
    return {row[0] for row in df.select(date_of(column)).dropna().distinct().collect()}


def iso_weekday(column: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_of(column)) + 1


def is_weekend(column: str) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return iso_weekday(column) >= 6


def seconds_between(start: str, end: str) -> Column:
    """Return the number of seconds from `start` to `end`, truncated to an integer."""
    return expr(f"bigint({quoted(end)} - {quoted(start)})")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return call_function(
        "div",
        (timestamp - timestamp_ntz_literal(ORIGIN)).cast("bigint"),
        lit(width_seconds),
    )


def floor_time(timestamp: Column, width_seconds: int) -> Column:
    """Round a timestamp down to the start of its bucket, such as the start of the hour."""
    return timestamp_ntz_literal(ORIGIN) + seconds(width_seconds) * time_bucket(
        timestamp, width_seconds
    )
