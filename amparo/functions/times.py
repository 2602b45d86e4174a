"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Floor-divide without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * to_micros(HOUR))


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)
