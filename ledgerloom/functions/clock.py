"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // TICK


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division; `/` would convert to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period of length `duration` that contains `timestamp`, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `duration`."""
    return F.timestamp_micros(period(timestamp, duration) * to_micros(duration))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift `timestamp` by exactly `duration`, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.pmod(period(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC day of the week, 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(timestamp))


def utc_month(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(timestamp), "month")
