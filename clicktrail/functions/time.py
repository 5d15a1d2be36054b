"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``withWatermark`` and ``window``."""
    return (
        f"{to_micros(duration)} microseconds"
        if duration % SECOND
        else f"{duration // SECOND} seconds"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(period: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_index`."""
    return F.timestamp_micros(period * to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration``."""
    return period_start(period_index(timestamp, duration), duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. An interval of a day or more would follow the session time zone's DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def add_intervals(timestamp: Column, duration: timedelta) -> Column:
    """Add a positive duration as interval literals, the only form from which Spark can bound join state.

    The result matches :func:`add_duration`. Each interval is shorter than a day to avoid DST adjustments, and
    all are distinct because Spark would count equal intervals only once.
    """
    step = DAY
    while duration:
        step = min(step - MICROSECOND, duration)
        timestamp = timestamp + F.lit(step)
        duration = duration - step
    return timestamp
