"""Clock time: the shifted event time used by stateful operators.

Spark's watermark starts at the epoch, so an event dated 1970 or earlier, e.g. by a producer with an unset clock,
would be late before the first batch. Watermarks, windows and join time constraints therefore use the column
``_clock``, which is the event time shifted forward by about 2,700 years. ``event_time`` itself is never modified.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import format_duration, to_micros, add_duration

CLOCK_COLUMN = "_clock"
CLOCK_OFFSET = timedelta(days=1_000_000)

# In seconds since the epoch. Event times are capped at about 288,000 years from now, to prevent overflow and
# to reserve a sentinel clock time that no event can have.
_MAX_EVENT_TIME = 9_100_000_000_000
_MAX_CLOCK_TIME = 9_200_000_000_000


def to_clock_time(event_time: Column | str) -> Column:
    """Convert event time to clock time."""
    event_us = F.unix_micros(event_time)
    max_us = _MAX_EVENT_TIME * 1_000_000
    return F.timestamp_micros(
        F.when(event_us > max_us, max_us).otherwise(event_us) + to_micros(CLOCK_OFFSET)
    )


def from_clock_time(clock_time: Column | str) -> Column:
    """Convert clock time back to event time."""
    return add_duration(clock_time, -CLOCK_OFFSET)


def max_clock_time() -> Column:
    """Return a sentinel clock time far later than that of any event."""
    return F.timestamp_seconds(F.lit(_MAX_CLOCK_TIME))


def with_clock(events: DataFrame) -> DataFrame:
    """Add the clock column if it is missing. Streams get it when their watermark is applied."""
    return (
        events
        if CLOCK_COLUMN in events.columns
        else events.withColumn(CLOCK_COLUMN, to_clock_time("event_time"))
    )


def clock_window(size: timedelta, slide: timedelta) -> Column:
    """Return the ``window`` grouping column in clock time, offset so that it is epoch-aligned in event time."""
    return F.window(
        CLOCK_COLUMN,
        format_duration(size),
        format_duration(slide),
        format_duration(CLOCK_OFFSET % slide),
    )


def window_to_event_time(df: DataFrame) -> DataFrame:
    """Convert a :func:`clock_window` column to event time. No stateful operator can follow this."""
    return df.withColumn(
        "window",
        F.struct(
            *[
                from_clock_time(f"window.{bound}").alias(bound)
                for bound in ("start", "end")
            ]
        ),
    )
