"""Common schema and helpers for click and purchase events.

An *event* DataFrame has one row per delivery, with the columns in ``EVENT_COLUMNS``. ``event_time`` is set
by the producer and drives joins, windows and watermarks. ``processing_ts`` is the time of arrival at the
topic; it is stable across replays, and its UTC date partitions the stored tables.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import DAY, utc_date
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.clock import CLOCK_COLUMN

# Deliveries that match on these columns are duplicates of the same event.
IDENTITY_COLUMNS = ("event_id", "event_time", "user_id", "value")
EVENT_COLUMNS = (*IDENTITY_COLUMNS, "processing_ts", "processing_date")

SOURCES = ("clicks", "purchases")


def with_processing_date(df: DataFrame) -> DataFrame:
    """Add ``processing_date``, the UTC arrival date."""
    return df.withColumn("processing_date", utc_date("processing_ts"))


def from_archive(archive: DataFrame) -> DataFrame:
    """Convert archived deliveries to events. The source table, not ``action``, determines the event type."""
    return with_processing_date(archive).select(*EVENT_COLUMNS)


def as_clicks(events: DataFrame) -> DataFrame:
    """Convert events to the schema of the stored click tables."""
    return events.drop(CLOCK_COLUMN).withColumnRenamed("event_time", "click_ts")


def as_purchases(events: DataFrame) -> DataFrame:
    """Convert events to the schema of the stored purchase tables."""
    return events.drop(CLOCK_COLUMN).withColumnRenamed("event_time", "purchase_ts")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event. Partial aggregation reduces duplicates before the shuffle."""
    return events.select(*IDENTITY_COLUMNS).distinct()


def get_first_arrivals(events: DataFrame) -> DataFrame:
    """Return the earliest arrival date per user, event time and value. Event ids are not read."""
    grouped = filter_with_user_and_time(events).groupBy(
        "user_id", "event_time", "value"
    )
    return grouped.agg(F.min("processing_date").alias("processing_date"))


def filter_with_user_and_time(events: DataFrame) -> DataFrame:
    """Return events where both ``user_id`` and ``event_time`` are non-null."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def filter_missing_user_or_time(events: DataFrame) -> DataFrame:
    """Return events where ``user_id`` or ``event_time`` is null."""
    return events.filter(F.col("user_id").isNull() | F.col("event_time").isNull())


def union_sources(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the two inputs, adding a ``source`` column set to ``clicks`` or ``purchases``."""
    return clicks.withColumn("source", F.lit("clicks")).unionByName(
        purchases.withColumn("source", F.lit("purchases"))
    )


def is_click() -> Column:
    """Return whether a row from :func:`union_sources` is a click."""
    return F.col("source") == "clicks"


def is_purchase() -> Column:
    """Return whether a row from :func:`union_sources` is a purchase."""
    return F.col("source") == "purchases"


def activity_aggregates() -> list[Column]:
    """Return the ``clicks``, ``purchases`` and ``revenue`` aggregates for the output of :func:`union_sources`."""
    return [
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_purchase()).alias("purchases"),
        sum_or_zero(F.when(is_purchase(), F.col("value"))).alias("revenue"),
    ]


def get_latest_date(df: DataFrame, time_column: str = "processing_ts") -> date:
    """Return the latest UTC date in ``time_column``, or the Unix epoch as a placeholder if there is none."""
    return df.agg(utc_date(F.max(time_column))).first()[0] or date(1970, 1, 1)


def get_arrival_dates(events: DataFrame) -> list[date]:
    """Collect the distinct arrival dates in ascending order."""
    return sorted(
        row[0] for row in events.select("processing_date").distinct().collect()
    )


def arrived_before(day: date, time_column: str = "processing_ts") -> Column:
    """Return whether a row arrived before a UTC date. Comparing the stored column directly allows file skipping."""
    return F.col(time_column) < F.lit(
        datetime(day.year, day.month, day.day, tzinfo=UTC)
    )


def arrived_on(day: date) -> Column:
    """Return whether an event arrived on a UTC date. The predicate allows partition pruning and file skipping."""
    return (
        (F.col("processing_date") == F.lit(day))
        & ~arrived_before(day)
        & arrived_before(day + DAY)
    )
