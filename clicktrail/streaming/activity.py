"""Streaming traffic aggregations. Each takes watermarked event streams and emits only finalized rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON, SESSION_GAP, WINDOW_SIZE, WINDOW_SLIDE
from clicktrail.functions.time import HOUR, MINUTE, format_duration
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.attribute import purchases_after_click
from clicktrail.operators.clock import (
    CLOCK_COLUMN,
    clock_window,
    window_to_event_time,
    with_clock,
)
from clicktrail.operators.deduplicate import drop_resends
from clicktrail.operators.events import (
    activity_aggregates,
    union_sources,
    filter_with_user_and_time,
)
from clicktrail.operators.skew import Salting
from clicktrail.operators.windows import flatten_window
from clicktrail.reports.audience import SKETCH_SIZE_LOG2


def attributed_revenue(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta = HORIZON,
    salting: Salting = Salting(),
) -> DataFrame:
    """Count and sum deduplicated purchases per sliding window, both overall and attributed to a click.

    Every purchase appears once with ``attributed`` false, and again with it true if a semi join matches a
    click. An outer join could produce duplicate matches.
    """
    attributed = F.col("attributed")
    deduplicated = drop_resends(purchases)
    flagged_purchases = deduplicated.withColumn("attributed", F.lit(False)).unionByName(
        purchases_after_click(deduplicated, clicks, horizon, salting).withColumn(
            "attributed", F.lit(True)
        )
    )
    per_window = flagged_purchases.groupBy(clock_window(WINDOW_SIZE, WINDOW_SLIDE)).agg(
        F.count_if(~attributed).alias("purchases_cnt"),
        sum_or_zero(F.when(~attributed, F.col("value"))).alias("purchases_sum"),
        F.count_if(attributed).alias("attributed_cnt"),
        sum_or_zero(F.when(attributed, F.col("value"))).alias("attributed_sum"),
    )
    return flatten_window(window_to_event_time(per_window))


def city_traffic(
    clicks: DataFrame,
    purchases: DataFrame,
    cities: DataFrame,
    interval: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate clicks, purchases and revenue per city and tumbling window. ``cities`` has one row per user.

    Joining a large city table requires a shuffle by user, and stateful queries get no AQE skew handling.
    Events are therefore pre-aggregated per user and window, regardless of the table's size at query start.
    """
    events = with_clock(union_sources(clicks, purchases))
    per_user = events.groupBy(clock_window(interval, interval), "user_id").agg(
        *activity_aggregates()
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("clicks", "purchases", "revenue")
    ]
    totals = (
        per_user.join(cities, "user_id", "left")
        .groupBy("window", "city")
        .agg(*aggregates)
    )
    return flatten_window(window_to_event_time(totals)).drop("window_end")


def user_sessions(
    clicks: DataFrame, purchases: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events. A session ends after inactivity longer than ``gap``.

    Queries are started with Spark's option to merge sessions within each input partition, which reduces
    a very active user to a few rows before the shuffle.
    """
    sessions = (
        filter_with_user_and_time(with_clock(union_sources(clicks, purchases)))
        .withColumn("at", F.unix_micros("event_time"))
        .groupBy("user_id", F.session_window(CLOCK_COLUMN, format_duration(gap)))
        .agg(
            F.timestamp_micros(F.min("at")).alias("session_start"),
            F.timestamp_micros(F.max("at")).alias("session_end"),
            *activity_aggregates(),
        )
    )
    return sessions.drop("session_window")


def active_users(clicks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Count clicks per tumbling window exactly, and estimate distinct users with a bounded-size Theta sketch."""
    approx_users = F.theta_sketch_estimate(
        F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2)
    )
    aggregates = [F.count("*").alias("clicks"), approx_users.alias("active_users")]
    per_window = (
        with_clock(clicks).groupBy(clock_window(interval, interval)).agg(*aggregates)
    )
    return flatten_window(window_to_event_time(per_window)).drop("window_end")
