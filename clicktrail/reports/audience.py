"""Audience reports: session funnel, cohort retention, time to first purchase and reach."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.defaults import SESSION_GAP
from clicktrail.functions.time import (
    HOUR,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from clicktrail.operators.events import (
    union_sources,
    deduplicate_events,
    is_click,
    is_purchase,
    filter_with_user_and_time,
)
from clicktrail.operators.timeline import BLOCK_DURATION

# A sketch keeps at most 2**14 hashes. It is exact up to that many users and accurate to about 1% above that.
SKETCH_SIZE_LOG2 = 14


def visit_funnel(
    clicks: DataFrame, purchases: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count daily sessions at each funnel stage: started, clicked, then purchased and purchased again.

    A session ends after inactivity longer than ``gap``. Time blocks are too short to contain such a gap, so
    events are pre-aggregated to one row per user and block, and only those rows are sorted per user.
    """
    event_time = F.col("event_time")
    block = period_index(event_time, min(BLOCK_DURATION, gap)).alias("block")
    blocks = (
        filter_with_user_and_time(union_sources(clicks, purchases))
        .groupBy("user_id", block)
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            F.min(F.when(is_click(), event_time)).alias("click"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("block")
    is_same_session = micros_between(
        F.lag("last").over(user_window), "first"
    ) <= to_micros(gap)
    session_blocks = (
        blocks.withColumn(
            "opened", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("start", F.max("opened").over(user_window))
        .withColumn(
            "first_click", F.min("click").over(Window.partitionBy("user_id", "start"))
        )
    )
    sessions = (
        session_blocks.join(
            deduplicate_events(filter_with_user_and_time(purchases)).select(
                "user_id", block, event_time
            ),
            ["user_id", "block"],
            "left",
        )
        .groupBy("user_id", "start", "first_click")
        .agg(F.count_if(event_time >= F.col("first_click")).alias("purchases"))
    )
    return sessions.groupBy(utc_date("start").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count("first_click").alias("with_click"),
        F.count_if(F.col("purchases") >= 1).alias("with_purchase"),
        F.count_if(F.col("purchases") >= 2).alias("with_repeat"),
    )


def retention_by_cohort(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Group users into cohorts by first processing date, and count active users and buyers per day offset."""
    user_days = (
        union_sources(clicks, purchases)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "processing_date")
        .agg(F.bool_or(is_purchase()).alias("bought"))
        .withColumn(
            "cohort_date", F.min("processing_date").over(Window.partitionBy("user_id"))
        )
    )
    return (
        user_days.groupBy(
            "cohort_date",
            F.datediff("processing_date", "cohort_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .select(
            "cohort_date",
            "day_offset",
            "cohort_size",
            "active_users",
            "buyers",
            "retention",
        )
    )


def first_purchase_curve(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Estimate the share of users who have purchased by each hour after their first event arrived.

    Recent users have had less time to purchase. The Kaplan-Meier estimator handles this right-censoring by
    counting users as at risk (``waiting``) only for as long as they are observable in the archive.
    """
    events = union_sources(clicks, purchases).withColumn(
        "at", F.unix_micros("processing_ts")
    )
    archive_end = events.agg(F.max("at")).first()[0] or 0
    observed_duration = F.coalesce("first_purchase", F.lit(archive_end)) - F.col(
        "first_seen"
    )
    hourly_counts = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("at").alias("first_seen"),
            F.min(F.when(is_purchase(), F.col("at"))).alias("first_purchase"),
        )
        .groupBy(floor_div(observed_duration, to_micros(HOUR)).alias("hour"))
        .agg(F.count("*").alias("users"), F.count("first_purchase").alias("new_buyers"))
    )
    # These unpartitioned windows stay small: at most one row per hour that the archive spans.
    hour_window = Window.orderBy("hour")
    users_at_risk = F.sum("users").over(Window.orderBy(F.desc("hour")))
    bought_share = 1 - F.product(1 - F.col("new_buyers") / F.col("waiting")).over(
        hour_window
    )
    return hourly_counts.select(
        "hour", users_at_risk.alias("waiting"), "new_buyers"
    ).withColumn("bought_share", bought_share)


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch of user ids for each processing date.

    A sketch depends only on the set of users, not on duplicates or row order.
    """
    return events.groupBy("processing_date").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users")
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, three-day and cumulative distinct users from the sketches alone, one row per date."""
    date_window = Window.orderBy(F.unix_date("processing_date"))
    frame_starts = {
        "day_users": 0,
        "three_day_users": -2,
        "total_users": Window.unboundedPreceding,
    }
    sketch_union = F.theta_union_agg("users", SKETCH_SIZE_LOG2)
    return sketches.select(
        "processing_date",
        *[
            F.theta_sketch_estimate(
                sketch_union.over(date_window.rangeBetween(frame_start, 0))
            ).alias(name)
            for name, frame_start in frame_starts.items()
        ],
    )
