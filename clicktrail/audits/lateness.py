"""Audits of arrival lag and of the late data dropped by watermarks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON, LATENESS
from clicktrail.functions.time import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.coverage import Coverage
from clicktrail.operators.events import SOURCES, union_sources, is_click, is_purchase
from clicktrail.operators.skew import look_up
from clicktrail.operators.sweep import aggregate_scenarios
from clicktrail.operators.timeline import Span, accumulate
from clicktrail.operators.windows import event_window, flatten_window
from clicktrail.sources.files import materialize

CANDIDATE_DELAYS = tuple(
    timedelta(seconds=seconds) for seconds in (5, 10, 20, 60, 300, 3600)
)


def arrival_lag_micros() -> Column:
    """Return the lag from event time to arrival in microseconds. Negative if the producer's clock is ahead."""
    return micros_between("event_time", "processing_ts")


def summarize_daily_lag(
    events: DataFrame, threshold: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Count the events delayed by at least ``threshold`` and report the maximum lag per processing date."""
    return events.groupBy("processing_date").agg(
        F.count("*").alias("events"),
        F.count_if(arrival_lag_micros() >= to_micros(threshold)).alias("delayed"),
        F.max(arrival_lag_micros()).alias("max_lag_us"),
    )


def lag_percentiles(
    clicks: DataFrame,
    purchases: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate lag percentiles per source and processing date, with a relative rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        arrival_lag_micros(), [percent / 100 for percent in percents], accuracy
    )
    columns = [
        F.col("quantiles")[index].alias(f"p{percent}_us")
        for index, percent in enumerate(percents)
    ]
    return (
        union_sources(clicks, purchases)
        .filter(F.col("event_time").isNotNull())
        .groupBy("source", "processing_date")
        .agg(F.count("*").alias("events"), quantiles.alias("quantiles"))
        .select("source", "processing_date", "events", *columns)
    )


def losses_by_delay(
    events: DataFrame, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the events dropped under each watermark delay, assuming the watermark advances on every arrival.

    An event's frontier (``front``) is the maximum event time among strictly earlier arrivals. Micro-batches
    advance the watermark less often, so the result is an upper bound on what a stream drops.
    """
    timestamped = events.filter(F.col("event_time").isNotNull()).select(
        "processing_ts", "event_time", "value"
    )
    arrival_us = F.unix_micros("processing_ts").alias("moment")
    frontiers = accumulate(
        timestamped.groupBy("processing_ts").agg(
            F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
        ),
        keys=[],
        block=period_index("processing_ts", MINUTE),
        order=["processing_ts"],
        totals={"front": (F.max, F.col("newest"))},
        include_own=False,
    )
    # Only join back the arrival timestamps that have at least one late event.
    late_arrivals = frontiers.filter(
        micros_between("oldest", "front") >= to_micros(min(delays))
    ).select(arrival_us, "front")

    def build_metrics(delay: timedelta) -> dict[str, Column]:
        is_late = micros_between("event_time", "front") >= to_micros(delay)
        return {
            "delay_seconds": F.lit(delay // SECOND),
            "events": F.count("*"),
            "late_events": F.count_if(is_late),
            "late_value": sum_or_zero(F.when(is_late, F.col("value"))),
        }

    joined = look_up(
        timestamped.select(arrival_us, "event_time", "value"),
        materialize(late_arrivals),
        ["moment"],
    )
    return aggregate_scenarios(joined, map(build_metrics, delays))


def with_daily_watermark(
    events: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Add the ``watermark`` in effect for each event, assuming one batch per processing date (null on the first).

    With two sources, all events use the minimum of the two watermarks, as in a stream-stream join.
    """
    source_filters = (
        [F.col("source") == source for source in SOURCES]
        if "source" in events.columns
        else [F.lit(True)]
    )
    max_event_times = F.array(
        *[F.max(F.when(is_source, F.col("event_time"))) for is_source in source_filters]
    )
    preceding_days = Window.orderBy("processing_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_maxes = [
        F.max(F.col("newest")[index]).over(preceding_days)
        for index in range(len(source_filters))
    ]
    # Nulls sort first, so the watermark is null until every source has produced an event time.
    watermark = add_duration(
        floor_time(F.sort_array(F.array(*running_maxes))[0], MILLISECOND), -lateness
    )
    # One row per calendar day keeps both the unpartitioned window and the broadcast small.
    daily = events.groupBy("processing_date").agg(max_event_times.alias("newest"))
    return events.join(
        F.broadcast(daily.select("processing_date", watermark.alias("watermark"))),
        "processing_date",
    )


def find_incomplete_windows(
    purchases: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Return the sliding windows that a daily stream finalizes before all their purchases have arrived."""
    windowed = with_daily_watermark(purchases, lateness).select(
        event_window(), "watermark", "value"
    )
    is_dropped = F.col("window.end") <= F.col("watermark")
    window_totals = windowed.groupBy("window").agg(
        F.count("*").alias("full_cnt"),
        sum_or_zero("value").alias("full_sum"),
        F.count_if(is_dropped).alias("lost_cnt"),
        sum_or_zero(F.when(is_dropped, F.col("value"))).alias("lost_sum"),
    )
    return flatten_window(window_totals.filter(F.col("lost_cnt") > 0))


def reconcile_deduplication_counts(
    received: DataFrame, deduped: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Break down the input of a daily deduplication stream into late, duplicate and kept counts.

    Counts are computed from the tables because query metrics double-count rows from retried tasks.
    """
    input_counts = (
        with_daily_watermark(received, lateness)
        .groupBy("processing_date")
        .agg(
            F.count("*").alias("received"),
            F.count_if(F.col("event_time") <= F.col("watermark")).alias("late"),
        )
    )
    output_counts = deduped.groupBy("processing_date").agg(F.count("*").alias("kept"))
    duplicate_count = F.col("received") - F.col("late") - F.col("kept")
    return (
        input_counts.join(output_counts, "processing_date", "left")
        .fillna(0, ["kept"])
        .select(
            "processing_date",
            "received",
            "late",
            duplicate_count.alias("duplicates"),
            "kept",
        )
    )


def summarize_attribution_outcomes(
    purchases: DataFrame,
    clicks: DataFrame,
    lateness: timedelta = LATENESS,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Aggregate purchases with a non-null event time by date and by their outcome in a daily attribution stream.

    The ``outcome`` is ``purchase_late`` (dropped by the watermark), ``attributed``, ``clicks_late`` (published
    unattributed because all matching clicks were dropped) or ``no_click`` (no matching click exists).
    """
    events = with_daily_watermark(
        union_sources(clicks, purchases), lateness
    ).withColumn(
        "is_late", F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    )
    purchase_totals = (
        events.filter(is_purchase() & F.col("event_time").isNotNull())
        .groupBy("processing_date", "user_id", "event_time", "is_late")
        .agg(F.count("*").alias("purchases"), sum_or_zero("value").alias("revenue"))
    )
    for flag_name, candidate_clicks in {
        "live": events.filter(is_click() & ~F.col("is_late")),
        "in_truth": clicks,
    }.items():
        purchase_totals = Coverage(candidate_clicks, Span.before(horizon)).mark(
            purchase_totals, flag_name
        )
    outcome = (
        F.when(F.col("is_late"), "purchase_late")
        .when(F.col("live"), "attributed")
        .when(F.col("in_truth"), "clicks_late")
        .otherwise("no_click")
    )
    return purchase_totals.groupBy("processing_date", outcome.alias("outcome")).agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
