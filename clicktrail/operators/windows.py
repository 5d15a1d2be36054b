"""Sliding event-time windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import WINDOW_SIZE, WINDOW_SLIDE
from clicktrail.functions.time import format_duration
from clicktrail.operators.clock import clock_window, window_to_event_time, with_clock


def event_window(
    size: timedelta = WINDOW_SIZE, slide: timedelta = WINDOW_SLIDE
) -> Column:
    """Return the ``window`` grouping column: every half-open, epoch-aligned window that contains the event time."""
    return F.window("event_time", format_duration(size), format_duration(slide))


def window_totals(
    purchases: DataFrame,
    by: Sequence[str] = ("processing_date",),
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Count and sum purchases per window and ``by`` columns. Purchases with a null event time are excluded.

    Each task partially aggregates its rows before the shuffle, so high-volume windows don't cause skew.
    """
    grouped = with_clock(purchases).groupBy(*by, clock_window(size, slide))
    return window_to_event_time(
        grouped.agg(
            F.count("*").alias("purchases_cnt"), F.sum("value").alias("purchases_sum")
        )
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with ``window_start`` and ``window_end``."""
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    position = df.columns.index("window")
    return df.select(*df.columns[:position], *bounds, *df.columns[position + 1 :])
