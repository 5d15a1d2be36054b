"""Audits of arrival gaps: periods in which a source delivered no events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import LATENESS
from clicktrail.functions.time import floor_div, to_micros, micros_between, period_index
from clicktrail.operators.events import SOURCES, union_sources, is_click
from clicktrail.operators.skew import look_up
from clicktrail.operators.timeline import accumulate
from clicktrail.sources.files import materialize

_SLOTS_PER_BLOCK = 5_000


def find_arrival_gaps(
    clicks: DataFrame, purchases: DataFrame, threshold: timedelta = LATENESS
) -> DataFrame:
    """Return each source's arrival gaps longer than ``threshold``, with the other source's event count in each.

    An idle source stalls the watermark of a join, which delays the output for those events.

    Arrivals are bucketed into slots of length ``threshold``, so every such gap crosses a slot boundary. Only each
    slot's first and last arrivals need sorting, and events are then matched to gaps by joining on the slot.
    """
    slot = period_index("processing_ts", threshold).alias("slot")
    arrivals = union_sources(clicks, purchases).select("source", "processing_ts", slot)
    slot_boundaries = materialize(_get_slot_boundaries(arrivals))
    gaps = (
        slot_boundaries.select(F.inline(F.array(*map(_gap_ending_in_slot, SOURCES))))
        .withColumn("gap_us", micros_between("gap_start", "gap_end"))
        .filter(F.col("gap_us") > to_micros(threshold))
    )
    gap = F.when(is_click(), _gap_containing_event("purchases")).otherwise(
        _gap_containing_event("clicks")
    )
    other_source_counts = (
        look_up(arrivals, slot_boundaries, ["slot"])
        .groupBy(gap["source"].alias("source"), gap["gap_start"].alias("gap_start"))
        .agg(F.count("*").alias("other_events"))
    )
    return gaps.join(other_source_counts, ["source", "gap_start"], "left").fillna(
        0, ["other_events"]
    )


def _get_slot_boundaries(arrivals: DataFrame) -> DataFrame:
    """Return each source's first and last arrival per slot, and its last arrival before that slot."""
    boundary_aggs = [
        agg_func(F.when(F.col("source") == source, F.col("processing_ts"))).alias(
            f"{prefix}_{source}"
        )
        for source in SOURCES
        for prefix, agg_func in {"first": F.min, "last": F.max}.items()
    ]
    return accumulate(
        arrivals.groupBy("slot").agg(*boundary_aggs),
        keys=[],
        block=floor_div(F.col("slot"), _SLOTS_PER_BLOCK),
        order=["slot"],
        totals={
            f"previous_{source}": (F.max, F.col(f"last_{source}")) for source in SOURCES
        },
        include_own=False,
    )


def _gap_ending_in_slot(source: str) -> Column:
    start = F.col(f"previous_{source}")
    end = F.col(f"first_{source}")
    return F.struct(
        F.lit(source).alias("source"), start.alias("gap_start"), end.alias("gap_end")
    )


def _gap_containing_event(source: str) -> Column:
    arrival_ts = F.col("processing_ts")
    first_ts = F.col(f"first_{source}")
    last_ts = F.col(f"last_{source}")
    start = F.when(arrival_ts > last_ts, last_ts).when(
        first_ts.isNull() | (arrival_ts < first_ts), F.col(f"previous_{source}")
    )
    return F.struct(F.lit(source).alias("source"), start.alias("gap_start"))
