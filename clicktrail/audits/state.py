"""Audits of state store size for stateful streaming queries."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.audits.lateness import CANDIDATE_DELAYS
from clicktrail.defaults import HORIZON
from clicktrail.functions.time import SECOND, floor_div, to_micros
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.events import SOURCES, union_sources, is_click
from clicktrail.operators.sweep import aggregate_scenarios
from clicktrail.operators.timeline import BLOCK_DURATION, accumulate
from clicktrail.session import small_tasks
from clicktrail.sources.files import materialize

# Sentinel frontier, in microseconds, used until both sources have delivered an event.
_NO_FRONTIER = -(2**62)


def count_state_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Count the state store entries in a checkpoint per stateful operator, and per ``side`` for joins.

    Safe to call while the query is running. A ``fullest_partition`` far above the average indicates a hot key.
    """
    # Reading RocksDB state needs the state store coordinator, which is only created with the session's query manager.
    _ = spark.streams
    # One row per stateful operator in the query plan.
    operators = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .select("operatorId", "operatorName", "numPartitions")
    )

    def count_entries(
        operator_id: int, operator_name: str, num_partitions: int, side: str | None
    ) -> DataFrame:
        entries = spark.read.format("statestore").load(
            checkpoint, operatorId=operator_id, joinSide=side or "none"
        )
        return (
            entries.groupBy("partition_id")
            .count()
            .agg(
                F.lit(operator_name).alias("step"),
                F.lit(side).cast("string").alias("side"),
                sum_or_zero("count").alias("entries"),
                F.lit(num_partitions).alias("partitions"),
                F.coalesce(F.max("count"), F.lit(0)).alias("fullest_partition"),
            )
        )

    counts = [
        count_entries(*operator, side)
        for operator in sorted(set(operators.collect()))
        for side in (
            ("left", "right")
            if operator.operatorName == "symmetricHashJoin"
            else (None,)
        )
    ]
    if not counts:
        raise ValueError(f"The checkpoint at {checkpoint} holds no state")
    return reduce(DataFrame.union, counts)


def peak_state_by_delay(
    clicks: DataFrame,
    purchases: DataFrame,
    horizon: timedelta = HORIZON,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
) -> DataFrame:
    """Return the peak attribution state size per source and watermark delay, and when it is first reached.

    Events are replayed in arrival order, one batch per timestamp. A batch's *frontier* is the slower source's
    maximum event time in earlier batches, and the watermark is the frontier minus the delay. On-time events stay
    in state until the watermark reaches their event time or, for clicks, their event time plus the horizon.
    """
    first_peak = F.min(
        F.struct((-F.col("held")).alias("rank"), "processing_ts", "held")
    )

    def build_metrics(source: str, delay: timedelta) -> dict[str, Column]:
        peak = F.min(
            F.when(
                (F.col("source") == source) & (F.col("delay") == to_micros(delay)),
                F.col("peak"),
            )
        )
        return {
            "source": F.lit(source),
            "delay_seconds": F.lit(delay // SECOND),
            "peak_events": F.coalesce(peak["held"], F.lit(0)),
            "peak_time": peak["processing_ts"],
        }

    with small_tasks(clicks, purchases):
        state_sizes = _state_size_by_frontier(
            union_sources(clicks, purchases), horizon, delays
        )
        peaks = state_sizes.groupBy("source", "delay").agg(first_peak.alias("peak"))
        return materialize(
            aggregate_scenarios(
                peaks,
                [
                    build_metrics(source, delay)
                    for source in SOURCES
                    for delay in delays
                ],
            )
        )


def _state_size_by_frontier(
    events: DataFrame, horizon: timedelta, delays: Sequence[timedelta]
) -> DataFrame:
    """Return the state size (``held``) per ``source`` and ``delay`` after each frontier's last batch that adds state.

    The watermark is monotonic, so arrivals and evictions can both be ordered by it, and their running sum is the
    state size. An event's eviction watermark is independent of the delay, so all delays share one eviction row,
    with a running sum per delay. Only the arrivals, aggregated per frontier, need a row per delay.
    """
    event_us = F.col("at")
    frontier = F.col("front")
    delay_col = F.col("delay")
    event_count = F.col("count")
    delay_by_column = {
        f"change_{index}": delay_us
        for index, delay_us in enumerate(sorted({to_micros(delay) for delay in delays}))
    }
    batch_counts = materialize(_with_frontiers(events))
    arrivals = materialize(
        batch_counts.withColumn(
            "delay", F.explode(F.lit(list(delay_by_column.values())))
        )
        .filter(event_us > frontier - delay_col)
        .groupBy("source", "delay", (frontier - delay_col).alias("watermark"))
        .agg(
            F.sum(event_count).alias("count"),
            F.max("processing_ts").alias("processing_ts"),
        )
        .withColumns(
            {
                name: F.when(delay_col == delay_us, event_count)
                for name, delay_us in delay_by_column.items()
            }
        )
        .drop("count")
    )
    evictions = batch_counts.select(
        "source",
        (event_us + F.when(is_click(), to_micros(horizon)).otherwise(0)).alias(
            "watermark"
        ),
        *[
            F.when(event_us > frontier - delay_us, -event_count).alias(name)
            for name, delay_us in delay_by_column.items()
        ],
    )
    running_sums = accumulate(
        arrivals.unionByName(evictions, allowMissingColumns=True),
        keys=["source"],
        block=floor_div(F.col("watermark"), to_micros(BLOCK_DURATION)),
        order=["watermark", delay_col.asc_nulls_first()],
        totals={f"{name}_sum": (F.sum, F.col(name)) for name in delay_by_column},
    )
    state_size = F.coalesce(
        *[
            F.when(delay_col == delay_us, F.col(f"{name}_sum"))
            for name, delay_us in delay_by_column.items()
        ]
    )
    return running_sums.filter(delay_col.isNotNull()).withColumn("held", state_size)


def _with_frontiers(events: DataFrame) -> DataFrame:
    """Count events per ``source``, arrival time and event time (``at``), and add their batch's frontier (``front``).

    Each block of arrivals is sorted independently, seeded with one row per source holding its prior maximum event time.
    """
    time_columns = [
        F.unix_micros("processing_ts").alias("arrival"),
        F.unix_micros("event_time").alias("at"),
    ]
    counts = materialize(
        events.filter(F.col("event_time").isNotNull())
        .groupBy("source", *time_columns)
        .count()
    )
    counts = counts.withColumn(
        "block", floor_div(F.col("arrival"), to_micros(BLOCK_DURATION))
    )
    event_us_by_source = {
        source: F.when(F.col("source") == source, F.col("at")) for source in SOURCES
    }

    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        counts.groupBy("block")
        .agg(
            *[
                F.max(event_us).alias(source)
                for source, event_us in event_us_by_source.items()
            ]
        )
        .withColumns(
            {source: F.max(source).over(preceding_blocks) for source in SOURCES}
        )
        .unpivot("block", list(SOURCES), "source", "at")
        .withColumn("arrival", F.col("block") * to_micros(BLOCK_DURATION) - 1)
    )
    preceding_arrivals = (
        Window.partitionBy("block")
        .orderBy("arrival")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    frontier = F.least(
        *[
            F.coalesce(F.max(event_us).over(preceding_arrivals), F.lit(_NO_FRONTIER))
            for event_us in event_us_by_source.values()
        ]
    )
    return (
        counts.unionByName(seed_rows, allowMissingColumns=True)
        .select(
            "source",
            F.timestamp_micros("arrival").alias("processing_ts"),
            "at",
            "count",
            frontier.alias("front"),
        )
        .dropna(subset=["processing_ts", "count"])
    )
