"""Deduplication of event deliveries. All functions treat null keys as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.clock import CLOCK_COLUMN, max_clock_time, with_clock
from clicktrail.operators.copies import deduplicate_within_batches
from clicktrail.operators.events import IDENTITY_COLUMNS

ARRIVAL_ORDER = ("processing_ts", "event_time", "user_id", "value")


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order`` with nulls last.

    Spark applies the rank limit in each task before the shuffle, so a hot key shuffles at most one row
    per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] = ("event_id",), forget: bool = False
) -> DataFrame:
    """Emit one event per key, from the first micro-batch that contains the key.

    Keys stay in state indefinitely unless they include the event time. With ``forget``, a key is evicted
    once the watermark is a full lateness bound past it. This bounds the state size, but an id that
    reappears later with a newer event time is emitted again.

    Duplicates are reduced before the shuffle. Otherwise all rows of a hot key, such as the null id of
    malformed messages, would go to a single task.
    """
    reduced = deduplicate_within_batches(stream, keys)
    deduped = (
        reduced.dropDuplicatesWithinWatermark(list(keys))
        if forget
        else reduced.dropDuplicates(list(keys))
    )
    # No-op filter: without a reference to the clock column, Spark would prune it along with its watermark.
    return (
        deduped.filter(~F.col(CLOCK_COLUMN).eqNullSafe(max_clock_time()))
        if CLOCK_COLUMN in deduped.columns
        else deduped
    )


def drop_resends(stream: DataFrame) -> DataFrame:
    """Deduplicate resent events, returning only their identity and clock columns.

    State is evicted by the watermark. Events with a null event time could never be evicted, so they are dropped.
    """
    timestamped = (
        with_clock(stream)
        .filter(F.col("event_time").isNotNull())
        .select(*IDENTITY_COLUMNS, CLOCK_COLUMN)
    )
    return deduplicate_stream(timestamped, timestamped.columns)
