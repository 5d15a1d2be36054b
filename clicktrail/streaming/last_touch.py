"""Streaming last-touch attribution that avoids materializing click-purchase pairs.

Events are buffered in the state store in overlapping windows of twice the horizon. When a window closes, it emits
the purchases in its second half with all candidate clicks, and the batch report computes the attribution.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.defaults import HORIZON
from clicktrail.functions.time import to_micros, micros_between
from clicktrail.operators.clock import CLOCK_COLUMN
from clicktrail.operators.events import union_sources, is_click, is_purchase
from clicktrail.reports.attribution import last_touch
from clicktrail.session import small_tasks
from clicktrail.sources.files import scratch_dir, store
from clicktrail.sources.versioned import CommitMetadata, VersionedTable
from clicktrail.streaming.packs import pack_in_windows, unpack_on_window_close
from clicktrail.streaming.sinks import to_versioned_table


def to_last_touch_table(
    purchases: DataFrame,
    clicks: DataFrame,
    table: VersionedTable,
    horizon: timedelta = HORIZON,
) -> DataStreamWriter:
    """Append each timestamped purchase once, with its latest matching click. Both streams require a watermark."""
    in_second_half = micros_between(CLOCK_COLUMN, "window.end") <= to_micros(horizon)
    event_micros = F.unix_micros("event_time").alias("at")
    events = union_sources(clicks, purchases).select(
        CLOCK_COLUMN, "source", "event_id", event_micros, "user_id", "value"
    )
    packs = pack_in_windows(events, horizon, by=["source"]).filter(
        is_click() | in_second_half
    )
    unpacked_df = unpack_on_window_close(packs, by=["source"]).drop("window", "copies")

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with scratch_dir(batch_df.sparkSession, "released") as staging_dir:
            # Materialize the batch so its size is known and it is decoupled from the state store partitioning.
            with small_tasks(batch_df):
                staged_df = store(batch_df, staging_dir).withColumn(
                    "event_time", F.timestamp_micros("at")
                )
            with small_tasks(staged_df):
                table.append(
                    last_touch(
                        staged_df.filter(is_purchase()),
                        staged_df.filter(is_click()),
                        horizon,
                    ),
                    metadata,
                )

    return to_versioned_table(unpacked_df, table, append_batch)
