"""Streaming click cooldown with support for out-of-order events.

Clicks are buffered in the state store until the watermark passes them, so they are emitted in event-time order.
The batch operator then runs on each micro-batch. An accepted click with an active cooldown is stored as
``waiting`` and carried over to the next batch; that row is the only state needed for its user.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.defaults import COOLDOWN
from clicktrail.functions.time import to_micros, micros_between
from clicktrail.operators.clock import CLOCK_COLUMN, from_clock_time
from clicktrail.operators.cooldown import apply_cooldown
from clicktrail.operators.events import filter_with_user_and_time
from clicktrail.session import cached
from clicktrail.sources.versioned import CommitMetadata, VersionedTable
from clicktrail.streaming.packs import pack_in_windows, unpack_on_window_close
from clicktrail.streaming.sinks import to_versioned_table

_FINAL, _WAITING = "final", "waiting"
_SCHEMA = "user_id bigint, click_ts timestamp, event_id string, suppressed bigint, status string"


class CooldownTable:
    """Stores a stream's accepted clicks and the number of clicks each one suppressed."""

    def __init__(self, spark: SparkSession, path: str, cooldown: timedelta = COOLDOWN):
        self.cooldown = cooldown
        self._table = VersionedTable(spark, path, "status", _SCHEMA)

    def writer(self, clicks: DataFrame) -> DataStreamWriter:
        """Build a writer that populates the table from a watermarked click stream."""
        return to_versioned_table(
            self._in_time_order(clicks), self._table, self._advance
        )

    def accepted(self) -> DataFrame:
        """Return accepted clicks whose cooldown has expired, so their suppressed count is final."""
        return self._with_status(_FINAL)

    def waiting(self) -> DataFrame:
        """Return accepted clicks whose cooldown is still active, at most one per user."""
        return self._with_status(_WAITING)

    def _with_status(self, status: str) -> DataFrame:
        return self._table.read().filter(F.col("status") == status).drop("status")

    def _in_time_order(self, clicks: DataFrame) -> DataFrame:
        """Emit click counts with ``complete_until``, the time up to which all clicks have been emitted.

        Each click falls in two overlapping windows and is emitted when the first one closes. The second window
        emits only a heartbeat row with a null user ID, which expires the cooldown even if no further clicks
        arrive.
        """
        in_first_window = micros_between(CLOCK_COLUMN, "window.end") <= to_micros(
            self.cooldown
        )
        user_id = F.col("user_id").cast("bigint")
        event_micros = F.unix_micros("event_time").alias("at")
        packs = pack_in_windows(
            filter_with_user_and_time(clicks).select(
                CLOCK_COLUMN, user_id, event_micros, "event_id"
            ),
            self.cooldown,
            least=["event_id"],
        )
        unpacked_df = unpack_on_window_close(
            packs.withColumn("pack", F.when(in_first_window, F.col("pack")))
        )
        complete_until = F.unix_micros(from_clock_time("window.end")).alias(
            "complete_until"
        )
        return unpacked_df.select(
            "user_id", "at", "event_id", F.col("copies").alias("clicks"), complete_until
        )

    def _advance(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df):
            complete_until = batch_df.agg(F.max("complete_until")).first()[0]
            if complete_until is None:
                return
            pending_clicks = self.waiting().select(
                "user_id",
                F.unix_micros("click_ts"),
                "event_id",
                F.col("suppressed") + 1,
            )
            click_counts = (
                batch_df.filter(F.col("user_id").isNotNull())
                .drop("complete_until")
                .union(pending_clicks)
            )
            is_expired = (
                F.unix_micros("click_ts") + to_micros(self.cooldown) <= complete_until
            )
            status = F.when(is_expired, _FINAL).otherwise(_WAITING)
            accepted_clicks = apply_cooldown(click_counts, self.cooldown).withColumn(
                "status", status
            )
            self._table.replace_partitions([_WAITING], accepted_clicks, metadata)
