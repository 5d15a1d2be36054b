"""Streaming schema validation that passes valid events through and quarantines invalid messages."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.audits.messages import with_validation_error
from clicktrail.operators.events import union_sources, with_processing_date
from clicktrail.schemas import EVENT_SCHEMA
from clicktrail.sources.topics import TopicSource
from clicktrail.streaming import runner, sinks
from clicktrail.streaming.lateness import drop_end_markers

VALID_EVENTS = "sound_events"
QUARANTINED_MESSAGES = "quarantined_messages"


@dataclass(frozen=True)
class Quarantine:
    """Routes each message from both topics exactly once to one of two tables, partitioned by arrival date."""

    spark: SparkSession
    clicks: TopicSource
    purchases: TopicSource
    output_dir: str
    checkpoint_dir: str

    def start(self, drain: bool = False) -> Iterator[StreamingQuery]:
        """Start one query per table, yielding each for the caller to monitor."""
        for table in (VALID_EVENTS, QUARANTINED_MESSAGES):
            writer = sinks.to_table(self._rows(table), f"{self.output_dir}/{table}")
            yield runner.start(
                self.spark, writer, table, f"{self.checkpoint_dir}/{table}", drain
            )

    def sound_events(self) -> DataFrame:
        """Return the valid, parsed events with all fields present."""
        return self._stored(VALID_EVENTS)

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their topic position, raw bytes and failure ``reason``."""
        return self._stored(QUARANTINED_MESSAGES)

    def _stored(self, table: str) -> DataFrame:
        return sinks.read_table(self._rows(table), f"{self.output_dir}/{table}")

    def _rows(self, table: str) -> DataFrame:
        checkpoint = f"{self.checkpoint_dir}/{table}"
        messages = union_sources(
            self.clicks.subscribe(self.spark, checkpoint),
            self.purchases.subscribe(self.spark, checkpoint),
        )
        validation_df = with_validation_error(messages).withColumn(
            "processing_ts", F.col("msg_timestamp")
        )
        messages_with_date = with_processing_date(drop_end_markers(validation_df))
        if table == VALID_EVENTS:
            valid_df = messages_with_date.filter(F.col("reason").isNull())
            return valid_df.select(
                "source", *EVENT_SCHEMA.names, "processing_ts", "processing_date"
            )
        return messages_with_date.filter(F.col("reason").isNotNull()).drop(
            *EVENT_SCHEMA.names, "processing_ts"
        )
