"""Replay stored data through streaming jobs to reprocess it or simulate a live run."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.operators.events import from_archive
from clicktrail.operators.skew import Salting
from clicktrail.sources.file_streams import stream_folder
from clicktrail.sources.files import Folder, new_work_dir
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import TopicSource
from clicktrail.streaming.lateness import (
    as_typed_marker,
    apply_watermark,
    end_marker_stream,
)
from clicktrail.streaming.runner import await_all, running, start
from clicktrail.streaming.sinks import read_table, to_table
from clicktrail.streaming.state import find_hot_users, load_or_create_salting


@dataclass(frozen=True)
class BoundedTopic:
    """Wraps a topic that will receive no more messages, so a single run flushes all pending output.

    The topic must deliver all messages in one micro-batch, since anything after the end marker is late.
    """

    topic: TopicSource

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic."""
        return self.topic.read(spark)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the topic's messages together with an end marker."""
        marker = end_marker_stream(spark, f"{checkpoint}/end_marker")
        return self.topic.subscribe(spark, checkpoint).unionByName(marker)


class Replay(ABC):
    """Runs one query once over stored events, with its table and checkpoint in a new shared directory."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.work_dir = new_work_dir(spark, name)
        self.table_dir = f"{self.work_dir}/{name}"
        self.checkpoint = f"{self.work_dir}/checkpoint"

    @abstractmethod
    def run(self, writer: DataStreamWriter) -> None:
        """Replay all events through a query built on this replay's streams."""

    def salting(self, events: DataFrame) -> Salting:
        """Return the salting configuration for a stateful join that will buffer these events."""
        return load_or_create_salting(
            self.spark, self.checkpoint, lambda: find_hot_users(events)
        )

    def run_to_table(self, result: DataFrame) -> DataFrame:
        """Replay all events, append ``result`` to a new table and return its contents."""
        self.run(to_table(result, self.table_dir))
        return read_table(result, self.table_dir)


class SingleBatchReplay(Replay):
    """Replays the shop's archives in place as one micro-batch, so no events are late and all output is flushed."""

    def __init__(self, shop: Shop, name: str):
        super().__init__(shop.spark, name)
        self._shop = shop

    def clicks(self) -> DataFrame:
        """Return the click stream with the default watermark."""
        return self._finished(self._shop.click_archive_stream())

    def purchases(self) -> DataFrame:
        """Return the purchase stream with the default watermark."""
        return self._finished(self._shop.purchase_archive_stream())

    def run(self, writer: DataStreamWriter) -> None:
        """Replay all events through a query built on :meth:`clicks` and :meth:`purchases`."""
        await_all([start(self.spark, writer, self.name, self.checkpoint, drain=True)])

    def _finished(self, archive: DataFrame) -> DataFrame:
        marker = as_typed_marker(
            end_marker_stream(self.spark, f"{self.work_dir}/end_marker"), archive.schema
        )
        return apply_watermark(from_archive(archive.unionByName(marker)))


class DailyReplay(Replay):
    """Replays events in one micro-batch per ``processing_date``, in date order.

    The events are staged in one parallel write, and each daily partition is then published with a single rename.
    ``ending`` holds rows to replay after the last day, such as end markers.
    """

    def __init__(self, events: DataFrame, name: str, ending: DataFrame | None = None):
        super().__init__(events.sparkSession, name)
        self._events = events
        self._ending = ending
        self._input = Folder(self.spark, self.work_dir).fresh("input-")
        self._waiting = self._input / "waiting"
        self._arrived = self._input / "arrived"
        self.stream = stream_folder(self.spark, self._arrived.path, events.schema)

    def run(self, writer: DataStreamWriter) -> None:
        """Replay all days, restarting the query from its checkpoint before the last one.

        A checkpoint stores a join's global watermark, but not how far the faster input was ahead of it. Only a
        restart just before the last day is guaranteed not to change which rows are late.
        """
        try:
            partitions = self._pack_days()
            restart_index = max(1, len(partitions) - 1)
            self._deliver(writer, partitions[:restart_index])
            self._deliver(writer, partitions[restart_index:] + self._pack_ending())
        finally:
            self._input.discard()

    def _pack_days(self) -> list[str]:
        events_with_day = self._events.withColumn("day", F.unix_date("processing_date"))
        events_with_day.write.partitionBy("day").parquet(self._waiting.path)
        return sorted(
            self._waiting.names("day="),
            key=lambda partition: int(partition.removeprefix("day=")),
        )

    def _pack_ending(self) -> list[str]:
        if self._ending is None:
            return []
        self._ending.write.parquet((self._waiting / "ending").path)
        return ["ending"]

    def _deliver(self, writer: DataStreamWriter, batch_dirs: Sequence[str]) -> None:
        with running([start(self.spark, writer, self.name, self.checkpoint)]) as (
            query,
        ):
            for batch_dir in batch_dirs:
                (self._waiting / batch_dir).move_to(self._arrived / batch_dir)
                query.processAllAvailable()
