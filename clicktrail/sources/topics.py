"""Message topics. All implementations return the same envelope columns, so jobs can read them interchangeably."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.schemas import CAPTURED_MESSAGE_SCHEMA, ENVELOPE_SCHEMA
from clicktrail.sources.file_streams import stream_table
from clicktrail.sources.files import Folder

StartingOffsets = Literal["earliest", "latest"]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33


class TopicSource(Protocol):
    """A topic that can be used as a streaming source."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages for the query whose checkpoint location is ``checkpoint``."""


class TopicSink(Protocol):
    """A topic that can be used as a streaming sink."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` column without a key, at least once."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    name: str
    servers: str
    start: StartingOffsets = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""
        return (
            spark.read.format("kafka").options(**self._with(subscribe=self.name)).load()
        )

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream from ``start``, or resume from the offsets saved in the checkpoint."""
        options = self._with(subscribe=self.name, startingOffsets=self.start)
        return spark.readStream.format("kafka").options(**options).load()

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch DataFrame's ``value`` column without a key."""
        messages.select("value").write.format("kafka").options(
            **self._with(topic=self.name)
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` column without a key, at least once."""
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self._with(topic=self.name))
        )

    def _with(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, for use without a broker.

    Each published batch is a segment: a numbered subdirectory, written in parallel and then renamed into
    place so that subscribers see it atomically. Concurrent publishers are not supported.
    """

    name: str
    path: str
    start: StartingOffsets = "earliest"

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""
        Folder(spark, self.path).create()
        return (
            spark.read.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream from ``start``. Earlier segments are skipped by partition pruning."""
        Folder(spark, self.path).create()
        start_segment = (
            0
            if self.start == "earliest"
            else self._end_at_first_start(spark, checkpoint)
        )
        reader = spark.readStream.schema(f"{ENVELOPE_SCHEMA.toDDL()}, segment bigint")
        return (
            reader.parquet(self.path)
            .filter(F.col("segment") >= start_segment)
            .drop("segment")
        )

    def publish(self, messages: DataFrame) -> None:
        """Append a batch DataFrame's ``value`` column as one segment.

        Existing envelope columns are preserved. Missing ones are generated: each write task acts as a topic
        partition, with offsets that increase across segments.
        """
        root = Folder(messages.sparkSession, self.path)
        segment = self._next_segment(messages.sparkSession)
        row_in_partition = F.monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        defaults = {
            "key": F.lit(None),
            "topic": F.lit(self.name),
            "partition": F.spark_partition_id(),
            "offset": row_in_partition + segment * _OFFSETS_PER_SEGMENT,
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(0),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        staging_dir = root.fresh("_draft-")
        envelope = [
            F.col(column.name).cast(column.dataType) for column in ENVELOPE_SCHEMA
        ]
        messages.withColumns(missing_columns).select(*envelope).write.parquet(
            staging_dir.path
        )
        staging_dir.move_to(root / f"segment={segment}")

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` column without a key, at least once."""
        return messages.select("value").writeStream.foreachBatch(
            lambda batch_df, _: self.publish(batch_df)
        )

    def _next_segment(self, spark: SparkSession) -> int:
        names = Folder(spark, self.path).names("segment=")
        return max(
            (int(name.removeprefix("segment=")) + 1 for name in names), default=0
        )

    def _end_at_first_start(self, spark: SparkSession, checkpoint: str) -> int:
        start_offsets_dir = Folder(spark, f"{checkpoint}/topic_starts")
        if self.name not in start_offsets_dir.names():
            start_offsets_dir.write_note(self.name, str(self._next_segment(spark)))
        return int(start_offsets_dir.read_note(self.name))


@dataclass(frozen=True)
class CapturedTopic:
    """A read-only topic backed by a Parquet table with one message per row."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all captured messages."""
        return (
            spark.read.schema(CAPTURED_MESSAGE_SCHEMA)
            .parquet(self.path)
            .toDF(*ENVELOPE_SCHEMA.names)
        )

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream all captured messages as a single backlog, without copying them."""
        return stream_table(spark, self.path, CAPTURED_MESSAGE_SCHEMA).toDF(
            *ENVELOPE_SCHEMA.names
        )
