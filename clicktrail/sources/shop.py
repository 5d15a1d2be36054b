"""Readers for the shop's tables, which share one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktrail.operators.events import union_sources, from_archive
from clicktrail.schemas import ARCHIVED_EVENT_SCHEMA, FILE_LINE_SCHEMA, PROFILE_SCHEMA
from clicktrail.sources.file_streams import stream_table
from clicktrail.sources.files import new_work_dir
from clicktrail.sources.topics import CapturedTopic
from clicktrail.sources.user_files import restore_files


@dataclass(frozen=True)
class Shop:
    """Reads ``<data_dir>/<table>.parquet``, which may be a file or a directory, with its declared schema."""

    spark: SparkSession
    data_dir: str

    def click_archive(self) -> DataFrame:
        """Read the raw click archive, one row per delivery."""
        return self._read("click_events", ARCHIVED_EVENT_SCHEMA)

    def purchase_archive(self) -> DataFrame:
        """Read the raw purchase archive, one row per delivery."""
        return self._read("purchase_events", ARCHIVED_EVENT_SCHEMA)

    def clicks(self) -> DataFrame:
        """Read archived clicks as events."""
        return from_archive(self.click_archive())

    def purchases(self) -> DataFrame:
        """Read archived purchases as events."""
        return from_archive(self.purchase_archive())

    def click_archive_stream(self) -> DataFrame:
        """Stream the click archive as a single backlog."""
        return stream_table(
            self.spark, self._path("click_events"), ARCHIVED_EVENT_SCHEMA
        )

    def purchase_archive_stream(self) -> DataFrame:
        """Stream the purchase archive as a single backlog."""
        return stream_table(
            self.spark, self._path("purchase_events"), ARCHIVED_EVENT_SCHEMA
        )

    def click_topic(self) -> CapturedTopic:
        """Return the captured click topic."""
        return CapturedTopic(self._path("click_messages"))

    def purchase_topic(self) -> CapturedTopic:
        """Return the captured purchase topic."""
        return CapturedTopic(self._path("purchase_messages"))

    def messages(self) -> DataFrame:
        """Union the messages of both captured topics, tagged with a ``source`` column."""
        return union_sources(
            self.click_topic().read(self.spark), self.purchase_topic().read(self.spark)
        )

    def profiles(self) -> DataFrame:
        """Read the user profile table. A user may have multiple rows."""
        return self._read("user_profiles", PROFILE_SCHEMA)

    def user_lines(self) -> DataFrame:
        """Read the captured lines of the latest user export."""
        return self._read("user_csv_lines", FILE_LINE_SCHEMA)

    def restore_user_export(self) -> str:
        """Write the captured user export to a new directory of CSV files and return its path."""
        path = new_work_dir(self.spark, "users")
        restore_files(self.user_lines(), path)
        return path

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
