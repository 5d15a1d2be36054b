"""Streaming sinks. Each ``to_*`` function builds a writer for :func:`runner.start`."""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.session import cached
from clicktrail.sources.versioned import CommitMetadata, VersionedTable

CONSOLE_ROWS = 20


def to_table(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table exactly once, partitioned by ``processing_date`` if that column exists.

    Spark records committed files in the table's metadata log, and Spark readers ignore all other files.
    """
    writer = stream.writeStream.format("parquet").option("path", path)
    return (
        writer.partitionBy("processing_date")
        if "processing_date" in stream.columns
        else writer
    )


def read_table(stream: DataFrame, path: str) -> DataFrame:
    """Read the rows that :func:`to_table` has written for ``stream``. The table may still be empty."""
    return (
        stream.sparkSession.read.schema(stream.schema.toDDL())
        .parquet(path)
        .select(*stream.columns)
    )


def to_versioned_table(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, CommitMetadata], None],
) -> DataStreamWriter:
    """Write each micro-batch to a table exactly once, even if it is replayed after a restart.

    ``write_batch`` must make a single commit to the table and include the supplied metadata in it.
    """
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: _apply_batch_once(
            batch_df, batch_id, table, write_batch
        )
    )


def to_console(
    stream: DataFrame, transcript: VersionedTable | None = None
) -> DataStreamWriter:
    """Print the first rows of each micro-batch untruncated, and append the full batch to ``transcript`` if given.

    Spark's built-in console sink collects the whole batch to the driver. This sink fetches only the rows it prints.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            print(f"Batch {batch_id}: {batch_df.count()} rows")
            batch_df.show(CONSOLE_ROWS, truncate=False)
            sys.stdout.flush()
            if transcript:
                _apply_batch_once(batch_df, batch_id, transcript, transcript.append)

    return stream.writeStream.foreachBatch(show_batch)


def _apply_batch_once(
    batch_df: DataFrame,
    batch_id: int,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, CommitMetadata], None],
) -> None:
    if batch_id > table.notes().get("last_batch", -1):
        write_batch(batch_df, {"last_batch": batch_id})
    else:
        # Force evaluation, since stateful operators commit their state only when the batch is computed.
        batch_df.write.format("noop").mode("append").save()
