"""Compaction of the small files written by a streaming job into fewer, larger files."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicktrail.session import cached, parallel_map, small_tasks
from clicktrail.sources.files import materialize
from clicktrail.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted files don't contain the same rows as the originals."""


def get_partition_file_stats(scan: DataFrame, partition_by: str) -> DataFrame:
    """Count the ``files`` and ``bytes`` in each partition. ``scan`` must be a direct file scan."""
    return (
        scan.select(partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy(partition_by)
        .agg(F.count("*").cast("int").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    table: VersionedTable,
    source: DataFrame | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each partition into files of about ``file_bytes``, never increasing its file count.

    The new files are committed only after their rows have been verified against the originals. Pass the
    scan of a plain Parquet directory, such as a streaming job's output, as ``source`` to compact it into ``table``.
    """
    partition_col = table.partition_by
    source = table.read() if source is None else source
    target_files = F.least(F.col("files"), F.ceil(F.col("bytes") / file_bytes))
    # One row per partition directory, which bounds the broadcast size.
    with cached(
        get_partition_file_stats(source, partition_col).select(
            partition_col, target_files.alias("_files")
        )
    ) as layout:
        num_tasks = layout.agg(F.sum("_files")).first()[0] or 1
        # Assign rows to output files by hashing their source file position. This distributes even identical
        # rows and is deterministic across task retries.
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        repartitioned = (
            source.withColumn("_place", position_hash)
            .join(F.broadcast(layout), partition_col, "left")
            .repartition(num_tasks, partition_col, F.pmod("_place", "_files"))
            .select(*source.columns)
        )
        with small_tasks(source):
            table.overwrite(
                repartitioned, verify=lambda written: require_same_rows(source, written)
            )


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report per-date totals for a compacted event table, with file counts before and after compaction."""
    date_col = "processing_date"
    report = after.groupBy(date_col).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        F.sum("value").alias("value_sum"),
    )
    for name, scan in {"files_before": before, "files_after": after}.items():
        report = report.join(
            get_partition_file_stats(scan, date_col).select(
                date_col, F.col("files").alias(name)
            ),
            date_col,
        )
    with small_tasks(after):
        return materialize(report)


def require_same_rows(original: DataFrame, rewritten: DataFrame) -> None:
    """Raise unless both DataFrames have the same row count and the same sum of 64-bit row hashes."""
    expected, actual = parallel_map(
        original.sparkSession,
        _compute_checksum,
        [original, rewritten.select(*original.columns)],
    )
    if expected != actual:
        raise CompactionError(f"Expected {expected} but wrote {actual}")


def _compute_checksum(rows: DataFrame) -> Row:
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    digest = F.xxhash64(*rows.columns, *[F.col(name).isNull() for name in rows.columns])
    return rows.agg(
        F.count("*").alias("rows"), F.sum(digest.cast("decimal(20,0)")).alias("digest")
    ).first()
