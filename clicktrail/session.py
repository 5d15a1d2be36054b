"""Spark session helpers: creation, per-job configuration, caching and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum input per task under :func:`small_tasks`. Rows grow roughly tenfold in a sort or a hash table.
TASK_BYTES = 16 * 2**20

# Approximate upper bound on the ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4

# Spark reports a size above this threshold for sources of unknown size.
_UNKNOWN_BYTES = 2**62


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. If ``master`` is omitted, ``spark-submit`` sets it.

    The library works with any session: no result depends on the session time zone. The Spark UI is
    disabled unless enabled in ``settings``.
    """
    builder = SparkSession.builder.appName("clicktrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def estimate_shuffle_partitions(*tables: DataFrame) -> int:
    """Estimate the shuffle partition count from the tables' size on disk, with the session's value as a minimum."""
    scans = [
        table._jdf.queryExecution().optimizedPlan().collectLeaves() for table in tables
    ]
    sizes = [
        leaves.apply(index).stats().sizeInBytes()
        for leaves in scans
        for index in range(leaves.size())
    ]
    num_partitions = (
        _SHUFFLE_EXPANSION_FACTOR
        * sum(size for size in sizes if size < _UNKNOWN_BYTES)
        // TASK_BYTES
    )
    return max(
        num_partitions,
        int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so that larger ``tables`` produce more tasks rather than larger ones."""
    settings = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": estimate_shuffle_partitions(
            *tables
        ),
        # A row group is fully buffered on write and can't be split across tasks on read.
        "parquet.block.size": TASK_BYTES,
        # Without concurrent writers, each task sorts all its rows before a partitioned write.
        "spark.sql.maxConcurrentOutputFileWriters": 8,
    }
    with default_settings(
        tables[0].sparkSession, {key: str(value) for key, value in settings.items()}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallel_map(
    spark: SparkSession, func: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Map ``func`` in a thread pool, for independent Spark actions that are each too small to saturate the cluster."""
    with ThreadPoolExecutor() as pool:
        # Wrap each call separately so that threads don't share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables, strict=True)
        ]
        return [future.result() for future in futures]
