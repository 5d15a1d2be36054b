"""Per-batch progress logging for monitoring lag, state growth and dropped events."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)

_FLUSH_SECONDS = 10


class ProgressLog(StreamingQueryListener):
    """Logs each micro-batch and warns about late rows, which Spark drops silently."""

    def __init__(self) -> None:
        self._ended: dict[UUID, Event] = {}

    def flush(self) -> None:
        """Wait for stopped queries to finish logging, since Spark delivers listener events asynchronously."""
        for terminated in list(self._ended.values()):
            terminated.wait(_FLUSH_SECONDS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Log the query's name and ID."""
        log.info("Query %s started as %s", event.name, event.id)
        self._ended[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Log metrics for a completed micro-batch."""
        progress = event.progress
        log.info(
            "Query %s read %d rows in batch %d, which took %d ms; watermark %s, state %d bytes",
            progress.name,
            progress.numInputRows,
            progress.batchId,
            progress.batchDuration,
            progress.eventTime.get("watermark"),
            sum(operator.memoryUsedBytes for operator in progress.stateOperators),
        )
        if late_row_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            # Spark counts rows after duplicates and windows have been merged, so this is not an event count.
            log.warning(
                "Query %s dropped %d late rows in batch %d",
                progress.name,
                late_row_count,
                progress.batchId,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Log query termination. Failures are reported by the caller awaiting the query."""
        log.info("Query %s ended", event.id)
        self._ended.setdefault(event.runId, Event()).set()


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the queries that run within the block."""
    listener = ProgressLog()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.flush()
        spark.streams.removeListener(listener)
