"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktrail.functions.time import format_duration
from clicktrail.session import default_settings
from clicktrail.sources.files import new_work_dir
from clicktrail.streaming.sinks import read_table, to_table
from clicktrail.streaming.state import build_state_settings

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    drain: bool = False,
    interval: timedelta = timedelta(0),
) -> StreamingQuery:
    """Start a named query in append mode, or resume it from its checkpoint.

    With ``drain``, the query stops after processing the available input. Otherwise it triggers every ``interval``.
    When draining, a batch covers the whole backlog, so state is flushed from memory as soon as each task finishes.
    """
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": format_duration(interval)}
    )
    writer = (
        writer.queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    with default_settings(
        spark, build_state_settings(spark, checkpoint, large_batches=drain)
    ):
        return writer.trigger(**trigger).start()


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop the queries on exit. Given a generator, also stop the started ones if a later query fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_any(queries: Sequence[StreamingQuery]) -> StreamingQuery:
    """Wait for any query to terminate and return it. If it failed, log and re-raise the error."""
    while True:
        for query in queries:
            try:
                if query.awaitTermination(_POLL_SECONDS):
                    return query
            except StreamingQueryException as error:
                log.error(
                    "Query %s failed: %s", query.name, str(error).partition("\n")[0]
                )
                raise


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise the error."""
    with running(queries) as pending:
        while pending:
            pending.remove(await_any(pending))


def drain_to_table(
    stream: DataFrame, name: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available input, append the results to a table and return its contents.

    The table and checkpoint are stored in ``work_dir``, which defaults to a new directory. Reuse it to resume.
    """
    spark = stream.sparkSession
    work_dir = work_dir or new_work_dir(spark, name)
    table_path = f"{work_dir}/{name}"
    await_all(
        [
            start(
                spark,
                to_table(stream, table_path),
                name,
                f"{work_dir}/checkpoint",
                drain=True,
            )
        ]
    )
    return read_table(stream, table_path)
