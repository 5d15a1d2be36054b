"""Streaming application that runs five jobs over the click topic, the purchase topic and the user files.

======================== =========================================================================
``clicks_enriched``      clicks joined with user profiles, written to a table
``attributed_topic``     purchases joined with clicks from the preceding minute, published as JSON
``attributed_console``   the same rows, printed to the console by a separate query
``aggregated_purchases`` purchase count and sum per sliding window, written to a table
``deduplicated_clicks``  clicks deduplicated by event ID, written to a table
======================== =========================================================================

Each job has its own checkpoint, so jobs can be skipped, fail or catch up independently.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktrail.audits.state import count_state_entries
from clicktrail.functions.payloads import extract_int_field
from clicktrail.operators.attribute import attribute, attribute_without_resends
from clicktrail.operators.deduplicate import deduplicate_stream
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import as_clicks
from clicktrail.operators.messages import decode_events, encode_attributions
from clicktrail.operators.skew import fits_broadcast
from clicktrail.operators.windows import window_totals
from clicktrail.sources.files import materialize
from clicktrail.sources.topics import TopicSource
from clicktrail.sources.user_files import read_users
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming import runner, sinks
from clicktrail.streaming.config import AppConfig
from clicktrail.streaming.lateness import (
    apply_watermark,
    correct_clock_skew,
    drop_end_markers,
)
from clicktrail.streaming.state import find_hot_users, load_or_create_salting

CLICKS_ENRICHED = "clicks_enriched"
ATTRIBUTED_TOPIC = "attributed_topic"
ATTRIBUTED_CONSOLE = "attributed_console"
AGGREGATED_PURCHASES = "aggregated_purchases"
DEDUPLICATED_CLICKS = "deduplicated_clicks"
STATEFUL_JOBS = (
    ATTRIBUTED_TOPIC,
    ATTRIBUTED_CONSOLE,
    AGGREGATED_PURCHASES,
    DEDUPLICATED_CLICKS,
)
JOBS = (CLICKS_ENRICHED, *STATEFUL_JOBS)


class Application:
    """Runs the streaming jobs concurrently in one session. The user files are loaded once, on first use.

    If the user table is too large to broadcast, it is cached until :meth:`run` or :meth:`drain` exits. The cache
    is also released on failure, so restarts don't accumulate cached copies.
    """

    def __init__(self, spark: SparkSession, config: AppConfig):
        self.spark = spark
        self.config = config
        self._cleanup = ExitStack()

    def run(self, jobs: Sequence[str] = JOBS) -> None:
        """Consume the topics until any job terminates, then stop the others. Failures are logged and re-raised."""
        with self._cleanup, runner.running(self.start(jobs)) as queries:
            runner.await_any(queries)

    def drain(self, jobs: Sequence[str] = JOBS) -> None:
        """Process all currently available messages and stop. The next run resumes from the checkpoints."""
        with self._cleanup:
            runner.await_all(self.start(jobs, drain=True))

    def start(
        self, jobs: Sequence[str] = JOBS, drain: bool = False
    ) -> Iterator[StreamingQuery]:
        """Build all job plans, then start them in order, yielding each query for the caller to monitor."""
        if not jobs or not set(jobs) <= set(JOBS):
            raise ValueError(f"Choose jobs from {', '.join(JOBS)}, not {list(jobs)}")
        writers = {job: self._writer(job) for job in jobs}
        for job, writer in writers.items():
            yield runner.start(
                self.spark,
                writer,
                job,
                self._checkpoint(job),
                drain,
                self.config.batch_interval,
            )

    def delivered(self, job: str) -> DataFrame:
        """Read a job's output so far from its table, topic or console transcript."""
        if job == ATTRIBUTED_TOPIC:
            return self.config.attributions.read(self.spark)
        if job == ATTRIBUTED_CONSOLE:
            return VersionedTable(self.spark, self._output(job)).read()
        return sinks.read_table(self._rows(job), self._output(job))

    def state(self, jobs: Sequence[str] = STATEFUL_JOBS) -> DataFrame:
        """Count the state store entries in the checkpoint of each ``job``.

        Purchases are the left side of the attribution join. With ``packed_state``, each entry is a pack of
        events from both sides.
        """
        counts = [
            count_state_entries(self.spark, self._checkpoint(job)).select(
                F.lit(job).alias("job"), "*"
            )
            for job in jobs
        ]
        return reduce(DataFrame.union, counts)

    def _writer(self, job: str) -> DataStreamWriter:
        output_df = self._rows(job)
        if job == ATTRIBUTED_TOPIC:
            return self.config.attributions.publisher(encode_attributions(output_df))
        if job == ATTRIBUTED_CONSOLE:
            transcript = VersionedTable(self.spark, self._output(job))
            return sinks.to_console(
                output_df, transcript if self.config.console_transcript else None
            )
        return sinks.to_table(output_df, self._output(job))

    def _rows(self, job: str) -> DataFrame:
        plan_builders = {
            CLICKS_ENRICHED: self._enriched_clicks,
            ATTRIBUTED_TOPIC: self._attributed_purchases,
            ATTRIBUTED_CONSOLE: self._attributed_purchases,
            AGGREGATED_PURCHASES: self._purchase_totals,
            DEDUPLICATED_CLICKS: self._deduplicated_clicks,
        }
        return plan_builders[job](job)

    @cached_property
    def _users(self) -> DataFrame:
        if self.config.users_dir is None:
            raise ValueError(f"The job {CLICKS_ENRICHED} needs users_dir")
        return materialize(read_users(self.spark, self.config.users_dir))

    @cached_property
    def _hot_users(self) -> Sequence[int]:
        if self.config.hot_users is not None:
            return self.config.hot_users
        user_id = extract_int_field(F.col("value"), "user_id").alias("user_id")
        return find_hot_users(self.config.clicks.read(self.spark).select(user_id))

    def _enriched_clicks(self, job: str) -> DataFrame:
        clicks = as_clicks(drop_end_markers(self._events(self.config.clicks, job)))
        return enrich(
            clicks,
            self._users,
            () if fits_broadcast(self._users) else self._hot_users,
            self._cleanup,
        )

    def _attributed_purchases(self, job: str) -> DataFrame:
        purchases = self._timely_events(self.config.purchases, job)
        clicks = self._timely_events(self.config.clicks, job)
        salting = load_or_create_salting(
            self.spark, self._checkpoint(job), lambda: self._hot_users
        )
        join_fn = attribute_without_resends if self.config.drop_resends else attribute
        return join_fn(
            purchases, clicks, self.config.horizon, salting, self.config.packed_state
        )

    def _purchase_totals(self, job: str) -> DataFrame:
        purchases = self._timely_events(self.config.purchases, job)
        return window_totals(
            purchases, size=self.config.window_size, slide=self.config.window_slide
        )

    def _deduplicated_clicks(self, job: str) -> DataFrame:
        clicks = self._timely_events(self.config.clicks, job)
        return as_clicks(deduplicate_stream(clicks, forget=self.config.forget_old_ids))

    def _timely_events(self, topic: TopicSource, job: str) -> DataFrame:
        events = self._events(topic, job)
        if self.config.max_clock_lead is not None:
            events = correct_clock_skew(events, self.config.max_clock_lead)
        return apply_watermark(events, self.config.lateness)

    def _events(self, topic: TopicSource, job: str) -> DataFrame:
        return decode_events(
            topic.subscribe(self.spark, self._checkpoint(job)), self.config.event_schema
        )

    def _output(self, job: str) -> str:
        return f"{self.config.output_dir}/{job}"

    def _checkpoint(self, job: str) -> str:
        return f"{self.config.checkpoint_dir}/{job}"
