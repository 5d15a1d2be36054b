"""Tests for stateful stream output and its timing. By default, each step restarts from the same checkpoint."""

from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktrail.maintenance.totals import UserTotals
from clicktrail.operators.attribute import (
    attribute,
    attribute_without_resends,
    clicks_without_purchase,
)
from clicktrail.operators.deduplicate import deduplicate_stream
from clicktrail.operators.events import from_archive
from clicktrail.operators.skew import Salting
from clicktrail.operators.windows import flatten_window, window_totals
from clicktrail.schemas import ARCHIVED_EVENT_SCHEMA
from clicktrail.sources.file_streams import stream_folder
from clicktrail.sources.files import store
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming import activity, runner, sinks
from clicktrail.streaming.cooldown import CooldownTable
from clicktrail.streaming.last_touch import to_last_touch_table
from clicktrail.streaming.lateness import apply_watermark
from clicktrail.streaming.live_tables import to_user_totals
from tests.helpers import NO_BROADCAST, at, make_event_row, create_df, rows, settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


class ManualInputStreams:
    """Manually fed click and purchase streams with the default watermark delay."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.clicks, self.purchases = (
            apply_watermark(self.unbounded(source))
            for source in ("clicks", "purchases")
        )

    def unbounded(self, source: str) -> DataFrame:
        return from_archive(
            stream_folder(self.spark, f"{self.folder}/{source}", ARCHIVED_EVENT_SCHEMA)
        )

    def deliver(self, **batches: list[tuple]) -> None:
        for source, records in batches.items():
            batch_df = create_df(
                self.spark,
                ARCHIVED_EVENT_SCHEMA,
                [make_event_row(*row) for row in records],
            )
            batch_df.coalesce(1).write.mode("append").parquet(f"{self.folder}/{source}")

    def start(self, writer: DataStreamWriter, drain: bool) -> StreamingQuery:
        return runner.start(
            self.spark, writer, "stepped", f"{self.folder}/checkpoint", drain
        )

    def run(self, writer: DataStreamWriter, **batches: list[tuple]) -> None:
        self.deliver(**batches)
        runner.await_all([self.start(writer, drain=True)])

    def stepper(
        self, result: DataFrame, *columns: str, restart: bool = True
    ) -> Callable[..., list[tuple]]:
        """Return a function that writes input events and returns the rows newly emitted by ``result``."""
        table_path = f"{self.folder}/result"
        seen_rows = Counter()
        writer = sinks.to_table(result, table_path)
        query = None if restart else self.start(writer, drain=False)

        def step(**batches: list[tuple]) -> list[tuple]:
            if restart:
                self.run(writer, **batches)
            else:
                self.deliver(**batches)
                query.processAllAvailable()
            new_rows = (
                Counter(rows(sinks.read_table(result, table_path), *columns))
                - seen_rows
            )
            seen_rows.update(new_rows)
            return list(new_rows.elements())

        return step

    def state_rows(self, **options: str) -> int:
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.folder}/checkpoint")
            .count()
        )


@pytest.fixture
def inputs(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield ManualInputStreams(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


def test_matches_emit_immediately_and_unmatched_purchases_wait_for_global_watermark(
    inputs,
):
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks),
        "event_id",
        "click_id",
        restart=False,
    )
    clicks = [("c1", 100), ("c2", 130), ("c3", 100, 2), ("c3", 100, 2)]
    purchases = [("p0", 99), ("p1", 100), ("p2", 110, 2), ("p3", 111, 3), ("p4", 160)]
    assert step(clicks=clicks, purchases=purchases) == [
        ("p0", None),
        ("p1", "c1"),
        *[("p2", "c3")] * 2,
        ("p4", "c2"),
    ]
    assert step(purchases=[("p5", 159), ("p6", 1000, None)]) == [
        ("p5", "c1"),
        ("p5", "c2"),
    ]
    assert step(clicks=[("c4", 1000, None)]) == [("p3", None)]
    assert step(purchases=[("late", 140)]) == []
    assert (
        inputs.state_rows(joinSide="left"),
        inputs.state_rows(joinSide="right"),
    ) == (1, 0)


def test_restart_preserves_click_state_and_requires_both_inputs_to_advance_watermark(
    inputs,
):
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks), "event_id", "click_id"
    )
    assert (
        step(clicks=[("c1", 0)], purchases=[("alone", 5, 2), ("ahead", 1000, 3)]) == []
    )
    assert step(clicks=[("c2", 1000, 4)]) == []
    assert step(clicks=[("c3", 1000, 4)], purchases=[("p1", 9), ("p2", 1000, 3)]) == [
        ("alone", None),
        ("p1", "c1"),
    ]


def test_click_state_is_retained_for_multi_day_horizon_then_evicted(inputs):
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks, timedelta(days=2)),
        "event_id",
        "click_id",
    )
    assert step(
        clicks=[("c", 0), ("tick", 172_000, None)], purchases=[("p", 172_000)]
    ) == [("p", "c")]
    assert inputs.state_rows(joinSide="right") > 0
    assert step(
        clicks=[("tick", 173_000, None)],
        purchases=[("last", 172_799), ("tick", 173_000)],
    ) == [("last", "c")]
    assert inputs.state_rows(joinSide="right") == 0


@pytest.mark.parametrize("arrow_rows", ["1", "10000"])
def test_late_click_is_not_attributed_regardless_of_arrow_batch_size(
    spark, inputs, arrow_rows
):
    with settings(spark, {ARROW_BATCH_SIZE_KEY: arrow_rows}):
        step = inputs.stepper(attribute(inputs.purchases, inputs.clicks), "click_id")
        assert step(clicks=[("tick", 30, 2)], purchases=[("p", 30)]) == []
        assert step(clicks=[("late", 10), ("timely", 11)]) == [("timely",)]


@pytest.mark.parametrize("arrow_rows", ["1", "10000"])
def test_late_click_is_not_reported_as_unconverted_regardless_of_arrow_batch_size(
    spark, inputs, arrow_rows
):
    with settings(spark, {ARROW_BATCH_SIZE_KEY: arrow_rows}):
        step = inputs.stepper(
            clicks_without_purchase(inputs.clicks, inputs.purchases), "event_id"
        )
        assert step(clicks=[("tick", 30, None)], purchases=[("tick", 30, 2)]) == []
        flush_events = [("tick", 500, None)]
        assert step(
            clicks=[("late", 10), ("timely", 11), *flush_events], purchases=flush_events
        ) == [("timely",)]


def test_salted_purchase_is_unmatched_only_if_no_salt_bucket_matches(inputs):
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks, salting=Salting([1], 5)),
        "event_id",
        "click_id",
    )
    assert step(
        clicks=[("c1", 0)], purchases=[("p1", 59), ("alone", 60), ("p2", 70)]
    ) == [("p1", "c1")]
    assert step(clicks=[("c2", 65), ("c3", 66)], purchases=[("alone", 60)]) == [
        ("p2", "c2"),
        ("p2", "c3"),
    ]
    assert (
        step(clicks=[("tick", 500, None)], purchases=[("open", 500)])
        == [("alone", None)] * 2
    )


def test_city_traffic_resumes_after_user_table_exceeds_broadcast_threshold(
    spark, inputs, tmp_path
):
    cities = store(
        create_df(spark, "user_id bigint, city string", [(1, "Northam")]),
        f"{tmp_path}/cities",
    )

    def step(**batches: list[tuple]) -> list[tuple]:
        return inputs.stepper(
            activity.city_traffic(inputs.clicks, inputs.purchases, cities)
        )(**batches)

    assert step(clicks=[("c1", 0)], purchases=[("p1", 5, 1, 7)]) == []
    with settings(spark, NO_BROADCAST):
        assert step(clicks=[("c2", 9), ("tick", 500)], purchases=[("tick", 500)]) == [
            (at(0), "Northam", 2, 1, 7)
        ]


def test_attribution_deduplicates_events_across_batches(inputs):
    step = inputs.stepper(
        attribute_without_resends(inputs.purchases, inputs.clicks),
        "event_id",
        "click_id",
    )
    batches = {"clicks": [("c", 0)] * 2, "purchases": [("p", 5)] * 2}
    assert step(**batches) == [("p", "c")]
    assert step(**batches) == []


def test_backlog_deduplication_state_is_not_retained_in_memory(inputs):
    clicks = [(f"c{i}", 0, i) for i in range(60_000)]
    inputs.deliver(clicks=clicks, purchases=[("p", 5)])
    result = attribute_without_resends(inputs.purchases, inputs.clicks)
    query = inputs.start(sinks.to_table(result, f"{inputs.folder}/result"), drain=True)
    query.awaitTermination()
    dedup_operators = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert 0 < sum(op.memoryUsedBytes for op in dedup_operators) < 20 * len(clicks)
    assert rows(
        sinks.read_table(result, f"{inputs.folder}/result"), "event_id", "click_id"
    ) == [("p", "c1")]


def test_unconverted_click_is_emitted_only_after_attribution_window_closes(inputs):
    step = inputs.stepper(
        clicks_without_purchase(inputs.clicks, inputs.purchases),
        "event_id",
        restart=False,
    )
    clicks = [
        ("converts", 0, 1),
        ("lapses", 0, 2),
        ("lapses", 0, 2),
        ("recent", 200, 3),
    ]
    assert step(clicks=clicks, purchases=[("a minute later", 60, 2)]) == []
    assert (
        step(purchases=[("just in time", 59, 1), ("unrelated", 200, 4)])
        == [("lapses",)] * 2
    )


def test_late_purchase_is_counted_in_open_windows(inputs):
    step = inputs.stepper(
        flatten_window(window_totals(inputs.purchases)), "window_start", "purchases_sum"
    )
    assert (
        step(purchases=[("a", 0, 1, 1), ("b", 5, 1, 2), ("timeless", None, 1, 4)]) == []
    )
    assert step(purchases=[("c", 32, 1, 8)]) == [(at(-5), 1), (at(0), 3)]
    assert step(
        purchases=[("half late", 7, 1, 16), ("late", 2, 1, 32), ("d", 35, 1, 64)]
    ) == [(at(5), 18)]


def test_revenue_is_attributed_when_click_arrives_after_purchase(inputs):
    result = activity.attributed_revenue(inputs.purchases, inputs.clicks)
    step = inputs.stepper(result, "window_start", "purchases_sum", "attributed_sum")
    assert (
        step(purchases=[("p1", 31, 1, 10), ("p2", 32, 2, 5)], clicks=[("other", 30, 3)])
        == []
    )
    assert step(purchases=[("p1", 31, 1, 10)], clicks=[("c1", 20), ("c2", 25)]) == []
    assert step(purchases=[("p3", 500)], clicks=[("c3", 500, 3)]) == [
        (at(25), 15, 10),
        (at(30), 15, 10),
    ]


@pytest.mark.parametrize(
    ("forget", "returning", "remembered"), [(False, [], 4), (True, [("x",)], 3)]
)
def test_deduplication_retains_ids_indefinitely_or_within_watermark(
    inputs, forget, returning, remembered
):
    step = inputs.stepper(deduplicate_stream(inputs.clicks, forget=forget), "event_id")
    assert step(clicks=[("x", 0), ("x", 0), ("y", 100)]) == [("x",), ("y",)]
    assert step(clicks=[("y", 100), ("z", 200)]) == [("z",)]
    assert step(clicks=[("late", 10), ("x", 205), (None, 201), (None, 202)]) == [
        *returning,
        (None,),
    ]
    assert inputs.state_rows() == remembered


def test_session_extends_across_batches_and_is_emitted_when_closed(inputs):
    step = inputs.stepper(activity.user_sessions(inputs.clicks, inputs.purchases))
    assert step(clicks=[("c1", 0)], purchases=[("p1", 10, 1, 7)]) == []
    assert step(clicks=[("c2", 1810), ("next visit", 3610.000001)]) == []
    assert step(clicks=[("c3", 4000, 2)], purchases=[("p2", 4000, 2)]) == [
        (1, at(0), at(1810), 2, 1, 7)
    ]


def test_cooldown_uses_event_time_across_batches(spark, inputs, tmp_path):
    def step(*clicks: tuple) -> tuple[list[tuple], list[tuple]]:
        table = CooldownTable(spark, f"{tmp_path}/result")
        inputs.run(table.writer(inputs.clicks), clicks=list(clicks))
        return rows(table.accepted(), "event_id", "suppressed"), rows(
            table.waiting(), "event_id"
        )

    assert step(("b", 8)) == ([], [])
    assert step(("a", 7), ("c", 16), ("d", 17), ("e", 31)) == ([], [("a",)])
    assert step(("f", 26), ("g", 1000, 2)) == ([("a", 2), ("d", 1), ("e", 0)], [])


def test_last_touch_waits_for_more_recent_click_in_later_batch(spark, inputs, tmp_path):
    def step(**batches: list[tuple]) -> list[tuple]:
        table = VersionedTable(spark, f"{tmp_path}/result")
        inputs.run(
            to_last_touch_table(inputs.purchases, inputs.clicks, table), **batches
        )
        return rows(table.read(), "event_id", "click_id")

    assert step(clicks=[("early", 30)], purchases=[("p", 61)]) == []
    assert (
        step(
            clicks=[("better", 59), ("tick", 100, 2)],
            purchases=[("p", 61), ("tick", 100, None)],
        )
        == []
    )
    assert step(clicks=[("tick", 140, 2)], purchases=[("open", 140)]) == [
        ("p", "better"),
        ("tick", None),
    ]


def test_user_totals_are_idempotent_when_batch_is_replayed_after_crash(
    spark, inputs, tmp_path
):
    def step(*purchases: tuple) -> list[tuple]:
        totals = UserTotals(spark, f"{tmp_path}/result")
        inputs.run(
            to_user_totals(inputs.unbounded("purchases"), totals),
            purchases=list(purchases),
        )
        return rows(totals.read(), "user_id", "purchases", "spend")

    assert step(("p1", 0, 1, 10)) == [(1, 1, 10)]
    # Simulate a crash between the table commit and the checkpoint commit.
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert step(("p1", 0, 1, 10), ("p2", None, 1, 5), ("p3", 9, 2, None)) == [
        (1, 2, 15),
        (2, 1, 0),
    ]
