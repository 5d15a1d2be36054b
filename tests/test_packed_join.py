"""Tests that the packed attribution join emits the same rows at the same time, using far fewer state entries."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.operators.attribute import attribute
from clicktrail.operators.skew import Salting
from clicktrail.plans import application, lateness, streams
from tests.awkward_shop import write_shop_tables
from tests.helpers import assert_matches_sql, at, make_event_row, settings
from tests.test_plans_against_sql import REFERENCE_SQL_BY_JOB
from tests.test_stepped_streams import ManualInputStreams


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def entries_written(monkeypatch):
    """Return a function that counts state store updates across all joins run by the test."""
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )

    def count_state_updates() -> int:
        operators = [
            op
            for query in queries
            for batch in query.recentProgress
            for op in batch.stateOperators
        ]
        return sum(
            op.numRowsUpdated
            for op in operators
            if op.operatorName not in ("dedupe", "stateStoreSave")
        )

    return count_state_updates


def test_packed_events_are_joined_dropped_and_evicted_by_individual_event_time(
    spark, tmp_path
):
    inputs = ManualInputStreams(spark, tmp_path)
    pairs = attribute(
        inputs.purchases, inputs.clicks, salting=Salting([1], 5), packed=True
    )
    step = inputs.stepper(pairs, "event_id", "click_id")

    # A time slice ends at second 0, and these events advance the watermark to second 10.
    clicks = [("c1", -30), ("c1", -30), ("tick", 30, None)]
    purchases = [
        ("p1", 29.999999),
        ("p2", 30),
        ("due", 10, 2),
        ("waits", 10.000001, 2),
        ("nobody", 30, None),
    ]
    assert step(clicks=clicks, purchases=purchases) == [
        ("due", None),
        *[("p1", "c1")] * 2,
    ]

    clicks = [("late", 10), ("timely", 10.000001)]
    purchases = [("late", 10), ("p3", 10.000001)]
    expected = [
        ("p1", "timely"),
        ("p2", "timely"),
        *[("p3", "c1")] * 2,
        ("p3", "timely"),
    ]
    assert step(clicks=clicks, purchases=purchases) == expected

    final_batch = {
        "clicks": [("tick", 500, None)],
        "purchases": [*[("alone", 71)] * 2, ("open", 500, 3)],
    }
    assert step(**final_batch) == [
        *[("alone", None)] * 2,
        ("nobody", None),
        ("waits", None),
    ]
    assert inputs.state_rows() == 1


def test_packing_preserves_nulls_large_integers_and_microseconds(spark, tmp_path):
    inputs = ManualInputStreams(spark, tmp_path)
    user = 2**62 + 1
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks, timedelta(seconds=1), packed=True)
    )
    sparse_clicks = [("other", 1000 * i, 5) for i in range(20)]
    clicks = [
        (None, 0.000001, user),
        ("", 0.000003, user),
        ("neighbour", 0, user - 1),
        *sparse_clicks,
    ]
    assert step(
        clicks=clicks,
        purchases=[("é", 0.5, user, None), (None, 0.5, None, -(2**31)), ("open", 500)],
    ) == [
        ("é", user, None, "", at(0.000003)),
        ("é", user, None, None, at(0.000001)),
        (None, None, -(2**31), None, None),
    ]


def test_packed_join_with_high_fan_out_emits_each_pair_once(spark, tmp_path):
    inputs = ManualInputStreams(spark, tmp_path)
    step = inputs.stepper(
        attribute(inputs.purchases, inputs.clicks, packed=True), "event_id", "click_id"
    )
    ids = [f"{i:03}" for i in range(350)]
    pairs = step(
        clicks=[(event_id, int(event_id) / 10) for event_id in ids],
        purchases=[(event_id, int(event_id) / 10) for event_id in ids],
    )
    assert pairs == [
        (purchase, click) for purchase in ids for click in ids if click <= purchase
    ]


@pytest.mark.parametrize(
    "job", [lateness.stream_late_attribution, streams.stream_deduplicated_attribution]
)
def test_archive_replay_avoids_per_event_state_entries(
    spark, tmp_path, entries_written, job
):
    clicks = [make_event_row(f"c{i}", i, i % 50) for i in range(3000)]
    purchases = [make_event_row(f"p{i}", 3 * i, i % 70) for i in range(1000)]
    shop_dir = write_shop_tables(
        tmp_path, click_events=clicks, purchase_events=purchases
    )
    assert_matches_sql(job(spark, shop_dir), shop_dir, REFERENCE_SQL_BY_JOB[job])
    assert 0 < entries_written() < 40


def test_restarted_application_avoids_per_event_state_entries(
    spark, tmp_path, entries_written
):
    def make_messages(count: int, num_users: int) -> list[tuple]:
        """Build synthetic messages, every third of which arrives after the restart."""
        payloads = [
            {
                "event_id": f"e{n}",
                "event_time": at(n).isoformat(),
                "user_id": n % num_users,
            }
            for n in range(count)
        ]
        return [
            (None, json.dumps(e).encode(), "any", 0, n, at(0 if n % 3 else 86_400), 0)
            for n, e in enumerate(payloads)
        ]

    shop_dir = write_shop_tables(
        tmp_path,
        click_messages=make_messages(3000, 50),
        purchase_messages=make_messages(1000, 70),
    )
    assert_matches_sql(
        application.restart_all_streams(spark, shop_dir),
        shop_dir,
        application.COUNTS_AROUND_RESTART_SQL,
    )
    assert 0 < entries_written() < 40
