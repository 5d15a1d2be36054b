"""Tests for stream/batch parity when events arrive out of order across micro-batches but within the watermark."""

import random

import pytest

from clicktrail.operators.attribute import attribute, clicks_without_purchase
from clicktrail.operators.events import (
    IDENTITY_COLUMNS,
    union_sources,
    is_click,
    is_purchase,
)
from clicktrail.operators.skew import Salting
from clicktrail.reports.attribution import last_touch, with_conversion
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming.activity import attributed_revenue
from clicktrail.streaming.cooldown import CooldownTable
from clicktrail.streaming.last_touch import to_last_touch_table
from clicktrail.streaming.lateness import (
    as_typed_marker,
    apply_watermark,
    end_marker_message,
)
from clicktrail.streaming.replay import DailyReplay
from tests import brute_force
from tests.helpers import assert_same_rows, events, rows, settings

SECONDS_PER_BATCH = 40

HALF_USERS_SALTING = Salting(range(50), 3)


class BoundaryEventBatches:
    """Five minutes of events at and around every time boundary, with a separate arrival date per micro-batch."""

    def __init__(self, spark):
        rng = random.Random(3)

        def generate_events(count: int) -> list[tuple]:
            event_times = [
                5 * rng.randrange(60) + rng.choice([0, 0, -1e-6, 1e-6, 999e-6])
                for _ in range(count)
            ]
            unique_records = [
                (f"e{i}", event_time, rng.randrange(100), i)
                for i, event_time in enumerate(event_times)
            ]
            records = unique_records + rng.sample(unique_records, count // 10)
            return [
                (
                    *event,
                    86_400 * ((event[1] + rng.uniform(0.1, 19)) // SECONDS_PER_BATCH),
                )
                for event in records
            ]

        self.clicks = events(spark, *generate_events(700))
        self.purchases = events(spark, *generate_events(500))
        marker = as_typed_marker(end_marker_message(spark), self.clicks.schema)
        self.replay = DailyReplay(
            union_sources(self.clicks, self.purchases),
            "traffic",
            union_sources(marker, marker),
        )
        self.live_clicks = apply_watermark(self.replay.stream.filter(is_click()))
        self.live_purchases = apply_watermark(self.replay.stream.filter(is_purchase()))


@pytest.fixture
def traffic(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield BoundaryEventBatches(spark)


@pytest.mark.parametrize(
    "salting", [Salting(), HALF_USERS_SALTING], ids=["plain", "salted"]
)
@pytest.mark.parametrize("operator", [attribute, attributed_revenue])
def test_attribution(traffic, operator, salting):
    streamed = traffic.replay.run_to_table(
        operator(traffic.live_purchases, traffic.live_clicks, salting=salting)
    )
    assert rows(streamed) == rows(operator(traffic.purchases, traffic.clicks))


def test_unconverted_clicks(traffic):
    unconverted = clicks_without_purchase(
        traffic.live_clicks, traffic.live_purchases, salting=HALF_USERS_SALTING
    )
    streamed = traffic.replay.run_to_table(unconverted)
    assert rows(streamed) == rows(
        with_conversion(traffic.clicks, traffic.purchases).filter("NOT converted"),
        *IDENTITY_COLUMNS,
    )


def test_last_touch(spark, traffic):
    table = VersionedTable(spark, traffic.replay.table_dir)
    traffic.replay.run(
        to_last_touch_table(traffic.live_purchases, traffic.live_clicks, table)
    )
    assert rows(table.read()) == rows(last_touch(traffic.purchases, traffic.clicks))


def test_cooldown(spark, traffic):
    table = CooldownTable(spark, traffic.replay.table_dir)
    traffic.replay.run(table.writer(traffic.live_clicks))
    assert_same_rows(
        rows(table.accepted()),
        brute_force.cooldown(rows(traffic.clicks, *IDENTITY_COLUMNS)),
    )
