"""Tests that events buffered in windows share state entries while lateness is still evaluated per event."""

from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming.cooldown import CooldownTable
from clicktrail.streaming.last_touch import to_last_touch_table
from tests.helpers import rows
from tests.test_stepped_streams import ManualInputStreams

MANY_USER_CLICKS = [(f"c{user}", user / 100, user) for user in range(1000)]


def test_last_touch_packs_many_users_into_few_state_entries(spark, tmp_path):
    inputs = ManualInputStreams(spark, tmp_path)
    table = VersionedTable(spark, f"{tmp_path}/result")
    writer = to_last_touch_table(inputs.purchases, inputs.clicks, table)
    inputs.run(
        writer,
        clicks=MANY_USER_CLICKS,
        purchases=[("p", 12, 7), ("p", 12, 7), ("next minute", 65, 900)],
    )
    assert inputs.state_rows() == 4
    inputs.run(writer, clicks=[("tick", 500)], purchases=[("late", -61), ("tick", 500)])
    assert rows(table.read(), "event_id", "click_id") == [
        ("next minute", "c900"),
        ("p", "c7"),
    ]


def test_cooldown_packs_many_users_into_few_state_entries(spark, tmp_path):
    inputs = ManualInputStreams(spark, tmp_path)
    table = CooldownTable(spark, f"{tmp_path}/result")
    for _ in range(2):
        inputs.run(table.writer(inputs.clicks), clicks=MANY_USER_CLICKS)
    assert inputs.state_rows() == 2
    inputs.run(table.writer(inputs.clicks), clicks=[("late", -21), ("tick", 500)])
    assert rows(table.accepted(), "user_id", "event_id", "suppressed") == [
        (user, event_id, 1) for event_id, _, user in MANY_USER_CLICKS
    ]
