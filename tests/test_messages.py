"""Tests for payload decoding and encoding. The malformed payloads are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from clicktrail.audits.messages import (
    audit_schema_drift,
    audit_offsets,
    with_validation_error,
)
from clicktrail.operators.messages import (
    decode_events,
    decode_topic,
    encode_attributions,
    encode_events,
)
from clicktrail.plans.audits import PARTITION_OFFSETS_SQL
from clicktrail.schemas import ATTRIBUTION_SCHEMA, EVENT_SCHEMA, to_struct_type
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic
from tests.helpers import assert_matches_sql, at, create_df, messages, rows

VALID_EVENT = {
    "event_id": "a",
    "event_time": "2024-01-01T00:00:01.000002Z",
    "user_id": 3,
    "action": "click",
    "value": 4,
}


def make_payload(**overrides) -> bytes:
    return json.dumps({**VALID_EVENT, **overrides}).encode()


@pytest.mark.parametrize(
    ("sent", "decoded", "fault"),
    [
        (make_payload(), ("a", at(1.000002), 3, 4), None),
        (make_payload(extra={"value": 9}), ("a", at(1.000002), 3, 4), None),
        (make_payload(event_id=12), ("12", at(1.000002), 3, 4), None),
        (
            make_payload(event_time="2024-01-01T03:00:00+03:00"),
            ("a", at(0), 3, 4),
            None,
        ),
        (make_payload(event_time="2024-01-01T00:00:05"), ("a", at(5), 3, 4), None),
        (make_payload(event_time=1_704_067_207), ("a", at(7), 3, 4), None),
        (make_payload(event_time="soon"), ("a", None, 3, 4), "event_time"),
        (make_payload(event_time="now"), ("a", None, 3, 4), "event_time"),
        (make_payload(event_time="08:15:02"), ("a", None, 3, 4), "event_time"),
        (make_payload(event_time="12345"), ("a", None, 3, 4), "event_time"),
        (make_payload(event_time="2024-01"), ("a", None, 3, 4), "event_time"),
        (make_payload(event_time="2024-01-01"), ("a", at(0), 3, 4), None),
        (make_payload(event_time="2024-01-01T05:31+0530"), ("a", at(60), 3, 4), None),
        (
            make_payload(event_time="2024-01-01T00:00:00.123456789Z"),
            ("a", at(0.123456), 3, 4),
            None,
        ),
        (make_payload(event_id='}{"}') + b" \r\n", ('}{"}', at(1.000002), 3, 4), None),
        (make_payload() + b" junk", (None, None, None, None), "unreadable"),
        (make_payload(extra={}) + b"}", (None, None, None, None), "unreadable"),
        (make_payload() + b' "}', (None, None, None, None), "unreadable"),
        (make_payload() + make_payload(), (None, None, None, None), "unreadable"),
        (make_payload(user_id="3"), ("a", at(1.000002), None, 4), "user_id"),
        (make_payload(action=None), ("a", at(1.000002), 3, 4), "action"),
        (make_payload(value=1.5), ("a", at(1.000002), 3, None), "value"),
        (make_payload(value=2**31), ("a", at(1.000002), 3, None), "value"),
        (make_payload()[:-1], (None, None, None, None), "unreadable"),
        (make_payload(user_id="3")[:-1], (None, None, None, None), "unreadable"),
        (make_payload()[:40], (None, None, None, None), "unreadable"),
        (b"\xff\xfe", (None, None, None, None), "unreadable"),
        (b"", (None, None, None, None), "empty"),
        (None, (None, None, None, None), "empty"),
    ],
)
def test_decoding_nulls_only_invalid_fields_and_reports_error(
    spark, sent, decoded, fault
):
    messages_df = messages(spark, sent)
    assert rows(decode_events(messages_df)) == [(*decoded, at(0), date(2024, 1, 1))]
    assert rows(
        with_validation_error(messages_df.withColumn("source", F.lit("clicks"))),
        "reason",
    ) == [(fault,)]


def test_payload_truncated_at_any_byte_is_unreadable(spark):
    payload = make_payload(user_id="3", extra={"list": [1, "two"]})
    truncated_df = messages(
        spark, *[payload[:length] for length in range(1, len(payload))]
    )
    assert set(
        rows(decode_events(truncated_df), "event_id", "event_time", "user_id", "value")
    ) == {(None, None, None, None)}
    assert set(
        rows(
            with_validation_error(truncated_df.withColumn("source", F.lit("clicks"))),
            "reason",
        )
    ) == {("unreadable",)}


def test_decoding_accepts_ddl_schema_and_extra_fields(spark):
    messages_df = messages(spark, make_payload(page="/sale"))
    assert rows(decode_events(messages_df, EVENT_SCHEMA.toDDL())) == rows(
        decode_events(messages_df, EVENT_SCHEMA)
    )
    assert rows(
        decode_events(messages_df, f"{EVENT_SCHEMA.toDDL()}, page STRING"),
        "event_id",
        "page",
    ) == [("a", "/sale")]
    with pytest.raises(ValueError, match="named fields"):
        to_struct_type("int")


def test_archived_events_round_trip_through_topic(spark, awkward_dir, tmp_path):
    archive = Shop(spark, awkward_dir).click_archive()
    topic = FolderTopic("clicks", str(tmp_path))
    topic.publish(encode_events(archive))
    assert rows(
        decode_topic(topic.read(spark), EVENT_SCHEMA), *EVENT_SCHEMA.names
    ) == rows(archive, *EVENT_SCHEMA.names)


def test_attribution_messages_omit_nulls_and_truncate_timestamps_to_milliseconds(spark):
    pairs = create_df(
        spark,
        ATTRIBUTION_SCHEMA,
        [("p1", 1, 5, "c", at(0.123956)), ("p2", 2, None, None, None)],
    )
    assert rows(encode_attributions(pairs)) == [
        (
            '{"event_id":"p1","user_id":1,"value":5,"click_id":"c","click_time":"2024-01-01T00:00:00.123Z"}',
        ),
        ('{"event_id":"p2","user_id":2}',),
    ]


def test_schema_drift_audit_uses_last_value_of_duplicate_key(spark):
    messages_df = messages(
        spark, b'{"value": 1, "value": "1", "Value": [{"deep": null}]}'
    ).withColumn("source", F.lit("x"))
    actual = rows(
        audit_schema_drift(messages_df),
        "field_name",
        "json_type",
        "messages",
        "declared",
    )
    assert actual == [("Value", "array", 1, False), ("value", "string", 1, True)]


def test_offset_audit_detects_anomalies_across_block_boundaries(spark, awkward_dir):
    audit = audit_offsets(Shop(spark, awkward_dir).messages(), offsets_per_block=3)
    assert_matches_sql(audit, awkward_dir, PARTITION_OFFSETS_SQL)
