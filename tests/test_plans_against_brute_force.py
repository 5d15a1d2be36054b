"""Row-by-row checks in pure Python for jobs with sequential logic or more than one valid result."""

from collections import defaultdict
from datetime import timedelta

from clicktrail.audits.lateness import CANDIDATE_DELAYS
from clicktrail.operators.attribute import LIVE_SLICES_PER_HORIZON
from clicktrail.plans import application, attribution, lateness, streams
from clicktrail.plans.ingestion import (
    DECODED_CLICKS_SQL,
    LANDED_CLICKS_SQL,
    decode_clicks,
)
from clicktrail.plans.sql_inputs import build_query
from clicktrail.streaming.state import find_hot_users, load_or_create_salting
from tests import brute_force
from tests.brute_force import read_events
from tests.helpers import assert_same_rows, rows, fetch_sql_rows


def test_exclusive_attribution_matches_brute_force(spark, data_dir):
    purchases = read_events(data_dir, "distinct_purchases")
    clicks = read_events(data_dir, "distinct_clicks")
    result = attribution.exclusive_click_attribution(spark, data_dir)
    assert_same_rows(
        rows(result), brute_force.compute_exclusive_attribution(purchases, clicks)
    )


def test_decay_weights_match_brute_force(spark, data_dir):
    purchases = read_events(data_dir, "distinct_purchases")
    clicks = read_events(data_dir, "distinct_clicks")
    result = attribution.attribution_decay_weights(spark, data_dir)
    assert_same_rows(rows(result), brute_force.compute_decay_weights(purchases, clicks))


def test_cooldown_matches_brute_force(spark, data_dir):
    result = streams.stream_click_cooldown(spark, data_dir)
    assert_same_rows(
        rows(result), brute_force.cooldown(read_events(data_dir, "clicks"))
    )


def test_peak_join_state_matches_arrival_order_replay(spark, data_dir):
    arrivals = fetch_sql_rows(
        data_dir,
        build_query("SELECT processing_ts, source, event_time FROM both_archives"),
    )
    expected = [
        row
        for delay in CANDIDATE_DELAYS
        for row in brute_force.compute_peak_join_state(arrivals, delay)
    ]
    assert_same_rows(rows(lateness.join_state_sweep(spark, data_dir)), expected)


def test_deduplication_keeps_one_intact_message_per_id(spark, data_dir):
    delivered = fetch_sql_rows(data_dir, DECODED_CLICKS_SQL)
    deduplicated = rows(application.deduplicated_clicks_job(spark, data_dir))
    assert set(deduplicated) <= set(delivered)
    assert_same_rows(
        [row[:1] for row in deduplicated], list({row[:1] for row in delivered})
    )


def test_bounded_deduplication_evicts_exactly_the_expired_ids(spark, data_dir):
    watermark_delay = timedelta(seconds=20)
    batches = defaultdict(list)
    emitted = defaultdict(list)
    for event_id, time, *_, day in fetch_sql_rows(data_dir, LANDED_CLICKS_SQL):
        if event_id is not None and time is not None:
            batches[day].append((event_id, time))
    for event_id, day, time in rows(
        lateness.stream_bounded_deduplication(spark, data_dir)
    ):
        emitted[day].append((event_id, time))
    assert set(emitted) <= set(batches)

    watermark, state = None, {}
    for day, batch in sorted(batches.items()):
        on_time = {
            (event_id, time)
            for event_id, time in batch
            if watermark is None or time > watermark
        }
        assert set(emitted[day]) <= on_time
        assert sorted(click[0] for click in emitted[day]) == sorted(
            {click[0] for click in on_time} - set(state)
        )

        max_event_time = max(time for _, time in batch)
        batch_watermark = (
            max_event_time.replace(
                microsecond=max_event_time.microsecond // 1000 * 1000
            )
            - watermark_delay
        )
        watermark = max(batch_watermark, watermark or batch_watermark)
        state = {
            key: time
            for key, time in [*state.items(), *emitted[day]]
            if watermark < time + watermark_delay
        }


def test_state_report_counts_all_seen_ids_and_only_recent_events(
    spark, data_dir, tmp_path
):
    [(id_count, purchase_count, click_count)] = fetch_sql_rows(
        data_dir, application.STATE_BOUNDS_SQL
    )
    report = rows(
        application.stream_state_report(spark, data_dir), "job", "side", "entries"
    )
    entries = {(job, side): count for job, side, count in report}
    assert entries["deduplicated_clicks", None] == id_count
    assert bool(click_count) <= entries["attributed_topic", "right"] <= click_count
    # A purchase is buffered in every time slice its horizon overlaps, and for hot users under every salt as well.
    salting = load_or_create_salting(
        spark, str(tmp_path), lambda: find_hot_users(decode_clicks(spark, data_dir))
    )
    max_replicas = (LIVE_SLICES_PER_HORIZON + 1) * (
        salting.salts if salting.users else 1
    )
    assert (
        bool(purchase_count)
        <= entries["attributed_topic", "left"]
        <= max_replicas * purchase_count
    )
