"""Tests that every job expressible in SQL matches its reference query on realistic, edge-case and empty data."""

import re

import pytest

from clicktrail.plans import (
    application,
    attribution,
    audits,
    backfills,
    business,
    ingestion,
    lateness,
    maintenance,
    streams,
)
from tests.awkward_shop import write_shop_tables
from tests.helpers import assert_matches_sql, make_event_row, get_physical_plan

REFERENCE_SQL_BY_JOB = {
    ingestion.scan_users_csv: ingestion.EXPORTED_USERS_SQL,
    ingestion.decode_clicks: ingestion.DECODED_CLICKS_SQL,
    ingestion.decode_purchases_ddl_schema: ingestion.DECODED_PURCHASES_SQL,
    ingestion.subscribe_from_latest: ingestion.MESSAGES_AFTER_SUBSCRIBING_SQL,
    ingestion.source_parquet_stream: ingestion.LANDED_CLICKS_SQL,
    ingestion.stream_filter_map: ingestion.PLAUSIBLE_PURCHASES_SQL,
    ingestion.publish_events: ingestion.PUBLISHED_EVENTS_SQL,
    ingestion.quarantine_bad_messages: ingestion.BAD_MESSAGES_SQL,
    backfills.enrich_clicks: backfills.ENRICHED_CLICKS_SQL,
    backfills.attribute_purchases: backfills.ATTRIBUTED_PURCHASES_SQL,
    backfills.purchase_window_totals: backfills.PURCHASE_WINDOW_TOTALS_SQL,
    backfills.deduplicate_clicks: backfills.FIRST_CLICK_DELIVERIES_SQL,
    application.clicks_enriched_job: application.ENRICHED_TOPIC_CLICKS_SQL,
    application.attribution_topic_job: application.ATTRIBUTION_MESSAGES_SQL,
    application.attribution_console_job: application.ATTRIBUTED_TOPIC_PURCHASES_SQL,
    application.purchase_totals_job: application.TOPIC_PURCHASE_TOTALS_SQL,
    application.run_all_streams: application.DELIVERY_COUNTS_SQL,
    application.restart_all_streams: application.COUNTS_AROUND_RESTART_SQL,
    audits.duplicate_report: audits.REPEATED_CLICK_IDS_SQL,
    audits.resend_delay_sweep: audits.RESENDS_BY_DELAY_SQL,
    audits.lag_report: audits.DAILY_PURCHASE_LAG_SQL,
    audits.idle_input_gaps: audits.INPUT_SILENCES_SQL,
    audits.payload_field_drift: audits.PAYLOAD_FIELDS_SQL,
    audits.topic_offset_audit: audits.PARTITION_OFFSETS_SQL,
    audits.validate_user_export: audits.USER_EXPORT_PROBLEMS_SQL,
    audits.unknown_users: audits.USERS_WITHOUT_PROFILE_SQL,
    audits.click_burst_users: audits.BURST_CLICKERS_SQL,
    attribution.last_touch_attribution: attribution.LAST_TOUCH_SQL,
    attribution.multi_touch_credit: attribution.CREDIT_BY_RULE_SQL,
    attribution.attribution_overcount: attribution.OVERCOUNT_SQL,
    attribution.attribution_horizon_sweep: attribution.HORIZON_SWEEP_SQL,
    attribution.conversion_by_city: attribution.CITY_CONVERSION_SQL,
    attribution.linked_accounts: attribution.ACCOUNT_GROUPS_SQL,
    attribution.linked_account_attribution: attribution.GROUP_LAST_TOUCH_SQL,
    business.revenue_rollup: business.REVENUE_BY_DAY_AND_CITY_SQL,
    business.top_spenders_by_city: business.TOP_SPENDERS_SQL,
    business.revenue_anomalies: business.MINUTE_ANOMALIES_SQL,
    business.session_funnel: business.VISIT_FUNNEL_SQL,
    business.cohort_retention: business.RETENTION_BY_COHORT_SQL,
    business.time_to_first_purchase: business.FIRST_PURCHASE_CURVE_SQL,
    lateness.stream_closed_windows: lateness.CLOSED_WINDOWS_SQL,
    lateness.stream_late_clicks: lateness.DEDUPLICATION_BALANCE_SQL,
    lateness.stream_late_attribution: lateness.TIMELY_ATTRIBUTION_SQL,
    lateness.watermark_delay_sweep: lateness.LOSSES_BY_DELAY_SQL,
    lateness.join_state_sweep: lateness.PEAK_STATE_BY_DELAY_SQL,
    lateness.window_loss_reconciliation: lateness.WINDOW_LOSSES_SQL,
    lateness.attribution_loss_reconciliation: lateness.ATTRIBUTION_OUTCOMES_SQL,
    streams.stream_deduplicated_attribution: streams.DEDUPLICATED_ATTRIBUTION_SQL,
    streams.stream_last_touch_attribution: streams.LIVE_LAST_TOUCH_SQL,
    streams.stream_attributed_revenue: streams.ATTRIBUTED_REVENUE_SQL,
    streams.stream_unconverted_clicks: streams.UNCONVERTED_CLICKS_SQL,
    streams.stream_city_traffic: streams.CITY_TRAFFIC_SQL,
    streams.stream_user_sessions: streams.USER_SESSIONS_SQL,
    streams.stream_user_totals_upsert: streams.LIFETIME_TOTALS_SQL,
    streams.stream_profile_refresh: streams.CLICKS_BY_PROFILE_VERSION_SQL,
    maintenance.merge_topic_into_archive: maintenance.MERGED_ARCHIVE_SQL,
    maintenance.upsert_user_profiles: maintenance.UPDATED_PROFILES_SQL,
    maintenance.profile_changes: maintenance.CHANGED_FIELDS_SQL,
    maintenance.repair_bad_messages: maintenance.REPAIRED_EVENTS_SQL,
    maintenance.restate_late_totals: maintenance.RESTATED_TOTALS_SQL,
    maintenance.rebuild_latest_date: maintenance.REBUILT_ENRICHED_CLICKS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


def test_replay_retains_watermark_of_leading_input_that_goes_idle(spark, tmp_path):
    seconds_per_day = 86_400
    clicks = [
        make_event_row("c", time, arrival=n * seconds_per_day)
        for n, time in enumerate([0, 1, 2, 900, 901])
    ]
    purchases = [
        make_event_row("ahead", 500),
        make_event_row("late", 100, arrival=4 * seconds_per_day),
    ]
    shop_dir = write_shop_tables(
        tmp_path, click_events=clicks, purchase_events=purchases
    )
    assert_matches_sql(
        lateness.stream_late_attribution(spark, shop_dir),
        shop_dir,
        lateness.TIMELY_ATTRIBUTION_SQL,
    )
