"""Scalability tests: physical plans, hot key distribution and fallbacks for data above a size threshold."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.attribute import attribute
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import arrived_on
from clicktrail.operators.skew import with_group_totals
from clicktrail.operators.timeline import measure_past
from clicktrail.plans import (
    application,
    attribution,
    audits,
    backfills,
    business,
    ingestion,
    lateness,
    streams,
)
from clicktrail.reports.attribution import (
    credit_by_rule,
    exclusive_touch,
    last_touch,
    with_conversion,
)
from clicktrail.sources.file_streams import stream_folder
from clicktrail.sources.files import store
from clicktrail.sources.shop import Shop
from clicktrail.streaming.lateness import apply_watermark
from clicktrail.streaming.runner import drain_to_table
from clicktrail.streaming.state import find_hot_users, load_or_create_salting
from tests.helpers import (
    NO_BROADCAST,
    START,
    assert_matches_sql,
    get_physical_plan,
    rows,
    settings,
)
from tests.test_plans_against_sql import REFERENCE_SQL_BY_JOB

# Jobs that use a different code path when a table is too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    application.run_all_streams,
    attribution.linked_account_attribution,
    audits.idle_input_gaps,
    audits.resend_delay_sweep,
    lateness.stream_late_attribution,
    lateness.watermark_delay_sweep,
    streams.stream_attributed_revenue,
    streams.stream_city_traffic,
    streams.stream_profile_refresh,
    streams.stream_user_sessions,
]

PER_USER_STEPS = {
    "attribute": attribute,
    "last_touch": last_touch,
    "exclusive_touch": exclusive_touch,
    "credit_by_rule": credit_by_rule,
    "with_conversion": with_conversion,
    "enrich": lambda events, other_events: enrich(
        events, other_events.select("user_id").distinct()
    ),
    "measure_past": lambda events, other_events: measure_past(
        events, other_events, {"seen": (F.sum, F.lit(1))}
    ),
    "with_group_totals": lambda events, _: with_group_totals(
        events, ["user_id"], ["value"], {"n": (F.sum, F.lit(1))}
    ),
}


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_without_broadcast(spark, awkward_dir, job):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(
            job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job]
        )


@pytest.mark.parametrize("step", PER_USER_STEPS)
def test_hot_user_is_distributed_across_tasks(spark, step):
    events = spark.range(40_000, numPartitions=32).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(id * 15) AS event_time",
        "if(id % 2 = 0, 7, id) AS user_id",
        "int(id) AS value",
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        result = PER_USER_STEPS[step](events, events.alias("others"))
        partition_ids = (
            result.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_hot_user_in_micro_batch_is_distributed_across_state_partitions(
    spark, tmp_path
):
    def create_skewed_source(
        name: str, count: int, start: int
    ) -> tuple[DataFrame, DataFrame]:
        events = spark.range(count, numPartitions=4).selectExpr(
            "string(id) AS event_id",
            f"timestamp_micros({start} * 1000000L + id * 10000000 div {count}) AS event_time",
            "if(id % 3 = 0, 7, id % 3000 + 10) AS user_id",
            "1 AS value",
        )
        stream = stream_folder(
            spark,
            f"{tmp_path}/{name}",
            (stored := store(events, f"{tmp_path}/{name}")).schema,
        )
        return stored, apply_watermark(stream)

    (stored_clicks, clicks), (_, purchases) = create_skewed_source(
        "clicks", 60_000, 3
    ), create_skewed_source("purchases", 6_000, 123)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salting = load_or_create_salting(
            spark, f"{tmp_path}/checkpoint", lambda: find_hot_users(stored_clicks)
        )
        assert drain_to_table(
            attribute(purchases, clicks, salting=salting), "pairs", str(tmp_path)
        ).isEmpty()
    state_reader = spark.read.format("statestore")
    left, right = (
        state_reader.load(f"{tmp_path}/checkpoint", joinSide=side)
        for side in ("left", "right")
    )
    rows_per_partition = Counter(
        rows(left, "partition_id") + rows(right, "partition_id")
    )
    assert salting.users == [7] and right.count() == 60_000
    assert max(rows_per_partition.values()) < 2 * rows_per_partition.total() / 16
    # Clicks and purchases that are minutes apart share no join key, so they are never compared.
    assert left.select("key.*").intersect(right.select("key.*")).isEmpty()


def test_user_table_is_broadcast_only_below_threshold(spark, sample_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        backfills.enrich_clicks(spark, sample_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(
            backfills.enrich_clicks(spark, sample_dir)
        )


def test_aqe_splits_partition_skewed_by_duplicate_clicks(spark):
    def make_events(count: int, seconds_expr: str) -> DataFrame:
        return spark.range(count, numPartitions=8).selectExpr(
            "'same' AS event_id",
            f"timestamp_seconds({seconds_expr}) AS event_time",
            "id * 0 AS user_id",
            "1 AS value",
        )

    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**NO_BROADCAST, **small_partition_conf}):
        pairs = attribute(make_events(3, "id * 1000"), make_events(100_000, "id * 0"))
        assert len(rows(pairs)) == 100_002
        assert "skew=true" in get_physical_plan(pairs)


@pytest.mark.parametrize(
    "job", [backfills.deduplicate_clicks, business.top_spenders_by_city]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, job):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(job(spark, sample_dir)).split("\n")
    )


def test_scans_prune_columns_and_push_down_date_filter(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        report_plan = get_physical_plan(audits.lag_report(spark, sample_dir))
        filtered_plan = get_physical_plan(
            Shop(spark, sample_dir).clicks().where(arrived_on(START.date()))
        )
    assert (
        "ReadSchema: struct<event_time:timestamp,processing_ts:timestamp>"
        in report_plan
    )
    assert (
        "GreaterThanOrEqual(processing_ts," in filtered_plan
        and "LessThan(processing_ts," in filtered_plan
    )


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir):
    plan = get_physical_plan(
        ingestion.decode_clicks(spark, sample_dir).where("user_id > 0 AND value > 0")
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_counting_published_events_decodes_only_event_ids(spark, awkward_dir):
    plan = get_physical_plan(application.run_all_streams(spark, awkward_dir))
    assert (
        "from_json(StructField(event_id" in plan
        and "StructField(click_time" not in plan
    )
