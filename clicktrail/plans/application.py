"""Streaming application jobs, run to completion on the captured topics."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.defaults import ATTRIBUTION_TOPIC, CLICK_TOPIC, PURCHASE_TOPIC
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.events import arrived_before, get_latest_date
from clicktrail.operators.messages import decode_topic
from clicktrail.operators.windows import flatten_window
from clicktrail.plans.sql_inputs import (
    ATTRIBUTION_CONDITION,
    sliding_windows_sql,
    build_query,
)
from clicktrail.session import parallel_map
from clicktrail.sources.files import new_work_dir
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic
from clicktrail.streaming.application import (
    AGGREGATED_PURCHASES,
    ATTRIBUTED_CONSOLE,
    ATTRIBUTED_TOPIC,
    CLICKS_ENRICHED,
    DEDUPLICATED_CLICKS,
    JOBS,
    Application,
)
from clicktrail.streaming.config import AppConfig
from clicktrail.streaming.lateness import UNLIMITED_LATENESS, end_marker_message
from clicktrail.streaming.replay import BoundedTopic


def build_capture_config(shop: Shop, with_users: bool = True) -> AppConfig:
    """Configure the application to read the shop's captured topics and write to a new shared directory."""
    work_dir = new_work_dir(shop.spark, "application")
    return AppConfig(
        clicks=BoundedTopic(shop.click_topic()),
        purchases=BoundedTopic(shop.purchase_topic()),
        attributions=FolderTopic(ATTRIBUTION_TOPIC, f"{work_dir}/{ATTRIBUTION_TOPIC}"),
        output_dir=f"{work_dir}/output",
        checkpoint_dir=f"{work_dir}/checkpoints",
        users_dir=shop.restore_user_export() if with_users else None,
        console_transcript=True,
        packed_state=True,
    )


def _run_to_completion(shop: Shop, jobs: Sequence[str]) -> Application:
    app = Application(
        shop.spark, build_capture_config(shop, with_users=CLICKS_ENRICHED in jobs)
    )
    app.drain(jobs)
    return app


def _run_single_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _run_to_completion(Shop(spark, data_dir), [job]).delivered(job)


def clicks_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the click stream with profiles from the user CSV files, and return the output table."""
    return _run_single_job(spark, data_dir, CLICKS_ENRICHED)


_ENRICHED_SELECT = """
    SELECT user_id, event_id, event_time AS click_ts, value, processing_ts, processing_date,
           name, last_name, city, phone
    FROM topic_clicks LEFT JOIN export_users USING (user_id)
"""
ENRICHED_TOPIC_CLICKS_SQL = build_query(_ENRICHED_SELECT)


def attribution_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attributed purchases to the console sink, and return all rows it received, displayed or not."""
    return _run_single_job(spark, data_dir, ATTRIBUTED_CONSOLE)


_ATTRIBUTED_SELECT = f"""
    SELECT p.event_id, p.user_id, p.value, c.event_id AS click_id, c.event_time AS click_time
    FROM topic_purchases p LEFT JOIN topic_clicks c ON {ATTRIBUTION_CONDITION}
    WHERE p.event_time IS NOT NULL
"""
ATTRIBUTED_TOPIC_PURCHASES_SQL = build_query(_ATTRIBUTED_SELECT)


def attribution_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each streamed purchase joined to clicks from the preceding minute, and return the JSON messages."""
    return _run_single_job(spark, data_dir, ATTRIBUTED_TOPIC).select(
        F.col("value").cast("string")
    )


ATTRIBUTION_MESSAGES_SQL = build_query(f"""
    SELECT '{{' || concat_ws(',',
               '"event_id":' || to_json(event_id),
               '"user_id":' || user_id,
               '"value":' || value,
               '"click_id":' || to_json(click_id),
               '"click_time":' || strftime(click_time, '"%Y-%m-%dT%H:%M:%S.%gZ"')) || '}}' AS value
    FROM ({_ATTRIBUTED_SELECT})
""")


def purchase_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum streamed purchases per sliding window, and return the output table."""
    return flatten_window(_run_single_job(spark, data_dir, AGGREGATED_PURCHASES))


_TOTALS_SELECT = f"""
    SELECT processing_date, window_start, window_end,
           count(*) AS purchases_cnt, sum(value)::BIGINT AS purchases_sum
    FROM {sliding_windows_sql("topic_purchases")} GROUP BY ALL
"""
TOPIC_PURCHASE_TOTALS_SQL = build_query(_TOTALS_SELECT)


def deduplicated_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream by event id, and return the output table."""
    return _run_single_job(spark, data_dir, DEDUPLICATED_CLICKS)


def run_all_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs concurrently, and return the row and event counts of each output."""
    app = _run_to_completion(Shop(spark, data_dir), JOBS)

    def count_output(job: str) -> DataFrame:
        df = app.delivered(job)
        if job == ATTRIBUTED_TOPIC:
            df = decode_topic(df, "event_id string")
        num_events = (
            sum_or_zero("purchases_cnt")
            if job == AGGREGATED_PURCHASES
            else F.count_distinct("event_id")
        )
        return df.agg(
            F.lit(job).alias("output_name"),
            F.count("*").alias("row_count"),
            num_events.alias("event_count"),
        )

    return reduce(DataFrame.union, map(count_output, JOBS))


DELIVERY_COUNTS_SQL = build_query(f"""
    SELECT 'clicks_enriched' AS output_name, count(*) AS row_count, count(DISTINCT event_id) AS event_count
    FROM ({_ENRICHED_SELECT})
    UNION ALL SELECT unnest(['attributed_topic', 'attributed_console']), count(*), count(DISTINCT event_id)
    FROM ({_ATTRIBUTED_SELECT})
    UNION ALL SELECT 'aggregated_purchases', count(*), coalesce(sum(purchases_cnt), 0)::BIGINT FROM ({_TOTALS_SELECT})
    UNION ALL SELECT 'deduplicated_clicks', count(*), count(event_id)
    FROM (SELECT DISTINCT event_id FROM topic_clicks)
""")


def stream_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages from unbounded topics, and count each stateful job's checkpointed state.

    State for buffered clicks and open windows stays small, while deduplication retains every id it has seen.
    """
    shop = Shop(spark, data_dir)
    # Disable packed state, since counting events requires one state entry per event.
    config = replace(build_capture_config(shop, with_users=False), packed_state=False)
    app = Application(
        spark,
        replace(config, clicks=shop.click_topic(), purchases=shop.purchase_topic()),
    )
    jobs = [ATTRIBUTED_TOPIC, AGGREGATED_PURCHASES, DEDUPLICATED_CLICKS]
    app.drain(jobs)
    return app.state(jobs)


# Counts distinct click ids, and events within the lateness bound plus the horizon of the slower input's latest event.
STATE_BOUNDS_SQL = build_query("""
    SELECT (SELECT count(*) FROM (SELECT DISTINCT event_id FROM topic_clicks)) AS click_ids,
           count(*) FILTER (source = 'purchases') AS purchases, count(*) FILTER (source = 'clicks') AS clicks
    FROM both_topics
    WHERE event_time IS NOT NULL
      AND (event_time + INTERVAL 81 SECOND < ALL (SELECT max(event_time) FROM topic_clicks
                                                  UNION SELECT max(event_time) FROM topic_purchases)) IS NOT TRUE
""")


def restart_all_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the application before the topics' last day, restart it, and count each output's rows at both points.

    Lateness is unlimited, so the second run must recover all the state it needs from the checkpoints.
    """
    shop = Shop(spark, data_dir)
    topics_dir = new_work_dir(spark, "topics")
    clicks, purchases = (
        FolderTopic(name, f"{topics_dir}/{name}")
        for name in (CLICK_TOPIC, PURCHASE_TOPIC)
    )
    captures = {
        clicks: shop.click_topic().read(spark),
        purchases: shop.purchase_topic().read(spark),
    }
    before_cutoff = arrived_before(
        get_latest_date(shop.messages(), "timestamp"), "timestamp"
    )

    config = replace(
        build_capture_config(shop),
        clicks=clicks,
        purchases=purchases,
        lateness=UNLIMITED_LATENESS,
    )
    app = Application(spark, config)
    jobs = [job for job in JOBS if job != ATTRIBUTED_CONSOLE]

    parallel_map(
        spark,
        lambda topic: topic.publish(captures[topic].filter(before_cutoff)),
        captures,
    )
    app.drain(jobs)
    counts_at_stop = parallel_map(spark, lambda job: app.delivered(job).count(), jobs)

    end_marker = end_marker_message(spark)
    parallel_map(
        spark,
        lambda topic: topic.publish(
            captures[topic].filter(~before_cutoff).union(end_marker)
        ),
        captures,
    )
    app.drain(jobs)
    # Rerun with no new messages to check idempotency: any duplicate output would show in the final counts.
    app.drain(jobs)

    def count_output(job: str, count_at_stop: int) -> DataFrame:
        return app.delivered(job).agg(
            F.lit(job).alias("output_name"),
            F.lit(count_at_stop).cast("bigint").alias("rows_at_stop"),
            F.count("*").alias("rows_at_end"),
        )

    return reduce(DataFrame.union, map(count_output, jobs, counts_at_stop))


COUNTS_AROUND_RESTART_SQL = build_query(f"""
    WITH early AS (FROM both_topics WHERE processing_date < (SELECT max(processing_date) FROM both_topics)),
    c AS (FROM early WHERE source = 'clicks'),
    p AS (FROM early WHERE source = 'purchases')
    SELECT 'clicks_enriched' AS output_name,
           (SELECT count(*) FROM c LEFT JOIN export_users USING (user_id)) AS rows_at_stop,
           count(*) AS rows_at_end
    FROM ({_ENRICHED_SELECT})
    UNION ALL SELECT 'attributed_topic', (SELECT count(*) FROM p JOIN c ON {ATTRIBUTION_CONDITION}), count(*)
    FROM ({_ATTRIBUTED_SELECT})
    UNION ALL SELECT 'aggregated_purchases', 0, count(*) FROM ({_TOTALS_SELECT})
    UNION ALL SELECT 'deduplicated_clicks', (SELECT count(*) FROM (SELECT DISTINCT event_id FROM c)), count(*)
    FROM (SELECT DISTINCT event_id FROM topic_clicks)
""")
