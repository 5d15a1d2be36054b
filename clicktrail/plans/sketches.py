"""Approximate queries backed by compact sketches. The reference SQL computes the exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.audits.lateness import lag_percentiles
from clicktrail.audits.users import find_heavy_hitters
from clicktrail.operators.bloom import BloomTable
from clicktrail.operators.events import union_sources
from clicktrail.operators.messages import decode_events
from clicktrail.plans.sql_inputs import build_query
from clicktrail.reports.audience import (
    build_daily_user_sketches,
    estimate_rolling_reach,
)
from clicktrail.sources.files import new_work_dir, store
from clicktrail.sources.shop import Shop
from clicktrail.streaming.activity import active_users
from clicktrail.streaming.replay import SingleBatchReplay


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly distinct users on the click stream, with bounded state per hour."""
    replay = SingleBatchReplay(Shop(spark, data_dir), "active_users")
    return replay.run_to_table(active_users(replay.clicks()))


EXACT_ACTIVE_USERS_SQL = build_query("""
    SELECT date_trunc('hour', event_time) AS window_start, count(*) AS clicks, count(DISTINCT user_id) AS active_users
    FROM clicks WHERE event_time IS NOT NULL GROUP BY ALL
""")


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one user sketch per day, and estimate daily, three-day and cumulative reach from the sketches."""
    shop = Shop(spark, data_dir)
    sketches = build_daily_user_sketches(union_sources(shop.clicks(), shop.purchases()))
    return estimate_rolling_reach(store(sketches, new_work_dir(spark, "daily_users")))


EXACT_REACH_SQL = build_query("""
    SELECT day, count(DISTINCT user_id) FILTER (processing_date = day) AS day_users,
           count(DISTINCT user_id) FILTER (processing_date >= day - 2) AS three_day_users,
           count(DISTINCT user_id) AS total_users
    FROM (SELECT DISTINCT processing_date AS day FROM both_archives) JOIN both_archives ON processing_date <= day
    GROUP BY day
""")


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival lag per source and day."""
    shop = Shop(spark, data_dir)
    return lag_percentiles(shop.clicks(), shop.purchases())


SORTED_LAGS_SQL = build_query("""
    SELECT source, processing_date, list_sort(list(epoch_us(processing_ts) - epoch_us(event_time))) AS lags
    FROM both_archives WHERE event_time IS NOT NULL GROUP BY ALL
""")


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 1% of an hour's clicks) without keeping a counter per user."""
    return find_heavy_hitters(Shop(spark, data_dir).clicks())


HOURLY_CLICKS_PER_USER_SQL = build_query("""
    SELECT date_trunc('hour', processing_ts) AS hour_start, user_id, count(*) AS clicks
    FROM clicks WHERE user_id IS NOT NULL GROUP BY ALL
""")


def approx_new_click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's click ids that are absent from a Bloom filter of the archive.

    Archived ids are always excluded. About one new id in a thousand is also dropped as a false positive.
    """
    shop = Shop(spark, data_dir)
    bloom_filter = BloomTable.build(
        shop.clicks(), "event_id", new_work_dir(spark, "archived_ids")
    )
    incoming_ids = (
        decode_events(shop.click_topic().read(spark), "event_id STRING")
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"), F.min("processing_ts").alias("first_seen")
        )
    )
    return bloom_filter.certainly_absent(incoming_ids, "event_id")


NEW_CLICK_IDS_SQL = build_query("""
    SELECT event_id, count(*) AS deliveries, min(processing_ts) AS first_seen
    FROM topic_clicks ANTI JOIN clicks USING (event_id)
    WHERE event_id IS NOT NULL GROUP BY event_id
""")
