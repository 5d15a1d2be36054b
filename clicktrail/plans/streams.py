"""Additional streaming jobs, run to completion over the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.defaults import CLICK_TOPIC
from clicktrail.maintenance.totals import UserTotals
from clicktrail.operators.attribute import (
    attribute_without_resends,
    clicks_without_purchase,
)
from clicktrail.operators.enrich import get_user_cities
from clicktrail.operators.events import arrived_before, as_clicks, get_latest_date
from clicktrail.operators.messages import decode_events
from clicktrail.plans.attribution import LAST_TOUCH_SQL
from clicktrail.plans.sql_inputs import (
    ATTRIBUTION_CONDITION,
    sessionize_sql,
    sliding_windows_sql,
    build_query,
)
from clicktrail.sources.files import new_work_dir, store
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic
from clicktrail.sources.user_files import read_users
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming import activity
from clicktrail.streaming.cooldown import CooldownTable
from clicktrail.streaming.last_touch import to_last_touch_table
from clicktrail.streaming.live_tables import to_enriched_table, to_user_totals
from clicktrail.streaming.replay import SingleBatchReplay, DailyReplay
from clicktrail.streaming.runner import running, start

_ACTIVITY_AGGREGATES = """
    count(*) FILTER (source = 'clicks') AS clicks, count(*) FILTER (source = 'purchases') AS purchases,
    coalesce(sum(value) FILTER (source = 'purchases'), 0)::BIGINT AS revenue
"""


def stream_deduplicated_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both streams before attribution so that redelivered events don't inflate the result."""
    shop = Shop(spark, data_dir)
    replay = SingleBatchReplay(shop, "deduplicated_attribution")
    salting = replay.salting(shop.clicks())
    pairs = attribute_without_resends(
        replay.purchases(), replay.clicks(), salting=salting, packed=True
    )
    return replay.run_to_table(pairs)


DEDUPLICATED_ATTRIBUTION_SQL = build_query(f"""
    SELECT p.event_id, p.user_id, p.value, c.event_id AS click_id, c.event_time AS click_time
    FROM distinct_purchases p LEFT JOIN distinct_clicks c ON {ATTRIBUTION_CONDITION}
    WHERE p.event_time IS NOT NULL
""")


def stream_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed purchase to its latest click only, to avoid double-counting revenue."""
    replay = SingleBatchReplay(Shop(spark, data_dir), "last_touch_attribution")
    table = VersionedTable(spark, replay.table_dir)
    replay.run(to_last_touch_table(replay.purchases(), replay.clicks(), table))
    return table.read()


LIVE_LAST_TOUCH_SQL = f"SELECT * FROM ({LAST_TOUCH_SQL}) WHERE purchase_ts IS NOT NULL"


def stream_attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain attribution and sliding-window aggregation to report click-attributed revenue per window."""
    shop = Shop(spark, data_dir)
    replay = SingleBatchReplay(shop, "attributed_revenue")
    salting = replay.salting(shop.purchases())
    return replay.run_to_table(
        activity.attributed_revenue(
            replay.purchases(), replay.clicks(), salting=salting
        )
    )


ATTRIBUTED_REVENUE_SQL = build_query(f"""
    WITH marked AS (SELECT *, EXISTS (FROM clicks c WHERE {ATTRIBUTION_CONDITION}) AS attributed FROM distinct_purchases p)
    SELECT window_start, window_end, count(*) AS purchases_cnt, coalesce(sum(value), 0)::BIGINT AS purchases_sum,
           count(*) FILTER (attributed) AS attributed_cnt,
           coalesce(sum(value) FILTER (attributed), 0)::BIGINT AS attributed_sum
    FROM {sliding_windows_sql("marked")} GROUP BY window_start, window_end
""")


def stream_unconverted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit clicks that did not convert within a minute, for follow-up."""
    shop = Shop(spark, data_dir)
    replay = SingleBatchReplay(shop, "unconverted_clicks")
    unconverted = clicks_without_purchase(
        replay.clicks(), replay.purchases(), salting=replay.salting(shop.clicks())
    )
    return replay.run_to_table(as_clicks(unconverted))


UNCONVERTED_CLICKS_SQL = build_query(f"""
    SELECT event_id, event_time AS click_ts, user_id, value FROM clicks c
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (FROM purchases p WHERE {ATTRIBUTION_CONDITION})
""")


def stream_city_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both streams and aggregate clicks, purchases and revenue per city and minute."""
    shop = Shop(spark, data_dir)
    replay = SingleBatchReplay(shop, "city_traffic")
    cities = store(get_user_cities(shop.profiles()), f"{replay.work_dir}/cities")
    return replay.run_to_table(
        activity.city_traffic(replay.clicks(), replay.purchases(), cities)
    )


CITY_TRAFFIC_SQL = build_query(f"""
    SELECT date_trunc('minute', event_time) AS window_start, city, {_ACTIVITY_AGGREGATES}
    FROM both_archives LEFT JOIN cities USING (user_id)
    WHERE event_time IS NOT NULL GROUP BY window_start, city
""")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed clicks and purchases, emitting each session once after it closes."""
    replay = SingleBatchReplay(Shop(spark, data_dir), "user_sessions")
    return replay.run_to_table(
        activity.user_sessions(replay.clicks(), replay.purchases())
    )


USER_SESSIONS_SQL = build_query(f"""
    SELECT user_id, session_start, max(event_time) AS session_end, {_ACTIVITY_AGGREGATES}
    FROM {sessionize_sql("both_archives")} GROUP BY user_id, session_start
""")


def stream_user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lifetime purchase totals per user from one micro-batch per day."""
    replay = DailyReplay(Shop(spark, data_dir).purchases(), "user_totals")
    totals = UserTotals(spark, replay.table_dir)
    replay.run(to_user_totals(replay.stream, totals))
    return totals.read()


LIFETIME_TOTALS_SQL = build_query("""
    SELECT user_id, count(*) AS purchases, coalesce(sum(value), 0)::BIGINT AS spend,
           min(event_time) AS first_purchase_ts, max(event_time) AS last_purchase_ts
    FROM distinct_purchases WHERE user_id IS NOT NULL GROUP BY user_id
""")


def stream_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the click stream, switching to the latest user export before the last day without a restart."""
    shop = Shop(spark, data_dir)
    messages = shop.click_topic().read(spark)
    is_before_last_day = arrived_before(
        get_latest_date(messages, "timestamp"), "timestamp"
    )

    work_dir = new_work_dir(spark, "profile_refresh")
    checkpoint = f"{work_dir}/checkpoint"
    topic = FolderTopic(CLICK_TOPIC, f"{work_dir}/{CLICK_TOPIC}")
    users = VersionedTable(spark, f"{work_dir}/users")
    enriched = VersionedTable(spark, f"{work_dir}/clicks_enriched", "processing_date")
    writer = to_enriched_table(
        as_clicks(decode_events(topic.subscribe(spark, checkpoint))), users, enriched
    )

    users.overwrite(shop.profiles())
    with running([start(spark, writer, "profile_refresh", checkpoint)]) as (query,):
        topic.publish(messages.filter(is_before_last_day))
        query.processAllAvailable()
        users.overwrite(read_users(spark, shop.restore_user_export()))
        topic.publish(messages.filter(~is_before_last_day))
        query.processAllAvailable()
    return enriched.read()


CLICKS_BY_PROFILE_VERSION_SQL = build_query("""
    SELECT c.user_id, event_id, event_time AS click_ts, value, processing_ts, processing_date,
           name, last_name, city, phone, profile_version
    FROM (SELECT *, if(processing_date < max(processing_date) OVER (), 1, 2) AS profile_version FROM topic_clicks) c
    LEFT JOIN (SELECT 1 AS profile_version, user_id, name, last_name, city, phone FROM user_profiles
               UNION ALL SELECT 2, user_id, name, last_name, city, phone FROM export_users)
    USING (profile_version, user_id)
""")


def stream_click_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop clicks within ten seconds of the user's last accepted click. Deduplication doesn't catch these."""
    replay = SingleBatchReplay(Shop(spark, data_dir), "accepted_clicks")
    table = CooldownTable(spark, replay.table_dir)
    replay.run(table.writer(replay.clicks()))
    return table.accepted()
