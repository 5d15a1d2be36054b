"""Batch backfills of the streaming application's outputs over the full archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.attribute import attribute
from clicktrail.operators.deduplicate import keep_first
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import as_clicks
from clicktrail.operators.windows import flatten_window, window_totals
from clicktrail.plans.sql_inputs import (
    ATTRIBUTION_CONDITION,
    sliding_windows_sql,
    build_query,
)
from clicktrail.sources.shop import Shop


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join archived clicks to the stored user profiles, keeping every click."""
    shop = Shop(spark, data_dir)
    return enrich(as_clicks(shop.clicks()), shop.profiles())


ENRICHED_CLICKS_SQL = build_query("""
    SELECT user_id, event_id, event_time AS click_ts, value, processing_ts, processing_date,
           name, last_name, city, phone
    FROM clicks LEFT JOIN user_profiles USING (user_id)
""")


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each archived purchase to all clicks by the same user in the preceding minute."""
    shop = Shop(spark, data_dir)
    return attribute(shop.purchases(), shop.clicks())


ATTRIBUTED_PURCHASES_SQL = build_query(f"""
    SELECT p.event_id, p.user_id, p.value, c.event_id AS click_id, c.event_time AS click_time
    FROM purchases p LEFT JOIN clicks c ON {ATTRIBUTION_CONDITION}
""")


def purchase_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum all archived purchases per processing date and sliding ten-second window."""
    return flatten_window(window_totals(Shop(spark, data_dir).purchases()))


PURCHASE_WINDOW_TOTALS_SQL = build_query(f"""
    SELECT processing_date, window_start, window_end,
           count(*) AS purchases_cnt, sum(value)::BIGINT AS purchases_sum
    FROM {sliding_windows_sql("purchases")} GROUP BY ALL
""")


def deduplicate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived clicks by id, keeping the first delivery and breaking ties deterministically."""
    return as_clicks(keep_first(Shop(spark, data_dir).clicks()))


FIRST_CLICK_DELIVERIES_SQL = build_query("""
    SELECT event_id, event_time AS click_ts, user_id, value, processing_ts, processing_date FROM clicks
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY processing_ts, event_time, user_id, value) = 1
""")
