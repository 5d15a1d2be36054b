"""Alternative attribution models for archived purchases, and reports that compare them."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans.sql_inputs import ATTRIBUTION_CONDITION, build_query
from clicktrail.reports import attribution, decay, households
from clicktrail.sources.shop import Shop


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the latest click in the preceding minute, so revenue is counted once."""
    shop = Shop(spark, data_dir)
    return attribution.last_touch(shop.purchases(), shop.clicks())


LAST_TOUCH_SQL = build_query(f"""
    SELECT p.event_id, p.event_time AS purchase_ts, p.user_id, p.value,
           c.event_id AS click_id, c.event_time AS click_time,
           epoch_us(p.event_time) - epoch_us(c.event_time) AS wait_us
    FROM distinct_purchases p LEFT JOIN distinct_clicks c ON {ATTRIBUTION_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY c.event_time DESC, c.event_id) = 1
""")


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each click's credit under first-touch, last-touch and linear attribution."""
    shop = Shop(spark, data_dir)
    return attribution.credit_by_rule(shop.purchases(), shop.clicks())


CREDIT_BY_RULE_SQL = build_query(f"""
    SELECT click_id, click_time, user_id, count(*) AS purchases,
           sum(if(from_first = 1, worth, 0))::BIGINT AS first_credit,
           sum(if(from_last = 1, worth, 0))::BIGINT AS last_credit,
           sum(worth / touches) AS linear_credit
    FROM (SELECT c.event_id AS click_id, c.event_time AS click_time, c.user_id, coalesce(p.value, 0) AS worth,
                 count(*) OVER (PARTITION BY p) AS touches,
                 row_number() OVER (PARTITION BY p ORDER BY c.event_time, c.event_id) AS from_first,
                 row_number() OVER (PARTITION BY p ORDER BY c.event_time DESC, c.event_id) AS from_last
          FROM distinct_purchases p JOIN (SELECT DISTINCT event_id, event_time, user_id FROM clicks) c ON {ATTRIBUTION_CONDITION})
    GROUP BY click_id, click_time, user_id
""")


def exclusive_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases with each click credited at most once, e.g. for billing per converting click."""
    shop = Shop(spark, data_dir)
    return attribution.exclusive_touch(shop.purchases(), shop.clicks())


def attribution_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily revenue overcount in the published purchase-click pairs, and the part due to duplicate clicks."""
    shop = Shop(spark, data_dir)
    return attribution.compute_revenue_overcount(shop.purchases(), shop.clicks())


OVERCOUNT_SQL = build_query(f"""
    SELECT processing_date, count(*) AS purchases, sum(worth)::BIGINT AS revenue,
           sum(weight)::BIGINT AS attributed_rows, sum(worth * weight)::BIGINT AS attributed_revenue,
           sum(worth * clean_weight)::BIGINT AS clean_attributed_revenue
    FROM (SELECT processing_date, coalesce(value, 0) AS worth,
                 greatest(1, (SELECT count(*) FROM clicks c WHERE {ATTRIBUTION_CONDITION})) AS weight,
                 greatest(1, (SELECT count(*) FROM distinct_clicks c WHERE {ATTRIBUTION_CONDITION})) AS clean_weight
          FROM purchases p)
    GROUP BY processing_date
""")


def attribution_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attributed purchases, revenue and output size across attribution horizons from 10 seconds to a day."""
    shop = Shop(spark, data_dir)
    return attribution.compare_horizons(shop.purchases(), shop.clicks())


HORIZON_SWEEP_SQL = build_query("""
    SELECT horizon_seconds, count(matches) AS purchases, count(*) FILTER (matches > 0) AS attributed_purchases,
           coalesce(sum(value) FILTER (matches > 0), 0)::BIGINT AS attributed_revenue,
           coalesce(sum(matches), 0)::BIGINT AS pairs
    FROM unnest([10, 30, 60, 300, 3600, 86400]) AS horizons(horizon_seconds)
    LEFT JOIN LATERAL (
        SELECT value, (SELECT count(*) FROM distinct_clicks c
                       WHERE c.user_id = p.user_id AND c.event_time <= p.event_time
                         AND p.event_time < c.event_time + to_seconds(horizon_seconds)) AS matches
        FROM distinct_purchases p) ON true
    GROUP BY horizon_seconds
""")


def attribution_decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-decay attribution weights from the data, by click age in ten-second buckets."""
    shop = Shop(spark, data_dir)
    return decay.estimate_decay_weights(shop.purchases(), shop.clicks())


def conversion_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's conversion rate: the share of distinct clicks followed by a purchase within a minute."""
    shop = Shop(spark, data_dir)
    return attribution.city_conversion(shop.purchases(), shop.clicks(), shop.profiles())


CITY_CONVERSION_SQL = build_query(f"""
    SELECT city, count(*) AS clicks, count(*) FILTER (converted) AS converted_clicks,
           converted_clicks / count(*) AS conversion_rate
    FROM (SELECT user_id, EXISTS (FROM purchases p WHERE {ATTRIBUTION_CONDITION}) AS converted FROM distinct_clicks c)
    LEFT JOIN cities USING (user_id)
    GROUP BY city
""")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared phone numbers."""
    return households.assign_account_groups(Shop(spark, data_dir).profiles())


_GROUPS_CTE = """
    WITH RECURSIVE phones AS (
        SELECT DISTINCT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM user_profiles
        WHERE user_id IS NOT NULL AND digits NOT IN ('', '9990000000000')),
    reachable(user_id, other) AS (
        SELECT user_id, user_id FROM user_profiles WHERE user_id IS NOT NULL
        UNION
        SELECT r.user_id, b.user_id
        FROM reachable r JOIN phones a ON a.user_id = r.other JOIN phones b ON b.digits = a.digits),
    members AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id)
"""
ACCOUNT_GROUPS_SQL = build_query(f"{_GROUPS_CTE} SELECT * FROM members")


def linked_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the latest click from the buyer's account group in the preceding 24 hours."""
    shop = Shop(spark, data_dir)
    return households.group_last_touch(shop.purchases(), shop.clicks(), shop.profiles())


GROUP_LAST_TOUCH_SQL = build_query(f"""
    {_GROUPS_CTE},
    p AS (SELECT e.*, coalesce(group_id, user_id) AS home FROM distinct_purchases e LEFT JOIN members USING (user_id)),
    c AS (SELECT e.*, coalesce(group_id, user_id) AS home FROM distinct_clicks e LEFT JOIN members USING (user_id))
    SELECT p.event_id, p.event_time AS purchase_ts, p.user_id, p.value,
           c.event_id AS click_id, c.event_time AS click_time, c.user_id AS click_user_id, p.home AS group_id
    FROM p LEFT JOIN c
      ON p.home = c.home AND c.event_time <= p.event_time AND p.event_time < c.event_time + INTERVAL 24 HOUR
    WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY c.event_time DESC, c.user_id, c.event_id) = 1
""")
