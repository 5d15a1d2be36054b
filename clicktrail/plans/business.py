"""Revenue and audience reports over the archive."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans.sql_inputs import sessionize_sql, build_query
from clicktrail.reports import audience, revenue
from clicktrail.sources.shop import Shop


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, buyers and revenue by day and city, with all subtotals."""
    shop = Shop(spark, data_dir)
    return revenue.rollup_by_day_and_city(shop.purchases(), shop.profiles())


REVENUE_BY_DAY_AND_CITY_SQL = build_query("""
    SELECT ['date_city', 'date', 'city', 'all'][grouping(purchase_date, city) + 1] AS grain, purchase_date, city,
           count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(value), 0)::BIGINT AS revenue
    FROM (SELECT *, event_time::DATE AS purchase_date FROM distinct_purchases WHERE event_time IS NOT NULL)
    LEFT JOIN cities USING (user_id)
    GROUP BY CUBE (purchase_date, city) HAVING count(*) > 0
""")


def top_spenders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten spenders in each city."""
    shop = Shop(spark, data_dir)
    return revenue.top_spenders(shop.purchases(), shop.profiles())


TOP_SPENDERS_SQL = build_query("""
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY spend DESC, user_id)::INTEGER AS place,
           user_id, purchases, spend
    FROM (SELECT user_id, count(*) AS purchases, coalesce(sum(value), 0)::BIGINT AS spend
          FROM distinct_purchases WHERE user_id IS NOT NULL GROUP BY user_id)
    LEFT JOIN cities USING (user_id)
    QUALIFY place <= 10
""")


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each minute's revenue against the preceding hour, to detect spikes and outliers."""
    return revenue.minute_anomalies(Shop(spark, data_dir).purchases())


MINUTE_ANOMALIES_SQL = build_query("""
    WITH minutes AS (
        SELECT date_trunc('minute', event_time) AS minute_start, coalesce(sum(value), 0)::BIGINT AS revenue
        FROM distinct_purchases WHERE event_time IS NOT NULL GROUP BY ALL)
    SELECT m.minute_start, m.revenue, avg(coalesce(b.revenue, 0)) AS baseline_mean,
           (m.revenue - baseline_mean) / nullif(stddev_pop(coalesce(b.revenue, 0)), 0) AS z_score
    FROM (SELECT *, minute_start - to_minutes(unnest(generate_series(1, 60))) AS earlier FROM minutes) m
    LEFT JOIN minutes b ON b.minute_start = m.earlier
    GROUP BY m.minute_start, m.revenue
""")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel stage: click, purchase and repeat purchase."""
    shop = Shop(spark, data_dir)
    return audience.visit_funnel(shop.clicks(), shop.purchases())


VISIT_FUNNEL_SQL = build_query(f"""
    WITH events AS (SELECT DISTINCT source, event_id, event_time, user_id, value FROM both_archives)
    SELECT session_start::DATE AS session_date, count(*) AS sessions, count(first_click) AS with_click,
           count(*) FILTER (bought >= 1) AS with_purchase, count(*) FILTER (bought >= 2) AS with_repeat
    FROM (SELECT user_id, session_start, first_click,
                 count(*) FILTER (source = 'purchases' AND event_time >= first_click) AS bought
          FROM (SELECT *, min(event_time) FILTER (source = 'clicks')
                          OVER (PARTITION BY user_id, session_start) AS first_click
                FROM {sessionize_sql("events")})
          GROUP BY user_id, session_start, first_click)
    GROUP BY session_date
""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention and buyer counts for user cohorts defined by first-seen date."""
    shop = Shop(spark, data_dir)
    return audience.retention_by_cohort(shop.clicks(), shop.purchases())


RETENTION_BY_COHORT_SQL = build_query("""
    WITH cohorts AS (
        SELECT user_id, min(processing_date) AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
        FROM both_archives WHERE user_id IS NOT NULL GROUP BY user_id)
    SELECT cohort_date, (processing_date - cohort_date)::INTEGER AS day_offset, cohort_size,
           count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (source = 'purchases') AS buyers,
           active_users / cohort_size AS retention
    FROM both_archives JOIN cohorts USING (user_id)
    GROUP BY cohort_date, day_offset, cohort_size
""")


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of users who have purchased, by hours since first seen (Kaplan-Meier)."""
    shop = Shop(spark, data_dir)
    return audience.first_purchase_curve(shop.clicks(), shop.purchases())


FIRST_PURCHASE_CURVE_SQL = build_query("""
    WITH users AS (
        SELECT min(processing_ts) FILTER (source = 'purchases') AS bought,
               (epoch_us(coalesce(bought, any_value(archive_end))) - epoch_us(min(processing_ts))) // 3600000000 AS hour
        FROM (SELECT *, max(processing_ts) OVER () AS archive_end FROM both_archives)
        WHERE user_id IS NOT NULL GROUP BY user_id)
    SELECT *, 1 - product(1 - new_buyers / waiting) OVER (ORDER BY hour) AS bought_share
    FROM (SELECT hour, (SELECT count(*) FROM users WHERE hour >= u.hour) AS waiting, count(bought) AS new_buyers
          FROM users u GROUP BY hour)
""")
