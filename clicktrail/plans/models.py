"""Model jobs over the archive. Predictive models train on all but the last day, which is held out for evaluation.

The reference SQL covers the observed columns, not the estimated ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.models.automation import (
    compute_click_behaviour,
    fit_baselines,
    score_accounts,
)
from clicktrail.models.conversion import ConversionModel
from clicktrail.models.forecast import forecast_hourly_arrivals
from clicktrail.models.purchase_value import PurchaseValueModel
from clicktrail.models.segments import SegmentModel, compute_user_features
from clicktrail.models.uplift import estimate_uplift_by_city
from clicktrail.models.user_return import UserReturnModel, compute_daily_activity
from clicktrail.operators.copies import apply_per_distinct_row
from clicktrail.operators.events import (
    IDENTITY_COLUMNS,
    arrived_before,
    as_clicks,
    as_purchases,
    union_sources,
    get_latest_date,
    filter_with_user_and_time,
)
from clicktrail.plans.sql_inputs import ATTRIBUTION_CONDITION, build_query
from clicktrail.reports.attribution import with_conversion
from clicktrail.sources.files import materialize, new_work_dir
from clicktrail.sources.shop import Shop
from clicktrail.streaming.runner import drain_to_table

_LAST_DAY = "(SELECT max(processing_date) FROM both_archives)"
_IS_SCORED = (
    f"processing_date = {_LAST_DAY} AND user_id IS NOT NULL AND event_time IS NOT NULL"
)


def _get_last_day(shop: Shop) -> date:
    return get_latest_date(union_sources(shop.clicks(), shop.purchases()))


def click_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict conversion within a minute, and score the last day's clicks as a stream."""
    shop = Shop(spark, data_dir)
    is_training = arrived_before(_get_last_day(shop))
    model = ConversionModel(new_work_dir(spark, "conversion_model"))
    model.fit(shop.clicks().filter(is_training), shop.purchases().filter(is_training))

    click_stream = filter_with_user_and_time(
        shop.click_archive_stream().filter(~is_training)
    ).select(*IDENTITY_COLUMNS)
    scored = drain_to_table(model.score(click_stream), "scored_clicks")
    labelled = apply_per_distinct_row(
        scored, lambda clicks: with_conversion(clicks, shop.purchases())
    )
    return as_clicks(
        labelled.select("event_id", "event_time", "user_id", "converted", "probability")
    )


LAST_DAY_CONVERSIONS_SQL = build_query(f"""
    SELECT event_id, event_time AS click_ts, user_id, EXISTS (FROM purchases p WHERE {ATTRIBUTION_CONDITION}) AS converted
    FROM clicks c WHERE {_IS_SCORED}
""")


def purchase_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last day's purchase values from earlier clicks, which also imputes missing values."""
    shop = Shop(spark, data_dir)
    clicks = shop.clicks()
    purchases = shop.purchases()
    is_training = arrived_before(_get_last_day(shop))
    model = PurchaseValueModel(new_work_dir(spark, "value_model"))
    model.fit(clicks.filter(is_training), purchases.filter(is_training))

    holdout = filter_with_user_and_time(purchases.filter(~is_training)).select(
        *IDENTITY_COLUMNS
    )
    return as_purchases(
        apply_per_distinct_row(holdout, lambda df: model.predict(df, clicks))
    )


LAST_DAY_PURCHASES_SQL = build_query(f"""
    SELECT event_id, event_time AS purchase_ts, user_id, value FROM purchases WHERE {_IS_SCORED}
""")

# Constant baseline that the model must outperform.
EARLIER_MEDIAN_VALUE_SQL = build_query(f"""
    SELECT median(value) FROM purchases WHERE value BETWEEN 1 AND 1000 AND processing_date < {_LAST_DAY}
""")


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which previously seen users make a purchase on the last day."""
    shop = Shop(spark, data_dir)
    last_day = _get_last_day(shop)
    activity = materialize(compute_daily_activity(shop.clicks(), shop.purchases()))
    model = UserReturnModel(new_work_dir(spark, "return_model"))
    model.fit(activity.filter(F.col("processing_date") < last_day), before=last_day)
    return model.score(activity, last_day)


RETURNING_BUYERS_SQL = build_query(f"""
    SELECT user_id, bool_or(source = 'purchases' AND processing_date = {_LAST_DAY}) AS bought
    FROM both_archives WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(processing_date) < {_LAST_DAY}
""")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by click and purchase behaviour."""
    shop = Shop(spark, data_dir)
    features = materialize(compute_user_features(shop.clicks(), shop.purchases()))
    model = SegmentModel(new_work_dir(spark, "segment_model"))
    model.fit(features)
    return model.assign(features)


USER_HABITS_SQL = build_query("""
    SELECT user_id, count(*) FILTER (source = 'clicks') AS clicks, count(*) FILTER (source = 'purchases') AS purchases,
           coalesce(sum(value) FILTER (source = 'purchases' AND value BETWEEN 1 AND 1000), 0)::BIGINT AS spend
    FROM (SELECT DISTINCT source, event_id, event_time, user_id, value FROM both_archives)
    WHERE user_id IS NOT NULL GROUP BY user_id
""")


def purchase_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly purchase arrivals from earlier days, and return them with the actuals."""
    purchases = Shop(spark, data_dir).purchases()
    return forecast_hourly_arrivals(purchases, get_latest_date(purchases))


# Constant baseline that the hourly forecast must outperform.
EARLIER_HOURLY_MEAN_SQL = build_query("""
    SELECT count(*) / 24 / count(DISTINCT processing_date) FROM purchases
    WHERE processing_date < (SELECT max(processing_date) FROM purchases)
""")


def click_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental purchases caused by clicks per city, relative to the same users' baseline."""
    shop = Shop(spark, data_dir)
    return estimate_uplift_by_city(shop.clicks(), shop.purchases(), shop.profiles())


PURCHASES_AFTER_CLICK_SQL = build_query(f"""
    SELECT city, count(*) AS purchases,
           count(*) FILTER (EXISTS (FROM clicks c WHERE {ATTRIBUTION_CONDITION})) AS purchases_after_click
    FROM distinct_purchases p LEFT JOIN cities USING (user_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY city
""")


def bot_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for each account from its click timing, click volume and lack of purchases."""
    shop = Shop(spark, data_dir)
    behaviour = materialize(compute_click_behaviour(shop.clicks(), shop.purchases()))
    return score_accounts(behaviour, fit_baselines(behaviour))
