"""Uplift estimation: the incremental purchases caused by clicks, over the same users' baseline.

User activity level and time of day drive both clicks and purchases, so comparing clickers with non-clickers
overstates the effect. This module uses a self-controlled design, stratified by user and hour. Within a stratum,
time in the horizon after a click is *exposed* and the rest is unexposed. The purchase rate ratio between the
two is pooled across strata with the Mantel-Haenszel estimator.

The estimate is observational. Any confounder that makes a user both click and buy within the same minute is
attributed to the click, so the result is an upper bound that only an experiment can tighten.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.time import HOUR, floor_div, period_index
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.coverage import Coverage
from clicktrail.operators.enrich import with_city
from clicktrail.operators.events import deduplicate_events, filter_with_user_and_time
from clicktrail.operators.timeline import Span
from clicktrail.sources.files import materialize

# Prior weight, in purchases, used to shrink each city's estimate towards the global estimate.
SHRINKAGE = 50.0


def estimate_uplift_by_city(
    clicks: DataFrame,
    purchases: DataFrame,
    profiles: DataFrame,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Split each city's post-click purchases into baseline and incremental purchases.

    ``rate_ratio`` is the purchase rate right after a click relative to the baseline rate. The estimates are
    null if no user-hour has both a post-click purchase and unexposed time to compare it with.
    """
    sums = [
        F.sum(name).alias(name)
        for name in (
            "purchases",
            "purchases_after_click",
            "with_click",
            "without_click",
        )
    ]
    per_user = (
        _compute_user_hour_terms(clicks, purchases, horizon)
        .groupBy("user_id")
        .agg(*sums)
    )
    per_city = materialize(
        with_city(per_user, profiles)
        .groupBy("city")
        .agg(F.count("*").alias("users"), *sums)
    )

    global_share = F.lit(
        per_city.agg(F.try_divide(F.sum("without_click"), F.sum("with_click"))).first()[
            0
        ]
    )
    baseline_share = (F.col("without_click") + SHRINKAGE * global_share) / (
        F.col("with_click") + SHRINKAGE
    )
    after_click = F.col("purchases_after_click")
    return per_city.select(
        "city",
        "users",
        "purchases",
        after_click,
        F.try_divide(F.lit(1.0), baseline_share).alias("rate_ratio"),
        (after_click * baseline_share).alias("expected_anyway"),
        (after_click * (1 - baseline_share)).alias("caused_purchases"),
    )


def _compute_user_hour_terms(
    clicks: DataFrame, purchases: DataFrame, horizon: timedelta
) -> DataFrame:
    """Compute Mantel-Haenszel terms per user-hour: exposed purchases times unexposed time share, and vice versa."""
    periods_per_hour = max(2, HOUR // horizon)
    exposure = Coverage(clicks, Span.before(horizon))
    flagged_purchases = exposure.mark(
        deduplicate_events(filter_with_user_and_time(purchases)), "after_click"
    )
    exposed_share = F.least(
        (F.col("head") + F.col("tail")) / exposure.period_us, F.lit(1.0)
    )
    user_hours = (
        flagged_purchases.select(
            "user_id",
            period_index("event_time", horizon).alias("period"),
            "after_click",
        )
        .unionByName(
            exposure.periods().withColumn("exposed", exposed_share),
            allowMissingColumns=True,
        )
        .groupBy("user_id", floor_div(F.col("period"), periods_per_hour))
        .agg(
            F.count("after_click").alias("purchases"),
            F.count_if("after_click").alias("purchases_after_click"),
            (sum_or_zero("exposed") / periods_per_hour).alias("exposed"),
        )
    )
    after_click = F.col("purchases_after_click")
    exposed = F.col("exposed")
    return user_hours.withColumns(
        {
            "with_click": after_click * (1 - exposed),
            "without_click": (F.col("purchases") - after_click) * exposed,
        }
    )
