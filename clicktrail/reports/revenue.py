"""Revenue by day, city and user. Events are deduplicated, and unknown users are grouped under a null city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import (
    MINUTE,
    floor_div,
    period_index,
    period_start,
    utc_date,
)
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.enrich import with_city
from clicktrail.operators.events import deduplicate_events


def rollup_by_day_and_city(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue by event date and city, with all subtotals.

    Each user has one city, so buyer counts are additive across cities. Pre-aggregating per user, both daily
    and overall, therefore avoids a distinct count at every grain.
    """
    day = F.col("purchase_date")
    user = F.col("user_id")
    city = F.col("city")
    per_user = (
        deduplicate_events(purchases.filter(F.col("event_time").isNotNull()))
        .withColumn("purchase_date", utc_date("event_time"))
        .groupingSets([[user, day], [user]], user, day)
        .agg(F.count("*").alias("purchases"), F.sum("value").alias("revenue"))
    )
    totals = (
        with_city(per_user, profiles)
        .groupingSets([[day, city], [day]], day, city)
        .agg(
            F.grouping(city).alias("all_cities"),
            F.sum("purchases").alias("purchases"),
            F.count(user).alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    by_city = F.col("all_cities") == 0
    grain = (
        F.when(day.isNotNull() & by_city, "date_city")
        .when(day.isNotNull(), "date")
        .when(by_city, "city")
        .otherwise("all")
    )
    return totals.select(
        grain.alias("grain"), day, city, "purchases", "buyers", "revenue"
    )


def top_spenders(
    purchases: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by spend in each city, breaking ties by user id.

    Spark applies the rank limit within each task before the shuffle, so a large city does not cause skew.
    """
    per_user = (
        deduplicate_events(purchases.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), sum_or_zero("value").alias("spend"))
    )
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("spend"), "user_id")
    )
    return (
        with_city(per_user, profiles)
        .select("city", rank.alias("place"), "user_id", "purchases", "spend")
        .filter(F.col("place") <= top_n)
    )


def minute_anomalies(purchases: DataFrame, baseline_minutes: int = 60) -> DataFrame:
    """Compute the z-score of each minute's revenue against a trailing baseline, counting empty minutes as 0.

    ``z_score`` is null if the baseline has zero variance.
    """
    per_minute = (
        deduplicate_events(purchases.filter(F.col("event_time").isNotNull()))
        .groupBy(period_index("event_time", MINUTE).alias("minute"))
        .agg(sum_or_zero("value").alias("revenue"))
    )
    # Assign each minute to its own time bucket and replicate it into the next one as lookback history.
    time_bucket = floor_div(F.col("minute"), baseline_minutes)
    baseline = (
        Window.partitionBy("stretch")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    rolling_stats = (
        per_minute.withColumn(
            "stretch", F.explode(F.array(time_bucket, time_bucket + 1))
        )
        .withColumns(
            {
                "busy": F.count("*").over(baseline) / baseline_minutes,
                "busy_mean": F.avg("revenue").over(baseline),
                "busy_variance": F.var_pop("revenue").over(baseline),
                "baseline_mean": F.coalesce(F.sum("revenue").over(baseline), F.lit(0))
                / baseline_minutes,
            }
        )
        .filter(F.col("stretch") == time_bucket)
    )
    # Total variance over active and empty minutes. Both terms are non-negative, avoiding catastrophic cancellation.
    active_ratio = F.col("busy")
    variance = (
        active_ratio * F.col("busy_variance")
        + active_ratio * (1 - active_ratio) * F.col("busy_mean") ** 2
    )
    return rolling_stats.select(
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        "revenue",
        "baseline_mean",
        F.try_divide(F.col("revenue") - F.col("baseline_mean"), F.sqrt(variance)).alias(
            "z_score"
        ),
    )
