"""Next-day forecast of hourly event arrivals, for capacity planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import HOUR, period_start, utc_hour

_HOURS = range(24)


def forecast_hourly_arrivals(events: DataFrame, day: date) -> DataFrame:
    """Forecast each hour of ``day`` as the median count for that hour over earlier days with any arrivals.

    The median preserves daily seasonality and is robust to a one-off sale or outage. ``actual`` is the observed
    count on ``day`` itself, which the forecast never uses.
    """
    counts = (
        events.groupBy("processing_date", utc_hour("processing_ts").alias("hour"))
        .count()
        .groupBy("processing_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour", F.explode(F.lit(list(_HOURS))))
        .withColumn(
            "arrivals", F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0))
        )
    )
    arrival_date = F.col("processing_date")
    arrivals = F.col("arrivals")
    hour_start = period_start(
        F.unix_date(F.lit(day)).cast("bigint") * len(_HOURS) + F.col("hour"), HOUR
    )
    return counts.groupBy(hour_start.alias("hour_start")).agg(
        F.sum(F.when(arrival_date == day, arrivals).otherwise(0)).alias("actual"),
        F.coalesce(F.median(F.when(arrival_date < day, arrivals)), F.lit(0.0)).alias(
            "forecast"
        ),
    )
