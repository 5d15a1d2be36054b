"""Prediction of the probability that an existing user makes a purchase on a given day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import DAY
from clicktrail.models.fitting import Features, fit_classifier, probability
from clicktrail.operators.events import activity_aggregates, union_sources


def compute_daily_activity(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count clicks and purchases per user and processing date. These counts are the model's only input."""
    events = union_sources(clicks, purchases).filter(F.col("user_id").isNotNull())
    return (
        events.groupBy("user_id", "processing_date")
        .agg(*activity_aggregates())
        .drop("revenue")
    )


@dataclass(frozen=True)
class UserReturnModel:
    """A classifier on user recency and frequency features, stored at ``path``."""

    path: str

    def fit(self, activity: DataFrame, before: date, training_days: int = 7) -> None:
        """Train on the ``training_days`` days preceding ``before``, using features as of the start of each day."""
        days = [before - DAY * days_ago for days_ago in range(1, training_days + 1)]
        fit_classifier(
            _build_user_day_examples(activity, days),
            _build_features(),
            F.col("bought"),
            self.path,
        )

    def score(self, activity: DataFrame, day: date) -> DataFrame:
        """Return a ``probability`` for each user seen before ``day``, along with the ``bought`` label if known."""
        prediction = probability(activity.sparkSession, _build_features(), self.path)
        return _build_user_day_examples(activity, [day]).select(
            "user_id", "bought", prediction.alias("probability")
        )


def _build_user_day_examples(activity: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one row per day and previously seen user. Only the ``bought`` label uses that day's data."""
    age_days = F.datediff("day", "processing_date")
    is_prior_day = age_days > 0
    return (
        activity.withColumn("day", F.explode(F.lit(list(days))))
        .groupBy("user_id", "day")
        .agg(
            F.bool_or((age_days == 0) & (F.col("purchases") > 0)).alias("bought"),
            F.max(age_days).alias("days_known"),
            F.min(F.when(is_prior_day, age_days)).alias("days_away"),
            F.count_if(is_prior_day).alias("active_days"),
            F.count_if(is_prior_day & (F.col("purchases") > 0)).alias("buying_days"),
            F.sum(F.when(is_prior_day, F.col("clicks"))).alias("clicks"),
            F.sum(F.when(is_prior_day, F.col("purchases"))).alias("purchases"),
        )
        .filter(F.col("days_known") > 0)
    )


def _build_features() -> Features:
    # Daily rates use additive smoothing, which shrinks new users towards a typical rate.
    smoothed_days = F.col("days_known") + 2
    return {
        "log_active_share": F.log((F.col("active_days") + 1) / smoothed_days),
        "log_buying_share": F.log((F.col("buying_days") + 0.5) / smoothed_days),
        "log_clicks_per_day": F.log((F.col("clicks") + 5) / smoothed_days),
        "log_purchases_per_day": F.log((F.col("purchases") + 1) / smoothed_days),
        "log_days_away": F.log("days_away"),
        "newness": 1 / smoothed_days,
    }
