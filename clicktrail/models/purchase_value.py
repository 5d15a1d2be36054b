"""Prediction of a purchase's value from the user's preceding clicks.

Features come from the last click, clicks in the last few minutes, and clicks on earlier days. Earlier
purchases add no signal, and excluding them prevents target leakage from duplicates of a purchase.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import MAX_VALID_VALUE, HORIZON, MIN_VALID_VALUE
from clicktrail.functions.time import MICROSECOND
from clicktrail.functions.values import is_in_valid_range
from clicktrail.models.fitting import Features, fit_regression, linear_predictor
from clicktrail.models.track_records import UserHistory
from clicktrail.operators.events import get_first_arrivals, filter_with_user_and_time
from clicktrail.operators.timeline import (
    LatestMeasure,
    Span,
    SumMeasure,
    with_fact_measures,
)

RECENT_CLICK_WINDOW = timedelta(minutes=5)


class PurchaseValueModel:
    """A regression on log purchase value, saved under ``path``. It predicts the median, not the mean."""

    def __init__(self, path: str):
        self.path = path
        self._records = UserHistory(f"{path}/user_records")

    def fit(self, clicks: DataFrame, purchases: DataFrame) -> None:
        """Train on deduplicated purchases whose value is in the valid range, and save the model."""
        clicks, purchases = (
            filter_with_user_and_time(events).filter(is_in_valid_range())
            for events in (clicks, purchases)
        )
        self._records.write(
            clicks, {"past_clicks": F.lit(1), "past_logs": F.log("value")}
        )

        examples = _with_recent_clicks(
            self._records.before(get_first_arrivals(purchases)), clicks
        )
        bounds = (math.log(MIN_VALID_VALUE), math.log(MAX_VALID_VALUE))
        fit_regression(examples, _build_features(), F.log("value"), bounds, self.path)

    def predict(self, purchases: DataFrame, clicks: DataFrame) -> DataFrame:
        """Add ``predicted_value`` to purchases, whether or not they have a value."""
        prediction = F.exp(
            linear_predictor(purchases.sparkSession, _build_features(), self.path)
        )
        clipped = F.least(
            F.greatest(prediction, F.lit(MIN_VALID_VALUE)), F.lit(MAX_VALID_VALUE)
        )
        enriched = _with_recent_clicks(
            self._records.before(purchases), clicks.filter(is_in_valid_range())
        )
        return enriched.select(*purchases.columns, clipped.alias("predicted_value"))


def _with_recent_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    mean_log_value = F.avg(F.log("value")).alias("level")
    clicks_by_time = clicks.groupBy("user_id", "event_time").agg(
        F.lit(1).alias("one"),
        mean_log_value,
        F.struct("event_time", mean_log_value).alias("click"),
    )
    recent_window = Span.before(RECENT_CLICK_WINDOW, at_least=MICROSECOND)
    measures = {
        "last_click": LatestMeasure(
            "click", Span.before(HORIZON, at_least=MICROSECOND)
        ),
        "recent_clicks": SumMeasure("one", recent_window),
        "recent_logs": SumMeasure("level", recent_window),
    }
    return with_fact_measures(purchases, clicks_by_time, measures)


def _build_features() -> Features:
    def smoothed_mean_features(name: str, count: Column, log_sum: Column) -> Features:
        """Return a mean that shrinks less as ``count`` grows, and a shrinkage term so the model can learn the prior."""
        return {
            f"{name}_level": log_sum / (count + 1),
            f"{name}_doubt": 1 / (count + 1),
        }

    base_features = {
        **smoothed_mean_features(
            "recent", F.col("recent_clicks"), F.col("recent_logs")
        ),
        **smoothed_mean_features("past", F.col("past_clicks"), F.col("past_logs")),
    }
    # Right after a click, users tend to buy what they clicked, so each feature gets an interaction term for that case.
    has_last_click = F.col("last_click").isNotNull().cast("double")
    return {
        **base_features,
        **{
            f"prompted_{name}": has_last_click * feature
            for name, feature in base_features.items()
        },
        "prompted": has_last_click,
        "last_click_level": F.coalesce("last_click.level", F.lit(0.0)),
    }
