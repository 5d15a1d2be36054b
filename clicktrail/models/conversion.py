"""Prediction of the probability that a click leads to a purchase within the attribution horizon.

Features come from the click's value and the user's history up to the previous day. Scoring is therefore a
stateless join against one row per user, which is cheap enough for streaming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.time import add_duration
from clicktrail.functions.values import null_if_out_of_range
from clicktrail.models.fitting import Features, fit_classifier, probability
from clicktrail.models.track_records import UserHistory
from clicktrail.operators.events import get_first_arrivals
from clicktrail.reports.attribution import with_conversion
from clicktrail.sources.files import scratch_dir, store


class ConversionModel:
    """A conversion classifier and its user history, saved together under ``path``."""

    def __init__(self, path: str):
        self.path = path
        self._records = UserHistory(f"{path}/user_records")

    def fit(self, clicks: DataFrame, purchases: DataFrame) -> None:
        """Train on each day's clicks joined with user history from earlier days, and save the model."""
        converted = F.col("converted")
        conditions = {
            "clicks": converted.isNotNull(),
            "conversions": converted,
            "purchases": converted.isNull(),
        }
        with scratch_dir(clicks.sparkSession, "labelled_clicks") as scratch:
            labelled = store(
                with_conversion(get_first_arrivals(clicks), purchases), scratch
            )
            events = labelled.unionByName(
                get_first_arrivals(purchases), allowMissingColumns=True
            )
            # A click's conversion label is only final at the end of its attribution horizon.
            known_at = F.when(
                conditions["clicks"], add_duration("event_time", HORIZON)
            ).otherwise(F.col("event_time"))
            self._records.write(
                events,
                {name: condition.cast("int") for name, condition in conditions.items()},
                known_at,
            )
            fit_classifier(
                self._records.before(labelled), _build_features(), converted, self.path
            )

    def score(self, clicks: DataFrame) -> DataFrame:
        """Add each click's conversion ``probability`` to a batch or streaming DataFrame."""
        conversion_prob = probability(clicks.sparkSession, _build_features(), self.path)
        return self._records.before(clicks).select(
            *clicks.columns, conversion_prob.alias("probability")
        )


def _build_features() -> Features:
    clicks = F.col("clicks")
    conversions = F.col("conversions")
    # Pseudocounts smooth the ratios towards typical values for users with little history.
    return {
        "log_worth": F.coalesce(F.log(null_if_out_of_range()), F.lit(0.0)),
        "lacks_worth": null_if_out_of_range().isNull(),
        "has_record": clicks + F.col("purchases") > 0,
        "log_clicks": F.log1p(clicks),
        "conversion_log_odds": F.log((conversions + 5) / (clicks - conversions + 15)),
        "log_purchases_per_click": F.log((F.col("purchases") + 2) / (clicks + 10)),
    }
