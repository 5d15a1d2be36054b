"""Point-in-time features from each user's activity on previous days."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import DAY, period_index
from clicktrail.operators.skew import look_up


@dataclass(frozen=True)
class UserHistory:
    """Totals per user and UTC event date, stored in the directory ``path`` as one row per user.

    A row's features use only the days before its event date. This prevents leakage from anything at or after
    its event time, however late the row arrives.
    """

    path: str

    def write(
        self,
        events: DataFrame,
        metrics: Mapping[str, Column],
        known_at: Column | str = "event_time",
    ) -> None:
        """Write daily sums of ``metrics``, dated by ``known_at``. An event's values must be final by that time."""
        daily_totals = events.groupBy(
            "user_id", period_index(known_at, DAY).alias("day")
        ).agg(
            *[
                F.coalesce(F.sum(value), F.lit(0)).cast("double").alias(name)
                for name, value in metrics.items()
            ]
        )
        history = F.sort_array(F.collect_list(F.struct("day", *metrics)))
        daily_totals.groupBy("user_id").agg(history.alias("record")).write.parquet(
            self.path
        )

    def before(self, events: DataFrame) -> DataFrame:
        """Enrich batch or streaming events with the user's totals over previous days, defaulting to 0."""
        history = events.sparkSession.read.parquet(self.path)
        _, *metrics = history.schema["record"].dataType.elementType.names
        prior_days = F.filter(
            "record", lambda entry: entry["day"] < period_index("event_time", DAY)
        )
        sums = {
            name: F.aggregate(prior_days[name], F.lit(0.0), lambda acc, x: acc + x)
            for name in metrics
        }
        feature_cols = [
            F.coalesce(total, F.lit(0.0)).alias(name) for name, total in sums.items()
        ]
        return look_up(events, history, ["user_id"]).select(
            *events.columns, *feature_cols
        )
