"""Whether a user did anything within a span of some moment, answered without sorting and without pairs.

Each event *covers* the moments whose span holds it: one stretch of time, as long as the span. With time cut
into periods of that same length, the stretch is the end of one period and the start of the next. So however
many events a user has, two numbers per period say what all of them cover.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import floor_div
from clicktrail.operators.events import filter_with_user_and_time
from clicktrail.operators.timeline import Span


@dataclass(frozen=True)
class Coverage:
    """The moments from which one of a user's ``events`` lies within ``span``."""

    events: DataFrame
    span: Span

    @property
    def period_us(self) -> int:
        """The length of a period."""
        return self.span.last - self.span.first + 1

    def periods(self) -> DataFrame:
        """Give, per user and numbered ``period``, the covered microseconds at its ``head`` and its ``tail``."""
        period, offset = self._locate(F.unix_micros("event_time") - self.span.last)
        own = F.struct(
            period.alias("period"),
            F.lit(0).alias("head"),
            (self.period_us - offset).alias("tail"),
        )
        following = F.struct(
            (period + 1).alias("period"), offset.alias("head"), F.lit(0).alias("tail")
        )
        return (
            filter_with_user_and_time(self.events)
            .select("user_id", F.inline(F.array(own, following)))
            # A join would add this filter by itself. With it everywhere, all uses of the periods share one shuffle.
            .filter(F.col("period").isNotNull())
            .groupBy("user_id", "period")
            .agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the column ``name``: whether the row's time is covered. It is false without a user or a time."""
        period, offset = self._locate(F.unix_micros("event_time"))
        is_covered = (offset < F.col("head")) | (
            offset >= self.period_us - F.col("tail")
        )
        # Rows without a time are scattered over made-up periods, in which their null offset matches nothing.
        return (
            rows.withColumn("period", F.coalesce(period, F.xxhash64(*rows.columns)))
            .join(self.periods(), ["user_id", "period"], "left")
            .select(*rows.columns, F.coalesce(is_covered, F.lit(False)).alias(name))
        )

    def _locate(self, at: Column) -> tuple[Column, Column]:
        return floor_div(at, self.period_us), F.pmod(at, F.lit(self.period_us))
