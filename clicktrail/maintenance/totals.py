"""Purchase aggregates that are updated incrementally, without reprocessing earlier purchases."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import utc_date
from clicktrail.operators.events import arrived_on
from clicktrail.operators.skew import MergeFunction
from clicktrail.operators.windows import flatten_window, window_totals
from clicktrail.session import cached
from clicktrail.sources.versioned import CommitMetadata, VersionedTable


class WindowTotals:
    """Purchase totals per sliding window that stay correct with arbitrarily late data.

    The table is partitioned by window date, so a load rewrites only the partitions that its purchases affect.
    """

    _SCHEMA = (
        "window_start timestamp, window_end timestamp, purchases_cnt bigint, purchases_sum bigint, "
        "loads int, last_load date, window_date date"
    )
    _MERGES = {
        "purchases_cnt": F.sum,
        "purchases_sum": F.sum,
        "loads": F.sum,
        "last_load": F.max,
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "window_date", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return each window's totals, the number of loads that contributed, and the latest load date."""
        return self.table.read().drop("window_date")

    def load(self, purchases: DataFrame, day: date) -> None:
        """Merge in the purchases that arrived on ``day``, unless that day is already loaded."""
        loaded_days = self.table.notes().get("loaded_days", [])
        if day.isoformat() in loaded_days:
            return
        new_totals = flatten_window(
            window_totals(purchases.filter(arrived_on(day)), by=[])
        ).withColumns(
            {
                "loads": F.lit(1),
                "last_load": F.lit(day),
                "window_date": utc_date("window_start"),
            }
        )
        with cached(new_totals):
            affected_dates = [
                row[0] for row in new_totals.select("window_date").distinct().collect()
            ]
            existing = self.table.read().filter(
                F.col("window_date").isin(affected_dates)
            )
            # The number of windows per date is bounded, so one shuffle can serve both the file layout and the merge.
            combined = existing.unionByName(new_totals).repartition("window_date")
            merged = _merge_totals(
                combined, ["window_date", "window_start", "window_end"], self._MERGES
            )
            self.table.replace_partitions(
                affected_dates, merged, {"loaded_days": [*loaded_days, day.isoformat()]}
            )


class UserTotals:
    """Lifetime purchase totals per user, with a write cost that scales with batch size rather than table size.

    Each batch appends per-user partial aggregates to tier 0, and these are merged on read. To limit read
    amplification, every ``writes_per_tier``-th write to a tier instead compacts that tier into the next one.
    """

    _SCHEMA = (
        "user_id bigint, purchases bigint, spend bigint, "
        "first_purchase_ts timestamp, last_purchase_ts timestamp, tier int"
    )
    _MERGES = {
        "purchases": F.sum,
        "spend": F.sum,
        "first_purchase_ts": F.min,
        "last_purchase_ts": F.max,
    }

    def __init__(self, spark: SparkSession, path: str, writes_per_tier: int = 8):
        if writes_per_tier < 2:
            raise ValueError("writes_per_tier must be at least 2")
        self.table = VersionedTable(spark, path, "tier", self._SCHEMA)
        self._writes_per_tier = writes_per_tier

    def read(self) -> DataFrame:
        """Return the merged totals, one row per user."""
        return _merge_totals(self.table.read().drop("tier"), ["user_id"], self._MERGES)

    def add(self, purchases: DataFrame, metadata: CommitMetadata) -> None:
        """Upsert user totals from purchases that haven't been counted yet."""
        next_version = self.table.version() + 1
        tier = next(
            tier
            for tier in count()
            if next_version % self._writes_per_tier ** (tier + 1)
        )
        full_tiers = self.table.read().filter(F.col("tier") < tier).drop("tier")
        increments = purchases.select(
            "user_id",
            F.lit(1),
            F.coalesce("value", F.lit(0)),
            "event_time",
            "event_time",
        )
        merged = _merge_totals(full_tiers.union(increments), ["user_id"], self._MERGES)
        self.table.replace_partitions(
            range(tier), merged.withColumn("tier", F.lit(tier)), metadata
        )


def _merge_totals(
    totals: DataFrame, keys: Sequence[str], merge_funcs: Mapping[str, MergeFunction]
) -> DataFrame:
    """Merge partial aggregates into one row per key, preserving column names and types."""
    merged = totals.groupBy(*keys).agg(
        *[merge(name).alias(name) for name, merge in merge_funcs.items()]
    )
    return merged.select(
        *[F.col(field.name).cast(field.dataType) for field in totals.schema]
    )
