"""Joins and aggregations that handle data skew."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate that can be applied to its own partial results: F.sum, F.min or F.max.
MergeFunction = Callable[[Column | str], Column]

# Number of salt buckets per hot key.
NUM_SALTS = 1024

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_MAX_HOT_KEYS = 500


@dataclass(frozen=True)
class Salting:
    """Salting configuration for a stream join: rows of ``users`` are spread across ``salts`` buckets.

    It determines the state keys, so it must not change for the lifetime of a query's checkpoint.
    """

    users: Sequence[int] = ()
    salts: int = 1

    def count(self) -> Column:
        """Return the number of salts for the row's user."""
        return F.when(F.col("user_id").isin(list(self.users)), self.salts).otherwise(1)

    def pick(self, *salt_columns: str) -> Column:
        """Select one of the user's salts by hashing ``salt_columns``."""
        return F.pmod(F.hash(*salt_columns), self.count())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, key: str, one_in: int = _MAX_HOT_KEYS) -> list[int]:
    """Find integer keys that make up at least ``1 / one_in`` of the non-null values, using a fixed-size sketch."""
    top_k = F.call_function(
        "approx_top_k", F.col(key), F.lit(_MAX_HOT_KEYS), F.lit(20 * _MAX_HOT_KEYS)
    )
    key_counts, total = (
        df.filter(F.col(key).isNotNull()).agg(top_k, F.count("*")).first()
    )
    return [value for value, count in key_counts or [] if count * one_in >= total]


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    hot_keys: Sequence[int] | None = None,
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Left-join ``df`` to a stored lookup table, handling skew in the first join key, which must be an integer.

    A small enough lookup table is broadcast. Otherwise rows with a hot or null key are salted with their
    input partition id, which splits even identical rows and is stable across task retries, and the lookup
    rows for hot keys are replicated to every salt.

    Hot keys are detected automatically unless provided, but detection isn't possible on a stream. If a stream has
    ``hot_keys``, the lookup table is shuffled once and cached for all micro-batches. If not, every batch shuffles
    both sides so that adaptive query execution can split skewed partitions. Closing ``cleanup`` releases the cache.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, "left")
    skew_key = on[0]
    join_keys = [*on, "_salt"]
    should_cache = df.isStreaming and hot_keys is not None
    if hot_keys is None:
        hot_keys = [] if df.isStreaming else find_hot_keys(df, skew_key)
    is_hot = F.col(skew_key).isin(list(hot_keys))
    salt = F.when(
        is_hot | F.col(skew_key).isNull(), F.spark_partition_id() % NUM_SALTS
    ).otherwise(0)
    lookup = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))),
    )
    if should_cache:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lookup = (
            lookup.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        if cleanup is not None:
            cleanup.callback(lookup.unpersist)
    return df.withColumn("_salt", salt).join(lookup, join_keys, "left").drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    totals: Mapping[str, tuple[MergeFunction, Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    A window would send each group to a single task. Instead, groups are salted by a hash of ``salt_columns``,
    at most ``NUM_SALTS`` partial aggregates are merged, and the totals are joined back on group and salt. This
    adds no overhead for small groups, since totals are replicated only to non-empty salt buckets.
    """
    # Wrap the keys in a struct to make the join null-safe, consistent with groupBy.
    salted = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_salt": F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS)),
        }
    )
    salted_keys = ["_group", "_salt"]
    partials = salted.groupBy(*salted_keys).agg(
        *[merge(value).alias(name) for name, (merge, value) in totals.items()]
    )
    group_window = Window.partitionBy("_group")
    group_totals = partials.withColumns(
        {name: merge(name).over(group_window) for name, (merge, _) in totals.items()}
    )
    return salted.join(group_totals, salted_keys).select(*df.columns, *totals)
