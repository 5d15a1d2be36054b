"""Attribution of purchases to the clicks that preceded them.

A click *matches* a purchase by the same user in the interval ``[click_time, click_time + horizon)``. Null
user IDs and null timestamps never match.

Joining on the user alone would compare all of a user's clicks with all of their purchases in one task,
so the join key also includes a time slice. Rows on one side are assigned to their own slice, and rows on the
other are replicated to every slice that their horizon overlaps. Each pair is thus compared exactly once, and a
hot user is spread over as many tasks as they have slices. A micro-batch spans only a slice or two, so
streams also take a :class:`Salting`. Existence checks do not generate pairs.

Streams need ``apply_watermark`` on both sides so that Spark can determine when to evict a row from state.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.time import (
    MICROSECOND,
    period_index,
    add_intervals,
    add_duration,
)
from clicktrail.operators.clock import (
    CLOCK_COLUMN,
    clock_window,
    from_clock_time,
    with_clock,
)
from clicktrail.operators.copies import (
    collapse_duplicates,
    repeat_rows,
    expand_duplicates,
)
from clicktrail.operators.deduplicate import drop_resends
from clicktrail.operators.events import IDENTITY_COLUMNS, filter_with_user_and_time
from clicktrail.operators.packed_join import join_packed
from clicktrail.operators.skew import Salting
from clicktrail.schemas import ATTRIBUTION_SCHEMA

# Wider slices replicate fewer rows but compare more non-matching pairs. A streaming join compares far more
# slowly than a batch join, and replicates only purchases, so its slices are narrower.
HORIZONS_PER_SLICE = 4
LIVE_SLICES_PER_HORIZON = 2

# A packed state entry is searched rather than compared pairwise, so its slice only has to fit in memory.
HORIZONS_PER_BUCKET = 120

# Each micro-batch of streaming join output is hashed into this many buckets per core, processed one at a time.
_BUCKETS_PER_CORE = 8


def attribute(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta = HORIZON,
    salting: Salting = Salting(),
    packed: bool = False,
) -> DataFrame:
    """Left-join purchases to their matching clicks, with null click columns for unmatched purchases.

    Every row carries the purchase's full value, and duplicates on either side multiply rows.

    In streaming mode, a match is emitted immediately, and an unmatched purchase once the watermark rules out a
    match. That never happens for a purchase with a null timestamp, so streams drop it. Batch inputs need no
    ``salting``.

    Use ``packed`` for streams with large micro-batches. The output is the same, but events are buffered in one
    state entry per slice and salt instead of one per event, so ``salting`` should have at least one salt per state
    partition. A micro-batch rewrites every entry that it touches. This setting must not change for the lifetime
    of a query's checkpoint.
    """
    if purchases.isStreaming:
        valid = purchases.filter(F.col(CLOCK_COLUMN).isNotNull()).select(
            "event_id", "user_id", "value", CLOCK_COLUMN
        )
        collapsed_clicks = collapse_duplicates(
            clicks.select("event_id", "user_id", CLOCK_COLUMN), "copies"
        )
        return _join_streams(
            collapse_duplicates(valid, "copies"),
            collapsed_clicks,
            horizon,
            salting,
            packed,
        )
    purchases = purchases.select(*IDENTITY_COLUMNS)
    # AQE can split a partition skewed by simultaneous clicks in an inner join, but not in an outer join.
    matched = _join_clicks(purchases, clicks, horizon)
    unmatched = _join_click_intervals(purchases, clicks, horizon, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *ATTRIBUTION_SCHEMA.names
    )


def attribute_without_resends(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta = HORIZON,
    salting: Salting = Salting(),
    packed: bool = False,
) -> DataFrame:
    """Deduplicate both streams, then join them as in :func:`attribute`."""
    one = F.lit(1).cast("long")
    purchases, clicks = (
        drop_resends(events).withColumn("copies", one) for events in (purchases, clicks)
    )
    return _join_streams(purchases, clicks, horizon, salting, packed)


def purchases_after_click(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta = HORIZON,
    salting: Salting = Salting(),
) -> DataFrame:
    """Return purchases with at least one matching click. Streaming output is delayed by up to one horizon."""
    return _join_click_intervals(purchases, clicks, horizon, "left_semi", salting)


def clicks_without_purchase(
    clicks: DataFrame,
    purchases: DataFrame,
    horizon: timedelta = HORIZON,
    salting: Salting = Salting(),
) -> DataFrame:
    """Emit streaming clicks with a non-null user and timestamp once they are certain to match no purchase.

    Time is divided into periods of one horizon. Each click joins to at most one aggregate row, which holds the
    user's last purchase time in the click's period and their first in the next.
    """
    event_time = F.col("event_time")
    clock = F.col(CLOCK_COLUMN)
    window_time = F.col("_closed")
    in_next_period = clock >= add_duration("window.start", horizon)
    purchase_windows = (
        purchases.select(clock_window(2 * horizon, horizon), "*")
        .withColumns(
            {
                "_last": F.when(~in_next_period, event_time),
                "_next": F.when(in_next_period, event_time),
            }
        )
        .groupBy("user_id", "window")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
        .select("user_id", "_last", "_next", F.window_time("window").alias("_closed"))
    )
    bounds = (
        add_duration(from_clock_time(window_time), MICROSECOND - 2 * horizon),
        add_duration(from_clock_time(window_time), -horizon),
    )
    in_period = (add_intervals(clock, horizon) <= window_time) & (
        window_time < add_intervals(clock, 2 * horizon)
    )
    valid_clicks = filter_with_user_and_time(
        collapse_duplicates(clicks.select(*IDENTITY_COLUMNS, CLOCK_COLUMN), "copies")
    )
    joined = _sliced_range_join(
        valid_clicks, purchase_windows, bounds, in_period, horizon, "left", salting
    )
    converted = (event_time <= F.col("_last")) | (
        add_duration("_next", -horizon) < event_time
    )
    return expand_duplicates(
        joined.filter(~converted.eqNullSafe(True)).select(*IDENTITY_COLUMNS, "copies"),
        "copies",
    )


def _join_streams(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta,
    salting: Salting,
    packed: bool,
) -> DataFrame:
    """Left-join two streams whose rows carry a duplicate count in ``copies``.

    Each click has one (slice, salt) key. Each purchase is replicated to every key that could hold a matching
    click, with the replica count in ``_places`` and the replica index in ``_place``.
    """
    clock = F.col(CLOCK_COLUMN)
    click_clock = F.col("_clicked")
    replica = F.col("_place")
    slice_width = (
        horizon * HORIZONS_PER_BUCKET
        if packed
        else max(horizon / LIVE_SLICES_PER_HORIZON, MICROSECOND)
    )
    has_user = F.col("user_id").isNotNull()
    slice_index = period_index(clock, slice_width)
    num_salts = salting.count()
    num_slices = (
        slice_index
        - period_index(add_duration(clock, MICROSECOND - horizon), slice_width)
        + 1
    )
    keyed_purchases = (
        purchases.withColumn(
            "_places", F.when(has_user, num_slices * num_salts).otherwise(1)
        )
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.col("_places") - 1)))
        .withColumn("_slice", slice_index - F.floor(replica / num_salts))
        # Purchases with a null user never match, so they can take any salt.
        .withColumn(
            "_salt",
            F.when(has_user, replica % num_salts)
            .otherwise(F.hash("event_id", CLOCK_COLUMN))
            .cast("int"),
        )
    )
    keyed_clicks = clicks.filter(has_user & clock.isNotNull()).select(
        "user_id",
        slice_index.alias("_slice"),
        salting.pick("event_id", CLOCK_COLUMN).alias("_salt"),
        F.col("event_id").alias("click_id"),
        clock.alias("_clicked"),
        F.col("copies").alias("click_copies"),
    )
    joined = (
        join_packed(keyed_purchases, keyed_clicks, horizon, salting.salts)
        if packed
        else _join_unpacked(keyed_purchases, keyed_clicks, horizon)
    )
    resolved = _resolve_unmatched(
        joined.select(
            *ATTRIBUTION_SCHEMA.names,
            "_at",
            "_places",
            "click_copies",
            "_place",
            "copies"
        )
    )
    attributed = resolved.withColumn(
        "click_time", from_clock_time(F.timestamp_micros("click_time"))
    )
    return repeat_rows(attributed, "copies", "click_copies").select(
        *ATTRIBUTION_SCHEMA.names
    )


def _join_unpacked(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta
) -> DataFrame:
    clock = F.col(CLOCK_COLUMN)
    click_clock = F.col("_clicked")
    same_keys = [
        purchases[key] == clicks[key] for key in ("user_id", "_slice", "_salt")
    ]
    joined = purchases.join(
        clicks,
        [*same_keys, click_clock <= clock, clock < add_intervals(click_clock, horizon)],
        "left",
    )
    micros_cols = {
        "click_time": F.unix_micros(click_clock),
        "_at": F.unix_micros(clock),
    }
    return joined.drop(clicks["user_id"]).withColumns(micros_cols)


def _resolve_unmatched(joined: DataFrame) -> DataFrame:
    """Pass matched rows through, and keep an unmatched purchase only if all of its replicas are unmatched.

    Replicas share a watermark and expire in the same micro-batch, so this step is stateless. Matched rows can
    far outnumber the input events, so they are never buffered in memory.
    """
    purchase_cols = joined.drop("_place", "copies").columns

    def resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unmatched_batches = []
        for batch in batches:
            is_matched = batch["click_time"].is_valid()
            unmatched_batches.append(batch.filter(pc.invert(is_matched)))
            yield batch.filter(is_matched).select([*purchase_cols, "copies"])
        unmatched = pa.Table.from_batches(unmatched_batches).group_by(
            purchase_cols, use_threads=False
        )
        unmatched = unmatched.aggregate(
            [("_place", "count_distinct"), ("copies", "sum")]
        )
        unmatched = unmatched.filter(
            pc.equal(unmatched["_place_count_distinct"], unmatched["_places"])
        )
        unmatched = unmatched.select(purchase_cols).append_column(
            "copies", pc.divide(unmatched["copies_sum"], unmatched["_places"])
        )
        yield from unmatched.to_batches()

    num_buckets = (
        _BUCKETS_PER_CORE * joined.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = joined.withColumn(
        "_lot", F.pmod(F.xxhash64(*purchase_cols), F.lit(num_buckets))
    ).groupBy("_lot")
    return bucketed.applyInArrow(
        resolve_bucket, ", ".join(map(" ".join, joined.drop("_place").dtypes))
    )


def _join_clicks(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta
) -> DataFrame:
    event_time = F.col("event_time")
    click_time = F.col("click_time")
    in_horizon = (click_time <= event_time) & (
        event_time < add_duration(click_time, horizon)
    )
    bounds = (click_time, add_duration(click_time, horizon - MICROSECOND))
    renamed_clicks = clicks.select(
        "user_id", event_time.alias("click_time"), F.col("event_id").alias("click_id")
    )
    return _sliced_range_join(
        purchases, renamed_clicks, bounds, in_horizon, horizon, "inner"
    )


def _join_click_intervals(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta,
    how: str,
    salting: Salting = Salting(),
) -> DataFrame:
    """Filter purchases by the time intervals in which they would match a click.

    All of a user's clicks within one horizon merge into a single contiguous interval. A purchase therefore joins
    to at most two intervals, and a hot user costs no more per purchase than any other.
    """
    event_time = F.col("event_time")
    clock = F.col(CLOCK_COLUMN)
    window_time = F.col("_closed")
    intervals = (
        with_clock(clicks)
        .groupBy("user_id", clock_window(horizon, horizon))
        .agg(
            F.min(event_time).alias("_from"),
            add_duration(F.max(event_time), horizon - MICROSECOND).alias("_to"),
        )
        .select("user_id", "_from", "_to", F.window_time("window").alias("_closed"))
    )
    bounds = (F.col("_from"), F.col("_to"))
    is_covered = event_time.between(*bounds)
    if purchases.isStreaming:
        # Logically redundant, but Spark needs this time constraint to bound state retention on both sides.
        is_covered &= (clock < add_intervals(window_time, horizon)) & (
            window_time < add_intervals(clock, horizon)
        )
    return _sliced_range_join(
        purchases, intervals, bounds, is_covered, horizon, how, salting
    )


def _sliced_range_join(
    left: DataFrame,
    right: DataFrame,
    bounds: tuple[Column, Column],
    condition: Column,
    horizon: timedelta,
    how: str,
    salting: Salting = Salting(),
) -> DataFrame:
    """Range-join on user and time slice. Each ``right`` row can only match event times within its ``bounds``."""
    slice_width = horizon * HORIZONS_PER_SLICE
    slices = F.when(
        F.col("user_id").isNotNull(),
        F.sequence(*[period_index(bound, slice_width) for bound in bounds]),
    )
    right = right.withColumn("_slice", F.explode(slices))
    if salting.users:
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salting.count() - 1))
        )
        condition &= salting.pick("event_id", "event_time") == F.col("_salt")
    # With plain equality, Spark would filter out null users before the watermark, which they must still advance.
    same_user = F.col("user_id").eqNullSafe(F.col("_other_user"))
    same_slice = period_index("event_time", slice_width) == F.col("_slice")
    return left.join(
        right.withColumnRenamed("user_id", "_other_user"),
        same_user & same_slice & condition,
        how,
    )
