"""Rolling and cumulative aggregates over user timelines, without range joins or single-task sorts.

A window partitioned by user creates a straggler task when one user has a large share of all events. These
operators split each timeline into blocks of a few minutes that are sorted independently:

* :func:`with_fact_measures` and :func:`with_rolling_measures` aggregate over a bounded span around each row.
  Blocks overlap by that span.
* :func:`accumulate` and :func:`measure_past` aggregate over the full history. Each block is seeded with the
  total of the preceding blocks.

Duplicate rows land in the same block, so callers should collapse them first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktrail.functions.time import floor_div, to_micros, micros_between, period_index
from clicktrail.operators.events import filter_with_user_and_time
from clicktrail.operators.skew import MergeFunction

BLOCK_DURATION = timedelta(minutes=5)

# Block width scales with the overlap, so that at most one in three events is replicated.
_SPANS_PER_BLOCK = 3


@dataclass(frozen=True)
class Span:
    """An inclusive time range, as microsecond offsets from a row's event time."""

    first: int
    last: int

    @classmethod
    def before(cls, horizon: timedelta, at_least: timedelta = timedelta(0)) -> "Span":
        """Return the lookback span from ``at_least`` (inclusive) to ``horizon`` (exclusive) before the row."""
        return cls(1 - to_micros(horizon), -to_micros(at_least))

    @classmethod
    def after(cls, horizon: timedelta) -> "Span":
        """Return the lookahead span from zero (inclusive) to ``horizon`` (exclusive) after the row."""
        return cls(0, to_micros(horizon) - 1)

    @classmethod
    def covering(cls, spans: Sequence["Span"]) -> "Span":
        """Return the smallest span that contains all ``spans`` and the row's event time."""
        return cls(
            min(0, *[span.first for span in spans]),
            max(0, *[span.last for span in spans]),
        )


def explode_into_blocks(events: DataFrame, span: Span) -> DataFrame:
    """Replicate each event into every block whose rows could have it within their ``span``.

    Windows over :func:`block_window` then share one shuffle. :func:`drop_overlap_rows` removes the replicas.
    """
    event_micros = F.col("_at")
    width = _block_width(span)
    block_ids = F.sequence(
        floor_div(event_micros - span.last, width),
        floor_div(event_micros - span.first, width),
    )
    return (
        filter_with_user_and_time(events)
        .withColumn("_at", F.unix_micros("event_time"))
        .withColumn("_block", F.explode(block_ids))
        .withColumn("_home", F.col("_block") == floor_div(event_micros, width))
    )


def block_window(*extra_keys: str) -> WindowSpec:
    """Return a window over :func:`explode_into_blocks` output, partitioned by user, block and ``extra_keys``."""
    return Window.partitionBy("user_id", "_block", *extra_keys)


def drop_overlap_rows(blocks: DataFrame) -> DataFrame:
    """Drop replicas, keeping each row only in its own block, which covers its full span."""
    return blocks.filter("_home").drop("_at", "_block", "_home")


def running_total(column: str, end_offset: int) -> Column:
    """Sum a column from the start of the block to ``end_offset`` microseconds after the row's event time."""
    return F.coalesce(F.sum(column).over(_cumulative_window(end_offset)), F.lit(0))


@dataclass(frozen=True)
class SumMeasure:
    """The sum of a column over the span, or 0 if the span is empty."""

    column: str
    span: Span

    def over_block(self) -> Column:
        """Subtract two running sums, since Spark would recompute a sliding frame for every row."""
        return running_total(self.column, self.span.last) - running_total(
            self.column, self.span.first - 1
        )


@dataclass(frozen=True)
class LatestMeasure:
    """The latest value of a struct column in the span, or null if none. Its first field must be ``event_time``."""

    column: str
    span: Span

    def over_block(self) -> Column:
        """Take the maximum struct up to the end of the span, or null if it precedes the start."""
        latest = F.max(self.column).over(_cumulative_window(self.span.last))
        return F.when(
            F.unix_micros(latest["event_time"]) >= F.col("_at") + self.span.first,
            latest,
        )


Measures = Mapping[str, SumMeasure | LatestMeasure]


def with_rolling_measures(events: DataFrame, measures: Measures) -> DataFrame:
    """Add rolling measures over each user's events. Events with a null user or event time are dropped."""
    return _compute_measures(
        explode_into_blocks(events, _covering_span(measures)), measures
    )


def with_fact_measures(
    rows: DataFrame, facts: DataFrame, measures: Measures
) -> DataFrame:
    """Add measures over the same user's facts around each row's event time. Measured columns come from ``facts``.

    The cost is that of sorting rows and facts, regardless of how densely they cluster in time. Rows with a
    null user or event time are kept but match no facts.
    """
    span = _covering_span(measures)
    measure_columns = sorted({measure.column for measure in measures.values()})
    fact_blocks = explode_into_blocks(
        facts.select("user_id", "event_time", *measure_columns), span
    ).drop("_home")
    event_micros = F.unix_micros("event_time")
    # Rows with a null event time have no block, so distribute them by hash to avoid skew.
    block_id = F.coalesce(
        floor_div(event_micros, _block_width(span)), F.xxhash64(*rows.columns)
    )
    query_rows = rows.withColumns(
        {"_at": event_micros, "_block": block_id, "_home": F.lit(True)}
    )
    return _compute_measures(
        query_rows.unionByName(fact_blocks, allowMissingColumns=True), measures
    ).select(*rows.columns, *measures)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, tuple[MergeFunction, Column]],
    include_own: bool = True,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order``, like a window with an unbounded preceding frame.

    ``block`` must be non-decreasing along ``order``. The per-key sort covers only one summary row per block,
    which then seeds that block with the totals of the preceding blocks.
    """
    inputs = rows.withColumns(
        {"_block": block, **{name: value for name, (_, value) in totals.items()}}
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: merge(name).over(window) for name, (merge, _) in totals.items()}

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        inputs.groupBy(*keys, "_block")
        .agg(*[merge(name).alias(name) for name, (merge, _) in totals.items()])
        .withColumns({**aggregate_over(preceding_blocks), "_entry": F.lit(False)})
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_entry", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    seeded = inputs.withColumn("_entry", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        seeded.withColumns(aggregate_over(running_window))
        .filter("_entry")
        .select(*rows.columns, *totals)
    )


def measure_past(
    rows: DataFrame,
    facts: DataFrame,
    totals: Mapping[str, tuple[MergeFunction, Column]],
    key: str = "user_id",
) -> DataFrame:
    """Add aggregates over facts with the same key as of each row's event time, or null if there are none.

    Rows must have a non-null key and event time.
    """
    fact_values = facts.dropna(subset=[key, "event_time"]).select(
        key,
        "event_time",
        F.lit(False).alias("_asks"),
        *[x.alias(f"_{name}") for name, (_, x) in totals.items()],
    )
    running_totals = accumulate(
        rows.withColumn("_asks", F.lit(True)).unionByName(
            fact_values, allowMissingColumns=True
        ),
        keys=[key],
        block=period_index("event_time", BLOCK_DURATION),
        order=["event_time", "_asks"],
        totals={
            name: (merge, F.col(f"_{name}")) for name, (merge, _) in totals.items()
        },
    )
    return running_totals.filter("_asks").select(*rows.columns, *totals)


def is_within(start_time: Column | str, horizon: timedelta) -> Column:
    """Return whether the row's ``event_time`` is less than ``horizon`` after ``start_time``."""
    return micros_between(start_time, "event_time") < to_micros(horizon)


def _covering_span(measures: Measures) -> Span:
    return Span.covering([measure.span for measure in measures.values()])


def _block_width(span: Span) -> int:
    return max(to_micros(BLOCK_DURATION), _SPANS_PER_BLOCK * (span.last - span.first))


def _cumulative_window(end_offset: int) -> WindowSpec:
    return (
        block_window()
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, end_offset)
    )


def _compute_measures(blocks: DataFrame, measures: Measures) -> DataFrame:
    return drop_overlap_rows(
        blocks.withColumns(
            {name: measure.over_block() for name, measure in measures.items()}
        )
    )
