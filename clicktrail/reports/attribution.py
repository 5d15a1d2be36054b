"""Attribution rules that count revenue once, and a report of overcounting in the published pairs.

These reports avoid generating click-purchase pairs, whose number grows quadratically with a user's activity.
They aggregate over each user's timeline instead. Duplicate events count once unless stated otherwise.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.time import SECOND, micros_between, add_duration
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.coverage import Coverage
from clicktrail.operators.enrich import with_city
from clicktrail.operators.events import (
    IDENTITY_COLUMNS,
    as_purchases,
    union_sources,
    deduplicate_events,
    is_click,
    is_purchase,
    filter_with_user_and_time,
    filter_missing_user_or_time,
)
from clicktrail.operators.sweep import aggregate_scenarios
from clicktrail.operators.timeline import (
    LatestMeasure,
    Span,
    SumMeasure,
    block_window,
    drop_overlap_rows,
    is_within,
    with_fact_measures,
    measure_past,
    explode_into_blocks,
    running_total,
)
from clicktrail.session import small_tasks
from clicktrail.sources.files import materialize

CANDIDATE_HORIZONS = tuple(
    timedelta(seconds=seconds) for seconds in (10, 30, 60, 300, 3600, 86400)
)


def last_touch(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Attribute each purchase to its latest matching click, breaking ties by the lowest click id."""
    click = F.struct("event_time", F.min("event_id").alias("event_id"))
    candidate_clicks = clicks.groupBy("user_id", "event_time").agg(click.alias("click"))
    attributed = with_fact_measures(
        deduplicate_events(purchases),
        candidate_clicks,
        {"taken": LatestMeasure("click", Span.before(horizon))},
    )
    return _select_attribution_columns(attributed).withColumn(
        "wait_us", micros_between("click_time", "purchase_ts")
    )


def exclusive_touch(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Attribute each purchase to the latest matching click not already attributed to an earlier purchase.

    To avoid sequential processing, this is modelled as a stack: clicks push and purchases pop. If the popped
    click has expired, so have all clicks below it, including for later purchases. A running sum gives each
    event's stack level, and pushes and pops alternate within a level. The popped click depends only on the
    events since its push, so a lookback of one horizon is enough.
    """
    event_order = [
        "event_time",
        is_purchase(),
        # Push simultaneous clicks in reverse tie-break order so that the preferred click ends up on top.
        *[
            F.when(is_click(), F.col(name)).desc_nulls_first()
            for name in ("event_id", "value")
        ],
        *[F.asc_nulls_last(name) for name in ("event_id", "value")],
    ]
    running_window = (
        block_window()
        .orderBy(*event_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack_depth = F.sum(F.when(is_click(), 1).otherwise(-1)).over(running_window)
    pushed_click = F.when(is_click(), F.struct("event_time", "event_id"))
    matched_events = (
        explode_into_blocks(
            union_sources(deduplicate_events(clicks), deduplicate_events(purchases)),
            Span.before(horizon),
        )
        .withColumn("level", stack_depth + is_purchase().cast("int"))
        .withColumn(
            "popped",
            F.lag(pushed_click).over(block_window("level").orderBy(*event_order)),
        )
        .withColumn(
            "taken", F.when(is_within("popped.event_time", horizon), F.col("popped"))
        )
    )
    attributed = _select_attribution_columns(
        drop_overlap_rows(matched_events).filter(is_purchase())
    )
    return attributed.unionByName(
        as_purchases(deduplicate_events(filter_missing_user_or_time(purchases))),
        allowMissingColumns=True,
    )


def _select_attribution_columns(purchases: DataFrame) -> DataFrame:
    click_columns = [
        F.col("taken.event_id").alias("click_id"),
        F.col("taken.event_time").alias("click_time"),
    ]
    return as_purchases(purchases.select(*IDENTITY_COLUMNS, *click_columns))


def credit_by_rule(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Compute each converting click's credit under first-touch, last-touch and linear attribution.

    A click matches a contiguous range of its user's purchases, bounded by the running totals ``before`` and
    ``through``. It gets first-touch credit for the purchases in that range that the previous click doesn't
    match, and last-touch credit for those that the next click doesn't match.
    """
    lookback = Span.before(horizon)
    lookahead = Span.after(horizon)
    distinct_clicks = (
        clicks.select("event_id", "event_time", "user_id")
        .distinct()
        .withColumn("click", F.lit(1))
    )
    distinct_purchases = (
        deduplicate_events(purchases).drop("event_id").withColumn("sale", F.lit(1))
    )
    value = F.col("value")
    click_count = F.col("sharers")

    def running_totals_at(offset: int) -> Column:
        return F.struct(
            running_total("sale", offset).alias("sales"),
            running_total("value", offset).alias("revenue"),
        )

    def revenue_between(start: Column, end: Column) -> Column:
        return end["revenue"] - start["revenue"]

    converting_clicks = (
        explode_into_blocks(
            distinct_clicks.unionByName(distinct_purchases, allowMissingColumns=True),
            Span.covering([lookback, lookahead]),
        )
        .withColumn(
            "sharers", F.greatest(SumMeasure("click", lookback).over_block(), F.lit(1))
        )
        # Sum the integer parts exactly so that an outlier can't cause precision loss in later credits.
        .withColumns(
            {
                "whole": F.call_function("div", value, click_count),
                "fraction": value % click_count / click_count,
            }
        )
        .withColumns(
            {
                "purchases": SumMeasure("sale", lookahead).over_block(),
                "linear_credit": SumMeasure("whole", lookahead).over_block()
                + SumMeasure("fraction", lookahead).over_block(),
                "before": running_totals_at(lookahead.first - 1),
                "through": running_totals_at(lookahead.last),
            }
        )
        .filter(F.col("click").isNotNull() & (F.col("purchases") > 0))
    )
    asc_window = block_window().orderBy(
        F.asc("event_time"), F.asc_nulls_last("event_id")
    )
    desc_window = block_window().orderBy(
        F.desc("event_time"), F.asc_nulls_last("event_id")
    )
    credit_columns = {
        "first_credit": revenue_between(
            F.greatest("before", F.lag("through").over(asc_window)), F.col("through")
        ),
        "last_credit": revenue_between(
            F.col("before"), F.least("through", F.lag("before").over(desc_window))
        ),
    }
    click_columns = [
        F.col("event_id").alias("click_id"),
        F.col("event_time").alias("click_time"),
        "user_id",
    ]
    return drop_overlap_rows(converting_clicks.withColumns(credit_columns)).select(
        *click_columns, "purchases", *credit_columns, "linear_credit"
    )


def compute_revenue_overcount(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Compare revenue per processing date with the sum over published pairs, with and without duplicate clicks."""
    lookback = Span.before(horizon)
    purchases_with_counts = with_fact_measures(
        purchases.groupBy("processing_date", "user_id", "event_time").agg(
            F.count("*").alias("purchases"), sum_or_zero("value").alias("revenue")
        ),
        clicks.groupBy(*IDENTITY_COLUMNS).agg(
            F.count("*").alias("copies"), F.lit(1).alias("click")
        ),
        {
            "deliveries": SumMeasure("copies", lookback),
            "clicks": SumMeasure("click", lookback),
        },
    )
    fanout = F.greatest("deliveries", F.lit(1))
    deduplicated_fanout = F.greatest("clicks", F.lit(1))
    return purchases_with_counts.groupBy("processing_date").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("purchases") * fanout).alias("attributed_rows"),
        F.sum(F.col("revenue") * fanout).alias("attributed_revenue"),
        F.sum(F.col("revenue") * deduplicated_fanout).alias("clean_attributed_revenue"),
    )


def compare_horizons(
    purchases: DataFrame,
    clicks: DataFrame,
    horizons: Sequence[timedelta] = CANDIDATE_HORIZONS,
) -> DataFrame:
    """Compute the attributed purchases, attributed revenue and click-purchase pair count for each horizon.

    A purchase's pair count is its user's running click count at purchase time, minus the count one horizon
    earlier. Each purchase looks up the running count at those timestamps, so all horizons share one pass.
    """
    distinct_purchases = deduplicate_events(purchases)
    lookup_times = F.array(
        *[
            add_duration("event_time", -lookback)
            for lookback in (timedelta(0), *horizons)
        ]
    )
    lookups = filter_with_user_and_time(distinct_purchases).select(
        "user_id", "value", F.posexplode(lookup_times).alias("moment", "event_time")
    )
    click_stats = measure_past(
        lookups,
        deduplicate_events(clicks),
        {"seen": (F.sum, F.lit(1)), "latest": (F.max, F.col("event_time"))},
    )
    is_purchase_time = F.col("moment") == 0

    def sum_click_counts(lookup_index: int) -> Column:
        return sum_or_zero(
            F.when(F.col("moment") == lookup_index, F.col("seen").cast("decimal(20,0)"))
        )

    def build_horizon_metrics(
        lookup_index: int, horizon: timedelta
    ) -> dict[str, Column]:
        is_attributed = is_purchase_time & is_within("latest", horizon)
        return {
            "horizon_seconds": F.lit(horizon // SECOND),
            "purchases": F.count_if(is_purchase_time),
            "attributed_purchases": F.count_if(is_attributed),
            "attributed_revenue": sum_or_zero(F.when(is_attributed, F.col("value"))),
            "pairs": (sum_click_counts(0) - sum_click_counts(lookup_index)).cast(
                "bigint"
            ),
        }

    report_input = click_stats.unionByName(
        filter_missing_user_or_time(distinct_purchases).select(
            F.lit(0).alias("moment")
        ),
        allowMissingColumns=True,
    )
    report = aggregate_scenarios(
        report_input,
        [
            build_horizon_metrics(lookup_index, horizon)
            for lookup_index, horizon in enumerate(horizons, 1)
        ],
    )
    with small_tasks(purchases, clicks):
        return materialize(report)


def with_conversion(
    clicks: DataFrame, purchases: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Add a ``converted`` flag: whether the user made a purchase within ``horizon`` after the click."""
    return Coverage(purchases, Span.after(horizon)).mark(clicks, "converted")


def city_conversion(
    purchases: DataFrame,
    clicks: DataFrame,
    profiles: DataFrame,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute the click conversion rate per city. Unknown users are grouped under a null city."""
    user_counts = (
        with_conversion(deduplicate_events(clicks), purchases, horizon)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if("converted").alias("converted_clicks"),
        )
    )
    return (
        with_city(user_counts, profiles)
        .groupBy("city")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("converted_clicks").alias("converted_clicks"),
        )
        .withColumn("conversion_rate", F.col("converted_clicks") / F.col("clicks"))
    )
