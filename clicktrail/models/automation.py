"""Unsupervised bot detection for accounts.

Most accounts are human, so the majority defines the baseline. Each signal is oriented so that higher
means more bot-like, and is expressed as a robust z-score against the typical account. Centre and
scale are estimated from quantiles, so the few automated accounts can't skew them.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import (
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
)
from clicktrail.models.fitting import Features
from clicktrail.operators.events import (
    union_sources,
    deduplicate_events,
    is_click,
    is_purchase,
    filter_missing_user_or_time,
)
from clicktrail.operators.timeline import (
    LatestMeasure,
    Span,
    SumMeasure,
    with_rolling_measures,
)

# Maps each signal name to its (centre, scale).
SignalBaselines = Mapping[str, tuple[float, float]]

# An account scores 0.5 at this distance from the baseline, in standard deviations across all signals combined.
SUSPICIOUS_DISTANCE_THRESHOLD = 5.0

_UPPER_QUANTILE = 0.9
_MIN_SPREAD = 0.1
_TIMING_SIGNALS = ("speed", "regularity")
_MIN_GAPS = 10
_MAX_GAP = 5 * MINUTE


def compute_click_behaviour(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each account's click and purchase counts, peak click rate, and in-session click gap statistics."""
    timeline = deduplicate_events(clicks).withColumns(
        {"one": F.lit(1), "click": F.struct("event_time")}
    )
    measures = {
        "load": SumMeasure("one", Span.before(MINUTE)),
        "previous": LatestMeasure("click", Span.before(_MAX_GAP, at_least=MICROSECOND)),
    }
    log_gap = F.log(
        micros_between("previous.event_time", "event_time") / to_micros(SECOND)
    )
    click_timings = with_rolling_measures(timeline, measures).select(
        "user_id", "load", log_gap.alias("log_gap")
    )
    other_events = union_sources(
        deduplicate_events(filter_missing_user_or_time(clicks)),
        deduplicate_events(purchases),
    )
    return (
        click_timings.withColumn("source", F.lit("clicks"))
        .unionByName(
            other_events.filter(F.col("user_id").isNotNull()), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_purchase()).alias("purchases"),
            F.coalesce(F.max("load"), F.lit(0)).alias("peak_clicks"),
            F.count("log_gap").alias("gaps"),
            F.exp(F.avg("log_gap")).alias("typical_gap_seconds"),
            F.stddev_pop("log_gap").alias("gap_spread"),
        )
    )


def fit_baselines(behaviour: DataFrame) -> SignalBaselines:
    """Estimate each signal's centre from the median, and its scale from the distance to an upper quantile."""
    quantiles = behaviour.agg(
        *[
            F.percentile_approx(signal, [0.5, _UPPER_QUANTILE]).alias(name)
            for name, signal in _build_signals().items()
        ]
    )
    upper_z_score = NormalDist().inv_cdf(_UPPER_QUANTILE)
    baselines = {}
    for name, signal_quantiles in quantiles.first().asDict().items():
        median, upper = signal_quantiles or (0.0, 0.0)
        baselines[name] = (median, max((upper - median) / upper_z_score, _MIN_SPREAD))
    return baselines


def score_accounts(behaviour: DataFrame, baselines: SignalBaselines) -> DataFrame:
    """Add a ``bot_score`` from 0 to 1 and its top contributor, ``main_signal`` (null if none exceeds its baseline)."""

    def clipped_z_score(name: str, signal: Column) -> Column:
        centre, scale = baselines[name]
        # Timing signals based on few gaps are noisy, so shrink them towards the baseline.
        weight = (
            F.col("gaps") / (F.col("gaps") + _MIN_GAPS)
            if name in _TIMING_SIGNALS
            else F.lit(1.0)
        )
        return F.greatest(weight * (signal - centre) / scale, F.lit(0.0))

    z_scores = {
        name: clipped_z_score(name, signal) for name, signal in _build_signals().items()
    }
    squared_distance = reduce(add, [z * z for z in z_scores.values()])
    top_signal = F.greatest(
        *[
            F.struct(z.alias("excess"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    return behaviour.withColumns(
        {
            "bot_score": squared_distance
            / (squared_distance + SUSPICIOUS_DISTANCE_THRESHOLD**2),
            "main_signal": F.when(top_signal["excess"] > 0, top_signal["name"]),
        }
    ).drop("gaps")


def _build_signals() -> Features:
    has_enough_gaps = F.col("gaps") >= _MIN_GAPS
    return {
        "volume": F.log1p("clicks"),
        "burst": F.log1p("peak_clicks"),
        "speed": F.when(has_enough_gaps, -F.log("typical_gap_seconds")),
        "regularity": F.when(has_enough_gaps, -F.log(F.col("gap_spread") + 0.05)),
        "few_purchases": F.log((F.col("clicks") + 5) / (F.col("purchases") + 1)),
    }
