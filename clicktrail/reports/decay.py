"""Estimation of time-decay attribution weights by click age."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.values import sum_or_zero
from clicktrail.operators.events import deduplicate_events, filter_with_user_and_time
from clicktrail.operators.sweep import aggregate_scenarios
from clicktrail.operators.timeline import Span, SumMeasure, with_fact_measures
from clicktrail.sources.files import materialize


def estimate_decay_weights(
    purchases: DataFrame,
    clicks: DataFrame,
    horizon: timedelta = HORIZON,
    num_bands: int = 6,
    num_iterations: int = 20,
) -> DataFrame:
    """Estimate one weight per click age band by expectation-maximisation, starting from uniform weights.

    Each iteration splits one unit of credit per purchase among its matching clicks in proportion to their
    weights, then sets each band's weight to its share of the total credit. This depends only on a purchase's
    click count per band, so the events are read once and the iterations run on the distinct count vectors.
    """
    band_names = [f"band_{band}" for band in range(num_bands)]
    spans = [
        Span.before(
            horizon * (band + 1) / num_bands, at_least=horizon * band / num_bands
        )
        for band in range(num_bands)
    ]
    band_counts = with_fact_measures(
        deduplicate_events(filter_with_user_and_time(purchases)).select(
            "user_id", "event_time"
        ),
        deduplicate_events(clicks).withColumn("click", F.lit(1)),
        {
            name: SumMeasure("click", span)
            for name, span in zip(band_names, spans, strict=True)
        },
    )
    count_vectors = materialize(
        band_counts.select(F.array(*band_names).alias("clicks"))
        .filter(F.array_max("clicks") > 0)
        .groupBy("clicks")
        .agg(F.count("*").alias("purchases"))
    )

    weights = [1 / num_bands] * num_bands
    if not count_vectors.isEmpty():
        for _ in range(num_iterations):
            weights = _update_weights(count_vectors, weights)

    def build_band_metrics(band: int) -> dict[str, Column]:
        pair_count = sum_or_zero(F.col("clicks")[band] * F.col("purchases"))
        return {
            "age_band": F.lit(band),
            "pairs": pair_count,
            "weight": F.lit(weights[band]),
        }

    return aggregate_scenarios(count_vectors, map(build_band_metrics, range(num_bands)))


def _update_weights(count_vectors: DataFrame, weights: list[float]) -> list[float]:
    """Run one EM iteration, passing the weights as one array literal so that iterations reuse generated code."""
    weighted_counts_sql = f"zip_with(clicks, array({', '.join(f'{weight!r}D' for weight in weights)}), (n, weight) -> n * weight)"
    scale_factor_sql = f"purchases / aggregate({weighted_counts_sql}, 0D, (total, claim) -> total + claim)"
    multipliers = count_vectors.selectExpr(
        "*", f"{scale_factor_sql} AS unit"
    ).selectExpr(
        *[
            f"sum(clicks[{band}] * unit) / sum(purchases)"
            for band in range(len(weights))
        ]
    )
    return [
        weight * multiplier
        for weight, multiplier in zip(weights, multipliers.first(), strict=True)
    ]
