"""Audits of users: invalid export rows, missing profiles and abnormally high click volumes."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import HORIZON
from clicktrail.functions.csv_cells import is_blank, parse_csv_line
from clicktrail.functions.time import HOUR, floor_time
from clicktrail.functions.values import try_parse_int
from clicktrail.operators.events import (
    activity_aggregates,
    union_sources,
    deduplicate_events,
)
from clicktrail.operators.skew import with_group_totals
from clicktrail.operators.timeline import Span, SumMeasure, with_rolling_measures
from clicktrail.schemas import PERSONAL_FIELDS, USER_SCHEMA


def export_problems(lines: DataFrame) -> DataFrame:
    """Validate the user export files, returning one row per data line and failed check (``problem``).

    The problems are ``cell_count``, ``bad_id``, ``missing_text`` and ``repeated_id``. The last is reported
    for all lines that share an ID, since each would fan out that user's clicks in the enrichment join.
    """
    non_blank = lines.filter(~is_blank("line_text"))
    data_lines = with_group_totals(
        non_blank,
        ["file_name"],
        ["line_no"],
        {"header_line": (F.min, F.col("line_no"))},
    ).filter(F.col("line_no") > F.col("header_line"))
    parsed = data_lines.select(
        "file_name",
        "line_no",
        F.inline(F.array(parse_csv_line("line_text", USER_SCHEMA.names))),
    )
    flagged = parsed.select(
        "file_name",
        "line_no",
        try_parse_int(F.col("user_id")).alias("user_id"),
        F.col("misshapen").isNotNull().alias("misshapen"),
        F.greatest(*[F.col(name).isNull() for name in PERSONAL_FIELDS]).alias(
            "lacks_text"
        ),
    )
    with_id_counts = with_group_totals(
        flagged,
        ["user_id"],
        ["file_name", "line_no"],
        {"lines_with_id": (F.sum, F.lit(1))},
    )
    checks = {
        "cell_count": F.col("misshapen"),
        "bad_id": F.col("user_id").isNull(),
        "missing_text": F.col("lacks_text"),
        "repeated_id": F.col("user_id").isNotNull() & (F.col("lines_with_id") > 1),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    return with_id_counts.select(
        "file_name", "line_no", F.explode(failed_checks).alias("problem")
    )


def find_users_without_profile(
    clicks: DataFrame, purchases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return active users with no matching profile, along with their traffic and revenue."""
    return (
        union_sources(clicks, purchases)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *activity_aggregates(),
            F.min("processing_ts").alias("first_seen"),
            F.max("processing_ts").alias("last_seen")
        )
        .join(profiles.select("user_id").distinct(), "user_id", "left_anti")
    )


def find_burst_clickers(
    clicks: DataFrame, window_size: timedelta = HORIZON, min_clicks: int = 30
) -> DataFrame:
    """Return users who reach ``min_clicks`` distinct clicks in less than ``window_size``, with their first peak."""
    deduped = deduplicate_events(clicks).withColumn("click", F.lit(1))
    rolling_counts = with_rolling_measures(
        deduped, {"load": SumMeasure("click", Span.before(window_size))}
    )
    return (
        rolling_counts.groupBy("user_id", "load")
        .agg(F.min("event_time").alias("first_reached"), F.count("*").alias("clicks"))
        .groupBy("user_id")
        .agg(
            F.max("load").alias("peak_clicks"),
            F.max_by("first_reached", "load").alias("peak_time"),
            F.sum("clicks").alias("total_clicks"),
        )
        .filter(F.col("peak_clicks") >= min_clicks)
    )


def find_heavy_hitters(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of the clicks in each arrival hour, using a fixed-size sketch.

    A frequent-items sketch with *m* counters has an error of at most 3.5 / *m* of the hour's clicks, and is sized
    to make that a quarter of ``min_share``. A cutoff at three quarters of ``min_share`` then includes every user
    who reaches the full share and excludes every user below half of it.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    k = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(k), F.lit(num_counters)
    )
    return (
        clicks.filter(F.col("user_id").isNotNull())
        .groupBy(floor_time("processing_ts", HOUR).alias("hour_start"))
        .agg(top_k.alias("top"), F.count("*").alias("hour_clicks"))
        .select(
            "hour_start",
            F.inline("top").alias("user_id", "estimated_clicks"),
            "hour_clicks",
        )
        .filter(F.col("estimated_clicks") >= F.col("hour_clicks") * (min_share * 3 / 4))
    )
