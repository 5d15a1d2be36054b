"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicktrail.audits.users import find_heavy_hitters
from clicktrail.operators.bloom import BloomTable
from clicktrail.plans import sketches
from clicktrail.reports.audience import (
    build_daily_user_sketches,
    estimate_rolling_reach,
)
from tests.helpers import at, rows, fetch_sql_rows


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=3) if count else 0


def test_active_users_per_hour(spark, data_dir):
    exact = fetch_sql_rows(data_dir, sketches.EXACT_ACTIVE_USERS_SQL)
    expected = [(hour, clicks, close_to(users)) for hour, clicks, users in exact]
    assert rows(sketches.approx_active_users(spark, data_dir)) == expected


def test_rolling_reach_uses_calendar_day_windows(spark, data_dir):
    exact = fetch_sql_rows(data_dir, sketches.EXACT_REACH_SQL)
    expected = [(day, *map(close_to, counts)) for day, *counts in exact]
    assert rows(sketches.approx_rolling_reach(spark, data_dir)) == expected


def test_high_cardinality_sketch_is_compact_accurate_and_ignores_duplicates(spark):
    users = spark.range(300_000).select(
        F.col("id").alias("user_id"), F.lit(date(2024, 1, 1)).alias("processing_date")
    )
    sketch = build_daily_user_sketches(users)
    assert len(sketch.first()["users"]) < 140_000

    estimate = rows(estimate_rolling_reach(sketch))
    assert estimate[0][1] == pytest.approx(300_000, rel=0.03)
    assert (
        rows(
            estimate_rolling_reach(
                build_daily_user_sketches(users.union(users).repartition(5))
            )
        )
        == estimate
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = fetch_sql_rows(data_dir, sketches.SORTED_LAGS_SQL)
    estimates = rows(sketches.approx_lag_percentiles(spark, data_dir))
    for estimate, (source, day, lags) in zip(estimates, exact, strict=True):
        assert estimate[:3] == (source, day, len(lags))
        tolerance = 0.001 * len(lags) + 1
        for quantile, lag in zip([0.5, 0.95, 0.99], estimate[3:], strict=True):
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, lag) + tolerance
            )


def check_heavy_clickers(actual: list[tuple], exact_counts: list[tuple]) -> None:
    totals = defaultdict(int)
    for hour, _, count in exact_counts:
        totals[hour] += count
    estimates = {
        (hour, user): (estimate, total) for hour, user, estimate, total in actual
    }
    assert len(estimates) == len(actual)
    for hour, user, count in exact_counts:
        if (hour, user) in estimates:
            assert count >= 0.005 * totals[hour]
            assert estimates.pop((hour, user)) == (
                pytest.approx(count, abs=0.005 * totals[hour]),
                totals[hour],
            )
        else:
            assert count < 0.01 * totals[hour]
    assert not estimates


def test_heavy_clickers(spark, data_dir):
    exact = fetch_sql_rows(data_dir, sketches.HOURLY_CLICKS_PER_USER_SQL)
    check_heavy_clickers(rows(sketches.approx_heavy_clickers(spark, data_dir)), exact)


def test_heavy_clickers_when_user_count_exceeds_sketch_capacity(spark):
    user = F.expr(
        "CASE WHEN id % 100 < 40 THEN id % 100 WHEN id % 1000 IN (50, 150, 250, 350) THEN 77 ELSE id END"
    )
    clicks = spark.range(400_000).select(
        user.alias("user_id"), F.lit(at(0)).alias("processing_ts")
    )
    actual = rows(find_heavy_hitters(clicks))
    assert len(actual) == 40
    check_heavy_clickers(
        actual, rows(clicks.groupBy("processing_ts", "user_id").count())
    )


def test_new_click_filter_drops_seen_ids_and_keeps_nearly_all_new_ids(spark, data_dir):
    new_ids = fetch_sql_rows(data_dir, sketches.NEW_CLICK_IDS_SQL)
    actual_ids = rows(sketches.approx_new_click_filter(spark, data_dir))
    assert set(actual_ids) <= set(new_ids)
    assert 0 <= len(new_ids) - len(actual_ids) <= max(5, 0.01 * len(new_ids))


def test_bloom_table_is_compact_and_has_no_false_negatives(spark, tmp_path):
    def make_keys(start: int, end: int):
        return spark.range(start, end).select(
            F.md5(F.col("id").cast("string")).alias("key")
        )

    path = str(tmp_path / "bloom")
    BloomTable.build(make_keys(0, 100_000), "key", path)
    bloom_table = BloomTable.load(spark, path)
    assert (
        sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
        < 100_000 * 2.5
    )
    assert bloom_table.certainly_absent(make_keys(0, 100_000), "key").isEmpty()
    assert (
        bloom_table.certainly_absent(make_keys(100_000, 200_000), "key").count()
        > 99_700
    )
