"""Tests for DataFrame operators against worked examples and pure-Python reference implementations."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROSECOND, MINUTE, SECOND
from clicktrail.operators.attribute import attribute
from clicktrail.operators.components import connected_components
from clicktrail.operators.cooldown import apply_cooldown, aggregate_simultaneous_clicks
from clicktrail.operators.copies import (
    collapse_duplicates,
    apply_per_distinct_row,
    expand_duplicates,
    deduplicate_within_batches,
)
from clicktrail.operators.coverage import Coverage
from clicktrail.operators.deduplicate import keep_first
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import IDENTITY_COLUMNS
from clicktrail.operators.skew import find_hot_keys, with_group_totals
from clicktrail.operators.timeline import (
    LatestMeasure,
    Span,
    SumMeasure,
    with_fact_measures,
    measure_past,
)
from clicktrail.operators.windows import flatten_window, window_totals
from clicktrail.sources.shop import Shop
from tests import brute_force
from tests.brute_force import read_events
from tests.helpers import (
    NO_BROADCAST,
    START,
    assert_same_rows,
    at,
    events,
    create_df,
    rows,
    settings,
)

SPANS = [
    Span.before(MINUTE),
    Span.after(MINUTE),
    Span.before(30 * MINUTE, at_least=5 * SECOND),
]


def test_attribution_includes_simultaneous_click_and_excludes_horizon_boundary(spark):
    clicks = events(
        spark,
        ("too early", 40),
        ("earliest", 40.000001),
        ("same", 100),
        ("later", 100.000001),
    )
    purchases = events(
        spark,
        ("p", 100),
        ("other user", 100, 2),
        ("no user", 100, None),
        ("no time", None),
    )
    assert rows(attribute(purchases, clicks), "event_id", "click_id") == [
        ("no time", None),
        ("no user", None),
        ("other user", None),
        ("p", "earliest"),
        ("p", "same"),
    ]


def test_one_day_horizon_is_24_hours_across_dst_transition(spark):
    click_time = (datetime(2024, 3, 9, 12, tzinfo=UTC) - START).total_seconds()
    purchases = events(
        spark, ("in time", click_time + 86_399), ("too late", click_time + 86_400)
    )
    pairs = attribute(purchases, events(spark, ("c", click_time)), timedelta(days=1))
    assert rows(pairs, "event_id", "click_id") == [("in time", "c"), ("too late", None)]


def test_duplicates_on_both_join_sides_multiply_pairs(spark):
    pairs = attribute(events(spark, *[("p", 5)] * 2), events(spark, *[("c", 0)] * 3))
    assert rows(pairs, "event_id", "click_id") == [("p", "c")] * 6


@pytest.mark.parametrize(
    "horizon", [MICROSECOND, 7 * SECOND, timedelta(days=2)], ids=str
)
def test_attribution_emits_each_pair_once_for_any_horizon(spark, awkward_dir, horizon):
    shop = Shop(spark, awkward_dir)
    clicks_by_user = brute_force.group_by_user(read_events(awkward_dir, "clicks"))
    expected = [
        (purchase[0], *purchase[2:], *click[:2])
        for purchase in read_events(awkward_dir, "purchases")
        for click in brute_force.find_matching_clicks(purchase, clicks_by_user, horizon)
        or [(None, None)]
    ]
    assert_same_rows(
        rows(attribute(shop.purchases(), shop.clicks(), horizon)), expected
    )


def test_purchase_is_counted_in_every_containing_window(spark):
    purchases = events(
        spark,
        ("a", 0, 1, 10),
        ("b", 4.999999, 1, 20),
        ("c", 5, 1, None),
        ("d", None, 1, 99),
    )
    sliding = flatten_window(window_totals(purchases, by=[]))
    assert rows(sliding) == [
        (at(-5), at(5), 2, 30),
        (at(0), at(10), 3, 30),
        (at(5), at(15), 1, None),
    ]
    assert rows(flatten_window(window_totals(purchases, [], MINUTE, MINUTE))) == [
        (at(0), at(60), 3, 30)
    ]


def test_deduplication_keeps_first_delivery_and_breaks_ties_nulls_last(spark):
    duplicates = [("a", 1, 1, 1, 9), ("a", None, 1, 2, 5), ("a", 7, 1, 3, 5)]
    deduplicated = keep_first(
        events(spark, *duplicates, ("A", 0, 1, 4), (None, 2, 1, 5), (None, 3))
    )
    assert rows(deduplicated, "event_id", "value") == [("A", 4), ("a", 3), (None, 5)]


@pytest.mark.parametrize("hot_users", [None, [], [1, 404]])
def test_salted_enrichment_matches_broadcast_enrichment(spark, awkward_dir, hot_users):
    shop = Shop(spark, awkward_dir)
    expected = rows(enrich(shop.clicks(), shop.profiles()))
    with settings(spark, NO_BROADCAST):
        assert rows(enrich(shop.clicks(), shop.profiles(), hot_users)) == expected


def test_only_frequent_keys_are_hot(spark):
    keys = spark.range(90_000).select(
        F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    )
    assert find_hot_keys(keys, "key") == [7]


def test_group_totals_treat_null_as_a_group(spark):
    members = create_df(
        spark,
        "team string, n int",
        [("a", 1), ("a", 2), (None, 3), (None, 4), (None, 4)],
    )
    totals = with_group_totals(members, ["team"], ["n"], {"total": (F.sum, F.col("n"))})
    assert rows(totals) == [
        ("a", 1, 3),
        ("a", 2, 3),
        (None, 3, 11),
        (None, 4, 11),
        (None, 4, 11),
    ]


def test_collapsing_and_expanding_duplicates_preserves_row_counts(spark):
    duplicates = spark.range(25_003).select(
        F.when(F.col("id") < 3, F.col("id") % 2).alias("n")
    )
    expected = [(0, 2), (1, 1), (None, 25_000)]
    assert collapse_duplicates(duplicates, "copies").count() < 20
    assert (
        rows(
            expand_duplicates(collapse_duplicates(duplicates, "copies"), "copies")
            .groupBy("n")
            .count()
        )
        == expected
    )
    transformed = apply_per_distinct_row(
        duplicates, lambda df: df.withColumn("same", F.col("n"))
    )
    assert rows(transformed.groupBy("same").count()) == expected


def test_batch_deduplication_keeps_row_least_likely_to_be_late(spark):
    duplicates = events(
        spark, ("a", 1), ("a", 9), ("a", 5), ("b", 9), ("b", None), (None, 1), (None, 2)
    ).coalesce(1)
    deduplicated = deduplicate_within_batches(duplicates, ["event_id"])
    assert rows(deduplicated, "event_id", "event_time") == [
        ("a", at(9)),
        ("b", None),
        (None, at(2)),
    ]


@pytest.mark.parametrize("span", SPANS, ids=str)
def test_fact_measures_and_coverage_match_brute_force(spark, awkward_dir, span):
    clicks_by_user = brute_force.group_by_user(read_events(awkward_dir, "clicks"))
    expected = []
    for purchase in read_events(awkward_dir, "purchases"):
        _, time, user, _ = purchase
        click_times = [
            c[1]
            for c in clicks_by_user[user]
            if time and span.first <= (c[1] - time) // MICROSECOND <= span.last
        ]
        expected.append(
            (
                *purchase,
                len(click_times),
                max(click_times, default=None),
                bool(click_times),
            )
        )

    shop = Shop(spark, awkward_dir)
    clicks = shop.clicks().withColumns(
        {"one": F.lit(1), "click": F.struct("event_time")}
    )
    with_measures = with_fact_measures(
        shop.purchases(),
        clicks,
        {"n": SumMeasure("one", span), "last": LatestMeasure("click", span)},
    )
    with_coverage = Coverage(shop.clicks(), span).mark(with_measures, "covered")
    assert_same_rows(
        rows(with_coverage, *IDENTITY_COLUMNS, "n", "last.event_time", "covered"),
        expected,
    )


def test_cumulative_measures_carry_across_blocks(spark):
    clicks = events(
        spark,
        ("a", 0, 1, 1),
        ("b", 299, 1, 2),
        ("c", 90_000, 1, 4),
        ("d", 0, 2, 8),
        ("e", None, 1, 16),
    )
    query_events = events(
        spark,
        ("before", -1),
        ("tied", 299),
        ("between", 5_000),
        ("after", 90_000),
        ("stranger", 9, 3),
    )
    totals = rows(
        measure_past(query_events, clicks, {"seen": (F.sum, F.col("value"))}),
        "event_id",
        "seen",
    )
    assert dict(totals) == {
        "before": None,
        "tied": 3,
        "between": 3,
        "after": 7,
        "stranger": None,
    }


@pytest.mark.parametrize(
    ("cooldowns_per_block", "arrow_rows"),
    [(1, 10_000), (2, 10_000), (60, 10_000), (2, 1), (5, 7)],
)
def test_cooldown_matches_brute_force_for_any_block_size(
    spark, cooldowns_per_block, arrow_rows
):
    rng = random.Random(cooldowns_per_block)
    times = [rng.randrange(-600, 1400) / 2 for _ in range(600)]
    clicks = events(
        spark,
        *[
            (rng.choice(["a", "b", None]), time, rng.choice([1, 1, 1, 2]))
            for time in times
        ],
    )
    accepted = apply_cooldown(
        aggregate_simultaneous_clicks(clicks), cooldowns_per_block=cooldowns_per_block
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_rows)}
    ):
        assert_same_rows(
            rows(accepted), brute_force.cooldown(rows(clicks, *IDENTITY_COLUMNS))
        )


def test_connected_components_merges_chains_split_across_tasks(spark):
    nodes = random.Random(2).sample(range(-50, 200), 90)
    chain_edges = [
        (src, dst)
        for index, (src, dst) in enumerate(zip(nodes, nodes[1:60], strict=False))
        if index != 25
    ]
    edges = [*chain_edges, *[(nodes[60], leaf) for leaf in nodes[60:]], chain_edges[0]]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components = connected_components(
            create_df(spark, "one bigint, other bigint", edges), batches_at_once=1
        )
    assert rows(components) == brute_force.components(edges)
