"""Accuracy on a held-out day, freedom from leakage, and recovery of effects planted in made-up traffic."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktrail.models.automation import (
    compute_click_behaviour,
    fit_baselines,
    score_accounts,
)
from clicktrail.models.conversion import ConversionModel
from clicktrail.models.forecast import forecast_hourly_arrivals
from clicktrail.models.purchase_value import PurchaseValueModel
from clicktrail.models.uplift import estimate_uplift_by_city
from clicktrail.plans import models
from clicktrail.schemas import PROFILE_SCHEMA
from clicktrail.sources.shop import Shop
from tests.awkward_shop import write_shop_tables
from tests.helpers import (
    assert_matches_sql,
    make_event_row,
    events,
    create_df,
    rows,
    fetch_sql_rows,
)

SECONDS_PER_DAY = 86_400


def to_pandas(result) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def compute_roc_auc(outcome: pd.Series, score: pd.Series) -> float:
    positives = outcome.sum()
    return (score.rank()[outcome].sum() - positives * (positives + 1) / 2) / (
        positives * (~outcome).sum()
    )


def test_conversion_model(spark, data_dir, sample_dir):
    result = models.click_conversion_model(spark, data_dir).cache()
    assert_matches_sql(
        result.drop("probability"), data_dir, models.LAST_DAY_CONVERSIONS_SQL
    )
    scored = to_pandas(result)
    assert scored.probability.between(0, 1).all()
    if data_dir == sample_dir:
        assert compute_roc_auc(scored.converted, scored.probability) > 0.70
        assert scored.probability.mean() == pytest.approx(
            scored.converted.mean(), abs=0.03
        )


def test_a_late_click_is_not_judged_by_what_its_user_did_afterwards(spark, tmp_path):
    visits = [
        (
            f"{user}-{day}",
            day * SECONDS_PER_DAY + 50,
            user,
            100,
            day * SECONDS_PER_DAY + 50,
        )
        for user in (1, 2)
        for day in range(6)
    ]
    model = ConversionModel(str(tmp_path))
    model.fit(
        events(spark, *visits),
        events(spark, *[visit for visit in visits if visit[2] == 1]),
    )

    incoming = events(
        spark,
        ("buyer", 9 * SECONDS_PER_DAY, 1),
        ("browser", 9 * SECONDS_PER_DAY, 2),
        ("late", 10, 1),
        ("stranger", 10, 3),
    )
    score = dict(rows(model.score(incoming), "event_id", "probability"))
    assert score["buyer"] > score["browser"]
    assert score["late"] == score["stranger"]


def test_events_at_and_after_a_row_leave_its_scores_alone(spark, tmp_path):
    clicks = [
        (f"c{user}-{day}", day * SECONDS_PER_DAY + 50, user, 100 * user)
        for user in (1, 2, 3)
        for day in range(5)
    ]
    clicks.append(("just before midnight", 5 * SECONDS_PER_DAY - 10, 1, 100))
    purchases = [
        (name, time + 5, user, value) for name, time, user, value in clicks[:8]
    ]
    later = [
        ("same instant", 5 * SECONDS_PER_DAY + 10, 1, 900),
        ("later", 5 * SECONDS_PER_DAY + 40, 1, 900),
        ("next day", 6 * SECONDS_PER_DAY, 1, 900),
    ]
    wanted = events(
        spark,
        ("known", 5 * SECONDS_PER_DAY + 10, 1, 100),
        ("stranger", 5 * SECONDS_PER_DAY + 10, 4, 100),
    )

    def scores(kind: type, clicks: list[tuple], purchases: list[tuple]) -> list[float]:
        """Fit anew, but keep the weights of the first fit, so that only the users' records differ."""
        fitted = tmp_path / f"{kind.__name__}-{len(clicks)}"
        first = tmp_path / kind.__name__
        kind(str(fitted)).fit(events(spark, *clicks), events(spark, *purchases))
        if first.exists():
            (first / "user_records").rename(first / "former_records")
            (fitted / "user_records").rename(first / "user_records")
        else:
            fitted.rename(first)
        model = kind(str(first))
        scored = (
            model.score(wanted)
            if kind is ConversionModel
            else model.predict(wanted, events(spark, *clicks))
        )
        return [row[-1] for row in rows(scored)]

    for kind in (ConversionModel, PurchaseValueModel):
        known, stranger = scores(kind, clicks, purchases)
        assert known != stranger
        assert scores(kind, clicks + later, purchases + later) == [known, stranger]


def test_purchase_value_model(spark, data_dir, sample_dir):
    result = models.purchase_value_model(spark, data_dir).cache()
    assert_matches_sql(
        result.drop("predicted_value"), data_dir, models.LAST_DAY_PURCHASES_SQL
    )
    predicted = to_pandas(result)
    assert predicted.predicted_value.between(1, 1000).all()
    if data_dir == sample_dir:
        [(median,)] = fetch_sql_rows(data_dir, models.EARLIER_MEDIAN_VALUE_SQL)
        known = predicted[predicted.value.between(1, 1000)]
        assert (known.value - known.predicted_value).abs().mean() < 0.7 * (
            known.value - median
        ).abs().mean()


def test_a_predicted_value_uses_only_strictly_earlier_events_and_never_the_purchase(
    spark, sample_dir, tmp_path
):
    # The three users share a history. The second has more events that must not count, the third one that must.
    first, second, third = -1, -2, -3
    shared = [("c", 0, user, 300) for user in (first, second, third)]
    clicks = [
        *shared,
        ("same instant", 100, second, 9),
        ("later", 101, second, 9),
        ("earlier", 50, third, 9),
    ]
    wanted = [("p", 100, first, None), ("p", 100, second, 9), ("p", 100, third, None)]

    # The second user's later click and an earlier version of the purchase are even among the training rows.
    shop = Shop(spark, sample_dir)
    model = PurchaseValueModel(str(tmp_path / "model"))
    model.fit(
        shop.clicks().union(events(spark, ("later", 101, second, 9))),
        shop.purchases().union(events(spark, ("p", 50, second, 9))),
    )

    value = dict(
        rows(
            model.predict(events(spark, *wanted), events(spark, *clicks)),
            "user_id",
            "predicted_value",
        )
    )
    assert value[second] == value[first] > value[third]


def test_user_return_model(spark, data_dir, sample_dir):
    result = models.user_return_model(spark, data_dir)
    assert_matches_sql(
        result.drop("probability"), data_dir, models.RETURNING_BUYERS_SQL
    )
    scored = to_pandas(result)
    assert scored.probability.between(0, 1).all()
    if data_dir == sample_dir:
        assert compute_roc_auc(scored.bought, scored.probability) > 0.75


def test_the_predicted_day_has_no_say_in_its_probabilities(spark, tmp_path):
    def probabilities(last_day_buyer: int) -> list[float]:
        past = [
            make_event_row("p", 0, user, 5, day * SECONDS_PER_DAY)
            for user in (1, 2, 3)
            for day in range(0, 6, user)
        ]
        last_day = make_event_row("p", 0, last_day_buyer, 5, 6 * SECONDS_PER_DAY)
        shop = write_shop_tables(
            tmp_path / str(last_day_buyer), purchase_events=[*past, last_day]
        )
        return [
            row[1]
            for row in rows(
                models.user_return_model(spark, shop), "user_id", "probability"
            )
        ]

    assert probabilities(1) == pytest.approx(probabilities(3), abs=1e-9)


def test_user_segments(spark, data_dir, sample_dir):
    result = models.user_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, models.USER_HABITS_SQL)
    users = to_pandas(result)
    assert users.segment.between(0, 3).all()
    if data_dir == sample_dir:
        logs = np.log1p(users[["clicks", "purchases", "spend"]])
        points = (logs - logs.mean()) / logs.std(ddof=0)
        centres = points.groupby(users.segment).mean().to_numpy()
        distances = ((points.to_numpy()[:, None] - centres) ** 2).sum(axis=2)
        assert len(centres) == 4
        assert list(centres.sum(axis=1)) == sorted(centres.sum(axis=1))
        assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
        assert (
            distances[users.index, users.segment].sum() <= 0.3 * (points**2).sum().sum()
        )


def test_identical_users_share_a_segment(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path, click_events=[make_event_row("c", 0, user) for user in (1, 2)]
    )
    assert rows(models.user_segments(spark, shop), "segment") == [(0,), (0,)]


def test_forecast_beats_a_flat_one(spark, large_dir):
    hours = to_pandas(models.purchase_volume_forecast(spark, large_dir))
    [(flat,)] = fetch_sql_rows(large_dir, models.EARLIER_HOURLY_MEAN_SQL)
    assert len(hours) == 24
    assert (hours.actual - hours.forecast).abs().mean() < 0.4 * (
        hours.actual - flat
    ).abs().mean()


def test_forecast_ignores_a_single_rush_and_the_day_itself(spark):
    counts = {0: 2, 1: 50, 3: 2, 4: 7}
    arrivals = events(
        spark,
        *[
            ("p", 0, 1, 1, day * SECONDS_PER_DAY + 3600)
            for day, count in counts.items()
            for _ in range(count)
        ],
    )
    hours = [
        row[1:] for row in rows(forecast_hourly_arrivals(arrivals, date(2024, 1, 5)))
    ]
    assert hours == [(0, 0.0), (7, 2.0), *[(0, 0.0)] * 22]
    assert {
        row[2] for row in rows(forecast_hourly_arrivals(arrivals, date(2024, 1, 1)))
    } == {0.0}


def test_uplift_finds_a_planted_effect_and_is_not_fooled_by_keen_users(spark):
    rng = random.Random(4)
    clicks, purchases, planted = [], [], 0
    for user in range(600):
        keenness = rng.choice([1, 1, 8])
        for hour in rng.sample(range(48), 3):
            times = [3600 * (hour + rng.random()) for _ in range(3 * keenness)]
            clicks += [("c", time, user) for time in times]
            purchases += [
                ("p", 3600 * (hour + rng.random()), user) for _ in range(2 * keenness)
            ]
            caused = [
                ("p", time + 60 * rng.random(), user)
                for time in times
                if user % 2 and rng.random() < 0.3
            ]
            purchases += caused
            planted += len(caused)
    profiles = create_df(
        spark,
        PROFILE_SCHEMA,
        [
            (user, "", "", "swayed" if user % 2 else "unmoved", "")
            for user in range(600)
        ],
    )

    result = estimate_uplift_by_city(
        events(spark, *clicks), events(spark, *purchases), profiles
    )
    cities = to_pandas(result).set_index("city")
    assert cities.caused_purchases["swayed"] == pytest.approx(planted, rel=0.1)
    assert cities.purchases_after_click["unmoved"] > 1000
    assert cities.rate_ratio["unmoved"] == pytest.approx(1, abs=0.1)


def test_uplift_accounts_for_every_purchase_on_a_timeline(spark, data_dir):
    result = models.click_uplift_model(spark, data_dir).where(F.col("purchases") > 0)
    counts = result.select("city", "purchases", "purchases_after_click")
    assert_matches_sql(counts, data_dir, models.PURCHASES_AFTER_CLICK_SQL)


def test_scripts_stand_out_from_people(spark):
    rng = random.Random(5)
    clicks = [("c", 0.5 * step, -1) for step in range(80)] + [
        ("c", 30 * step, -2) for step in range(300)
    ]
    purchases = []
    for user in range(300):
        time = 0.0
        for _ in range(rng.randint(1, 60)):
            time += rng.lognormvariate(3, 1)
            clicks.append(("c", time, user))
            purchases += [("p", time + 5, user)] * (rng.random() < 0.15)

    behaviour = compute_click_behaviour(
        events(spark, *clicks), events(spark, *purchases)
    ).cache()
    suspects = score_accounts(behaviour, fit_baselines(behaviour)).where(
        F.col("bot_score") > 0.5
    )
    assert rows(suspects, "user_id") == [(-2,), (-1,)]
    assert rows(suspects.where(F.col("user_id") == -2), "main_signal") == [
        ("regularity",)
    ]


def test_every_account_gets_a_bot_score(spark, data_dir):
    scores = rows(
        models.bot_user_scores(spark, data_dir),
        "user_id",
        "clicks",
        "purchases",
        "bot_score",
    )
    assert [row[:3] for row in scores] == [
        row[:3] for row in fetch_sql_rows(data_dir, models.USER_HABITS_SQL)
    ]
    assert all(0 <= row[3] < 1 for row in scores)
