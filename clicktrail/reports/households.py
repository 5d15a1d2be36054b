"""Grouping and attribution for accounts linked by shared phone numbers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import DAY
from clicktrail.operators.components import connected_components
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import (
    IDENTITY_COLUMNS,
    as_purchases,
    filter_with_user_and_time,
)
from clicktrail.operators.skew import with_group_totals
from clicktrail.operators.timeline import is_within, measure_past

# Digits of the default number that the sign-up form stores when no phone is provided.
PLACEHOLDER_PHONE = "9990000000000"


def assign_account_groups(profiles: DataFrame) -> DataFrame:
    """Group users by shared phone numbers, and return each user's group id (its lowest user id) and group size."""
    members = _with_group_id(
        profiles.select("user_id").dropna(), _link_users_by_phone(profiles)
    ).distinct()
    return with_group_totals(
        members, ["group_id"], ["user_id"], {"group_size": (F.sum, F.lit(1))}
    )


def group_last_touch(
    purchases: DataFrame,
    clicks: DataFrame,
    profiles: DataFrame,
    horizon: timedelta = DAY,
) -> DataFrame:
    """Attribute each purchase to the latest click within ``horizon`` by any account in the same group.

    Ties are broken by the lowest user id, then the lowest click id.
    """
    user_groups = _link_users_by_phone(profiles)
    tie_breaker = F.struct(
        "user_id", F.col("event_id").isNull().alias("lacks_id"), "event_id"
    )
    candidate_clicks = (
        _with_group_id(filter_with_user_and_time(clicks), user_groups)
        .groupBy("group_id", "event_time")
        .agg(F.min(tie_breaker).alias("by"))
    )
    purchases_with_latest_click = measure_past(
        _with_group_id(
            filter_with_user_and_time(purchases).select(*IDENTITY_COLUMNS), user_groups
        ).distinct(),
        candidate_clicks,
        {"latest": (F.max, F.struct("event_time", "by"))},
        key="group_id",
    )
    click = F.when(is_within("latest.event_time", horizon), F.col("latest"))
    return as_purchases(
        purchases_with_latest_click.select(
            *IDENTITY_COLUMNS,
            click["by"]["event_id"].alias("click_id"),
            click["event_time"].alias("click_time"),
            click["by"]["user_id"].alias("click_user_id"),
            "group_id",
        )
    )


def _link_users_by_phone(profiles: DataFrame) -> DataFrame:
    """Find connected components, linking users only to each phone's lowest user id to avoid all-pairs edges."""
    phones = (
        profiles.select(
            "user_id", F.regexp_replace("phone", "[^0-9]", "").alias("digits")
        )
        .filter(
            F.col("user_id").isNotNull() & ~F.col("digits").isin("", PLACEHOLDER_PHONE)
        )
        .distinct()
    )
    edges = with_group_totals(
        phones, ["digits"], ["user_id"], {"least_holder": (F.min, F.col("user_id"))}
    )
    return connected_components(edges.select("user_id", "least_holder")).toDF(
        "user_id", "group_id"
    )


def _with_group_id(df: DataFrame, user_groups: DataFrame) -> DataFrame:
    return enrich(df, user_groups).withColumn(
        "group_id", F.coalesce("group_id", "user_id")
    )
