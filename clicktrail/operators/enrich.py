"""Enrichment of events with user data."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.skew import look_up


def enrich(
    events: DataFrame,
    users: DataFrame,
    hot_users: Sequence[int] | None = None,
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Left-join events to users on ``user_id``. An event is repeated for each matching user row.

    The user table grows with the shop, so it is broadcast only while it is small. Otherwise both sides
    are shuffled, and the events of ``hot_users`` are salted across many tasks; see :func:`look_up`.
    """
    return look_up(events, users, ["user_id"], hot_users, cleanup)


def get_user_cities(profiles: DataFrame) -> DataFrame:
    """Return one city per user (the minimum across their profiles), so that joins never duplicate events."""
    return (
        profiles.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("city").alias("city"))
    )


def with_city(per_user: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each user's city, or null if unknown. Aggregate per user first to avoid a skewed join."""
    return per_user.join(get_user_cities(profiles), "user_id", "left")
