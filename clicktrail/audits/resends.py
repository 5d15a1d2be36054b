"""Audits of duplicate event deliveries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import SECOND, to_micros, micros_between
from clicktrail.operators.events import IDENTITY_COLUMNS
from clicktrail.operators.skew import look_up
from clicktrail.operators.sweep import aggregate_scenarios
from clicktrail.sources.files import materialize

CANDIDATE_DEDUP_TTLS = tuple(
    timedelta(seconds=seconds) for seconds in (20, 60, 300, 3600, 21600, 86400)
)


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the event IDs delivered more than once. ``versions`` above 1 means the duplicates conflict."""
    return (
        events.groupBy(*IDENTITY_COLUMNS)
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("deliveries"), F.count("*").alias("versions"))
        .filter(F.col("deliveries") > 1)
    )


def count_resends_by_delay(
    events: DataFrame, ttls: Sequence[timedelta] = CANDIDATE_DEDUP_TTLS
) -> DataFrame:
    """For each TTL, count the resends that arrive more than that long after the ID's first delivery.

    Deduplication with that state TTL would miss them. Events with a null ID are excluded.
    """
    join_keys = ["id_hash", "event_id"]
    deliveries = events.dropna(subset="event_id").withColumn(
        "id_hash", F.xxhash64("event_id")
    )
    duplicate_ids = materialize(
        deliveries.groupBy(*join_keys)
        .agg(
            F.min("processing_ts").alias("first_arrival"),
            F.count("*").alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
    )
    resend_count = F.count("first_arrival") - duplicate_ids.count()

    def build_metrics(ttl: timedelta) -> dict[str, Column]:
        return {
            "memory_seconds": F.lit(ttl // SECOND),
            "resends": resend_count,
            "unrecognised": F.count_if(
                micros_between("first_arrival", "processing_ts") > to_micros(ttl)
            ),
        }

    return aggregate_scenarios(
        look_up(
            deliveries.select(*join_keys, "processing_ts"), duplicate_ids, join_keys
        ),
        map(build_metrics, ttls),
    )
