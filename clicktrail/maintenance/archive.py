"""Incremental updates to the stored click tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.deduplicate import keep_first
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import (
    EVENT_COLUMNS,
    arrived_on,
    as_clicks,
    with_processing_date,
)
from clicktrail.operators.messages import payload_columns
from clicktrail.schemas import EVENT_SCHEMA
from clicktrail.sources.versioned import VersionedTable


def merge_messages(archive: VersionedTable, messages: DataFrame) -> None:
    """Insert the first message for each event id not yet in the archive, with ``origin`` set to ``topic``.

    Existing rows are never rewritten, and only their id column is read. Messages without an id can't be
    deduplicated, so they are dropped to keep the merge idempotent.
    """
    events = messages.select(
        payload_columns(EVENT_SCHEMA),
        F.col("timestamp").alias("processing_ts"),
        "partition",
        "offset",
    )
    deduplicated = keep_first(
        events.filter(F.col("event_id").isNotNull()).drop("action"),
        order=["processing_ts", "partition", "offset"],
    )
    new_events = deduplicated.join(
        archive.read().select("event_id").distinct(), "event_id", "left_anti"
    )
    inserts = with_processing_date(new_events).withColumn(
        "user_id", F.col("user_id").cast("bigint")
    )
    archive.append(
        inserts.select(*EVENT_COLUMNS, F.lit("topic").alias("origin")).hint(
            "rebalance", "processing_date"
        )
    )


def rebuild_enriched_day(
    enriched: VersionedTable, clicks: DataFrame, users: DataFrame, day: date
) -> None:
    """Re-enrich the clicks that arrived on ``day`` and overwrite only that partition."""
    day_clicks = clicks.filter(arrived_on(day))
    enriched.replace_partitions([day], enrich(as_clicks(day_clicks), users))
