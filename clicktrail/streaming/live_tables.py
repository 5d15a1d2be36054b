"""Streaming queries that read or update tables that change while the query runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.maintenance.totals import UserTotals
from clicktrail.operators.deduplicate import deduplicate_stream
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import IDENTITY_COLUMNS
from clicktrail.sources.versioned import CommitMetadata, VersionedTable
from clicktrail.streaming.sinks import to_versioned_table


def to_user_totals(purchases: DataFrame, totals: UserTotals) -> DataStreamWriter:
    """Add each micro-batch's deduplicated purchases to the stored lifetime totals.

    Lifetime totals must include arbitrarily late purchases, so the deduplication state never expires.
    """
    deduplicated_df = deduplicate_stream(
        purchases.filter(F.col("user_id").isNotNull()).select(*IDENTITY_COLUMNS),
        IDENTITY_COLUMNS,
    )
    return to_versioned_table(deduplicated_df, totals.table, totals.add)


def to_enriched_table(
    events: DataFrame, users: VersionedTable, target: VersionedTable
) -> DataStreamWriter:
    """Enrich each micro-batch with the latest user profiles and ``profile_version``, and append it to ``target``.

    A plain stream-static join lists the table's files once at startup and never picks up new ones.
    """

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        version = users.version()
        target.append(
            enrich(batch_df, users.read(version)).withColumn(
                "profile_version", F.lit(version)
            ),
            metadata,
        )

    return to_versioned_table(events, target, append_batch)
