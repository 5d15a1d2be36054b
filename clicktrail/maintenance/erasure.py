"""Erasure of selected users' personal data from the enriched clicks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import get_arrival_dates
from clicktrail.schemas import PERSONAL_FIELDS
from clicktrail.sources.files import scratch_dir, store
from clicktrail.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def erase_profiles(enriched: VersionedTable, users: DataFrame) -> list[str]:
    """Null out the profile columns on all clicks of ``users``. The rows are kept, so totals don't change.

    Only date partitions that still contain this data are rewritten, so a rerun rewrites nothing. Superseded files
    are purged only if this run wrote them. The library never deletes other files: it logs a warning and returns
    their directories, and the erasure is complete only once the table's owner has deleted those.
    """
    with scratch_dir(enriched.spark, "erased_users") as scratch:
        users_to_erase = store(
            users.select("user_id", F.lit(True).alias("_erase")).distinct(), scratch
        )
        existing = enriched.read()
        flagged = enrich(existing, users_to_erase)
        affected_dates = get_arrival_dates(
            flagged.filter(F.col("_erase") & F.coalesce(*PERSONAL_FIELDS).isNotNull())
        )
        if affected_dates:
            redacted_cols = {
                name: F.when(F.col("_erase").isNull(), F.col(name))
                for name in PERSONAL_FIELDS
            }
            redacted = flagged.filter(
                F.col("processing_date").isin(affected_dates)
            ).withColumns(redacted_cols)
            enriched.replace_partitions(
                affected_dates, redacted.select(*existing.columns)
            )
    if unpurged_dirs := enriched.purge():
        log.warning(
            "Erased data may remain until these replaced folders are deleted: %s",
            ", ".join(unpurged_dirs),
        )
    return unpurged_dirs
