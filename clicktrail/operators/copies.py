"""Skew mitigation for large numbers of duplicate rows.

No key distinguishes exact duplicates, so every shuffle sends them to the same partition. They are therefore
collapsed into one row with a count before the first shuffle, and expanded again at the end. Batch queries count
them with an aggregation. Stateful streaming operators have no partial aggregation ahead of their shuffle, so
streams collapse duplicates within each Arrow batch.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_COPIES_PER_CHUNK = 10_000


def apply_per_distinct_row(
    df: DataFrame, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``add_columns`` to the distinct rows of a batch DataFrame, then restore the duplicates."""
    num_copies = F.col("_copies")
    chunks = (
        add_columns(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
        .withColumn(
            "_before",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .withColumn(
            "_copies", F.least(num_copies - F.col("_before"), F.lit(_COPIES_PER_CHUNK))
        )
    )
    return expand_duplicates(chunks.drop("_before"), "_copies")


def collapse_duplicates(stream: DataFrame, count_col: str) -> DataFrame:
    """Collapse identical rows within each Arrow batch into one row, with their count in ``count_col``."""
    columns = stream.columns

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            collapsed = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from collapsed.select([*columns, "count_all"]).rename_columns(
                [*columns, count_col]
            ).to_batches()

    return stream.mapInArrow(
        collapse_batches,
        StructType([*stream.schema, StructField(count_col, LongType())]),
    )


def expand_duplicates(df: DataFrame, *count_cols: str) -> DataFrame:
    """Rebalance rows across partitions before repeating them by ``count_cols``."""
    return repeat_rows(df.hint("rebalance"), *count_cols)


def repeat_rows(df: DataFrame, *count_cols: str) -> DataFrame:
    """Repeat each row by the product of ``count_cols``, treating null as 1."""
    for count_col in count_cols:
        df = df.withColumn(count_col, F.explode_outer(F.sequence(F.lit(1), count_col)))
    return df.drop(*count_cols)


def deduplicate_within_batches(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one event per key within each Arrow batch.

    The retained event is the least likely to be dropped as late, so this never changes which keys a
    downstream deduplication emits.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest_first = pc.array_sort_indices(
                batch["event_time"], "descending", null_placement="at_start"
            )
            ranked = (
                pa.table(batch.select(keys))
                .take(latest_first)
                .append_column("_rank", [np.arange(len(batch))])
            )
            min_ranks = ranked.group_by(keys, use_threads=False).aggregate(
                [("_rank", "min")]
            )["_rank_min"]
            yield batch.take(latest_first.take(min_ranks.combine_chunks()).sort())

    return events.mapInArrow(deduplicate_batches, events.schema)
