"""Windowed event buffering with multiple events per state store entry.

State store I/O is dominated by per-entry overhead, so events in an Arrow batch that share the same windows are
shuffled and stored as a single array, called a *pack*. Spark uses only the window to decide whether a row is
late and when to emit it, so the way events are grouped into packs does not affect the results.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clicktrail.functions.time import period_index
from clicktrail.operators.clock import CLOCK_COLUMN, clock_window, from_clock_time


def pack_in_windows(
    events: DataFrame,
    period: timedelta,
    by: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Group events into rows of ``window``, the ``by`` columns, ``pack`` and the clock time of one packed event.

    Windows span two periods and slide by one, so each pack appears twice. A pack is an array of structs with the
    remaining event columns and a ``copies`` count. Within an Arrow batch, events that differ only in the ``least``
    columns are merged as duplicates, keeping the minimum of each of those columns.
    """
    value_columns = [name for name in events.columns if name not in (CLOCK_COLUMN, *by)]
    group_keys = ["_period", *by]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            grouped = pa.table(batch).group_by(
                batch.drop_columns(list(least)).column_names, use_threads=False
            )
            deduplicated = grouped.aggregate(
                [([], "count_all"), *[(name, "min") for name in least]]
            )
            deduplicated = deduplicated.rename_columns(
                {"count_all": "copies", **{f"{name}_min": name for name in least}}
            )
            [sorted_batch] = (
                deduplicated.sort_by([(key, "ascending") for key in group_keys])
                .combine_chunks()
                .to_batches()
            )
            indexed_keys = pa.table(sorted_batch.select(group_keys)).append_column(
                "_row", [np.arange(len(sorted_batch))]
            )
            offsets = np.sort(
                indexed_keys.group_by(group_keys, use_threads=False).aggregate(
                    [("_row", "min")]
                )["_row_min"]
            )
            event_structs = sorted_batch.select(
                [*value_columns, "copies"]
            ).to_struct_array()
            packs = pa.ListArray.from_arrays(
                np.append(offsets, len(sorted_batch)).astype(np.int32), event_structs
            )
            yield sorted_batch.select([CLOCK_COLUMN, *by]).take(offsets).append_column(
                "pack", packs
            )

    element_schema = (
        StructType([events.schema[name] for name in value_columns])
        .add("copies", "long")
        .toNullable()
    )
    output_schema = StructType(
        [events.schema[name] for name in (CLOCK_COLUMN, *by)]
    ).add("pack", ArrayType(element_schema))
    events_with_period = events.filter(F.col(CLOCK_COLUMN).isNotNull()).withColumn(
        "_period", period_index(from_clock_time(CLOCK_COLUMN), period)
    )
    return events_with_period.mapInArrow(pack_batches, output_schema).select(
        clock_window(2 * period, period), "*"
    )


def unpack_on_window_close(packs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Buffer packs until their ``window`` closes, then explode them into rows. Null packs yield one row of nulls."""
    return (
        packs.groupBy("window", *by, F.xxhash64("pack").alias("_entry"))
        .agg(F.flatten(F.collect_list("pack")).alias("pack"))
        .select("window", *by, F.inline_outer("pack"))
    )
