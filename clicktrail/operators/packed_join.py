"""Stream-stream join of purchases to clicks, optimized for micro-batches that span hours or days.

Spark's built-in join accesses the state store about ten times per event. Here, all buffered events for one time slice
and user bucket share a single state entry, a *pack*, which is read and written once per batch. Late-data filtering,
matching and eviction still use each event's own time, so results don't depend on which events share a pack.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktrail.functions.time import to_micros
from clicktrail.operators.clock import CLOCK_COLUMN

# These nullable fields are passed as binary because pandas casts integers with nulls to floats, losing precision.
_FIELDS = ("event_id", "user_id", "value")
_PURCHASE_COLUMNS = (*_FIELDS, "_at", "_places", "_place", "copies")
_CLICK_COLUMN_MAP = {
    "click_id": "event_id",
    "click_time": "_at",
    "click_copies": "copies",
    "_is_pair": "_is_click",
}

_MAX_PAIRS_PER_CHUNK = 50_000


def join_packed(
    purchases: DataFrame, clicks: DataFrame, horizon: timedelta, num_buckets: int
) -> DataFrame:
    """Left-join purchases to clicks on user, ``_slice`` and ``_salt``, with at most ``num_buckets`` salts.

    The output columns ``_at`` and ``click_time`` hold clock column values in microseconds.
    """
    renamed_clicks = clicks.withColumnsRenamed(
        {"click_id": "event_id", "_clicked": CLOCK_COLUMN, "click_copies": "copies"}
    )
    events = purchases.unionByName(renamed_clicks, allowMissingColumns=True).select(
        "_slice",
        F.pmod(
            F.hash("user_id").cast("long") + F.col("_salt"), F.lit(num_buckets)
        ).alias("_lot"),
        *[F.col(name).cast("string").cast("binary") for name in _FIELDS],
        # Clock values exceed the pandas timestamp range, so use integers. Copying the metadata preserves the watermark.
        F.unix_micros(CLOCK_COLUMN).alias(
            "_at", metadata=purchases.schema[CLOCK_COLUMN].metadata
        ),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("_places", "_place")],
        "copies",
        F.col("_places").isNull().alias("_is_click"),
    )
    dtypes = dict(events.dtypes)
    source_columns = {**{name: name for name in _PURCHASE_COLUMNS}, **_CLICK_COLUMN_MAP}
    joined = events.groupBy("_slice", "_lot").applyInPandasWithState(
        _make_state_updater(
            to_arrow_schema(events.drop("_slice", "_lot").schema.toNullable()),
            to_micros(horizon),
        ),
        ", ".join(
            f"{name} {dtypes[source]}" for name, source in source_columns.items()
        ),
        "pack binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    fields = [*(purchases.schema[name] for name in _FIELDS), clicks.schema["click_id"]]
    return (
        joined.withColumns(
            {
                field.name: F.col(field.name).cast("string").cast(field.dataType)
                for field in fields
            }
        )
        .withColumns(
            {name: F.when(F.col("_is_pair"), F.col(name)) for name in _CLICK_COLUMN_MAP}
        )
        .drop("_is_pair")
    )


def _make_state_updater(
    schema: pa.Schema, horizon_micros: int
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state update function, which buffers new events, emits matches and evicts expired events.

    The returned function does not require this package to be installed on the executors.
    """

    def find_matches(
        user_codes: np.ndarray,
        times: np.ndarray,
        purchase_idx: np.ndarray,
        click_idx: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield chunks of matching row indices. Sorting by user and time makes each purchase's clicks contiguous."""
        if not len(purchase_idx) or not len(click_idx):
            return
        click_times, ranks = np.unique(times[click_idx], return_inverse=True)
        sort_keys = user_codes[click_idx] * len(click_times) + ranks
        order = np.argsort(sort_keys)
        starts, ends = (
            np.searchsorted(
                sort_keys[order],
                user_codes[purchase_idx] * len(click_times)
                + np.searchsorted(click_times, bound, "right"),
            )
            for bound in (times[purchase_idx] - horizon_micros, times[purchase_idx])
        )
        cum_counts = np.cumsum(ends - starts)
        for chunk_start in range(0, cum_counts[-1], _MAX_PAIRS_PER_CHUNK):
            pair_idx = np.arange(
                chunk_start, min(chunk_start + _MAX_PAIRS_PER_CHUNK, cum_counts[-1])
            )
            purchase_pos = np.searchsorted(cum_counts, pair_idx, "right")
            yield purchase_idx[purchase_pos], click_idx[
                order[ends[purchase_pos] - cum_counts[purchase_pos] + pair_idx]
            ]

    def build_output(
        events: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pd.DataFrame:
        left_columns = {
            name: events[name].take(left_idx).to_numpy() for name in _PURCHASE_COLUMNS
        }
        right_columns = {
            name: events[source].take(right_idx).to_numpy()
            for name, source in _CLICK_COLUMN_MAP.items()
        }
        return pd.DataFrame(left_columns | right_columns)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tables = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        num_buffered = sum(map(len, tables))
        for batch in () if state.hasTimedOut else batches:
            columns = {
                field.name: pa.array(batch[field.name].to_numpy(), field.type)
                for field in schema
            }
            tables.append(pa.table(columns | {"_matched": np.zeros(len(batch), bool)}))
        events = pa.concat_tables(tables).combine_chunks()
        times, is_click, is_matched = (
            events[name].to_numpy().copy() for name in ("_at", "_is_click", "_matched")
        )

        if len(events) > num_buffered:
            user_codes = (
                events["user_id"]
                .combine_chunks()
                .dictionary_encode()
                .indices.fill_null(-1)
                .to_numpy()
                .astype(int)
            )
            is_new = np.arange(len(events)) >= num_buffered
            for masks in (
                (~is_click & is_new, is_click),
                (~is_click & ~is_new, is_click & is_new),
            ):
                for purchase_idx, click_idx in find_matches(
                    user_codes, times, *map(np.flatnonzero, masks)
                ):
                    is_matched[purchase_idx] = True
                    yield build_output(events, purchase_idx, click_idx)

        expiry = times + is_click * horizon_micros
        is_retained = expiry > state.getCurrentWatermarkMs() * 1000
        if len(unmatched_idx := np.flatnonzero(~(is_retained | is_click | is_matched))):
            yield build_output(events, unmatched_idx, unmatched_idx)
        if not is_retained.any():
            state.remove()
            return
        retained = (
            events.drop_columns("_matched")
            .append_column("_matched", [is_matched])
            .filter(is_retained)
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, retained.schema, options=options) as writer:
            writer.write_table(retained)
        state.update((sink.getvalue().to_pybytes(),))
        # The group times out once the watermark advances past this millisecond.
        state.setTimeoutTimestamp(max(1, (int(expiry[is_retained].min()) - 1) // 1000))

    return update_state
