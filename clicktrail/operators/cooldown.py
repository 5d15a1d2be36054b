"""Click throttling: suppress clicks within the cooldown of a user's last accepted click.

Whether a click is accepted depends on the whole chain of accepted clicks before it, but one user may have
too many clicks for one task. Each timeline is therefore partitioned into blocks and processed in three scans:

1. Per block: for every possible entry point of the chain, find the last click that would be accepted.
2. Per user, over those few rows only: propagate the last accepted click from block to block.
3. Per block again, given the carry-over from the previous block: count the clicks per accepted click. Each
   block overlaps the next by one cooldown, so there are no partial counts to merge afterwards.

Each scan makes a single pass over sorted rows and retains at most one cooldown's worth of them. Instead of
iterating over clicks, it jumps from one accepted click to the next, vectorised across all blocks in a batch.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.defaults import COOLDOWN
from clicktrail.functions.time import floor_div, to_micros
from clicktrail.operators.events import filter_with_user_and_time

COOLDOWNS_PER_BLOCK = 60

_BLOCK_KEYS = ["user_id", "block"]


def aggregate_simultaneous_clicks(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks to one row per user and timestamp, with the click count and the minimum event ID."""
    return (
        filter_with_user_and_time(clicks)
        .groupBy("user_id", F.unix_micros("event_time").alias("at"))
        .agg(F.min("event_id").alias("event_id"), F.count("*").alias("clicks"))
    )


def apply_cooldown(
    click_counts: DataFrame,
    cooldown: timedelta = COOLDOWN,
    cooldowns_per_block: int = COOLDOWNS_PER_BLOCK,
) -> DataFrame:
    """Accept a user's first click, and then each one at least ``cooldown`` after the last accepted one.

    Takes the output of :func:`aggregate_simultaneous_clicks`, allowing multiple rows per user and timestamp.
    Returns one row per accepted click, with the number of clicks that it suppressed.
    """
    cooldown_us = to_micros(cooldown)
    block_us = cooldown_us * cooldowns_per_block
    clicks = click_counts.withColumn("block", floor_div(F.col("at"), block_us))

    entries = _last_accepted_by_entry(
        clicks.select(*_BLOCK_KEYS, "at", F.col("at").alias("leads_to")), cooldown_us
    )
    last_accepted = _propagate_last_accepted(entries, ["user_id"], cooldown_us).filter(
        F.col("leads_to") == F.col("accepted")
    )
    # Carry a block's last accepted click into the next block as a zero-count row if its cooldown extends that far.
    carryovers = last_accepted.filter(
        floor_div(F.col("accepted") + cooldown_us - 1, block_us) > F.col("block")
    ).select(
        "user_id",
        (F.col("block") + 1).alias("block"),
        F.col("accepted").alias("at"),
        F.lit(0).alias("clicks"),
    )
    ts = F.col("at")
    with_overlap = click_counts.withColumn(
        "block",
        F.explode(
            F.sequence(
                floor_div(ts - cooldown_us + 1, block_us), floor_div(ts, block_us)
            )
        ),
    )
    timeline = with_overlap.unionByName(
        carryovers, allowMissingColumns=True
    ).withColumn("leads_to", ts)
    accepted = _count_clicks_per_accepted(timeline, cooldown_us).filter(
        floor_div(ts, block_us) == F.col("block")
    )
    suppressed = (F.col("clicks") - 1).alias("suppressed")
    return accepted.select(
        "user_id", F.timestamp_micros(ts).alias("click_ts"), "event_id", suppressed
    )


class _SortedBatch:
    """A record batch sorted by the timestamp ``at`` within each run of equal keys."""

    def __init__(self, batch: pa.RecordBatch, keys: list[str]):
        self.at = batch["at"].to_numpy()
        self.leads_to = batch["leads_to"].to_numpy()
        self.is_first = np.append(
            True, np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
        )
        self.run = np.cumsum(self.is_first) - 1

    def first_from(self, times: np.ndarray) -> np.ndarray:
        """For each row, return the first index in its run at or after the given time, or its own index if none."""
        unique_ts = np.unique(self.at)
        row_idx = np.arange(len(self.at))
        offset = self.run * (len(unique_ts) + 1)
        match_idx = np.searchsorted(
            offset + np.searchsorted(unique_ts, self.at),
            offset + np.searchsorted(unique_ts, times),
        )
        return np.where(
            np.append(self.run, -1)[match_idx] == self.run, match_idx, row_idx
        )

    def moves(self, cooldown_us: int) -> np.ndarray:
        """Return a mask of the rows that advance the chain: a run's first row, then the first after each cooldown."""
        successor = self.first_from(self.leads_to + cooldown_us)
        is_accepted = np.zeros(len(self.at), bool)
        frontier = np.flatnonzero(self.is_first)
        while len(frontier):
            is_accepted[frontier] = True
            frontier = successor[frontier][successor[frontier] > frontier]
        return is_accepted


def _last_accepted_by_entry(clicks: DataFrame, cooldown_us: int) -> DataFrame:
    """Find each block's last accepted click (``leads_to``) for a chain entering at or just before ``at``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's earlier clicks may arrive in the next batch, so carry over the entry points found so far.
        carryover = []
        for descending_batch in batches:
            batch = pa.concat_batches([descending_batch[::-1], *carryover])
            blocks = _SortedBatch(batch, _BLOCK_KEYS)
            last_idx = blocks.first_from(blocks.leads_to + cooldown_us)
            while (last_idx != last_idx[last_idx]).any():
                last_idx = last_idx[last_idx]
            last_accepted = blocks.leads_to[last_idx]
            # A chain enters within one cooldown of the first click, or at the first click after that.
            is_entry = blocks.is_first | (
                np.roll(blocks.at, 1)
                < blocks.at[blocks.is_first][blocks.run] + cooldown_us
            )
            # Among consecutive entry points with the same last accepted click, keep only the latest.
            is_entry &= ~np.roll(
                is_entry
                & ~blocks.is_first
                & (last_accepted == np.roll(last_accepted, 1)),
                -1,
            )
            entries = pa.record_batch(
                [*batch.columns[:-1], pa.array(last_accepted)], schema=batch.schema
            )
            carryover = [entries.filter(is_entry & (blocks.run == 0))]
            yield entries.filter(is_entry & (blocks.run > 0))
        yield from carryover

    return (
        clicks.repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, F.desc("at"))
        .mapInArrow(scan, clicks.schema)
    )


def _propagate_last_accepted(
    df: DataFrame, keys: list[str], cooldown_us: int
) -> DataFrame:
    """Per key, set ``accepted`` to ``leads_to`` on each row past the cooldown, and forward-fill the other rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend the last accepted row to the next batch.
        carryover = []
        for batch in batches:
            combined = pa.concat_batches([*carryover, batch])
            timelines = _SortedBatch(combined, keys)
            is_accepted = timelines.moves(cooldown_us)
            accepted_idx = np.flatnonzero(is_accepted)
            accepted = timelines.leads_to[accepted_idx][np.cumsum(is_accepted) - 1]
            yield batch.append_column("accepted", pa.array(accepted[len(carryover) :]))
            carryover = [combined.slice(accepted_idx[-1], 1)]

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "at")
    return sorted_df.mapInArrow(scan, f"{df.schema.toDDL()}, accepted bigint")


def _count_clicks_per_accepted(timeline: DataFrame, cooldown_us: int) -> DataFrame:
    """Return each block's accepted rows, with ``clicks`` summed up to the next accepted row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend the last accepted click to the next batch, where its count keeps accumulating.
        carryover = []
        for batch in batches:
            combined = pa.concat_batches([*carryover, batch])
            accepted_idx = np.flatnonzero(
                _SortedBatch(combined, _BLOCK_KEYS).moves(cooldown_us)
            )
            click_counts = pa.array(
                np.add.reduceat(combined["clicks"].to_numpy(), accepted_idx)
            )
            field_idx = batch.schema.get_field_index("clicks")
            accepted = combined.take(accepted_idx).set_column(
                field_idx, batch.schema[field_idx], click_counts
            )
            yield accepted[:-1]
            carryover = [accepted[-1:]]
        yield from carryover

    sorted_df = timeline.repartition(*_BLOCK_KEYS).sortWithinPartitions(
        *_BLOCK_KEYS, "at", F.asc_nulls_last("event_id")
    )
    return sorted_df.mapInArrow(scan, timeline.schema)
