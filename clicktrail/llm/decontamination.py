"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Items and documents are converted to the two canonical forms of :mod:`clicktrail.llm.slots`. Every token window
is hashed, and document windows are joined to item windows. Matching windows with the same offset between their
document and item positions form one *alignment*. An alignment is valid if its slots are consistent: wherever
the item repeats a value, the document repeats its replacement. "Ann has 3 pens. Ann sells 3" thus matches "Bob
has 7 pens. Bob sells 7", but not "Bob has 7 pens. Eve sells 2", which is a different question.

A fixed-size Bloom filter drops nearly all corpus windows before the join, with no false negatives.
The benchmark itself is not broadcast, so it can be of any size. Texts with the same *pattern* of hits are aligned
only once, so a common phrase shared by many items and many documents doesn't cause a many-to-many join explosion.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_combine,
    offsets_from_lengths,
    segment_ids,
    segment_positions,
)
from clicktrail.llm.frames import TEXT_KEY, join_lookup, named, text_key
from clicktrail.llm.slots import canonicalize
from clicktrail.llm.text import map_texts
from clicktrail.operators.skew import look_up
from clicktrail.sources.files import materialize

# Bloom filter size in 64-bit words. A window hash's low bits select the word, and three higher fields select its bits.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (40, 46, 52)

# The multiplier of the rolling hash: the 64-bit FNV prime.
_ROLLING_HASH_BASE = np.uint64(0x100000001B3)

_WINDOWS_SCHEMA = "array<struct<window long, verbatim boolean, at int, tokens int, slots array<long>>>"

# Takes the window length, the window hashes and the token counts of their texts. Returns a mask of windows to keep.
WindowPredicate = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Number of tokens per window. A shorter item is treated as a single window.
        min_literals: Minimum number of non-slot words. Windows and items with fewer are ignored as uninformative.
        min_tokens: A document matches if its windows cover at least this many of the item's tokens.
        min_share: A document also matches if its windows cover at least this fraction of the item's tokens.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.5


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` to every row, replacing any existing columns with those names.

    Each match has the ``item_id``, the ``coverage`` of the item's tokens, and a ``verbatim`` flag. Null or empty
    documents and items never match. Items with the same id, or with null ids, are matched separately and
    reported together.
    """
    match_df = materialize(
        _find_matches(
            docs, text, _build_item_windows(items, item_id, item_text, overlap), overlap
        )
    )
    matches = F.coalesce("matches", F.array().cast(match_df.schema["matches"].dataType))
    return join_lookup(
        docs,
        text_key(text),
        match_df,
        (F.size(matches) > 0).alias("contaminated"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` would not flag, unchanged and without per-text match lists."""
    match_df = _find_matches(
        docs, text, _build_item_windows(items, item_id, item_text, overlap), overlap
    )
    contaminated_keys = materialize(
        match_df.select(*TEXT_KEY, F.lit(True).alias("leaks"))
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *named(text_key(text)))
    return (
        look_up(keyed_docs, contaminated_keys, TEXT_KEY)
        .filter(F.col("leaks").isNull())
        .select("row.*")
    )


def _build_item_windows(
    items: DataFrame, item_id: str, text: str, overlap: OverlapConfig
) -> DataFrame:
    def is_full_window(
        length: int, _: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        return np.minimum(token_counts, overlap.window) == length

    windows = _extract_windows(
        text, range(1, overlap.window + 1), is_full_window, overlap.min_literals
    )
    windows_df = items.select(
        F.col(item_id).alias("item_id"),
        F.xxhash64(text).alias("item"),
        windows.alias("windows"),
    )
    renames = {"at": "item_at", "slots": "item_slots"}
    return materialize(
        windows_df.select("item_id", "item", F.inline("windows"))
        .withColumnsRenamed(renames)
        .distinct()
    )


def _find_matches(
    docs: DataFrame, text: str, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the ``matches`` of each distinct text that has at least one."""
    hits = materialize(_match_windows(docs, text, item_windows, overlap))
    patterns = hits.dropDuplicates(["pattern"]).select("pattern", F.inline("hits"))
    pattern_matches = materialize(_matches(patterns, item_windows, overlap))
    text_matches = look_up(
        hits.select(*TEXT_KEY, "pattern"), pattern_matches, ["pattern"]
    )
    return text_matches.filter(F.col("matches").isNotNull()).drop("pattern")


def _match_windows(
    docs: DataFrame, text: str, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Collect the windows that each distinct text shares with any item as ``hits``, and hash them into ``pattern``.

    Positions are relative to the first hit in the same canonical form.
    """
    verbatim = F.col("verbatim")
    position = F.col("at")

    def to_relative_position(hit: Column) -> Column:
        first_position = F.when(hit["verbatim"], F.col("first_verbatim")).otherwise(
            F.col("first_template")
        )
        return hit.withField("at", hit["at"] - first_position).dropFields("verbatim")

    return (
        _find_candidate_windows(docs, text, item_windows, overlap)
        .join(item_windows, "window", "left_semi")
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_set(F.struct("window", "verbatim", "at", "slots")).alias("hits"),
            F.min(F.when(verbatim, position)).alias("first_verbatim"),
            F.min(F.when(~verbatim, position)).alias("first_template"),
        )
        .select(
            *TEXT_KEY,
            F.sort_array(F.transform("hits", to_relative_position)).alias("hits"),
        )
        .withColumn("pattern", F.xxhash64("hits"))
    )


def _matches(
    patterns: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Given one row per ``pattern`` and hit, return the ``matches`` of each pattern that has at least one."""
    covered_positions = F.sequence("item_at", F.col("item_at") + F.size("slots") - 1)
    replacements = F.arrays_zip("item_slots", "slots")
    alignments = (
        patterns.join(item_windows, "window")
        .groupBy(
            "pattern",
            "item_id",
            "item",
            "verbatim",
            "tokens",
            F.col("at") - F.col("item_at"),
        )
        .agg(
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(replacements).alias("replacements"),
        )
        .filter(
            F.size(F.array_distinct("replacements.item_slots"))
            == F.size("replacements")
        )
    )
    coverage = F.col("covered") / F.col("tokens")
    return (
        alignments.groupBy("pattern", "item_id", "item", "verbatim", "tokens")
        .agg(F.size(_collect_array_union(F.col("covered"))).alias("covered"))
        .filter(
            (F.col("covered") >= overlap.min_tokens) | (coverage >= overlap.min_share)
        )
        .groupBy("pattern", "item_id")
        .agg(F.max(F.struct(coverage.alias("coverage"), "verbatim")).alias("best"))
        .groupBy("pattern")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "best.coverage", "best.verbatim"))
            ).alias("matches")
        )
    )


def _collect_array_union(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _find_candidate_windows(
    docs: DataFrame, text: str, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the document windows that pass the Bloom filter."""
    lengths = [
        length
        for (length,) in item_windows.select(F.size("item_slots")).distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    def might_match(
        _length: int, hashes: np.ndarray, _token_counts: np.ndarray
    ) -> np.ndarray:
        words = bloom_filter.value[hashes & (_BLOOM_FILTER_WORDS - 1)]
        return np.all(
            [words >> (hashes >> shift & 63) & 1 for shift in _BLOOM_FILTER_SHIFTS],
            axis=0,
        )

    windows_df = docs.select(
        *named(text_key(text)),
        _extract_windows(text, lengths, might_match, overlap.min_literals).alias(
            "windows"
        ),
    )
    return windows_df.select(*TEXT_KEY, F.inline("windows"))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(`window`, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    nonzero_words = (
        windows.groupBy(F.pmod("window", F.lit(_BLOOM_FILTER_WORDS)))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _extract_windows(
    text: str, lengths: range | list[int], predicate: WindowPredicate, min_literals: int
) -> Column:
    """Extract windows of the given lengths that satisfy ``predicate``, with slot values, from both canonical forms."""

    def list_windows(texts: pa.Array) -> pa.Array:
        window_arrays, window_text_ids = [], []
        for form, verbatim in zip(canonicalize(texts), (True, False)):
            text_ids = segment_ids(form.offsets)
            positions = segment_positions(form.offsets)
            literal_cumsum = offsets_from_lengths(form.is_literal)
            token_counts = np.diff(form.offsets)[text_ids]
            rolling_hashes = np.zeros(len(positions), np.uint64)
            for length in range(1, max(lengths, default=1) + 1):
                rolling_hashes = rolling_hashes * _ROLLING_HASH_BASE + np.roll(
                    form.shapes, 1 - length
                )
                if lengths and length not in lengths:
                    continue
                hashes = hash_combine(rolling_hashes, 2 * length + verbatim).view(
                    np.int64
                )
                starts = np.flatnonzero(
                    predicate(length, hashes, token_counts)
                    & (positions + length <= token_counts)
                )
                starts = starts[
                    literal_cumsum[starts + length] - literal_cumsum[starts]
                    >= min_literals
                ]
                slots = form.values[starts[:, None] + np.arange(length)].view(np.int64)
                window_text_ids.append(text_ids[starts])
                window_arrays.append(
                    to_struct_array(
                        window=hashes[starts],
                        verbatim=np.full(len(starts), verbatim),
                        at=positions[starts].astype(np.int32),
                        tokens=token_counts[starts].astype(np.int32),
                        slots=to_list_array(
                            np.arange(len(starts) + 1) * length, slots.ravel()
                        ),
                    )
                )
        window_text_ids = np.concatenate(window_text_ids)
        sorted_windows = pa.concat_arrays(window_arrays).take(
            np.argsort(window_text_ids, kind="stable")
        )
        return to_list_array(
            offsets_from_lengths(np.bincount(window_text_ids, minlength=len(texts))),
            sorted_windows,
        )

    return map_texts(text, list_windows, _WINDOWS_SCHEMA)
