"""Near-duplicate text detection using SimHash and the pigeonring principle (Qin and Xiao, 2018).

Two fingerprints share an *edge* if their Hamming distance is at most ``d``. Their 64 bits are split into a ring of
``d + 1`` segments. For every edge, some segment starts a chain around the ring that stays within a distance
budget: the first ``n`` segments differ in at most ``n * d / (d + 1)`` bits, for every ``n``.

Join keys are built from the first few segments of the chain. Each allocation of their budget masks out some half
segments, and matching fingerprints agree on the remaining bits for at least one mask. Candidate pairs that share a
key are filtered on the rest of the chain before the full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.arrays import (
    offsets_from_lengths,
    segment_ids,
    segment_positions,
    segment_sums,
    to_star_edges,
)
from clicktrail.llm.frames import (
    TILE_KEY,
    join_lookup,
    assign_pairwise_tiles,
    assign_tiles,
    assign_component_ids,
    map_groups,
)
from clicktrail.llm.text import map_texts, split_words, to_utf8_bytes
from clicktrail.operators.components import connected_components
from clicktrail.sources.files import materialize

BITS = 64
HASH_SEED = 42

# Once a task buffers more than this many new edges, it compacts them to at most one per fingerprint.
_EDGE_BUFFER_SIZE = 250_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words is hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. A text with fewer words forms a single
    shingle, and a text that is null or has no words hashes to zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Texts without words have fingerprint zero and are matched like any other. Duplicate rows and ids are preserved.
    Rows with a null id still connect other rows, and a component with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprint(text_column, shingle_words).alias("node"),
        )
    )
    components = materialize(
        _find_components(fingerprints, max_distance).select("node", "component_id")
    )
    labelled = join_lookup(
        fingerprints, {"node": F.col("node")}, components, "component_id"
    )
    return labelled.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicates` component, preserving all columns.

    Keeps the row with the minimum id, ordering nulls last. Ties are broken by the hash of the text.
    """
    doc_id = F.col(id_column)
    rank = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    ranked = docs.select(rank.alias("rank"), F.col(text_column).alias("text"))
    labelled = near_duplicates(ranked, "rank", "text", shingle_words, max_distance)
    representatives = (
        labelled.filter(F.col("rank") == F.col("component_id"))
        .select("rank")
        .distinct()
    )
    # Partial aggregation drops duplicate rows before the shuffle, and the join reuses that partitioning.
    deduplicated = docs.select(
        rank.alias("rank"), F.struct("*").alias("row")
    ).dropDuplicates(["rank"])
    return deduplicated.join(representatives, "rank", "left_semi").select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_segments: int = 3,
    part_size: int = 1024,
) -> DataFrame:
    """Return edges that preserve the exact near-duplicate components of the distinct fingerprints in ``node``.

    Increasing ``key_segments`` produces more keys and smaller buckets: at distance four, three segments give 25
    keys of 26 bits, and four give 70 keys of 32 bits. Buckets larger than ``part_size`` are first compared within
    random parts of that size, which connects most of a large near-duplicate cluster. Only members outside that
    cluster are then compared with the whole bucket. Neither setting affects connectivity, and each tile emits at
    most one edge per fingerprint.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS // 2 - 1}, not {max_distance}"
        )
    ring = _segment_masks(max_distance)
    keys = [
        F.struct(
            F.lit(start).cast("byte").alias("start"),
            _bucket_key(start, mask).alias("bucket"),
        )
        for start in range(len(ring))
        for mask in _key_masks(ring[start:] + ring[:start], key_segments)
    ]

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        return map_groups(
            tiles,
            TILE_KEY,
            partial(_find_edges_in_tiles, ring=ring),
            "node long, other long",
        )

    members = materialize(
        assign_tiles(fingerprints.select("node", F.inline(F.array(*keys))), part_size)
    )
    oversized_buckets = members.filter(F.col("parts") > 1).select(
        "bucket", "node", "start"
    )
    if oversized_buckets.isEmpty():
        return find_tile_edges(members)
    components = connected_components(find_tile_edges(members))
    return find_tile_edges(
        assign_pairwise_tiles(
            _flag_largest_component(oversized_buckets, components), part_size
        )
    ).union(components)


def _flag_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the members of each bucket's largest known component. Further edges between them are redundant."""
    with_parents = materialize(
        members.join(components, "node", "left").withColumn(
            "parent", F.coalesce("parent", "node")
        )
    )
    sizes = with_parents.groupBy("bucket", "parent").count()
    largest = materialize(
        sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "parent"))["parent"].alias("largest")
        )
    )
    in_largest = (F.col("parent") == F.col("largest")).alias("settled")
    return with_parents.join(largest, "bucket").select(*members.columns, in_largest)


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("least_id")))
    return assign_component_ids(nodes, find_fingerprint_edges(nodes, max_distance))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_utf8_bytes(
        pc.binary_replace_slice(words.strings, 0, 0, " ")
    )
    word_counts = np.diff(words.offsets)
    shingle_offsets = offsets_from_lengths(
        np.maximum(word_counts - shingle_words + 1, np.minimum(word_counts, 1))
    )
    text_idx = segment_ids(shingle_offsets)
    start_word = words.offsets[text_idx] + segment_positions(shingle_offsets)
    end_word = np.minimum(start_word + shingle_words, words.offsets[text_idx + 1])
    data, digest = data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(
        (byte_offsets[start_word] + 1).tolist(), byte_offsets[end_word].tolist()
    )
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        fingerprints |= (
            2 * segment_sums((hashes >> bit) & 1, shingle_offsets)
            > np.diff(shingle_offsets)
        ).astype(np.int64) << bit
    return pa.array(fingerprints)


def _segment_masks(max_distance: int) -> list[tuple[int, int]]:
    """Return two half masks for each of ``max_distance + 1`` segments, so ``n`` segments may differ in ``n - 1`` bits."""
    num_halves = 2 * (max_distance + 1)
    halves = [
        (1 << high) - (1 << low)
        for low, high in pairwise(BITS * i // num_halves for i in range(num_halves + 1))
    ]
    return list(zip(halves[::2], halves[1::2]))


def _key_masks(chain: list[tuple[int, int]], key_segments: int) -> Iterator[int]:
    """Yield a mask of the leading segments' bits that must match, for each valid allocation of the distance budget."""
    halves = [
        (segment_idx, half)
        for segment_idx, segment in enumerate(chain[:key_segments])
        for half in segment
    ]
    for excluded in combinations(halves, len(chain[:key_segments]) - 1):
        if all(
            segment_idx >= distance
            for distance, (segment_idx, _) in enumerate(excluded, 1)
        ):
            yield sum(half for _, half in halves) - sum(half for _, half in excluded)


def _bucket_key(start: int, mask: int) -> Column:
    signed_mask = F.lit(int(np.uint64(mask).view(np.int64))).cast("long")
    return F.xxhash64(F.lit(start), signed_mask, F.col("node").bitwiseAND(signed_mask))


def _find_edges_in_tiles(
    tiles: pa.RecordBatch, offsets: np.ndarray, ring: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Find edges by comparing rows of the same tile at increasing offsets, vectorized across all tiles."""
    node, start, part = (tiles[name].to_numpy() for name in ("node", "start", "part"))
    is_single_part = tiles["low_part"].to_numpy() == tiles["high_part"].to_numpy()
    segment_masks = np.array([sum(segment) for segment in ring + ring], np.uint64)
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(node))
    step = 1
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    while len(rows := rows[rows + step < tile_ends[rows]]):
        left = rows[is_single_part[rows] | (part[rows] != part[rows + step])]
        diff_bits = (node[left] ^ node[left + step]).view(np.uint64)
        candidates = _filter_by_distance_budget(diff_bits, start[left], segment_masks)
        left = left[candidates][np.bitwise_count(diff_bits[candidates]) < len(ring)]
        edges.append(np.stack([node[left], node[left + step]]))
        step = step + 1
        num_buffered = num_buffered + len(left)
        if num_buffered > _EDGE_BUFFER_SIZE:
            edges = [to_star_edges(np.hstack(edges))]
            num_buffered = 0
    yield pa.record_batch(list(to_star_edges(np.hstack(edges))), ["node", "other"])


def _filter_by_distance_budget(
    diff_bits: np.ndarray, start: np.ndarray, segment_masks: np.ndarray
) -> np.ndarray:
    """Return the indices of candidates whose chain stays within budget before its last segment.

    ``segment_masks`` contains the ring twice to handle wraparound.
    """
    candidates = np.arange(len(diff_bits))
    distance = np.zeros(len(diff_bits), np.uint8)
    for budget in range(len(segment_masks) // 2 - 1):
        distance = distance + np.bitwise_count(
            diff_bits[candidates] & segment_masks[start[candidates] + budget]
        )
        candidates = candidates[distance <= budget]
        distance = distance[distance <= budget]
    return candidates
