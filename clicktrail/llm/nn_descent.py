"""Near-duplicate detection for embeddings using NN-descent (Dong et al., 2011).

Each distinct vector is a *node* with a list of its nearest neighbours so far. Each pass groups nodes into small
*buckets* and refines their lists with a local join. Neighbourhood buckets hold a node with its neighbours and
reverse neighbours, which compares neighbours of neighbours. Random projection buckets initialize the graph and
supply new candidates. Passes continue until they find almost no new edges and recall on a sample, measured against
brute force, is high enough. An *edge* (or link) is a list entry that meets the similarity threshold.

A list that fills up with edges grows, up to a limit. A node that fills even the longest list is *saturated* (the
``crowded`` column): it lies in a dense cluster of near-duplicates with too many pairs to materialize. Local joins
still report which of these nodes are connected, and the edges among them are then counted exactly: by the triangle
inequality in the cluster's core, and by tiled comparison for the rest. Two clusters are also compared whenever
their centroids and radii allow an edge, and edges between them merge their connected components. The final counts
are validated against brute force on the sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.arrays import (
    to_list_array,
    offsets_from_lengths,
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
from clicktrail.operators.skew import with_group_totals
from clicktrail.sources.files import materialize, scratch_dir, store

log = logging.getLogger(__name__)

_PLANES_PER_TREE = 40
_MAX_TREES = 64
_COSINE_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6
_NEIGHBOUR_SCHEMA = (
    "node long, other long, cosine double, copies long, other_copies long"
)

# Maps each sampled node that has edges to (number of adjacent nodes, total row count of those nodes).
GroundTruth = dict[int, tuple[int, int]]


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the neighbour search.

    Attributes:
        threshold: Minimum cosine similarity for an edge.
        neighbours: Base length of a neighbour list. A list grows to twice its edge count if that is larger.
        max_neighbours: Maximum length of a neighbour list.
        trees: Random projection trees per pass. Doubled when a refinement pass misses ``min_recall``.
        leaf_size: Minimum average number of nodes per leaf.
        part_size: Larger leaves are split randomly into parts of this size. A tile holds two such parts.
        audit_nodes: Number of nodes, sampled by hash, that are compared with all others to measure recall.
        min_recall: Target for the mean fraction of a sampled node's true edges found in its list.
        max_passes: Maximum number of passes, after which the search stops with a warning regardless of recall.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 6
    leaf_size: int = 64
    part_size: int = 384
    audit_nodes: int = 2000
    min_recall: float = 0.98
    max_passes: int = 20


@dataclass(frozen=True)
class NeighbourGraph:
    """Neighbour list edges (``links``), ``bridges`` connecting saturated nodes, and the sample's ground ``truth``."""

    links: DataFrame
    bridges: DataFrame
    truth: GroundTruth


def find_near_duplicates(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the component's minimum id), ``kept`` and ``recall``.

    Vectors with the same label and dimension are compared in double precision. A vector has no edges if it is null,
    empty or zero, contains a null or non-finite value, or has a null label. Identical vectors match each other,
    so a duplicate row counts as another vector. A row with a null id is never ``kept``.
    ``recall`` is the mean fraction of a sampled vector's true edges to non-identical vectors, with no cap on their
    number, that are counted in its ``n_links``.
    """
    values = F.col(vector_column)
    labels = F.col(label_column)
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        labels.isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    )
    keyed = df.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, F.xxhash64(labels, values)).alias("node"),
        F.xxhash64(labels, F.size(values)).alias("group"),
        values.alias("vector"),
    )
    nodes = _deduplicate_vectors(keyed.filter(F.col("node").isNotNull()))
    graph = build_neighbour_graph(nodes, search)
    edges = graph.links.select("node", "other").union(graph.bridges)
    components = materialize(
        assign_component_ids(nodes.select("node", "least_id"), edges)
    )
    counts = _count_listed_edges(nodes, graph.links)
    clusters = _build_dense_clusters(nodes, graph.links, components)
    if not clusters.isEmpty():
        centres = _compute_centroids(clusters)
        inter_cluster_edges = materialize(
            _find_inter_cluster_edges(clusters, centres, search)
        )
        counts = counts.union(
            _count_intra_cluster_edges(clusters, centres, search)
        ).union(inter_cluster_edges.select("node", "rows"))
        if not inter_cluster_edges.isEmpty():
            edges = edges.union(
                inter_cluster_edges.filter(F.col("node") != F.col("other")).select(
                    "node", "other"
                )
            )
            components = assign_component_ids(nodes.select("node", "least_id"), edges)
    node_results = materialize(
        components.join(
            counts.groupBy("node").agg(F.sum("rows").alias("n_links")), "node"
        )
    )
    component_id = F.coalesce("component_id", "id")
    labelled = join_lookup(
        keyed.select("id", "node"),
        {"node": F.col("node"), "id": F.col("id")},
        node_results,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(False)).alias("kept"),
        F.lit(_final_recall(nodes, node_results, graph.truth, search)).alias("recall"),
    )
    return labelled.drop("node").withColumnRenamed("id", id_column)


def build_neighbour_graph(nodes: DataFrame, search: SearchConfig) -> NeighbourGraph:
    """Run NN-descent on materialized nodes with ``vector``, ``copies``, ``group`` and ``group_size`` columns."""
    ground_truth = _exact_edge_counts(nodes, search)
    neighbours, num_trees = None, search.trees
    with scratch_dir(nodes.sparkSession, "descent") as scratch:
        for iteration in range(search.max_passes):
            tiles = assign_tiles(
                _assign_projection_buckets(nodes, iteration, num_trees, search),
                search.part_size,
            )
            if iteration:
                tiles = tiles.select("node", *TILE_KEY).unionByName(
                    _assign_neighbourhood_buckets(neighbours, iteration - 1, search)
                )
            members = tiles.join(nodes.select("node", "vector", "copies"), "node")
            candidates = map_groups(
                members,
                TILE_KEY,
                partial(_local_join, search=search),
                _NEIGHBOUR_SCHEMA,
            )
            candidates = store(
                candidates.withColumn("since", F.lit(iteration)),
                f"{scratch}/met/pass={iteration}",
            )
            neighbours = store(
                _update_neighbour_lists(
                    neighbours, candidates.filter(F.col("cosine").isNotNull()), search
                ),
                f"{scratch}/lists-{iteration}",
            )
            recall, has_converged = _evaluate_convergence(
                neighbours, iteration, ground_truth, search
            )
            log.info(
                "Pass %d of NN-descent reaches a recall of %.4f", iteration, recall
            )
            if iteration and recall >= search.min_recall and has_converged:
                break
            if iteration and recall < search.min_recall:
                num_trees = max(num_trees, min(2 * num_trees, _MAX_TREES))
        else:
            log.warning(
                "NN-descent ends after %d passes at a recall of %.4f",
                search.max_passes,
                recall,
            )
        all_candidates = nodes.sparkSession.read.schema(candidates.schema).parquet(
            f"{scratch}/met"
        )
        bridges = all_candidates.filter(F.col("cosine").isNull()).select(
            "node", "other"
        )
        edges = neighbours.filter(F.col("cosine") >= search.threshold)
        return NeighbourGraph(materialize(edges), materialize(bridges), ground_truth)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    nodes = df.groupBy("node", "group", "vector").agg(
        F.min("id").alias("least_id"), F.count("*").alias("copies")
    )
    return materialize(
        with_group_totals(nodes, ["group"], ["node"], {"group_size": (F.sum, F.lit(1))})
    )


def _normalize_flat(vectors: pa.Array) -> np.ndarray:
    """L2-normalize each vector, avoiding overflow, and return the values as a flat array."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = offsets_from_lengths(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths
    )


def _normalize_to_matrix(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension and return them as the rows of a matrix."""
    return _normalize_flat(vectors).reshape(len(vectors), -1)


def _assign_projection_buckets(
    nodes: DataFrame, seed: int, num_trees: int, search: SearchConfig
) -> DataFrame:
    """Assign each node one ``bucket`` per tree by random hyperplane hashing. Larger groups use more planes."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), num_trees), np.int64)
        for length in np.unique(lengths):
            rng = np.random.default_rng(seed)
            matrix = _normalize_to_matrix(vectors.filter(lengths == length))
            for tree in range(num_trees):
                sign_bits = matrix @ rng.standard_normal((length, _PLANES_PER_TREE)) > 0
                codes[lengths == length, tree] = sign_bits @ (
                    1 << np.arange(_PLANES_PER_TREE)
                )
        return to_list_array(np.arange(len(vectors) + 1) * num_trees, codes.ravel())

    num_planes = F.greatest(
        F.floor(F.log2(F.col("group_size") / search.leaf_size)), F.lit(0)
    )
    codes = F.arrow_udf(hash_vectors, "array<long>")("vector")
    hashed_nodes = nodes.select(
        "node", "group", num_planes.alias("planes"), codes.alias("codes")
    )
    leaf = F.col("code") % F.pow(F.lit(2), "planes").cast("long")
    return (
        hashed_nodes.select("*", F.posexplode_outer("codes").alias("tree", "code"))
        .filter((F.col("planes") > 0) | (F.col("tree") == 0))
        .select("node", F.xxhash64("group", F.lit(seed), "tree", leaf).alias("bucket"))
    )


def _assign_neighbourhood_buckets(
    neighbours: DataFrame, prev_iteration: int, search: SearchConfig
) -> DataFrame:
    """Build a bucket for each node that gained a neighbour or a close reverse neighbour in the previous pass.

    A saturated node's list needs no refinement, so it only gets a bucket if an unsaturated node has an edge to it.
    """
    is_unsaturated = ~F.col("crowded")
    forward = neighbours.select("node", "other", "since", is_unsaturated).toDF(
        "bucket", "member", "since", "needed"
    )
    similarity_rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("cosine"), "node")
    )
    reverse = (
        neighbours.filter(is_unsaturated)
        .withColumn("rank", similarity_rank)
        .filter(F.col("rank") <= search.neighbours)
    )
    return (
        forward.union(
            reverse.select(
                "other", "node", "since", F.col("cosine") >= search.threshold
            )
        )
        .groupBy("bucket")
        .agg(
            F.collect_set("member").alias("members"),
            F.max("since").alias("since"),
            F.max("needed").alias("needed"),
        )
        .filter((F.col("since") == prev_iteration) & F.col("needed"))
        .select(
            F.explode(F.array_append("members", F.col("bucket"))).alias("node"),
            "bucket",
        )
        .withColumns({"low_part": F.lit(0), "high_part": F.lit(0)})
    )


def _pairwise_cosines(vectors: pa.Array) -> np.ndarray:
    """Return the cosine similarity matrix, with the diagonal set to -inf to exclude self-matches."""
    matrix = _normalize_to_matrix(vectors)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def _local_join(
    tiles: pa.RecordBatch, offsets: np.ndarray, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each node's nearest neighbours within its tile. Entries with a null cosine only record connectivity."""
    node_ids = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    vectors = tiles["vector"]
    entries = []
    for start, end in pairwise(offsets):
        cosines = _pairwise_cosines(vectors[start:end])
        is_edge = cosines >= search.threshold
        degrees = is_edge.sum(axis=1)
        nearest = np.argsort(-cosines, axis=1)[
            :, : min(search.max_neighbours, end - start - 1)
        ]
        src, rank = np.nonzero(
            np.arange(nearest.shape[1])
            < np.maximum(2 * degrees, search.neighbours)[:, None]
        )
        entries.append(
            (start + src, start + nearest[src, rank], cosines[src, nearest[src, rank]])
        )
        if degrees.any():
            src, dst = to_star_edges(np.stack(np.nonzero(np.triu(is_edge))))
            entries.append((start + src, start + dst, np.full(len(src), np.nan)))
    src, dst, cosine = map(np.concatenate, zip(*entries))
    columns = [
        node_ids[src],
        node_ids[dst],
        pa.array(cosine, mask=np.isnan(cosine)),
        copies[src],
        copies[dst],
    ]
    yield pa.record_batch(
        columns, ["node", "other", "cosine", "copies", "other_copies"]
    )


def _update_neighbour_lists(
    neighbours: DataFrame | None, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Merge candidates into each node's list and keep the nearest. ``since`` is the pass that first found an entry."""
    entries = (
        candidates
        if neighbours is None
        else candidates.unionByName(neighbours.drop("crowded"))
    )
    node_window = Window.partitionBy("node")
    degree = F.count_if(F.col("cosine") >= search.threshold).over(node_window)
    return (
        entries.groupBy("node", "other", "copies", "other_copies")
        .agg(F.max("cosine").alias("cosine"), F.min("since").alias("since"))
        .withColumn(
            "rank", F.row_number().over(node_window.orderBy(F.desc("cosine"), "other"))
        )
        .filter(F.col("rank") <= search.max_neighbours)
        .withColumn("links", degree)
        .filter(
            F.col("rank") <= F.greatest(2 * F.col("links"), F.lit(search.neighbours))
        )
        .select(
            *candidates.columns,
            (F.col("links") == search.max_neighbours).alias("crowded"),
        )
    )


def _exact_edge_counts(nodes: DataFrame, search: SearchConfig) -> GroundTruth:
    """Count the edges of a sample of nodes by blockwise brute force. Nodes without edges are omitted."""
    # Node ids are hashes, so the smallest ones form a random sample. The filter drops most others before sorting.
    sample_fraction = 2 * (search.audit_nodes + 10) / max(nodes.count(), 1)
    prefiltered = nodes.filter(
        F.col("node") / 2.0**64 + 0.5 <= sample_fraction
    ).select("node", "group", "vector")
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        prefiltered.orderBy("node").limit(search.audit_nodes).toArrow()
    )

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_ids, groups, vectors = (
            column.combine_chunks() for column in broadcast_sample.value.columns
        )
        node_ids, groups, totals = (
            node_ids.to_numpy(),
            groups.to_numpy(),
            np.zeros((2, len(node_ids)), np.int64),
        )
        for block in (
            batch[start : start + 2048]
            for batch in batches
            for start in range(0, len(batch), 2048)
        ):
            for group in np.intersect1d(groups, block["group"]):
                query_mask = groups == group
                candidates = block.filter(block["group"].to_numpy() == group)
                is_edge = (
                    _normalize_to_matrix(vectors.filter(query_mask))
                    @ _normalize_to_matrix(candidates["vector"]).T
                    >= search.threshold
                )
                is_edge &= node_ids[query_mask, None] != candidates["node"].to_numpy()
                totals[:, query_mask] += (
                    is_edge.sum(axis=1),
                    is_edge @ candidates["copies"].to_numpy(),
                )
        yield pa.record_batch(
            {"node": node_ids, "links": totals[0], "rows": totals[1]}
        ).filter(totals[0] > 0)

    counts = nodes.select("node", "group", "vector", "copies").mapInArrow(
        count_edges, "node long, links long, rows long"
    )
    return {
        node: (degree, num_rows)
        for node, degree, num_rows in counts.groupBy("node")
        .sum("links", "rows")
        .collect()
    }


def _evaluate_convergence(
    neighbours: DataFrame,
    iteration: int,
    ground_truth: GroundTruth,
    search: SearchConfig,
) -> tuple[float, bool]:
    """Return the sample's recall, up to the maximum list length, and whether this pass found few new edges."""
    sampled_node = F.when(
        F.col("node") <= max(ground_truth, default=-(2**63)), F.col("node")
    ).alias("audited")
    is_unsaturated = ~F.col("crowded")
    counts = (
        F.count("*"),
        F.count_if(is_unsaturated),
        F.count_if(is_unsaturated & (F.col("since") == iteration)),
    )
    rows = (
        neighbours.filter(F.col("cosine") >= search.threshold)
        .groupBy(sampled_node)
        .agg(*counts)
        .collect()
    )
    found_degrees = {node: degree for node, degree, _, _ in rows}
    recalls = [
        min(found_degrees.get(node, 0) / min(degree, search.max_neighbours), 1)
        for node, (degree, _) in ground_truth.items()
    ]
    num_edges, num_new_edges = (sum(row[column] for row in rows) for column in (2, 3))
    return (
        float(np.mean(recalls or [1])),
        num_new_edges <= (1 - search.min_recall) * num_edges,
    )


def _final_recall(
    nodes: DataFrame,
    node_results: DataFrame,
    ground_truth: GroundTruth,
    search: SearchConfig,
) -> float:
    """Return the mean recall of the sampled nodes' final edge counts, excluding their exact duplicates."""
    sample = node_results.filter(
        F.col("node") <= max(ground_truth, default=-(2**63))
    ).join(nodes, "node")
    edge_counts = dict(
        sample.select("node", F.col("n_links") - F.col("copies") + 1).collect()
    )
    recall = float(
        np.mean(
            [
                min(edge_counts[node] / num_rows, 1)
                for node, (_, num_rows) in ground_truth.items()
            ]
            or [1]
        )
    )
    if recall < search.min_recall:
        log.warning("The counted links reach a recall of only %.4f", recall)
    return recall


def _count_listed_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return partial counts of matching ``rows`` per node, from exact duplicates and edges with an unsaturated end."""
    duplicate_counts = nodes.select("node", (F.col("copies") - 1).alias("rows"))
    unsaturated_edges = edges.filter(~F.col("crowded"))
    symmetric_edges = unsaturated_edges.select("node", "other", "other_copies").union(
        unsaturated_edges.select("other", "node", "copies")
    )
    return duplicate_counts.union(symmetric_edges.distinct().drop("other"))


def _build_dense_clusters(
    nodes: DataFrame, edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialize the saturated nodes, with one ``bucket`` per connected component."""
    saturated_nodes = components.join(
        edges.filter("crowded").select("node").distinct(), "node"
    )
    cluster_id = F.xxhash64("group", "component_id").alias("bucket")
    return materialize(
        saturated_nodes.join(nodes, "node").select(
            cluster_id, "group", "node", "vector", "copies"
        )
    )


def _compute_centroids(clusters: DataFrame) -> DataFrame:
    values = clusters.select("bucket", F.posexplode("vector").alias("axis", "value"))
    sums = values.groupBy("bucket", "axis").agg(F.sum("value").alias("value"))
    centre = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    return materialize(sums.groupBy("bucket").agg(centre.alias("centre")))


def _angles_to_centroids(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Return the angle between each vector and its centroid, or pi if the centroid's direction is undefined."""
    with np.errstate(invalid="ignore"):
        cosines = segment_sums(
            _normalize_flat(vectors) * _normalize_flat(centres),
            offsets_from_lengths(vectors.value_lengths()),
        )
    return pa.array(np.arccos(np.nan_to_num(cosines, nan=-1).clip(-1, 1)))


def _find_inter_cluster_edges(
    clusters: DataFrame, centres: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find all edges between clusters, as partial ``rows`` counts per ``node`` with a connected ``other`` node.

    By the triangle inequality, a node can only have an edge into a cluster if its angle to the centroid is at most
    the cluster's radius plus the threshold angle.
    """
    max_angle = math.acos(search.threshold) + _ANGLE_TOLERANCE
    angle = F.arrow_udf(_angles_to_centroids, "double")("vector", "centre")

    def find_candidate_pairs(
        tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for tile in (tiles[start:end] for start, end in pairwise(offsets)):
            cluster_ids = tile["node"].to_numpy()
            radius = tile["radius"].to_numpy()
            with np.errstate(invalid="ignore"):
                is_far = (
                    np.arccos(_pairwise_cosines(tile["centre"]).clip(-1, 1))
                    > radius[:, None] + radius + max_angle
                )
            src, dst = np.nonzero(
                ~is_far & _tile_pair_mask(tile) & (cluster_ids[:, None] != cluster_ids)
            )
            yield pa.record_batch(
                {"heap": cluster_ids[src], "facing": cluster_ids[dst]}
            )

    angles = clusters.join(centres, "bucket").select(
        "bucket", "group", angle.alias("angle")
    )
    cluster_bounds = (
        angles.groupBy("bucket", "group")
        .agg(F.max("angle").alias("radius"))
        .join(centres, "bucket")
    )
    cluster_bounds = materialize(
        cluster_bounds.toDF("node", "bucket", "radius", "centre")
    )
    tiles = assign_pairwise_tiles(
        cluster_bounds.withColumn("settled", F.lit(False)), search.part_size
    )
    pairs = materialize(
        map_groups(tiles, TILE_KEY, find_candidate_pairs, "heap long, facing long")
    )
    target_bounds = pairs.join(
        cluster_bounds.select(F.col("node").alias("facing"), "radius", "centre"),
        "facing",
    )
    candidates = (
        clusters.withColumnRenamed("bucket", "heap")
        .join(target_bounds, "heap")
        .filter(angle <= F.col("radius") + max_angle)
    )
    pair_key = F.xxhash64(
        F.least("heap", "facing"), F.greatest("heap", "facing")
    ).alias("bucket")
    members = candidates.select(
        pair_key,
        "heap",
        "node",
        "vector",
        "copies",
        (F.col("heap") > F.col("facing")).alias("settled"),
    )
    tiles = assign_pairwise_tiles(materialize(members), search.part_size)
    return map_groups(
        tiles,
        TILE_KEY,
        partial(_find_inter_cluster_edges_in_tiles, search=search),
        "node long, other long, rows long",
    )


def _find_inter_cluster_edges_in_tiles(
    tiles: pa.RecordBatch, offsets: np.ndarray, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for tile in (tiles[start:end] for start, end in pairwise(offsets)):
        node_ids = tile["node"].to_numpy()
        cluster_ids = tile["heap"].to_numpy()
        is_edge = (_pairwise_cosines(tile["vector"]) >= search.threshold) & (
            cluster_ids[:, None] != cluster_ids
        )
        if is_edge.any():
            root_ids = node_ids.copy()
            row_counts = is_edge @ tile["copies"].to_numpy()
            src, root = to_star_edges(np.stack(np.nonzero(np.triu(is_edge))))
            root_ids[src] = node_ids[root]
            yield pa.record_batch(
                {"node": node_ids, "other": root_ids, "rows": row_counts}
            ).filter(row_counts > 0)


def _count_intra_cluster_edges(
    clusters: DataFrame, centres: DataFrame, search: SearchConfig
) -> DataFrame:
    """Count the edges within each cluster.

    Core nodes, those within half the threshold angle of the centroid, are all adjacent to each other, so only pairs
    involving a non-core node are compared.
    """
    min_core_cosine = math.cos(math.acos(search.threshold) / 2) + _COSINE_TOLERANCE

    def is_in_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        offsets = offsets_from_lengths(vectors.value_lengths())
        with np.errstate(invalid="ignore"):
            return pa.array(
                segment_sums(
                    _normalize_flat(vectors) * _normalize_flat(centres), offsets
                )
                >= min_core_cosine
            )

    is_core = F.arrow_udf(is_in_core, "boolean")("vector", "centre").alias("settled")
    members = materialize(
        clusters.join(centres, "bucket").select(*clusters.columns, is_core)
    )
    tiles = assign_pairwise_tiles(members, search.part_size)
    tile_counts = map_groups(
        tiles,
        TILE_KEY,
        partial(_count_edges_in_tiles, search=search),
        "node long, rows long",
    )
    core_nodes = with_group_totals(
        members.filter("settled"),
        ["bucket"],
        ["node"],
        {"core": (F.sum, F.col("copies"))},
    )
    return tile_counts.union(core_nodes.select("node", F.col("core") - F.col("copies")))


def _count_edges_in_tiles(
    tiles: pa.RecordBatch, offsets: np.ndarray, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for tile in (tiles[start:end] for start, end in pairwise(offsets)):
        is_edge = (
            _pairwise_cosines(tile["vector"]) >= search.threshold
        ) & _tile_pair_mask(tile)
        yield pa.record_batch(
            {"node": tile["node"], "rows": is_edge @ tile["copies"].to_numpy()}
        )


def _tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs to compare in this tile. Pairs within a part belong to that part's diagonal tile."""
    part = tile["part"].to_numpy()
    return (part[:, None] != part) | (tile["low_part"][0] == tile["high_part"][0])
