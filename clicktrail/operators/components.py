"""Distributed connected components, for graphs too large for a single machine.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Edges point from a ``node`` to a smaller ``parent``. Large-star and small-star steps alternate until every
component is a star around its minimum node. They never increase the edge count, and each iteration at least
halves the length of a chain.

Before each iteration, every task also merges the components formed by its local edges. This needs no shuffle
and eliminates most of the iterations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.skew import with_group_totals
from clicktrail.sources.files import materialize, scratch_dir, store

# A task processes this many Arrow batches at a time, which is a million edges by default.
MAX_BATCHES_PER_CHUNK = 100
_EDGES_PER_BATCH = 10_000


def connected_components(
    graph: DataFrame, batches_at_once: int = MAX_BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each node of an undirected graph, given as a two-column edge list, with its component's minimum node.

    The result has the columns ``node`` and ``parent``. A component's minimum node has no row.
    """
    id_cols = graph.columns
    edges = _deduplicate_edges(
        graph.select(
            F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
        )
    )
    with scratch_dir(graph.sparkSession, "components") as tmp_dir:
        for iteration in count():
            edges = _compute_local_components(
                store(edges, f"{tmp_dir}/edges-{iteration}"), batches_at_once
            )
            edges = store(edges, f"{tmp_dir}/joined-{iteration}")
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _merge_parents(
                store(_compress_paths(edges), f"{tmp_dir}/skipped-{iteration}")
            )


def _compute_local_components(edges: DataFrame, batches_at_once: int) -> DataFrame:
    """Run union-find on each chunk of stored edges, producing one star per local component.

    Larger chunks merge more nodes, so the input is coalesced to at most one partition per chunk.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_once)):
            ids, endpoints = np.unique(
                np.concatenate(pa.Table.from_batches(chunk).columns),
                return_inverse=True,
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            has_parent = ids != ids[root]
            yield pa.record_batch(
                [ids[has_parent], ids[root][has_parent]], ["node", "parent"]
            )

    num_chunks = 1 + edges.count() // (batches_at_once * _EDGES_PER_BATCH)
    return edges.coalesce(num_chunks).mapInArrow(union_find, edges.schema)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum parent of its parent, if there is one (large-star)."""
    children = edges.select(F.col("parent").alias("hub"), "node", "parent")
    parents = edges.select(
        F.col("node").alias("hub"), F.lit(None).alias("node"), "parent"
    )
    with_min = with_group_totals(
        children.union(parents),
        ["hub"],
        ["node", "parent"],
        {"least": (F.min, F.col("parent"))},
    )
    return (
        with_min.filter(F.col("node").isNotNull())
        .select("node", F.col("least").alias("parent"))
        .distinct()
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one (small-star)."""
    with_min = with_group_totals(
        edges, ["node"], ["parent"], {"least": (F.min, F.col("parent"))}
    )
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _deduplicate_edges(
        with_min.select(node.alias("node"), F.col("least").alias("parent"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every component is a star, i.e. that every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("has_parent").alias("has_parent")
    )
    return degrees.filter((F.col("has_parent") == 1) & (F.col("edges") > 1)).isEmpty()
