"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np

from clicktrail.llm.nn_descent import SearchConfig, find_near_duplicates
from tests import brute_force
from tests.helpers import create_df, rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_finds_pairs_chains_and_clusters_larger_than_max_neighbours(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((600, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    noisy_copies = base_vectors[:60] + 0.3 * rng.standard_normal((60, 32))
    cluster_specs = [(100, 10, 0.2), (101, 120, 0.2), (102, 200, 0.02)]
    clusters = [
        base_vectors[index] + stddev * rng.standard_normal((size, 32))
        for index, size, stddev in cluster_specs
    ]
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            noisy_copies,
            *clusters,
            clusters[1][:3],
            noisy_copies[:3],
        ]
    )
    config = SearchConfig(
        neighbours=4, max_neighbours=16, leaf_size=32, part_size=40, min_recall=1.0
    )
    result_df = find_near_duplicates(
        create_df(spark, SCHEMA, [(n, list(vec), 0) for n, vec in enumerate(vectors)]),
        search=config,
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = dict(
        brute_force.components(np.argwhere(np.triu(adjacency, 1)).tolist())
    )
    degrees = adjacency.sum(axis=1) - 1
    assert rows(result_df) == [
        (n, degree, component_ids.get(n, n), n not in component_ids, 1.0)
        for n, degree in enumerate(degrees)
    ]


def make_bridged_clusters() -> np.ndarray:
    """Return two dense clusters connected by a single edge between one outlier from each."""
    angles = np.array([*[0.0] * 600, 0.3, 0.65, *[0.95] * 600])[:, None]
    noise = 0.001 * np.random.default_rng(1).standard_normal((len(angles), 8))
    return np.cos(angles) * np.eye(8)[0] + np.sin(angles) * np.eye(8)[1] + noise


def test_single_edge_merges_two_clusters(spark):
    vectors = make_bridged_clusters()
    config = SearchConfig(
        neighbours=4, max_neighbours=4, trees=2, leaf_size=2000, part_size=60
    )
    result_df = find_near_duplicates(
        create_df(spark, SCHEMA, [(n, list(vec), 0) for n, vec in enumerate(vectors)]),
        search=config,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    assert rows(result_df) == [
        (n, degree, 0, n == 0, 1.0) for n, degree in enumerate(degrees)
    ]


def test_matches_only_valid_vectors_with_same_label_and_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    similar_rows = [
        (0, [1.0, 2.0]),
        (1, [1e200, 2e200]),
        (2, [1e-200, 2e-200]),
        (2, [1e-200, 2e-200]),
        (None, [1.0, 2.1]),
    ]
    unmatched_rows = [
        ([1.0, 2.0], 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(vec, 1) for vec in invalid_vectors]
    data = [(*row, 1) for row in similar_rows] + [
        (n, *row) for n, row in enumerate(unmatched_rows, 3)
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_df(spark, SCHEMA, data))
    )
    assert rows(result_df, "vec_id", "n_links", "component_id", "kept") == [
        *[(n, 4, 0, n == 0) for n in (0, 1, 2, 2)],
        *[(n, 0, n, True) for n in range(3, 3 + len(unmatched_rows))],
        (None, 4, 0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, SCHEMA, [])).isEmpty()
