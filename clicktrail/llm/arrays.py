"""NumPy helpers for executor-side processing.

Variable-length lists are stored contiguously in one flat array. Each list is a *segment*, and segment ``i``
spans ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive), as in Arrow.
"""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def offsets_from_lengths(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_from_keys(*keys: np.ndarray) -> np.ndarray:
    """Return segment offsets, starting a new segment wherever any key changes."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero, and booleans are summed as integers."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def hash_combine(first, second) -> np.ndarray:
    """Hash ordered pairs of integers to ``uint64``. ``first`` must be an array."""
    state = first.astype(np.uint64, copy=False) * _GOLDEN + np.asarray(second).astype(
        np.uint64, copy=False
    )
    state = (state ^ (state >> np.uint64(30))) * _FIRST_MIX
    state = (state ^ (state >> np.uint64(27))) * _SECOND_MIX
    return state ^ (state >> np.uint64(31))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the root of its connected component."""
    node_ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (endpoints := endpoints[:, root[endpoints[0]] != root[endpoints[1]]]).size:
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([node_ids, node_ids[root]])[:, node_ids != node_ids[root]]
