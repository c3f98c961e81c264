"""NumPy routines for nearest-neighbour search, run on one bounded group of vectors at a time.

Cells are the leaves of a k-d tree, and probes are query vectors. This module runs on executors and
imports nothing else from the library, so it can be serialized with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batch size limits: distances held in memory at once, and probes per tree traversal.
_BLOCK, _DESCENDING = 1 << 16, 256

# Relative tolerance for comparisons, so that rounding error never excludes a true neighbour.
_ROUNDING_TOLERANCE = 1e-12


class KDTree:
    """A k-d tree that bisects ``sample`` ``depth`` times, on each node's highest-variance axis.

    The root is node 1, and the children of node n are 2n and 2n + 1.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.dimensions = sample.shape[1]
        self._depth = depth
        self._axes = np.zeros(1 << depth, int)
        self._cuts = np.full(1 << depth, np.inf)
        subsets = [sample]
        for level in range(depth):
            children = []
            for node, subset in enumerate(subsets, 1 << level):
                if len(subset) > 1:
                    self._axes[node] = subset.var(axis=0).argmax()
                    values = np.sort(subset[:, self._axes[node]])
                    num_below_max = np.searchsorted(values, values[-1])
                    self._cuts[node] = values[min(len(subset) // 2, num_below_max) - 1]
                right_mask = subset[:, self._axes[node]] > self._cuts[node]
                children += subset[~right_mask], subset[right_mask]
            subsets = children

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        nodes = np.ones(len(vectors), np.int32)
        rows = np.arange(len(vectors))
        for _ in range(self._depth):
            nodes = 2 * nodes + (vectors[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes

    def cells_within(
        self, vectors: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield 2 x n batches of (row index, cell id) for the cells within each vector's radius."""
        for start in range(0, len(vectors), _DESCENDING):
            rows = np.arange(start, min(start + _DESCENDING, len(vectors)))
            nodes = np.ones(len(rows), int)
            sq_offsets = np.zeros((len(rows), self.dimensions))
            for _ in range(self._depth):
                split_offsets = vectors[rows, self._axes[nodes]] - self._cuts[nodes]
                far_sq_offsets = sq_offsets.copy()
                far_sq_offsets[np.arange(len(rows)), self._axes[nodes]] = (
                    split_offsets**2
                )
                far_mask = far_sq_offsets.sum(axis=1) <= sq_radii[rows]
                near_nodes = 2 * nodes + (split_offsets > 0)
                rows = np.append(rows, rows[far_mask])
                nodes = np.append(near_nodes, near_nodes[far_mask] ^ 1)
                sq_offsets = np.vstack([sq_offsets, far_sq_offsets[far_mask]])
            yield np.stack([rows, nodes])


def add_cell(points: pa.RecordBatch, tree: KDTree) -> pa.RecordBatch:
    """Append a ``cell`` column with each vector's cell id."""
    return points.append_column(
        "cell", pa.array(tree.cells(to_vector_matrix(points, tree.dimensions)))
    )


def route_probes(group: pa.Table, tree: KDTree, count: int, reach: float) -> pa.Table:
    """Route a batch of one cell's probes to cells that may hold their ``count`` nearest candidates.

    The group's candidates give a radius guaranteed to contain that many neighbours. Each probe is
    routed to the cells within ``reach`` times that radius, packed into one row per target cell.
    """
    probes = group.filter(group["is_probe"])
    vectors = to_vector_matrix(probes, tree.dimensions)
    candidates = to_vector_matrix(group.filter(group["is_candidate"]), tree.dimensions)
    sq_radii = np.full(len(vectors), np.inf)
    if len(candidates) >= count:
        shifted_probes = vectors - candidates[0]
        shifted_candidates = candidates - candidates[0]
        for rows, sq_distances in _squared_distances(
            shifted_probes, shifted_candidates
        ):
            sq_radii[rows] = _kth_smallest(sq_distances, count)
        sq_radii += _rounding_error_bound(shifted_probes, shifted_candidates)

    routes = np.hstack(
        [np.empty((2, 0), int), *tree.cells_within(vectors, reach**2 * sq_radii)]
    )
    probe_indexes, cells = routes[:, np.argsort(routes[1])]
    target_cells, starts = np.unique(cells, return_index=True)
    offsets = np.append(starts, len(cells))
    packed = np.c_[vectors, sq_radii][probe_indexes]
    return pa.table(
        {
            "cell": pa.array(target_cells, pa.int32()),
            "ids": pa.ListArray.from_arrays(
                offsets, probes["id"].combine_chunks().take(probe_indexes)
            ),
            "probes": pa.array(
                [packed[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
            ),
        }
    )


def search_cell(
    routed_probes: pa.Table, cell: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Find each probe's ``count`` nearest candidates in a cell, within its radius, keeping ties."""
    packed = np.frombuffer(b"".join(routed_probes["probes"].to_pylist())).reshape(
        -1, dimensions + 1
    )
    vectors = packed[:, :-1]
    candidates = to_vector_matrix(cell, dimensions)
    probe_indexes, neighbour_indexes = [], []
    if len(candidates):
        shifted_probes = vectors - candidates[0]
        shifted_candidates = candidates - candidates[0]
        tolerance = _rounding_error_bound(shifted_probes, shifted_candidates)
        sq_radii = packed[:, -1] + tolerance
        for rows, sq_distances in _squared_distances(
            shifted_probes, shifted_candidates
        ):
            probe_idx, candidate_idx = np.divmod(
                np.flatnonzero(sq_distances <= sq_radii[rows, None]),
                len(shifted_candidates),
            )
            over_limit = np.flatnonzero(np.bincount(probe_idx) > count)
            if len(over_limit):
                kth_sq_distances = _kth_smallest(sq_distances[over_limit], count)
                sq_radii[rows.start + over_limit] = (
                    kth_sq_distances + tolerance[rows.start + over_limit]
                )
                in_radius = (
                    sq_distances[probe_idx, candidate_idx] <= sq_radii[rows][probe_idx]
                )
                probe_idx = probe_idx[in_radius]
                candidate_idx = candidate_idx[in_radius]
            probe_indexes.append(rows.start + probe_idx)
            neighbour_indexes.append(candidate_idx)
    probe_indexes = _concat_indexes(probe_indexes)
    neighbour_indexes = _concat_indexes(neighbour_indexes)
    return pa.table(
        {
            "probe": pc.list_flatten(routed_probes["ids"]).take(probe_indexes),
            "neighbour": cell["id"].take(neighbour_indexes),
            "distance": np.linalg.norm(
                vectors[probe_indexes] - candidates[neighbour_indexes], axis=1
            ),
        }
    )


def to_vector_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the ``vector`` column to a NumPy matrix."""
    return pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimensions)


def _concat_indexes(indexes: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, int), *indexes])


def _batched_dot_products(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise dot products of ``a`` and ``b``, batched over the rows of ``a``."""
    batch_size = max(_BLOCK // max(len(b), 1), 8)
    for start in range(0, len(a), batch_size):
        yield slice(start, start + batch_size), a[start : start + batch_size] @ b.T


def _squared_distances(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    return _batched_dot_products(
        np.c_[a, (a * a).sum(axis=1), np.ones(len(a))],
        np.c_[-2 * b, np.ones(len(b)), (b * b).sum(axis=1)],
    )


def _rounding_error_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bound the rounding error of :func:`_squared_distances` from each row of ``a`` to ``b``."""
    return _ROUNDING_TOLERANCE * ((a * a).sum(axis=1) + (b * b).sum(axis=1).max())


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, k - 1, axis=1)[:, k - 1]
