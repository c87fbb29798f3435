"""Exact nearest-centroid search for integer vectors using a vantage-point tree (Yianilos, 1993).

Each internal node partitions its centroids by distance from one of them, the vantage point, and
stores the distance range (shell) of each partition. The triangle inequality then gives a lower bound
on the distance from a vector to any centroid in a partition. Bounds are rounded down and only decide
which nodes are visited; the nearest centroid is chosen in the leaves by exact squared distance.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 4

# Much larger than the relative error of a double-precision square root.
_ROUNDING_TOLERANCE = 1e-12
_MAX_BATCH_ELEMENTS = 2**19
_MAX_QUEUE_SLOTS = 2**22


class VantageTree(NamedTuple):
    """A vantage-point tree stored as arrays indexed by node, with the root at index 0.

    An internal node has two ``children``. Each child's row of ``shells`` holds the minimum and maximum
    distance of its centroids from the vantage point, which is the first of the node's ``members``. A
    leaf has no children (0), and its members are all its centroids, repeated to pad the row.
    """

    centroids: np.ndarray
    members: np.ndarray
    children: np.ndarray
    shells: np.ndarray


class NearestCentroids(NamedTuple):
    """Each vector's ``cluster``, squared ``distance`` to its centroid, and number of ``leaves`` visited."""

    cluster: np.ndarray
    distance: np.ndarray
    leaves: np.ndarray


def build_tree(centroids: np.ndarray) -> VantageTree:
    """Build the tree by repeatedly splitting at the median distance from an outlying centroid."""
    exact_centroids = centroids.astype(_overflow_safe_dtype(centroids))
    partitions = [np.arange(len(centroids))]
    nodes = []
    for partition in partitions:
        if len(partition) <= LEAF_SIZE:
            nodes.append(
                (np.resize(np.sort(partition), LEAF_SIZE), (0, 0), np.zeros((2, 2)))
            )
            continue
        vantage_idx = partition[
            _squared_norm(
                exact_centroids[partition] - exact_centroids[partition[0]]
            ).argmax()
        ]
        distances = _float_sqrt(
            _squared_norm(exact_centroids[partition] - exact_centroids[vantage_idx])
        )
        halves = np.array_split(distances.argsort(), 2)
        shells = [distances[half[[0, -1]]] for half in halves]
        nodes.append(
            (
                np.full(LEAF_SIZE, vantage_idx),
                (len(partitions), len(partitions) + 1),
                shells,
            )
        )
        partitions += [partition[half] for half in halves]
    return VantageTree(centroids, *map(np.array, zip(*nodes)))


def find_nearest_centroids(tree: VantageTree, points: np.ndarray) -> NearestCentroids:
    """Find the nearest centroid for each row of ``points``, breaking ties by the lowest index."""
    dtype = _overflow_safe_dtype(points, tree.centroids)
    tree = tree._replace(centroids=tree.centroids.astype(dtype, copy=False))
    elements_per_leaf = LEAF_SIZE * points.shape[1]
    n_nodes = len(tree.members)
    batch_size = min(
        _MAX_BATCH_ELEMENTS // elements_per_leaf, _MAX_QUEUE_SLOTS // n_nodes
    )
    batches = np.array_split(
        points.astype(dtype, copy=False), len(points) // max(batch_size, 1) + 1
    )
    return NearestCentroids(
        *map(np.concatenate, zip(*(_search(tree, batch) for batch in batches)))
    )


class _PriorityQueues:
    """One priority queue of nodes per vector, padded to a common capacity. Each starts with the root.

    Free slots have an infinite bound, so popping an empty queue returns an infinite bound.
    """

    def __init__(self, size: int) -> None:
        self._bounds = np.zeros((size, 1))
        self._nodes = np.zeros((size, 1), np.int32)

    def pop(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = rows, self._bounds[rows].argmin(axis=1)
        bounds, self._bounds[slots] = self._bounds[slots], np.inf
        return self._nodes[slots], bounds

    def push(self, rows: np.ndarray, nodes: np.ndarray, bounds: np.ndarray) -> None:
        if np.isfinite(self._bounds[rows]).all(axis=1).any():
            self._bounds = np.hstack([self._bounds, np.full_like(self._bounds, np.inf)])
            self._nodes = np.hstack([self._nodes, self._nodes])
        slots = rows, self._bounds[rows].argmax(axis=1)
        self._nodes[slots], self._bounds[slots] = nodes, bounds


def _search(tree: VantageTree, points: np.ndarray) -> NearestCentroids:
    """Run best-first branch and bound with one queue per vector, advancing all vectors in lockstep."""
    size = len(points)
    best = NearestCentroids(
        np.zeros(size, np.int32), np.zeros(size, points.dtype), np.zeros(size, np.int32)
    )
    queues = _PriorityQueues(size)
    radius = np.full(size, np.finfo(float).max)
    active_rows = np.arange(size)
    while len(active_rows):
        nodes, bounds = queues.pop(active_rows)
        # A node whose bound equals the radius may hold an equidistant centroid with a lower index.
        in_radius = bounds <= radius[active_rows]
        active_rows = active_rows[in_radius]
        nodes = nodes[in_radius]
        bounds = bounds[in_radius]
        is_leaf = tree.children[nodes, 0] == 0

        rows = active_rows[~is_leaf]
        internal_nodes = nodes[~is_leaf]
        distance = _float_sqrt(
            _squared_norm(
                points[rows] - tree.centroids[tree.members[internal_nodes, 0]]
            )
        )
        for side in range(2):
            low, high = tree.shells[internal_nodes, side].T
            shell_distance = np.maximum(
                low - distance, distance - high
            ) - _ROUNDING_TOLERANCE * (distance + high)
            child_bounds = np.where(
                shell_distance <= radius[rows],
                np.maximum(shell_distance, bounds[~is_leaf]),
                np.inf,
            )
            queues.push(rows, tree.children[internal_nodes, side], child_bounds)

        rows = active_rows[is_leaf]
        _visit_leaves(tree, tree.members[nodes[is_leaf]], points, rows, best)
        radius[rows] = _float_sqrt(best.distance[rows])
    return best


def _visit_leaves(
    tree: VantageTree,
    members: np.ndarray,
    points: np.ndarray,
    rows: np.ndarray,
    best: NearestCentroids,
) -> None:
    distances = _squared_norm(points[rows, None] - tree.centroids[members])
    nearest_idx = np.arange(len(rows)), distances.argmin(axis=1)
    distance = distances[nearest_idx]
    cluster = members[nearest_idx]
    wins_tiebreak = (distance == best.distance[rows]) & (cluster < best.cluster[rows])
    improved = (
        (best.leaves[rows] == 0) | (distance < best.distance[rows]) | wins_tiebreak
    )
    best.distance[rows[improved]], best.cluster[rows[improved]] = (
        distance[improved],
        cluster[improved],
    )
    best.leaves[rows] += 1


def _overflow_safe_dtype(*vectors: np.ndarray) -> type:
    """Return ``int64`` if no squared distance can overflow it, otherwise ``object`` (Python integers)."""
    value_range = max(int(v.max(initial=0)) for v in vectors) - min(
        int(v.min(initial=0)) for v in vectors
    )
    return np.int64 if vectors[0].shape[1] * value_range**2 < 2**63 else object


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=-1)


def _float_sqrt(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float))
