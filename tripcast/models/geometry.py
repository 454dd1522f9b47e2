"""Vectorised searches over feature space, which tasks run on one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tripcast.schemas import FEATURES

# Distances that agree to this many decimals are ties.
DISTANCE_DECIMALS = 9
# Distances computed in one go: few enough to stay in the processor's cache.
DISTANCES_PER_CHUNK = 1 << 17


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Arrow columns of doubles side by side; nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The six feature columns of a table, as numbers."""
    return as_matrix(rows[name].cast(pa.float64()) for name in FEATURES)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label that occurs, with the positions at which it does."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of each query's ``k`` nearest points; earlier points win ties.

    A matrix product shortlists the points that can qualify, with slack for its rounding errors.
    Only those get an exact distance.
    """
    k = min(k, len(points))
    positions = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    factors = np.vstack([-2 * points.T, np.square(points).sum(axis=1)])
    step = max(1, DISTANCES_PER_CHUNK // len(points))
    for start in range(0, len(queries), step):
        some = queries[start : start + step]
        # Squared distances, less the squared length of the query.
        rough = np.column_stack([some, np.ones(len(some))]) @ factors
        kth = np.partition(rough, k - 1, axis=1)[:, k - 1]
        limit = kth + 1e-7 * (1 + np.abs(kth) + np.square(some).sum(axis=1))
        query, point = np.divmod(np.flatnonzero(~(rough > limit[:, None])), len(points))
        exact = np.sqrt(np.square(some[query] - points[point]).sum(axis=1))
        ranked = np.lexsort((exact.round(DISTANCE_DECIMALS), query))
        best = ranked[
            np.searchsorted(query, np.arange(len(some)))[:, None] + np.arange(k)
        ]
        positions[start : start + step], distances[start : start + step] = (
            point[best],
            exact[best],
        )
    return positions, distances


class SplitTree:
    """A binary tree of axis-parallel splits, from a list of nodes with the root first.

    A node with a ``feature`` sends points at or below its ``threshold`` to list position ``left``
    and the others to ``right``. Any other node is a leaf.
    """

    def __init__(self, nodes: Sequence[Mapping]):
        self.is_split = np.array([node.get("feature") is not None for node in nodes])

        def field(name: str, kind: type) -> np.ndarray:
            pairs = zip(nodes, self.is_split)
            return np.array(
                [kind(node[name] if is_split else 0) for node, is_split in pairs]
            )

        self.feature = field("feature", int)
        self.threshold = field("threshold", float)
        self.left = field("left", int)
        self.right = field("right", int)

    def depth(self) -> int:
        """The most splits on a path. Raises ValueError unless every path ends in a leaf."""
        level = np.array([0])
        for depth in range(len(self.is_split)):
            if level.min() < 0 or level.max() >= len(self.is_split):
                break
            level = level[self.is_split[level]]
            if not len(level):
                return depth
            level = np.union1d(self.left[level], self.right[level])
        raise ValueError("the nodes do not form a tree")

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The list position of the leaf that each point reaches."""
        node = np.zeros(len(points), dtype=np.int64)
        moving = np.flatnonzero(self.is_split[node])
        while len(moving):
            at = node[moving]
            goes_left = points[moving, self.feature[at]] <= self.threshold[at]
            node[moving] = at = np.where(goes_left, self.left[at], self.right[at])
            moving = moving[self.is_split[at]]
        return node
