"""Spatial indexing for the top-k search: cost metrics, k-d tree cells and query routing."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Metric:
    """A cost function, where lower is better.

    ``matrix(queries, points)`` returns the pairwise costs, up to rounding error. ``bound(queries,
    low, high)`` returns the row-wise minimum cost within a bounding box, which for a single point is
    its exact cost.
    """

    matrix: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    left = np.column_stack([queries, (queries**2).sum(axis=1), np.ones(len(queries))])
    right = np.column_stack(
        [-2 * points, np.ones(len(points)), (points**2).sum(axis=1)]
    )
    return left @ right.T


SQUARED_DISTANCE = Metric(
    matrix=_squared_distances,
    bound=lambda queries, low, high: ((queries - queries.clip(low, high)) ** 2).sum(
        axis=1
    ),
)
NEGATIVE_DOT_PRODUCT = Metric(
    matrix=lambda queries, points: -queries @ points.T,
    bound=lambda queries, low, high: -np.maximum(queries * low, queries * high).sum(
        axis=1
    ),
)


def _find_best_split(points: np.ndarray, min_size: float) -> tuple[int, float] | None:
    """Find the best split on the highest-variance axis that allows ``min_size`` points per side."""
    n_left = np.arange(1, len(points))
    n_right = n_left[::-1]
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        is_valid = (np.diff(values) > 0) & (np.minimum(n_left, n_right) >= min_size)
        if is_valid.any():
            gain = np.cumsum(values - values.mean())[:-1] ** 2 / (n_left * n_right)
            return axis, values[np.where(is_valid, gain, -1).argmax()]
    return None


@dataclass(frozen=True)
class KDTree:
    """A k-d tree whose leaves are the cells.

    Node i's children are ``child[i]`` and ``child[i] + 1``; for a leaf, ``child[i]`` is -1.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float) -> KDTree:
        """Split nodes until each holds at most ``leaf_size`` sampled points or has no valid split."""
        queue, nodes = deque([sample]), []
        while queue:
            points = queue.popleft()
            split = (
                _find_best_split(points, leaf_size / 4)
                if len(points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0.0, -1))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            queue += [
                points[points[:, axis] <= threshold],
                points[points[:, axis] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes)))

    def descend(self, n_rows: int, should_go_right: Callable) -> np.ndarray:
        """Return the cell each row reaches, branching on ``should_go_right(rows, nodes)``."""
        nodes = np.zeros(n_rows, np.int32)
        while (rows := np.flatnonzero(self.child[nodes] >= 0)).size:
            nodes[rows] = self.child[nodes[rows]] + should_go_right(rows, nodes[rows])
        return nodes

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""

        def should_go_right(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return points[rows, self.axis[nodes]] > self.threshold[nodes]

        return self.descend(len(points), should_go_right)


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries to cells using the exact bounding box of the points under each node.

    Both routing methods return ``(rows, cells)``, with one entry per query and cell to search.
    """

    cells: KDTree
    metric: Metric
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_leaves(
        cls, tree: KDTree, metric: Metric, low: np.ndarray, high: np.ndarray
    ) -> QueryRouter:
        """Build a router by propagating the leaves' ``low`` and ``high`` bounds upward, in place."""
        for node in np.flatnonzero(tree.child >= 0)[::-1]:
            children = slice(tree.child[node], tree.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return cls(tree, metric, low, high)

    def _bound(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self.metric.bound(queries, self.low[nodes], self.high[nodes])

    def _promising_cells(self, queries: np.ndarray) -> np.ndarray:
        def should_go_right(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            left_child = self.cells.child[nodes]
            return self._bound(queries[rows], left_child + 1) < self._bound(
                queries[rows], left_child
            )

        return self.cells.descend(len(queries), should_go_right)

    def first_visits(
        self, queries: np.ndarray, _max_costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Route each query to one cell by greedily following the child with the better bound."""
        return np.arange(len(queries)), self._promising_cells(queries)

    def further_visits(
        self, queries: np.ndarray, max_costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Route each query to all remaining cells whose lower bound is within its maximum cost."""
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), int)
        leaf_visits = []
        while rows.size:
            within_limit = self._bound(queries[rows], nodes) <= max_costs[rows]
            rows = rows[within_limit]
            nodes = nodes[within_limit]
            is_leaf = self.cells.child[nodes] < 0
            leaf_visits.append(np.stack([rows[is_leaf], nodes[is_leaf]]))
            rows = rows[~is_leaf].repeat(2)
            nodes = (self.cells.child[nodes[~is_leaf], None] + [0, 1]).ravel()
        rows, cells = np.hstack(leaf_visits)
        unvisited = cells != self._promising_cells(queries)[rows]
        return rows[unvisited], cells[unvisited].astype(np.int32)
