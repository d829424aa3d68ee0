"""A KD-tree for exact maximum inner product search over integer vectors, inside a task."""

import heapq
from dataclasses import dataclass

import numpy as np

from seqlake.llm.vectors import (
    MAX_SCORE,
    NO_SCORE,
    TopKCandidates,
    inner_products,
    squared_norms,
)

# Bounds are computed in doubles, and widened by more than their rounding can amount to.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KdTree:
    """Splits at the median of the widest dimension, with a tight box around each node's points.

    The tree consists of plain arrays, so that it can be stored. Node `i` has the children `2i + 1`
    and `2i + 2`, its box from `low` to `high`, and the largest of its points' squared `norms`. The
    `points`, with their `ids` and `rows`, are in the order of the leaves.
    """

    points: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    norms: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, rows: np.ndarray, leaf_size: int = 128
    ) -> "KdTree":
        n_leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        low, high = np.empty((2, 2 * n_leaves - 1, points.shape[1]))
        order = np.arange(len(points))
        norms = np.empty(len(low))
        for node in range(len(low)):
            span = _node_slice(node, len(points))
            members = points[order[span]]
            low[node], high[node] = members.min(axis=0), members.max(axis=0)
            norms[node] = squared_norms(members).max()
            if node < n_leaves - 1:
                median = _node_slice(2 * node + 1, len(points)).stop - span.start
                within = np.argpartition(
                    members[:, np.argmax(high[node] - low[node])], median
                )
            else:
                within = np.argsort(ids[order[span]])
            order[span] = order[span][within]
        return cls(points[order], ids[order], rows[order], low, high, norms)

    @classmethod
    def from_flat(cls, arrays: dict[str, np.ndarray], width: int) -> "KdTree":
        matrices = {
            name: arrays[name].reshape(-1, width) for name in ("points", "low", "high")
        }
        return cls(**arrays | matrices)

    def search(
        self, queries: np.ndarray, own_rows: np.ndarray, leaders: TopKCandidates
    ) -> int:
        """Offer each query the points that can still enter its `leaders`, except for its own row.

        The queries share one best-first traversal. A node is entered only by those whose bound for
        it reaches their k-th score, from this tree or earlier ones. Returns the scores computed.
        """
        norms, n_scored = squared_norms(queries), 0
        frontier = [(0.0, 0, np.arange(len(queries)), self._bounds(0, queries, norms))]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            if not len(active := active[bounds >= leaders.kth[active]]):
                continue
            entering = queries[active]
            if node < len(self.low) // 2:
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(child, entering, norms[active])
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            leaf = _node_slice(node, len(self.points))
            scores = inner_products(entering, self.points[leaf])
            scores[own_rows[active, None] == self.rows[leaf]] = NO_SCORE
            leaders.offer(active, self.ids[leaf], scores)
            n_scored += scores.size
        return n_scored

    def _bounds(self, node: int, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What no point of a node can outscore: its box's best corner, or what its distance allows.

        The second follows from `2 q.x = |q|^2 + |x|^2 - |q - x|^2`.
        """
        low = self.low[node]
        high = self.high[node]
        both_norms = norms + self.norms[node]
        by_corner = np.minimum(queries, 0) @ low + np.maximum(queries, 0) @ high
        by_distance = (
            both_norms - squared_norms(queries - queries.clip(low, high))
        ) / 2
        return np.maximum(
            np.minimum(by_corner, by_distance) + _TOLERANCE * both_norms, -MAX_SCORE
        )


def _node_slice(node: int, n_points: int) -> slice:
    """The places of a node's points. The nodes of each level share them evenly."""
    level = (node + 1).bit_length() - 1
    place = node + 1 - (1 << level)
    return slice(place * n_points >> level, (place + 1) * n_points >> level)
