"""Exact maximum inner product search by branch and bound on a ball tree (Ram and Gray, 2012)."""

from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
LEAF_SIZE = 256

# Relative tolerance that widens the bounds by far more than their floating-point rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node bounding a set of integer vectors. Leaves store them; internal nodes have two children."""

    center: np.ndarray
    radius: float
    children: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Ball:
    """Build a ball tree by recursively splitting the points in half along the line between two distant pivots."""
    float_points = points.astype(np.float64)
    center = float_points.mean(axis=0)
    distances = np.linalg.norm(float_points - center, axis=1)
    radius = distances.max() + _EPSILON * (distances.max() + np.linalg.norm(center))
    if len(ids) <= leaf_size:
        return Ball(center, radius, ids=ids, points=points)
    left_pivot = float_points[distances.argmax()]
    right_pivot = float_points[
        np.linalg.norm(float_points - left_pivot, axis=1).argmax()
    ]
    halves = np.array_split(
        np.argsort(float_points @ (right_pivot - left_pivot), kind="stable"), 2
    )
    return Ball(
        center,
        radius,
        tuple(build_tree(ids[half], points[half], leaf_size) for half in halves),
    )


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Doubles are faster than integers, and exact while no sum can exceed 2 ** 53."""
    max_abs_sum = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(points).max(initial=0))
        * points.shape[1]
    )
    dtype = np.float64 if max_abs_sum < 2.0**53 else np.int64
    return (queries.astype(dtype) @ points.T.astype(dtype)).astype(np.int64)


class Search:
    """The running top-``k`` results for a batch of queries that traverse a tree together.

    ``floors`` holds a lower bound on each query's k-th best score, from this tree or elsewhere. Nodes whose upper bound
    is below it are pruned. A node that can only tie is still searched, because ties go to the smaller id.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self.floors = lower_bounds.copy()
        self._spots = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._spots, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_products = 0

    def run(self, tree: Ball) -> "Search":
        """Run all queries against a tree."""
        active = np.arange(len(self._queries))
        self._visit(tree, active, self._upper_bounds(tree, active))
        return self

    def _upper_bounds(self, node: Ball, active: np.ndarray) -> np.ndarray:
        return self._spots[active] @ node.center + self._norms[active] * node.radius

    def _visit(self, node: Ball, active: np.ndarray, upper_bounds: np.ndarray) -> None:
        active = active[upper_bounds >= self.floors[active]]
        if len(active) and not node.children:
            self._scan(node, active)
        elif len(active):
            left, right = node.children
            left_bounds = self._upper_bounds(left, active)
            right_bounds = self._upper_bounds(right, active)
            left_first = left_bounds >= right_bounds
            self._visit(left, active[left_first], left_bounds[left_first])
            self._visit(right, active, right_bounds)
            self._visit(left, active[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: Ball, active: np.ndarray) -> None:
        scores = _inner_products(self._queries[active], leaf.points)
        self.n_products += scores.size
        scores[self._query_ids[active, None] == leaf.ids] = NO_SCORE
        has_candidate = scores.max(axis=1) >= self.floors[active]
        active = active[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack([self.ids[active], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((ids, ~scores), axis=1)[:, : self.ids.shape[1]]
        self.ids[active], self.scores[active] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])
