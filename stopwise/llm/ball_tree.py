"""Exact maximum inner product search over sparse integer vectors, using a ball tree.

See Ram and Gray, "Maximum inner-product search using cone trees" (2012). For a vector inside a
ball, the inner product with a query is at most ``dot(query, centroid) + radius * norm(query)``.
Columns that are absent from every vector in the ball are excluded from the norm.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

from stopwise.llm.batches import sizes_to_offsets, ranges

LEAF_ROWS = 32

# Well above the relative error of summing a hundred million doubles.
_TOLERANCE = 2.0**-24


class SparseRows(NamedTuple):
    """A CSR matrix of non-negative integers. Row ``i`` starts at ``bounds[i]`` and is non-empty."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = ranges(self.bounds[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)


class Ball:
    """A tree node with ``vectors``, their ``ids``, and a bounding ``centroid`` and ``radius``.

    Columns are reindexed within each node; ``columns`` maps local indices to the original ones.
    """

    def __init__(
        self, ids: np.ndarray, vectors: SparseRows, names: np.ndarray | None = None
    ):
        is_used = np.bincount(vectors.columns) > 0
        self.ids = ids
        self.columns = (
            np.flatnonzero(is_used) if names is None else names[np.flatnonzero(is_used)]
        )
        self.vectors = vectors._replace(
            columns=(np.cumsum(is_used) - 1)[vectors.columns]
        )
        self.centroid = np.bincount(self.vectors.columns, vectors.values) / len(ids)
        # Apply the tolerance before subtracting, since nearly equal terms may cancel.
        sq_norms = vectors.sums(np.square(vectors.values, dtype=float)) + np.sum(
            self.centroid**2
        )
        self._distances = sq_norms * (1 + _TOLERANCE) - 2 * self._times(self.centroid)
        self.radius = np.sqrt(self._distances.max())

    def halves(self) -> list["Ball"]:
        """Split into two child nodes at the median along the approximate principal axis.

        The axis is estimated by power iteration, seeded with the vector furthest from the centroid.
        """
        projections = (np.arange(len(self.ids)) == self._distances.argmax()).astype(
            float
        )
        for _ in range(2):
            weights = np.repeat(
                projections - projections.mean(), np.diff(self.vectors.bounds)
            )
            projections = self._times(
                np.bincount(self.vectors.columns, self.vectors.values * weights)
            )
        splits = np.array_split(np.argsort(projections, kind="stable"), 2)
        return [
            Ball(self.ids[rows], self.vectors.take(rows), self.columns)
            for rows in splits
        ]

    def upper_bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound, rounded up, on each query's inner products within this node."""
        indices, values = self._shared(queries)
        norms = np.sqrt(queries.sums(np.square(values, dtype=float)))
        bounds = queries.sums(values * self.centroid[indices]) + norms * self.radius
        return np.ceil(bounds * (1 + _TOLERANCE))

    def products(self, queries: SparseRows) -> np.ndarray:
        """Compute exact inner products, with one row per query and one column per vector."""
        indices, values = self._shared(queries)
        dense = np.zeros((len(self.ids), len(self.columns)), np.int64)
        rows = np.repeat(np.arange(len(self.ids)), np.diff(self.vectors.bounds))
        dense[rows, self.vectors.columns] = self.vectors.values
        return queries.sums(dense.take(indices, axis=1) * values).T

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return self.vectors.sums(self.vectors.values * vector[self.vectors.columns])

    def _shared(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Map query entries to local column indices, zeroing the values of absent columns."""
        indices = np.searchsorted(self.columns, queries.columns).clip(
            max=len(self.columns) - 1
        )
        return indices, queries.values * (self.columns[indices] == queries.columns)


class TopKSearch:
    """Tracks the top ``count`` ``scores`` and their ``ids`` for each query.

    Ids are rows of integers, and ties go to the smaller id. Empty slots have a score of 0. Results
    from one tree are used to prune the next. ``compared`` counts the inner products computed.
    """

    def __init__(self, queries: SparseRows, count: int, id_width: int = 1):
        self.queries = queries
        self.scores = np.zeros((len(queries.bounds) - 1, count), np.int64)
        self.ids = np.zeros((*self.scores.shape, id_width), np.int64)
        self.compared = 0

    def descend(self, root: Ball, leaf_size: int = LEAF_ROWS) -> None:
        """Update the top-k results with a best-first search of ``root``, highest bound first.

        Each node keeps only the queries whose results it could improve, and is split only if any
        remain. A bound equal to a query's k-th score is not pruned, since an id may break the tie.
        """
        heap, counter = [], count()

        def push(ball: Ball, active: np.ndarray, queries: SparseRows) -> None:
            bounds = ball.upper_bounds(queries)
            heapq.heappush(
                heap, (-bounds.max(initial=0), next(counter), ball, active, bounds)
            )

        push(root, np.arange(len(self.scores)), self.queries)
        while heap:
            *_, ball, active, bounds = heapq.heappop(heap)
            active = active[bounds >= np.maximum(self.scores[active, -1], 1)]
            if not len(active):
                continue
            queries = self.queries.take(active)
            if len(ball.ids) <= leaf_size:
                self._admit(active, ball.ids, ball.products(queries))
            else:
                for child in ball.halves():
                    push(child, active, queries)

    def _admit(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.compared += scores.size
        can_improve = scores.max(axis=1) >= np.maximum(self.scores[active, -1], 1)
        active = active[can_improve]
        scores = scores[can_improve]
        ids = np.hstack(
            [self.ids[active], np.broadcast_to(ids, (len(active), *ids.shape))]
        )
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort([*np.moveaxis(ids, -1, 0)[::-1], -scores])[
            :, : self.scores.shape[1]
        ]
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_k[..., None], axis=1)
