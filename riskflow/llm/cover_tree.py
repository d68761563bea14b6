"""Cover trees over a block of vectors, and dual-tree maximum inner product search.

The bound for a pair of nodes comes from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search"
(2014). Leaves hold buckets of points, so the base case is a matrix multiplication.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskflow.llm import arrays
from riskflow.llm.vectors import squared_distances

# The covering radius shrinks by this factor at each level, if the fan-out limit allows.
BASE = 1.3
MAX_CHILDREN = 12
# Relative tolerance added to bounds so that rounding errors cannot prune a true result or a tie.
_TOLERANCE = 1e-9
_BASE_CASE_POINTS = 1024


class Balls(NamedTuple):
    """Bounding balls: the center of each node and the radius that encloses all its points."""

    centre: np.ndarray
    radius: np.ndarray

    def best_score(self, center: np.ndarray, radius: float) -> np.ndarray:
        """Return each ball's upper bound on inner products with points in the given ball."""
        norms = np.linalg.norm(self.centre, axis=1)
        other_norm = np.linalg.norm(center)
        max_norm_product = (norms + self.radius) * (other_norm + radius)
        return (
            self.centre @ center
            + max_norm_product * (1 + _TOLERANCE)
            - norms * other_norm
        )


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0.

    Each node holds ``points[start:stop]`` and uses the first as its center. Its ``children`` child
    nodes are stored contiguously from ``first_child``, and the first child shares its center.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        node_metadata = []
        for start, stop in spans:
            node_points = points[order[start:stop]]
            distance = np.linalg.norm(node_points - node_points[0], axis=1)
            radius, first_child = distance.max(), len(spans)
            if stop - start > leaf_size and 0 < radius < np.inf:
                child, distance = _select_centers(node_points, distance, radius / BASE)
                order[start:stop] = order[start:stop][np.lexsort([distance, child])]
                bounds = start + arrays.lengths_to_offsets(np.bincount(child))
                spans += zip(bounds, bounds[1:])
            node_metadata.append((radius, first_child, len(spans) - first_child))
        columns = map(np.array, (*zip(*spans), *zip(*node_metadata)))
        return cls(ids[order], points[order], *columns)

    def to_bytes(self) -> bytes:
        with np.errstate(invalid="ignore", over="ignore"):
            casts = (self.points.astype(dtype) for dtype in ("i1", "i2", "f4", "f8"))
            narrowest = next(
                cast for cast in casts if np.array_equal(cast, self.points)
            )
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self) | {"points": narrowest})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> CoverTree:
        fields = dict(np.load(io.BytesIO(content)))
        return cls(**fields | {"points": fields["points"].astype(np.float64)})

    def balls(self, nodes: np.ndarray | int) -> Balls:
        return Balls(self.points[self.start[nodes]], self.radius[nodes])

    def below(self, nodes: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(self.first_child[nodes], self.children[nodes])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Assign arbitrary points to leaves by greedily descending to the nearest child."""
        leaf = np.zeros(len(points), np.int64)
        queue = [(0, np.arange(len(points)))]
        for node, indices in queue:
            leaf[indices] = node
            if self.children[node] and len(indices):
                children = self.below(np.array([node]))
                nearest = squared_distances(
                    points[indices], self.balls(children).centre
                ).argmin(1)
                queue += [
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                ]
        return leaf


class TopKSearch:
    """Track the top ``k`` points for each query in a tree, by descending score, then ascending id.

    ``floor`` is an optional per-query lower bound: a score that ``k`` points elsewhere are known to
    reach. Points with the same id as the query are excluded.
    """

    def __init__(
        self, queries: CoverTree, k: int, floor: np.ndarray | None = None
    ) -> None:
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.floor = self.scores[:, -1].copy() if floor is None else np.array(floor)
        self.pairs_scored = 0

    def add(self, data: CoverTree) -> None:
        """Run a dual-tree traversal against ``data`` and update the top-k results."""
        queries = self.queries
        stack = [(0, np.array([0]))]
        while stack:
            node, candidates = stack.pop()
            query_slice = slice(queries.start[node], queries.stop[node])
            bounds = data.balls(candidates).best_score(*queries.balls(node))
            unpruned = ~(bounds < self.floor[query_slice].min())
            candidates, bounds = candidates[unpruned], bounds[unpruned]
            expand = data.children[candidates] > 0
            if queries.children[node]:
                expand &= data.radius[candidates] > queries.radius[node]
            if expand.any():
                stack.append(
                    (
                        node,
                        np.concatenate(
                            [candidates[~expand], data.below(candidates[expand])]
                        ),
                    )
                )
            elif not queries.children[node]:
                self._visit_leaves(query_slice, data, candidates, bounds)
            elif len(candidates):
                stack += [
                    (child, candidates) for child in queries.below(np.array([node]))
                ]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, point id and score of every result."""
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        return (
            self.queries.ids[query_idx],
            self.ids[query_idx, rank],
            self.scores[query_idx, rank],
        )

    def _visit_leaves(
        self,
        query_slice: slice,
        data: CoverTree,
        leaves: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Score leaves by descending upper bound, stopping once it is below every query's floor."""
        order = np.argsort(-np.nan_to_num(bounds, nan=np.inf))
        starts = data.start[leaves[order]]
        sizes = (data.stop - data.start)[leaves[order]]
        point_idx = arrays.concat_ranges(starts, sizes)
        bounds = bounds[order].repeat(sizes)
        for offset in range(0, len(point_idx), _BASE_CASE_POINTS):
            if bounds[offset] < self.floor[query_slice].min():
                return
            batch_idx = point_idx[offset : offset + _BASE_CASE_POINTS]
            self._base_case(query_slice, data.ids[batch_idx], data.points[batch_idx])

    def _base_case(
        self, query_slice: slice, ids: np.ndarray, points: np.ndarray
    ) -> None:
        best_scores = self.scores[query_slice]
        best_ids = self.ids[query_slice]
        num_queries, k = best_scores.shape
        scores = self.queries.points[query_slice] @ points.T
        self.pairs_scored += scores.size
        scores[self.queries.ids[query_slice, None] == ids] = np.nan
        is_candidate = scores >= self.floor[query_slice, None]
        if np.count_nonzero(is_candidate) > 4 * best_scores.size:
            is_candidate &= ~(
                scores < -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
            )
            is_candidate &= (scores > best_scores[:, -1:]) | (ids < best_ids[:, -1:])
        query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(ids))
        all_scores = np.concatenate([best_scores.ravel(), scores[query_idx, point_idx]])
        all_ids = np.concatenate([best_ids.ravel(), ids[point_idx]])
        query_idx = np.concatenate([np.arange(num_queries).repeat(k), query_idx])
        query_offsets = arrays.lengths_to_offsets(np.bincount(query_idx))[:-1, None]
        top_k = np.lexsort([all_ids, -all_scores, query_idx])[
            query_offsets + np.arange(k)
        ]
        best_scores[:], best_ids[:] = all_scores[top_k], all_ids[top_k]
        self.floor[query_slice] = np.maximum(
            self.floor[query_slice], best_scores[:, -1]
        )


def _select_centers(
    points: np.ndarray, distance: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each point's nearest center and distance, given its distance to the first center.

    Uses farthest-first traversal, so centers are separated by more than the covering radius.
    """
    child = np.zeros(len(points), np.int64)
    for center_idx in range(1, MAX_CHILDREN):
        if distance.max() <= radius:
            break
        new_distance = np.linalg.norm(points - points[distance.argmax()], axis=1)
        child[new_distance < distance] = center_idx
        distance = np.minimum(distance, new_distance)
    return child, distance
