"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of integer vectors.

Maximum inner product search is reduced to nearest neighbour search by appending a coordinate that
puts all vectors in the shard on a sphere and is 0 for queries:
distance^2 = |query|^2 + sphere^2 - 2 * product. Distances are used only for pruning, with a
tolerance for rounding error; results are ranked by exact integer inner products.
"""

import heapq
from typing import NamedTuple

import numpy as np

# Rounding tolerance for pruning bounds, as a fraction of the largest possible distance.
MARGIN = 1e-6

_NO_SCORE = np.iinfo(np.int64).min + 1

# Sentinels for inner products that are too low or too high to fit in 64 bits.
OUT_OF_RANGE = (_NO_SCORE + 1, np.iinfo(np.int64).max)


class Page(NamedTuple):
    """A tree node.

    Each entry has a key (vector id or child page index), a point, a covering radius and a distance
    to the parent routing object.
    """

    leaf: bool
    sphere: float
    keys: np.ndarray
    points: np.ndarray
    covering_radii: np.ndarray
    parent_distances: np.ndarray


def build(ids: np.ndarray, points: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a tree by assigning points to their nearest sampled pivot; page 0 is the root."""
    squared_norms = np.square(points, dtype=float).sum(axis=1)
    sphere_radius = float(np.sqrt(squared_norms.max()))
    augmented = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    rng, pages = np.random.default_rng(0), []
    queue = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for members, parent_distances in queue:
        if len(members) <= page_size:
            radii = np.zeros(len(members))
            pages.append(
                Page(
                    True,
                    sphere_radius,
                    ids[members],
                    points[members],
                    radii,
                    parent_distances,
                )
            )
            continue
        fanout = min(page_size, 2 * len(members) // page_size + 1)
        pivots = rng.choice(len(members), fanout, replace=False)
        products = augmented[members] @ augmented[members[pivots]].T
        assignments = products.argmax(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(members):
            # Use round-robin, or duplicate vectors would always share a pivot and never be split.
            assignments = np.arange(len(members)) % fanout
        assigned_products = products[np.arange(len(members)), assignments]
        distances = np.sqrt(np.maximum(2 * (sphere_radius**2 - assigned_products), 0))
        used_pivots, first_child = np.unique(assignments), len(queue)
        queue += [
            (members[assignments == pivot], distances[assignments == pivot])
            for pivot in used_pivots
        ]
        radii = np.array(
            [child_distances.max() for _, child_distances in queue[first_child:]]
        )
        children = np.arange(first_child, len(queue))
        pivots = pivots[used_pivots]
        pivot_points = points[members[pivots]]
        pages.append(
            Page(
                False,
                sphere_radius,
                children,
                pivot_points,
                radii,
                parent_distances[pivots],
            )
        )
    return pages


class BestFirstSearch:
    """Best-first top-k search for a batch of queries.

    ``products`` counts the inner products computed. Scores below a query's entry in ``min_scores``
    are excluded from the results.
    """

    def __init__(
        self,
        pages: list[Page],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = OUT_OF_RANGE[0],
    ):
        self._query_ids = query_ids
        self._k = k
        self.products = 0
        self._floors = np.broadcast_to(min_scores, len(queries))
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._squares = (
            np.square(queries, dtype=float).sum(axis=1) + pages[0].sphere ** 2
        )
        # Use the fastest dtype that keeps the products exact. Floats are fastest; Python ints are
        # slowest, but are the only option that is exact at any magnitude.
        score_bound = self._squares.max()
        dtype = (
            float
            if score_bound < 2**53
            else np.int64 if score_bound < 2**63 else object
        )
        self._queries = queries.astype(dtype)
        self._run(pages)

    def results(self) -> list[np.ndarray]:
        """Return the top-k matches as parallel arrays of query index, vector id and score."""
        is_match = self._scores >= self._floors[:, None]
        return [np.nonzero(is_match)[0], self._ids[is_match], self._scores[is_match]]

    def _run(self, pages: list[Page]) -> None:
        num_queries = len(self._queries)
        heap = [(0.0, 0, np.inf, np.arange(num_queries), np.zeros(num_queries))]
        while heap:
            _, page_index, page_radius, query_indices, pivot_distances = heapq.heappop(
                heap
            )
            page = pages[page_index]
            search_radii = self._reach(query_indices)
            # Prune by the triangle inequality on stored distances before computing any products.
            lower_bounds = (
                np.abs(pivot_distances[:, None] - page.parent_distances)
                - page.covering_radii
            )
            is_candidate = (lower_bounds <= search_radii[:, None]) & (
                pivot_distances - page_radius <= search_radii
            )[:, None]
            query_indices = query_indices[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            points = page.points[entries].astype(self._queries.dtype)
            scores = self._queries[query_indices] @ points.T
            self.products += scores.size
            if page.leaf:
                self._offer(
                    query_indices,
                    page.keys[entries],
                    scores.clip(*OUT_OF_RANGE).astype(np.int64),
                )
                continue
            search_radii = self._reach(query_indices)
            for entry, distances in zip(
                entries, self._distances(query_indices, scores.T)
            ):
                child = page.keys[entry]
                child_radius = page.covering_radii[entry]
                in_range = distances - child_radius <= search_radii
                if in_range.any():
                    min_distance = distances[in_range].min() - child_radius
                    heapq.heappush(
                        heap,
                        (
                            min_distance,
                            child,
                            child_radius,
                            query_indices[in_range],
                            distances[in_range],
                        ),
                    )

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self._squares[query_indices] - 2 * scores.astype(float), 0)
        )

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which a vector cannot enter its top k."""
        margin = MARGIN * np.sqrt(self._squares[query_indices])
        min_scores = np.maximum(
            self._scores[query_indices, -1], self._floors[query_indices]
        )
        return np.where(
            min_scores > OUT_OF_RANGE[0],
            self._distances(query_indices, min_scores) + margin,
            np.inf,
        )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        worst_score = self._scores[query_indices, -1:]
        worst_id = self._ids[query_indices, -1:]
        is_better = (scores > worst_score) | (
            (scores == worst_score) & (ids < worst_id)
        )
        is_better &= ids != self._query_ids[query_indices, None]
        rows = np.flatnonzero(is_better.any(axis=1))
        if not len(rows):
            return
        query_indices = query_indices[rows]
        is_better = is_better[rows]
        columns = np.argsort(~is_better, axis=1, kind="stable")[
            :, : is_better.sum(axis=1).max()
        ]
        candidate_scores = np.take_along_axis(
            np.where(is_better, scores[rows], _NO_SCORE), columns, axis=1
        )
        all_scores = np.hstack([self._scores[query_indices], candidate_scores])
        all_ids = np.hstack([self._ids[query_indices], ids[columns]])
        top_k = np.lexsort((all_ids, -all_scores))[:, : self._k]
        self._scores[query_indices] = np.take_along_axis(all_scores, top_k, axis=1)
        self._ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)
