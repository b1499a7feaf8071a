"""M-tree index for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so the search is reduced to a nearest-neighbor search by adding
one dimension (Bachrach et al., 2014). Vectors are augmented to equal norms and queries get a 0, so
the nearest vector has the largest inner product. The index is a bulk-loaded M-tree (Ciaccia et al.,
1997). Distances are used only for traversal and pruning, with a tolerance for rounding errors;
results are ranked by exact integer inner products.
"""

from typing import NamedTuple

import numpy as np

NO_CHILD = -1

_NO_SCORE = -np.iinfo(np.int64).max
_MARGIN = 1e-6


class Page(NamedTuple):
    """A tree node with one vector per entry. Entries of internal pages route to child pages."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: np.ndarray

    @property
    def is_leaf(self) -> bool:
        return self.children[0] == NO_CHILD


class MTree(NamedTuple):
    """Tree pages in post-order (root last) and the squared norm of the augmented vectors."""

    pages: list[Page]
    squared_radius: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load a tree. The result does not depend on input order.

        The squared norm of every vector, and of every subsequent query, must be below 2**63.
        """
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages, rng = [], np.random.default_rng(0)

        def build_subtree(members: np.ndarray, routing_idx: int) -> tuple[int, float]:
            """Build a routing vector's subtree and return its page index and covering radius."""
            distances = np.linalg.norm(points[members] - points[routing_idx], axis=1)
            if len(members) <= page_size:
                entries = np.arange(len(members))
                children = np.full(len(members), NO_CHILD)
                radii = np.zeros(len(members))
            else:
                entries, labels = _cluster(points[members], page_size, rng)
                subtrees = [
                    build_subtree(members[labels == k], members[p])
                    for k, p in enumerate(entries)
                ]
                children, radii = map(np.array, zip(*subtrees, strict=True))
            indices = members[entries]
            pages.append(
                Page(
                    ids[indices], vectors[indices], distances[entries], radii, children
                )
            )
            return len(pages) - 1, distances.max()

        build_subtree(np.argsort(ids), routing_idx=ids.argmin())
        return cls(pages, squared_norms.max())

    @property
    def width(self) -> int:
        return self.pages[0].vectors.shape[1]


def _cluster(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pivots and assign each point to the nearest, or round-robin if heavily skewed."""
    n_pivots = min(page_size, len(points), 2 * len(points) // page_size + 1)
    pivots = rng.choice(len(points), n_pivots, replace=False)
    labels = (points @ points[pivots].T).argmax(axis=1)
    if np.bincount(labels).max() > 0.95 * len(points):
        labels = np.arange(len(points)) % n_pivots
    labels[pivots] = np.arange(n_pivots)
    return pivots, labels


class BestFirstSearch:
    """Top-`k` search for a batch of queries, excluding the vector with the query's own id.

    Each query has a priority queue of pages, ordered by lower-bound distance, and prunes pages
    farther than its current k-th best result. Queries advance in lockstep, doubling the number of
    pages visited per round, so all queries visiting a page share one matrix multiplication.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree, self._query_ids = tree, query_ids
        self._squares = (
            np.square(queries, dtype=float).sum(axis=1) + tree.squared_radius
        )
        self._queries = (
            queries.astype(float) if self._squares.max() < 2**53 else queries
        )
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._reach = np.full(len(queries), np.inf)
        self._queue = np.full((len(queries), len(tree.pages)), np.inf)
        self._to_router = np.zeros_like(self._queue)
        self.n_products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and score of every result."""
        query_indices = np.arange(len(self._queue))
        n_to_visit = 1
        self._queue[:, -1] = 0
        while np.isfinite(self._queue).any():
            nearest_pages = np.argpartition(self._queue, n_to_visit - 1, axis=1)[
                :, :n_to_visit
            ]
            visit_mask = np.zeros(self._queue.shape, bool)
            visit_mask[query_indices[:, None], nearest_pages] = True
            visit_mask &= np.isfinite(self._queue)
            self._queue[visit_mask] = np.inf
            for page_idx in np.flatnonzero(visit_mask.any(axis=0)):
                self._visit(page_idx, np.flatnonzero(visit_mask[:, page_idx]))
            self._queue[self._queue > self._reach[:, None]] = np.inf
            n_to_visit = min(2 * n_to_visit, len(self._tree.pages))
        found = self._scores > _NO_SCORE
        return (
            self._query_ids[found.nonzero()[0]],
            self._ids[found],
            self._scores[found],
        )

    def _products(self, query_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.n_products += len(query_indices) * len(vectors)
        return (self._queries[query_indices] @ vectors.T).astype(np.int64)

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_indices, None] - 2.0 * scores, 0))

    def _visit(self, page_idx: int, query_indices: np.ndarray) -> None:
        """Prune a page's entries by parent distance (triangle inequality), then score the rest."""
        page = self._tree.pages[page_idx]
        lower_bounds = np.abs(
            self._to_router[query_indices, page_idx, None] - page.parent_distances
        )
        in_range = (
            lower_bounds - page.covering_radii <= self._reach[query_indices, None]
        )
        query_indices = query_indices[in_range.any(axis=1)]
        entry_mask = in_range.any(axis=0)
        scores = self._products(query_indices, page.vectors[entry_mask])
        if page.is_leaf:
            self._keep_best(query_indices, scores, page.ids[entry_mask])
        else:
            cells = np.ix_(query_indices, page.children[entry_mask])
            self._to_router[cells] = self._distances(query_indices, scores)
            self._queue[cells] = (
                self._to_router[cells] - page.covering_radii[entry_mask]
            )

    def _keep_best(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores[self._query_ids[query_indices, None] == ids] = _NO_SCORE
        can_improve = (scores >= self._scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self._scores.shape[1]]
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        kth_distances = self._distances(
            query_indices, self._scores[query_indices, -1:]
        )[:, 0]
        self._reach[query_indices] = kth_distances + _MARGIN * np.sqrt(
            self._squares[query_indices]
        )
