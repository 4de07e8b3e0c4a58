"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one block of integer vectors.

Inner product is not a metric, so each vector gets an extra component that lifts it onto a sphere, and each query is
padded with a zero. A smaller Euclidean distance then means a larger inner product. Floating-point distances are used
only for pruning, with a safety margin; results are ranked by their exact integer inner products.
"""

from dataclasses import dataclass

import numpy as np

NO_PAGE = -1

_PRUNING_MARGIN = 1e-5
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class MTree:
    """M-tree entries stored as parallel arrays, ordered by page. Page 0 is the root."""

    page: np.ndarray
    child: np.ndarray
    """The page that an entry routes to, or `NO_PAGE` in a leaf."""
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    """The distance from an entry to its parent routing entry."""
    covering_radius: np.ndarray
    """The maximum distance from an entry to any vector in its subtree."""

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Build a tree by repeatedly partitioning vectors by nearest sampled pivot until each partition fits a page."""
        points, sphere_radius = _lift_to_sphere(vectors)
        rng, entries = np.random.default_rng(0), []
        pages = [(np.arange(len(ids)), np.zeros(len(ids)))]
        for page, (members, parent_distances) in enumerate(pages):
            if len(members) <= page_size:
                entries += (
                    (page, NO_PAGE, *entry, 0.0)
                    for entry in zip(members, parent_distances, strict=True)
                )
                continue
            pivots = rng.choice(
                len(members),
                min(page_size, 2 * len(members) // page_size),
                replace=False,
            )
            distances = _pairwise_distances(points[members], points[members[pivots]])
            # Break ties with jitter so that duplicate vectors are spread evenly across identical pivots.
            nearest = (
                distances
                + rng.random(distances.shape) * _PRUNING_MARGIN * sphere_radius
            ).argmin(1)
            for cluster in np.unique(nearest):
                pivot = pivots[cluster]
                child_distances = distances[nearest == cluster, cluster]
                entries.append(
                    (
                        page,
                        len(pages),
                        members[pivot],
                        parent_distances[pivot],
                        child_distances.max(),
                    )
                )
                pages.append((members[nearest == cluster], child_distances))
        page, child, member, parent_distance, covering_radius = map(
            np.array, zip(*entries, strict=True)
        )
        return cls(
            page, child, ids[member], vectors[member], parent_distance, covering_radius
        )


@dataclass(frozen=True)
class Hits:
    """A block of queries and their running top-k results across all trees searched so far."""

    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, query_ids: np.ndarray, queries: np.ndarray, k: int) -> "Hits":
        """Allocate an empty result buffer for k hits per query."""
        return cls(
            query_ids,
            queries,
            np.zeros((len(queries), k), np.int64),
            np.full((len(queries), k), _NO_SCORE),
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score the vectors exactly and update the top k of the given queries, excluding each query's own id."""
        scores = self.queries[query_indices] @ vectors.T
        ids = np.broadcast_to(ids, scores.shape)
        scores[ids == self.query_ids[query_indices, None]] = _NO_SCORE
        ids, scores = np.hstack((self.ids[query_indices], ids)), np.hstack(
            (self.scores[query_indices], scores)
        )
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices], self.scores[query_indices] = (
            np.take_along_axis(values, top_k, 1) for values in (ids, scores)
        )

    def found(self) -> np.ndarray:
        """Return one (query id, vector id, score) row per hit, ordered best first within each query."""
        filled = self.scores != _NO_SCORE
        return np.column_stack(
            (
                np.repeat(self.query_ids, filled.sum(1)),
                self.ids[filled],
                self.scores[filled],
            )
        )


class BestFirstSearch:
    """Best-first search of one tree for a block of queries. Existing `hits` provide the initial pruning bounds.

    Each query has its own priority queue of pages, ordered by a lower bound on the distance to their vectors. In each
    round every query pops its best pages, and queries that popped the same page are processed as one batch. The pages
    per round grow by 50%, so a query reads at most about 50% more pages than it would in an unbatched search.
    """

    def __init__(self, tree: MTree, hits: Hits):
        self._tree, self._hits = tree, hits
        self._points, sphere_radius = _lift_to_sphere(tree.vector)
        self._query_points = np.pad(hits.queries.astype(float), ((0, 0), (0, 1)))
        norms = np.linalg.norm(self._query_points, axis=1)
        if norms.max() * sphere_radius >= 2.0**63:
            raise OverflowError("the vectors are too long for 64-bit inner products")
        self._squares = norms**2 + sphere_radius**2
        self._margins = _PRUNING_MARGIN * (norms + sphere_radius)
        self._first_entries = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self._queued = np.full((len(norms), tree.page[-1] + 1), np.inf)
        self._queued[:, 0] = 0
        self._to_router = np.zeros_like(self._queued)
        self._radii = self._radii_of(slice(None))
        self._distances_computed = 0

    def run(self) -> int:
        """Merge the tree's best matches into the hits and return the number of distances computed."""
        pages_per_round = 1.0
        while True:
            self._queued[self._queued > self._radii[:, None]] = np.inf
            best_pages = self._queued.argpartition(int(pages_per_round) - 1)[
                :, : int(pages_per_round)
            ]
            query_indices, positions = np.nonzero(
                np.isfinite(np.take_along_axis(self._queued, best_pages, 1))
            )
            if not len(query_indices):
                return self._distances_computed
            pages = best_pages[query_indices, positions]
            self._queued[query_indices, pages] = np.inf
            order = pages.argsort()
            pages, starts = np.unique(pages[order], return_index=True)
            for page, page_queries in zip(
                pages, np.split(query_indices[order], starts[1:]), strict=True
            ):
                self._read(page, page_queries)
            pages_per_round = min(pages_per_round * 1.5, self._queued.shape[1])

    def _read(self, page: int, query_indices: np.ndarray) -> None:
        tree = self._tree
        entries = np.arange(self._first_entries[page], self._first_entries[page + 1])
        # Prune entries with the triangle inequality on stored distances before computing any new ones.
        lower_bounds = np.abs(
            self._to_router[query_indices, page, None] - tree.parent_distance[entries]
        )
        is_candidate = (
            lower_bounds - tree.covering_radius[entries]
            <= self._radii[query_indices, None]
        )
        query_indices = query_indices[is_candidate.any(1)]
        entries = entries[is_candidate.any(0)]
        if not len(entries):
            return
        distances = _pairwise_distances(
            self._query_points[query_indices], self._points[entries]
        )
        self._distances_computed += distances.size
        if tree.child[entries[0]] != NO_PAGE:
            children = np.ix_(query_indices, tree.child[entries])
            self._to_router[children], self._queued[children] = (
                distances,
                distances - tree.covering_radius[entries],
            )
        elif (within_radius := distances <= self._radii[query_indices, None]).any():
            query_indices = query_indices[within_radius.any(1)]
            entries = entries[within_radius.any(0)]
            self._hits.offer(query_indices, tree.vec_id[entries], tree.vector[entries])
            self._radii[query_indices] = self._radii_of(query_indices)

    def _radii_of(self, query_indices: np.ndarray | slice) -> np.ndarray:
        """Return the search radius within which a vector must lie to match each query's k-th best score."""
        squared_radii = (
            self._squares[query_indices] - 2.0 * self._hits.scores[query_indices, -1]
        )
        return np.sqrt(squared_radii.clip(0)) + self._margins[query_indices]


def _lift_to_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Add a dimension that places all vectors on one sphere, and return the points and the sphere's radius."""
    squared_norms = np.square(vectors, dtype=float).sum(1)
    squared_radius = max(squared_norms.max(), 1.0)
    return np.column_stack((vectors, np.sqrt(squared_radius - squared_norms))), np.sqrt(
        squared_radius
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * left @ right.T, 0))
