"""A vantage-point tree over one shard of vectors, with batched k-nearest-neighbour search.

Neighbours are ranked by cosine similarity. The tree uses the chord distance between unit vectors,
which gives the same ranking and satisfies the triangle inequality (Yianilos, "Data structures and
algorithms for nearest neighbor search in general metric spaces", 1993).
"""

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

# Sentinel lower than any cosine similarity.
NO_SCORE = -2.0

_LEAF_SIZE = 128
_VANTAGE_TRIALS = 8
# Floating-point tolerances. The square root in the chord distance amplifies rounding error.
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Split:
    """An internal node. Points within `radius` of `vantage` go in `inside`, others in `outside`."""

    vantage: np.ndarray
    radius: float
    inside: "Split | np.ndarray"
    outside: "Split | np.ndarray"


class VantageTree:
    """An index of finite, non-zero vectors. Each leaf is an array of row indices."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = _LEAF_SIZE
    ):
        self.ids = ids
        self.vectors, self.norms = rescale_vectors(vectors)
        self.units = self.vectors / self.norms[:, None]
        self._leaf_size = leaf_size
        self.root = self._grow(np.argsort(ids, kind="stable"))

    def _grow(self, rows: np.ndarray) -> Split | np.ndarray:
        if len(rows) <= self._leaf_size:
            return rows
        # The candidate with the highest distance variance leaves the fewest queries near its radius.
        candidates = self.units[rows[:: -(-len(rows) // _VANTAGE_TRIALS)]]
        distances = _chord_distance(candidates @ self.units[rows].T)
        best = distances.var(axis=1).argmax()
        order = distances[best].argsort(kind="stable")
        mid = len(rows) // 2
        radius = distances[best, order[mid - 1 : mid + 1]].mean()
        inside = rows[order[:mid]]
        outside = rows[order[mid:]]
        return Split(candidates[best], radius, self._grow(inside), self._grow(outside))


class KnnSearch:
    """Find each query's `k` nearest neighbours in a tree, excluding points with the query's id.

    A branch is pruned if its triangle-inequality lower bound, times `relaxation`, exceeds the
    distance to the current k-th nearest neighbour. The search is exact when `relaxation` is 1.
    `to_beat` holds a baseline id and score per query, from another tree. Only points that outrank
    the baseline are considered.

    Attributes:
        ids, scores: Each query's neighbour ids and cosine similarities, nearest first, with ties
            broken by id.
        comparisons: The number of (query, leaf point) pairs compared.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
        to_beat: tuple[ArrayLike, ArrayLike] = (0, NO_SCORE),
    ):
        self._tree = tree
        self._own_ids = ids
        self._relaxation = relaxation
        self._vectors, self._norms = rescale_vectors(vectors)
        self._units = self._vectors / self._norms[:, None]
        self._rivals, self._rival_scores = (
            np.reshape(values, (-1, 1)) for values in to_beat
        )
        self.ids = np.full((len(ids), k), self._rivals, np.int64)
        self.scores = np.full((len(ids), k), self._rival_scores)
        self.comparisons = 0
        self._descend(tree.root, np.arange(len(ids)))

    @property
    def found(self) -> np.ndarray:
        """Boolean mask of the entries in `ids` and `scores` that come from this tree."""
        return (self.scores > self._rival_scores) | (self.ids != self._rivals)

    def _descend(self, node: Split | np.ndarray, queries: np.ndarray) -> None:
        """Search each query's near branch first, to get a search radius for pruning the far one."""
        if isinstance(node, Split) and len(queries):
            margin = self._beyond(node, queries)
            self._descend(node.inside, queries[margin <= 0])
            self._descend(node.outside, queries[margin > 0])
            self._explore(node.outside, queries[margin <= 0], -margin[margin <= 0])
            self._explore(node.inside, queries[margin > 0], margin[margin > 0])
        elif len(queries):
            self._scan(node, queries)

    def _explore(
        self, node: Split | np.ndarray, queries: np.ndarray, lower_bound: np.ndarray
    ) -> None:
        """Search a branch whose points are at least `lower_bound` away from the queries."""
        kth_score = self.scores[queries, -1]
        search_radius = np.where(
            kth_score > NO_SCORE, _chord_distance(kth_score), np.inf
        )
        in_range = (lower_bound - _CHORD_TOLERANCE) * self._relaxation <= search_radius
        queries = queries[in_range]
        lower_bound = lower_bound[in_range]
        if isinstance(node, Split) and len(queries):
            margin = self._beyond(node, queries)
            self._explore(node.inside, queries, np.maximum(lower_bound, margin))
            self._explore(node.outside, queries, np.maximum(lower_bound, -margin))
        elif len(queries):
            self._scan(node, queries)

    def _beyond(self, split: Split, queries: np.ndarray) -> np.ndarray:
        return _chord_distance(self._units[queries] @ split.vantage) - split.radius

    def _scan(self, leaf: np.ndarray, queries: np.ndarray) -> None:
        """Select candidates with one matrix product, rescore exactly and merge into the top k."""
        tree, k = self._tree, self.scores.shape[1]
        self.comparisons += len(leaf) * len(queries)
        approx_scores = self._units[queries] @ tree.units[leaf].T
        approx_scores[self._own_ids[queries, None] == tree.ids[leaf]] = -np.inf
        can_improve = (
            approx_scores.max(axis=1) >= self.scores[queries, -1] - _COSINE_TOLERANCE
        )
        queries = queries[can_improve]
        approx_scores = approx_scores[can_improve]
        threshold = np.partition(np.hstack([approx_scores, self.scores[queries]]), -k)[
            :, [-k]
        ]
        query_indices, leaf_indices = np.nonzero(
            approx_scores >= threshold - _COSINE_TOLERANCE
        )
        query_indices = queries[query_indices]
        rows = leaf[leaf_indices]
        # Unlike a matrix product, this gives equal vectors equal scores regardless of position.
        dot_products = (self._vectors[query_indices] * tree.vectors[rows]).sum(axis=1)
        exact_scores = dot_products / (self._norms[query_indices] * tree.norms[rows])

        merged_queries = np.concatenate([query_indices, np.repeat(queries, k)])
        ids = np.concatenate([tree.ids[rows], self.ids[queries].ravel()])
        scores = np.concatenate([exact_scores, self.scores[queries].ravel()])
        order = np.lexsort((ids, -scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], queries)[:, None] + np.arange(k)
        ]
        self.ids[queries], self.scores[queries] = ids[top_k], scores[top_k]


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, preserving cosines and avoiding overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))
