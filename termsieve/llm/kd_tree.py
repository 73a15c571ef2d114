"""KD-tree for maximum inner product search over the integer vectors of one shard."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from termsieve.llm.arrays import concat_ranges

# Sentinel score and id for an empty top-k slot; any vector ranks higher.
NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max


class KDTree(NamedTuple):
    """Array-backed tree: node ``n`` has rows ``spans[n]`` and children ``2n + 1`` and ``2n + 2``.

    ``boxes[n]`` is the bounding box of those rows (per-dimension maximum, then minimum), and
    ``first_ids[n]`` is their smallest id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray
    first_ids: np.ndarray


class QueryBatch(NamedTuple):
    """Query vectors, each with a cutoff score and id that a result must outrank."""

    ids: np.ndarray
    keys: np.ndarray
    vectors: np.ndarray
    floor_scores: np.ndarray
    floor_ids: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> KDTree:
    """Split at the median of the widest dimension until no leaf exceeds ``leaf_size`` rows."""
    n_internal_nodes = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    boxes = []
    min_ids = []
    for node in range(2 * n_internal_nodes + 1):
        start, end = spans[node]
        rows = order[start:end]
        high = vectors[rows].max(axis=0)
        low = vectors[rows].min(axis=0)
        boxes.append((high, low))
        min_ids.append(ids[rows].min())
        if node < n_internal_nodes:
            order[start:end] = rows[
                np.lexsort((ids[rows], vectors[rows, np.argmax(high - low)]))
            ]
            spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
    return KDTree(ids[order], vectors[order], *map(np.array, (spans, boxes, min_ids)))


def search_tree(
    tree: KDTree, queries: QueryBatch, k: int, skip_own: bool
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` scores and ids above each query's cutoff, and the scored pair count.

    Runs a best-first branch-and-bound search for all queries at once. A node is pruned for a query
    if its upper bound cannot outrank the current k-th result, with ties broken by the node's
    smallest id.
    """
    n_dims = min(tree.vectors.shape[1], queries.vectors.shape[1])
    max_abs = [
        max(int(x.max()), -int(x.min())) for x in (tree.vectors, queries.vectors)
    ]
    dtype = np.float64 if n_dims * max_abs[0] * max_abs[1] < 2**53 else object
    query_vectors = queries.vectors[:, :n_dims].astype(dtype)
    # The upper bound uses the box maximum where the query is positive, and the minimum elsewhere.
    signed_parts = np.hstack(
        [np.maximum(query_vectors, 0), np.minimum(query_vectors, 0)]
    )
    top_k = _TopKResults(queries, k)
    heap, n_scored = [], 0

    def push_nodes(nodes: list[int], query_indices: np.ndarray) -> None:
        corners = tree.boxes[nodes, :, :n_dims].reshape(len(nodes), -1)
        for node, bounds in zip(
            nodes, _inner_products(signed_parts[query_indices], corners).T
        ):
            heapq.heappush(heap, (-bounds.max(), node, query_indices, bounds))

    push_nodes([0], np.arange(len(query_vectors)))
    while heap:
        _, node, query_indices, bounds = heapq.heappop(heap)
        query_indices = query_indices[
            top_k.beaten_by(query_indices, bounds[:, None], tree.first_ids[node])[:, 0]
        ]
        if not len(query_indices):
            continue
        if 2 * node + 1 < len(tree.spans):
            push_nodes([2 * node + 1, 2 * node + 2], query_indices)
            continue
        leaf = slice(*tree.spans[node])
        ids = tree.ids[leaf]
        scores = _inner_products(
            query_vectors[query_indices], tree.vectors[leaf, :n_dims]
        )
        above_cutoff = top_k.beaten_by(query_indices, scores, ids)
        if skip_own:
            above_cutoff &= queries.ids[query_indices, None] != ids
        row, column = np.nonzero(above_cutoff)
        top_k.add(query_indices[row], scores[row, column], ids[column])
        n_scored += scores.size
    return top_k.scores, top_k.ids, n_scored


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 where lossless and otherwise in Python integers."""
    products = left @ right.astype(left.dtype).T
    if left.dtype == object:
        products = np.clip(products, NO_SCORE, -NO_SCORE)
    return products.astype(np.int64)


class _TopKResults:
    """Running top-k results per query, ordered by score descending, then id ascending."""

    def __init__(self, queries: QueryBatch, k: int):
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.full((len(queries.ids), k), NO_ID)
        self._floor_scores = queries.floor_scores.astype(np.int64)
        self._floor_ids = queries.floor_ids.astype(np.int64)

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        cutoffs = self._floor_scores[query_indices, None]
        return (scores > cutoffs) | (
            (scores == cutoffs) & (ids < self._floor_ids[query_indices, None])
        )

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new results, given in query order, into the top-k lists."""
        rows, counts = np.unique(query_indices, return_counts=True)
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(rows, k), query_indices])
        scores = np.concatenate([self.scores[rows].ravel(), scores])
        ids = np.concatenate([self.ids[rows].ravel(), ids])
        top_positions = concat_ranges(
            np.cumsum(counts + k) - counts - k, np.full(len(rows), k)
        )
        selected = np.lexsort((ids, -scores, query_indices))[top_positions].reshape(
            -1, k
        )
        self.scores[rows], self.ids[rows] = scores[selected], ids[selected]
        full_rows = rows[self.scores[rows, -1] > NO_SCORE]
        self._floor_scores[full_rows], self._floor_ids[full_rows] = (
            self.scores[full_rows, -1],
            self.ids[full_rows, -1],
        )
