"""Block-max WAND over the inverted index of one shard (Ding and Suel, 2011).

A query's posting lists are sorted longest first. The *pivot* is the list at which their cumulative
maximum impact reaches a fixed fraction of the threshold. No document can qualify on the lists
before the pivot alone, so those are never scanned. A candidate from the other lists is looked up in
them only if the upper bound for its *block* of documents can still reach the threshold. Traversal
is vectorized over the shard rather than document-at-a-time. Pruning never drops a document that
could qualify.

Impacts are integers, so scores do not depend on summation order.
"""

from __future__ import annotations

import numpy as np

from equitide.llm.batches import sizes_to_offsets

BLOCK_SIZE = 32
# Maximum number of cells in the dense table used to look up the longest lists by document.
LOOKUP_CELLS = 1 << 23
# Any value below 1 gives exact results. Higher values scan fewer postings but need more lookups.
PIVOT_SHARE = 0.6


class BlockMaxIndex:
    """Contiguously stored posting lists. Each posting holds a document index and an impact."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
    ):
        self.walked = 0
        self._doc_ids = doc_ids
        self._places = places
        self._impacts = impacts
        self._width = -(-len(doc_ids) // BLOCK_SIZE) * BLOCK_SIZE

        longest_first = np.argsort(-sizes, kind="stable")
        self._ranks = np.argsort(longest_first)
        self._starts = sizes_to_offsets(sizes)[longest_first]
        self._sizes = sizes[longest_first]

        dense = np.zeros(
            (min(len(sizes), LOOKUP_CELLS // self._width), self._width), np.int32
        )
        for row, start, size in zip(dense, self._starts, self._sizes):
            row[places[start : start + size]] = impacts[start : start + size]
        self._lookup = np.ascontiguousarray(dense.T)
        self._block_maxima = dense.reshape(
            len(dense), self._width // BLOCK_SIZE, BLOCK_SIZE
        ).max(axis=2)
        self._list_maxima = self._block_maxima.max(axis=1)

    def top(
        self, terms: np.ndarray, k: int, min_score: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` matches scoring at least ``min_score``."""
        list_ids = np.sort(self._ranks.take(terms))
        dense_lists = list_ids[: list_ids.searchsorted(len(self._list_maxima))]
        scores = self._walk(list_ids[len(dense_lists) :])

        threshold = max(min_score, 1)
        if not min_score and k <= len(scores):
            candidates = np.argpartition(-scores, k - 1)[:k]
            threshold = max(
                (scores[candidates] + self._look_up(candidates, dense_lists)).min(), 1
            )

        pivot = (
            self._list_maxima.take(dense_lists)
            .cumsum()
            .searchsorted(threshold * PIVOT_SHARE)
        )
        scores += self._walk(dense_lists[pivot:])
        block_thresholds = threshold - self._block_maxima.take(
            dense_lists[:pivot], axis=0
        ).sum(axis=0)
        doc_indices = np.flatnonzero(
            scores.reshape(-1, BLOCK_SIZE) >= block_thresholds[:, None]
        )
        scores = scores[doc_indices] + self._look_up(doc_indices, dense_lists[:pivot])

        meets_threshold = scores >= threshold
        ids = self._doc_ids[doc_indices[meets_threshold]]
        scores = scores[meets_threshold].astype(np.int64)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _walk(self, list_ids: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and sum their impacts for each document."""
        if not len(list_ids):
            return np.zeros(self._width)
        sizes = self._sizes.take(list_ids)
        ends = sizes.cumsum()
        postings = np.repeat(self._starts.take(list_ids) - ends + sizes, sizes)
        postings += np.arange(ends[-1])
        self.walked += len(postings)
        return np.bincount(
            self._places.take(postings), self._impacts.take(postings), self._width
        )

    def _look_up(self, places: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        return self._lookup.take(
            places[:, None] * self._lookup.shape[1] + list_ids
        ).sum(axis=1)
