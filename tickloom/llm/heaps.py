"""An array of bounded heaps, each of which retains its top-k items by score."""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class TopKHeaps:
    """Top-k heaps ordered by descending score, then ascending item id. Each is stored sorted, with its root last.

    Merging is associative and commutative, so merging partial heaps gives the top k of all their inputs.
    """

    def __init__(self, count: int, capacity: int):
        self.scores = np.full((count, capacity), NO_SCORE)
        self.items = np.zeros((count, capacity), np.int64)

    @property
    def roots(self) -> np.ndarray:
        """The score that each heap would evict next, or ``NO_SCORE`` if the heap is not full."""
        return self.scores[:, -1]

    def merge(
        self, heap_ids: np.ndarray, scores: np.ndarray, item_ids: np.ndarray
    ) -> None:
        """Insert each item into its heap and retain the top k. Also accepts the ``contents`` of other heaps."""
        affected_heaps = np.unique(heap_ids)
        capacity = self.scores.shape[1]
        heap_ids = np.concatenate([np.repeat(affected_heaps, capacity), heap_ids])
        scores = np.concatenate([self.scores[affected_heaps].ravel(), scores])
        item_ids = np.concatenate([self.items[affected_heaps].ravel(), item_ids])
        order = np.lexsort((item_ids, ~scores, heap_ids))
        top_k = order[
            np.searchsorted(heap_ids[order], affected_heaps)[:, None]
            + np.arange(capacity)
        ]
        self.scores[affected_heaps], self.items[affected_heaps] = (
            scores[top_k],
            item_ids[top_k],
        )

    def contents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap id, score and item id of every retained item, best first within each heap."""
        occupied = self.scores != NO_SCORE
        return np.nonzero(occupied)[0], self.scores[occupied], self.items[occupied]
