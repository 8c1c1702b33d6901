"""Exact nearest-neighbor search in a small codebook, with candidates cached per grid cell.

Space is divided into cubic cells, and each entry has a minimum and a maximum distance to a cell. An entry is pruned if
its minimum distance exceeds another's maximum, since it cannot be nearest to any point in the cell, even in a tie. The
remaining candidates are cached by cell hash, and points in that cell are compared only against them.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm.words import hash_rows

MEMO_BITS = 15


class CellSearch:
    """Nearest-neighbor search over integer ``entries``. Caches ``2**cache_bits`` cells, evicting on collision."""

    def __init__(
        self, entries: np.ndarray, cell_width: int, cache_bits: int = MEMO_BITS
    ):
        self.entries = entries
        self.cell_width = cell_width
        self._shift = np.uint64(64 - cache_bits)
        self._cells = np.zeros((1 << cache_bits, entries.shape[1]), np.int64)
        self._candidates = np.zeros((1 << cache_bits, len(entries)), bool)
        self._filled = np.zeros(1 << cache_bits, bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        point_idx, entry_idx = np.nonzero(self.candidates(points))
        deltas = points.take(point_idx, axis=0) - self.entries.take(entry_idx, axis=0)
        distances = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distances[point_idx, entry_idx] = np.einsum("ij,ij->i", deltas, deltas)
        nearest_idx = distances.argmin(axis=1)
        return nearest_idx, distances[np.arange(len(points)), nearest_idx]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a (points, entries) boolean mask of the candidate entries for each point's cell."""
        cells = points // self.cell_width
        slots = (hash_rows(cells.view(np.uint64).T) >> self._shift).astype(np.intp)
        mask = np.empty((len(points), len(self.entries)), bool)
        pending = np.arange(len(points))
        # A cache hit requires an exact cell match, so colliding cells are resolved in successive iterations.
        while len(pending):
            pending_slots = slots[pending]
            hit = self._filled[pending_slots] & (
                self._cells[pending_slots] == cells[pending]
            ).all(axis=1)
            mask[pending[hit]] = self._candidates[pending_slots[hit]]
            pending = pending[~hit]
            missed_slots, first_idx = np.unique(slots[pending], return_index=True)
            self._remember(missed_slots, cells[pending[first_idx]])
        return mask

    def _remember(self, slots: np.ndarray, cells: np.ndarray) -> None:
        min_sq_dist, max_sq_dist = np.zeros(
            (2, len(cells), len(self.entries)), np.int64
        )
        for cell_coords, entry_coords in zip(cells.T, self.entries.T):
            unique_coords, inverse_idx = np.unique(cell_coords, return_inverse=True)
            below = unique_coords[:, None] * self.cell_width - entry_coords
            above = -below - (self.cell_width - 1)
            min_sq_dist += (np.maximum(np.maximum(below, above), 0) ** 2)[inverse_idx]
            max_sq_dist += (np.minimum(below, above) ** 2)[inverse_idx]
        self._cells[slots], self._filled[slots] = cells, True
        self._candidates[slots] = min_sq_dist <= max_sq_dist.min(axis=1, keepdims=True)
