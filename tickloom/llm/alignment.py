"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment using memory linear in the passage length. Ties go to the first one found."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the maximum in the scoring matrix.

    The matrix is computed row by row. Subtracting the linear gap cost reduces horizontal gaps to a running maximum.
    """
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_costs) + gap_costs
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
