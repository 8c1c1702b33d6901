"""Strassen multiplication of integer matrices. Results are exact because it only adds, subtracts and multiplies."""

from __future__ import annotations

import numpy as np

# Recursion stops once any matrix dimension is at most this size.
LEAF_SIDE = 32


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices of any shape.

    Intermediate sums may overflow. The identities also hold modulo 2**64, so any result that fits in int64 is exact.
    """
    min_dim = min(*left.shape, len(right))
    depth = (max(min_dim - 1, 0) // leaf_size).bit_length()
    return _strassen_multiply(
        _pad_matrix(left, depth), _pad_matrix(right, depth).T, depth
    )[: len(left), : len(right)]


def _pad_matrix(matrix: np.ndarray, depth: int) -> np.ndarray:
    """Zero-pad each dimension to a multiple of ``2 ** depth``."""
    pad_width = [(0, -dim % (1 << depth)) for dim in matrix.shape]
    return np.pad(matrix, pad_width) if np.any(pad_width) else matrix


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    row = matrix.shape[0] // 2
    column = matrix.shape[1] // 2
    return (
        matrix[:row, :column],
        matrix[:row, column:],
        matrix[row:, :column],
        matrix[row:, column:],
    )


def _strassen_multiply(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return a @ b
    a11, a12, a21, a22 = _split_quadrants(a)
    b11, b12, b21, b22 = _split_quadrants(b)
    m1 = _strassen_multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_multiply(a21 + a22, b11, depth - 1)
    m3 = _strassen_multiply(a11, b12 - b22, depth - 1)
    m4 = _strassen_multiply(a22, b21 - b11, depth - 1)
    m5 = _strassen_multiply(a11 + a12, b22, depth - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, depth - 1)
    product = np.empty((a.shape[0], b.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)
    c11[:], c12[:], c21[:], c22[:] = (
        m1 + m4 - m5 + m7,
        m3 + m5,
        m2 + m4,
        m1 - m2 + m3 + m6,
    )
    return product
