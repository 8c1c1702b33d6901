"""Fixed-point embeddings, so that distances and scores are reproducible across machines and evaluation orders.

Vectors are rows with an integer ``vec_id`` and a numeric array ``embedding``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of vector components that a task processes per chunk.
CHUNK_COMPONENTS = 1 << 18


def _max_abs_component() -> Column:
    return F.greatest(
        F.array_max("embedding"), -F.array_min("embedding"), F.lit(0)
    ).cast("double")


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null and all its components are finite. Spark orders NaN above infinity."""
    has_no_nulls = F.array_size(F.array_compact("embedding")) == F.array_size(
        "embedding"
    )
    return F.coalesce(has_no_nulls & (_max_abs_component() < math.inf), F.lit(False))


@dataclass(frozen=True)
class VectorStats:
    """The count of valid vectors, their maximum length, and a bound on the magnitude of their scaled components."""

    count: int
    dimensions: int
    largest: int

    @classmethod
    def of(cls, valid_df: DataFrame, scale: int) -> VectorStats:
        count, dimensions, max_abs = valid_df.agg(
            F.count("*"), F.max(F.array_size("embedding")), F.max(_max_abs_component())
        ).first()
        return cls(
            count, dimensions or 0, math.ceil(min(scale * (max_abs or 0), 2.0**63))
        )


def check_no_overflow(bound: float) -> None:
    """Raise OverflowError if an intermediate result as large as ``bound`` would overflow int64."""
    if bound >= 2**63:
        raise OverflowError(
            "The components are too large for exact 64-bit arithmetic; choose a smaller scale."
        )


def to_integer_matrix(vectors: pa.ListArray, scale: int, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix of ``floor(scale * x)`` values, one row each, zero-padded to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"A vector has {lengths.max()} components, but at most {dimensions} are expected."
        )
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    check_no_overflow(np.abs(scaled).max(initial=0))
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = scaled
    return matrix
