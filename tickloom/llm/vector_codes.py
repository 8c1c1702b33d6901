"""Compress embeddings to a few bytes each by product quantization, in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. The codebooks are trained on all vectors with Lloyd's algorithm. Each iteration is one scan in
which every task pre-aggregates its subvectors by centroid, so only codebook-sized partial sums are shuffled,
regardless of data skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.cell_search import CellSearch
from tickloom.llm.tasks import iter_chunk_slices, add_computed_columns
from tickloom.llm.vectors import (
    CHUNK_COMPONENTS,
    VectorStats,
    to_integer_matrix,
    is_valid_embedding,
    check_no_overflow,
)
from tickloom.llm.words import from_byte_buffer, to_byte_buffer
from tickloom.sources.tables import create_local_df

_CODEBOOK_SCHEMA = (
    "scale bigint, cell_width bigint, shape array<bigint>, components array<bigint>"
)


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    Components are multiplied by ``scale`` and rounded down. A code has one byte for each of the ``parts`` subvectors.

    The grid cell width is ``cell_share`` times the standard deviation of the initial centroids. Narrow cells prune
    more centroids, while wide cells get more cache hits. The width does not affect the results.
    """

    scale: int = 4096
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    cell_share: float = 0.25

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256 or min(self.scale, self.parts) < 1:
            raise ValueError(
                f"A codebook has 1 to 256 entries, and scale and parts must be positive: {self}"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subspace. ``entries`` holds the integer centroids, indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int
    cell_width: int

    def fingerprint(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, to identify the codebooks a code needs."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as a new single-row Parquet table."""
        row = vars(self) | {
            "shape": self.entries.shape,
            "components": self.entries.ravel(),
        }
        create_local_df(spark, _CODEBOOK_SCHEMA, [row]).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        row = spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        return cls(
            np.array(row.components, np.int64).reshape(row.shape),
            row.scale,
            row.cell_width,
        )


def train_codebooks(
    vectors_df: DataFrame, settings: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on all valid vectors of a materialized table, which is scanned once per iteration.

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties broken by embedding.
    Each iteration sets a centroid to the mean of its subvectors, rounded down, or leaves it unchanged if it has none.
    Rows are not deduplicated. Short and empty vectors are zero-padded to the maximum length, and all vectors to a
    multiple of ``settings.parts``. The number of centroids is capped at the number of vectors, so empty input
    produces none.
    """
    valid_df = vectors_df.filter(is_valid_embedding()).select("vec_id", "embedding")
    subvector_dim = max(
        math.ceil(VectorStats.of(valid_df, settings.scale).dimensions / settings.parts),
        1,
    )
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.entries)
        .toArrow()["embedding"]
    )
    centroids = _split_subvectors(
        seed_vectors.combine_chunks(), settings.scale, settings.parts, subvector_dim
    )
    mean_std = centroids.std(axis=1).mean() if len(seed_vectors) else 0
    codebooks = Codebooks(
        centroids, settings.scale, max(int(settings.cell_share * mean_std), 1)
    )
    for _ in range(settings.rounds):
        updated_centroids = _update_centroids(valid_df, codebooks)
        if np.array_equal(updated_centroids, codebooks.entries):
            break
        codebooks = replace(codebooks, entries=updated_centroids)
    return codebooks


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error on the integer scale).

    Each subvector is assigned to its nearest centroid, with ties going to the lower index. Rows whose vector is null
    or contains a null, NaN or infinity are dropped; all others are returned, including duplicates and rows with no id.
    Existing ``code`` and ``error`` columns are overwritten. Empty input returns no rows.
    Raises an error if a vector is too long for the codebooks or too large for exact arithmetic.
    """
    assigner = _CentroidAssigner(
        codebooks.entries, codebooks.scale, codebooks.cell_width
    )

    def encode(chunk: pa.ListArray) -> list:
        _, assignments, distances = assigner.assign(chunk)
        codes = from_byte_buffer(
            assignments.T.astype(np.uint8).ravel(),
            len(assignments) * np.arange(len(chunk) + 1),
        )
        return [codes.cast(pa.binary()), distances.sum(axis=0)]

    valid_df = vectors_df.filter(is_valid_embedding())
    return add_computed_columns(
        valid_df,
        F.col("embedding"),
        encode,
        "code binary, error bigint",
        CHUNK_COMPONENTS,
    )


def decode_vectors(codes_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``embedding``, the vector reconstructed from ``code`` on the original scale. A null code decodes to null."""
    centroids = codebooks.entries / codebooks.scale
    num_subspaces, _, subvector_dim = centroids.shape

    def decode(chunk: pa.Array) -> list:
        data, offsets = to_byte_buffer(chunk.fill_null(b""))
        components = centroids[
            np.arange(num_subspaces), data.reshape(-1, num_subspaces)
        ].ravel()
        return [
            pa.ListArray.from_arrays(
                pa.array(offsets * subvector_dim, pa.int32()),
                components,
                mask=chunk.is_null(),
            )
        ]

    return add_computed_columns(
        codes_df,
        F.col("code"),
        decode,
        "embedding array<double>",
        CHUNK_COMPONENTS // subvector_dim + 1,
    )


def _split_subvectors(
    vectors: pa.ListArray, scale: int, num_subspaces: int, subvector_dim: int
) -> np.ndarray:
    """Split vectors into integer subvectors, indexed by (subspace, vector, component)."""
    matrix = to_integer_matrix(vectors, scale, num_subspaces * subvector_dim)
    return np.ascontiguousarray(
        matrix.reshape(len(vectors), num_subspaces, subvector_dim).swapaxes(0, 1)
    )


@dataclass
class _CentroidAssigner:
    """Nearest-centroid lookup. Serialized without caches; each task builds its own and reuses them across chunks."""

    entries: np.ndarray
    scale: int
    cell_width: int

    @cached_property
    def searches(self) -> list[CellSearch]:
        return [CellSearch(codebook, self.cell_width) for codebook in self.entries]

    def assign(
        self, vectors: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subvectors, nearest centroid indices and squared distances, each indexed by (subspace, vector)."""
        num_subspaces, _, subvector_dim = self.entries.shape
        subvectors = _split_subvectors(
            vectors, self.scale, num_subspaces, subvector_dim
        )
        max_component_diff = (
            int(np.abs(subvectors).max())
            + int(np.abs(self.entries).max())
            + self.cell_width
        )
        check_no_overflow(num_subspaces * subvector_dim * max_component_diff**2)
        assignments, distances = zip(
            *(
                search.nearest(points)
                for search, points in zip(self.searches, subvectors)
            )
        )
        return subvectors, np.array(assignments), np.array(distances)


def _update_centroids(valid_df: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    assigner = _CentroidAssigner(
        codebooks.entries, codebooks.scale, codebooks.cell_width
    )
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_subspaces * num_centroids * subvector_dim, np.int64)
        counts = np.zeros(num_subspaces * num_centroids, np.int64)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["embedding"], CHUNK_COMPONENTS):
                subvectors, assignments, _ = assigner.assign(
                    batch["embedding"][chunk_slice]
                )
                centroid_ids = (
                    assignments + num_centroids * np.arange(num_subspaces)[:, None]
                ).ravel()
                np.add.at(
                    sums,
                    (
                        subvector_dim * centroid_ids[:, None] + np.arange(subvector_dim)
                    ).ravel(),
                    subvectors.ravel(),
                )
                counts += np.bincount(centroid_ids, minlength=len(counts))
        used_indices = np.flatnonzero(np.repeat(counts, subvector_dim))
        yield pa.record_batch(
            {
                "component": used_indices,
                "total": sums[used_indices],
                "parts": counts[used_indices // subvector_dim],
            }
        )

    partial_sums_df = valid_df.select("embedding").mapInArrow(
        aggregate_partition, "component bigint, total bigint, parts bigint"
    )
    totals = partial_sums_df.groupBy("component").sum("total", "parts").toArrow()
    component_indices, total_sums, total_counts = (
        column.to_numpy() for column in totals.columns
    )
    centroids = codebooks.entries.copy()
    centroids.flat[component_indices] = total_sums // total_counts
    return centroids
