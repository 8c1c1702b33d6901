"""Helpers for building small test tables of synthetic embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table

Vector = tuple[int | None, list | None, int | None]

INVALID_VECTORS: list[Vector] = [
    (-100, None, 1),
    (-200, [0.5, None], 1),
    (-300, [math.nan, 0.5], 2),
    (-400, [0.5, math.inf], 2),
    (-500, [-math.inf, 0.5], None),
]


def make_embeddings_table(rows: Iterable[Vector]) -> pa.Table:
    row_dicts = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return make_arrow_table(
        "vec_id bigint, embedding array<double>, label int", row_dicts
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Vector], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build an embeddings DataFrame, adding ``odd.name``, ``_result`` and ``extra_columns``, all set to 'mine'."""
    literals = {name: F.lit("mine") for name in ("odd.name", "_result", *extra_columns)}
    return spark.createDataFrame(make_embeddings_table(rows)).withColumns(literals)


def scale_and_pad(vector: Sequence[float], scale: int, length: int = 0) -> list[int]:
    return [math.floor(scale * value) for value in vector] + [0] * (
        length - len(vector)
    )


def run_reference_sql(query: str, parquet_path: Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(str(parquet_path)).create_view("embeddings")
        return conn.sql(query).to_arrow_table()
