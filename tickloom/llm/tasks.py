"""Helpers for running NumPy code on a DataFrame's text in chunks of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import unique_column_name
from tickloom.sources.tables import arrow_schema

CHUNK_BYTES = 4 << 20


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of at most ``chunk_size`` bytes (or list items), not counting each slice's first row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` must return them in schema order for each chunk of ``input_col``."""
    fields = list(arrow_schema(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_size):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(batch[chunk_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic, or Spark would push down filters on its output and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, schema).asNondeterministic()
    temp_col = unique_column_name(df)
    computed_df = df.withColumn(temp_col, compute_udf(input_col))
    return computed_df.withColumns(
        {field.name: F.col(temp_col)[field.name] for field in fields}
    ).drop(temp_col)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even where that object's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker process loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
