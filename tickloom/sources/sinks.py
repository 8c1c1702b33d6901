"""Idempotent Parquet writes: rerunning a job overwrites its output instead of duplicating it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs
from tickloom.functions.timing import utc_day
from tickloom.sources.tables import arrow_schema
from tickloom.workspace import Folder, estimate_size_bytes

SMALL_WRITE_BYTES = 128 * 2**20


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], **options: str
) -> None:
    """Overwrite only the partitions present in ``df``. Each is committed by a rename, so none is partially written."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*partition_by).parquet(path)


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Repartition and sort ``df`` so that each output partition has a small number of sorted files.

    Rebalancing splits skewed partitions, but would make a single task write every file of a small table.
    Small tables assign days to tasks round-robin instead, since hashing would distribute them unevenly.
    """
    if estimate_size_bytes(df) <= SMALL_WRITE_BYTES:
        num_tasks = df.sparkSession.sparkContext.defaultParallelism
        id_exprs = (
            "unix_date(day)" if name == "day" else f"pmod(hash({name}), {num_tasks})"
            for name in partition_by
        )
        repartitioned = df.repartitionById(num_tasks, F.expr(" + ".join(id_exprs)))
    else:
        repartitioned = df.hint("rebalance", *partition_by)
    return repartitioned.sortWithinPartitions(*partition_by, *sort_by)


def write_by_day(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``within`` and the UTC ``day`` of ``ts``, with a few sorted files per partition."""
    partition_by = [*within, "day"]
    replace_partitions(
        cluster_for_write(with_exprs(df, day=utc_day("ts")), partition_by, sort_by),
        path,
        partition_by,
    )


def upsert_by_day(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sort_by: Sequence[str],
    within: Sequence[str] = (),
    **output_exprs: str,
) -> None:
    """Upsert rows by day and ``keys``, using the same partition layout as ``write_by_day``.

    Unless the table is new, ``df`` is evaluated more than once and should be materialized first.
    If given, ``output_exprs`` are written instead of the input columns; they are evaluated after the shuffle.
    """
    spark = df.sparkSession
    partition_by = [*within, "day"]
    # Encoded rows are mostly numeric text, which Snappy compresses poorly because it has no entropy coding.
    options = {"compression": "zstd"} if output_exprs else {}
    output_exprs = output_exprs or {
        name: name for name in df.columns if name not in partition_by
    }
    df = with_exprs(df, day=utc_day("ts"))
    if Folder(spark, path).partitions(partition_by[0]):
        incoming_keys = df.select("day", *keys).distinct()
        days = [day for (day,) in df.selectExpr("string(day)").distinct().collect()]
        existing = spark.read.schema(
            select_exprs(df, *partition_by, **output_exprs).schema
        ).parquet(path)
        unmatched = existing.filter(existing.day.cast("string").isin(days)).join(
            incoming_keys, incoming_keys.columns, "left_anti"
        )
        df = df.unionByName(
            select_exprs(unmatched, *partition_by, *sort_by, _kept="struct(*)"),
            allowMissingColumns=True,
        )
        output_exprs = {
            name: f"IF(_kept IS NULL, {expr}, _kept.{name})"
            for name, expr in output_exprs.items()
        }
    replace_partitions(
        select_exprs(
            cluster_for_write(df, partition_by, sort_by), *partition_by, **output_exprs
        ),
        path,
        partition_by,
        **options,
    )


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_back(df, path)


def write_small_file(
    folder: Folder, name: str, schema: str, rows: Sequence[Mapping[str, object]]
) -> None:
    """Write a few in-memory rows to one Parquet file without a Spark job. An existing file is not overwritten."""
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(schema)), buffer)
    folder.put(f"{name}.parquet", buffer.getvalue().to_pybytes())
