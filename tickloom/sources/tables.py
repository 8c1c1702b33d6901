"""Input table schemas, and the batch and streaming readers that apply them."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.workspace import Folder

log = logging.getLogger(__name__)

SCHEMAS = {
    "market_ticks": """tick_id bigint, ts timestamp, symbol string, price double, volume double, bid double,
        ask double, high_24h double, low_24h double, price_change_24h double, price_change_pct double,
        source string""",
    "ticker_frames": "frame_id bigint, received_at timestamp, symbol string, payload string",
    "tick_messages": "message_id bigint, logged_at timestamp, message_key string, payload string",
    "candles": "symbol string, ts timestamp, open double, high double, low double, close double, volume double",
    "kline_pages": """page_id bigint, fetched_at timestamp, symbol string, timeframe string, http_status int,
        body string""",
    "feature_snapshots": "snapshot_id bigint, ts timestamp, symbol string, features string",
    "predict_requests": "request_id bigint, ts timestamp, symbol string, route string, body string",
    "prediction_log": """prediction_id bigint, ts timestamp, symbol string, prediction string, direction int,
        confidence double, latency_ms double, model_version string""",
    "executed_orders": """order_id bigint, ts timestamp, symbol string, side string, price double, quantity double,
        status string, pnl double, model_version string, confidence double, strategy string""",
    "performance_metrics": "ts timestamp, metric_name string, metric_value double, tags string",
    "model_runs": """run_id string, started_at timestamp, model_name string, version bigint, status string,
        params array<struct<name: string, value: string>>, metrics array<struct<name: string, value: double>>""",
}
_DOCUMENT_TABLES = (
    "ticker_frames",
    "tick_messages",
    "kline_pages",
    "feature_snapshots",
    "performance_metrics",
)


class BacklogTooLarge(Exception):
    """The backlog cannot be split into small enough batches. Jobs with table-backed state accept any backlog."""


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    path = table_path(data_dir, table)
    return _repartition_for_parsing(
        spark.read.schema(SCHEMAS[table]).parquet(path), table, path
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a stream."""
    path = table_path(data_dir, table)
    return _repartition_for_parsing(
        stream_files(spark, path, SCHEMAS[table], files_per_batch), table, path
    )


def stream_in_id_order(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream a table so that its ids (the first column) never decrease from one backlog batch to the next.

    Spark orders files by modification time. If that differs from id order, the backlog is read as a single batch.
    """
    if (
        files_per_batch
        and not _describe_files(
            spark, table_path(data_dir, table), SCHEMAS[table]
        ).follow_ids
    ):
        log.warning(
            "The file times of %s do not follow its ids, so all files go into one batch",
            table,
        )
        files_per_batch = 0
    return stream_table(spark, data_dir, table, files_per_batch)


def stream_in_bounded_batches(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Stream a table in id order, reading at most ``batch_bytes`` of files per batch.

    Raises ``BacklogTooLarge`` if the existing files cannot be split into such batches.
    """
    path = table_path(data_dir, table)
    stats = _describe_files(spark, path, SCHEMAS[table])
    if (
        required_bytes := stats.largest if stats.follow_ids else stats.total
    ) > batch_bytes:
        raise BacklogTooLarge(
            f"{required_bytes} bytes of {table} have to go into one batch, but {batch_bytes} may."
        )
    return _repartition_for_parsing(
        stream_files(spark, path, SCHEMAS[table], batch_bytes=batch_bytes), table, path
    )


def _describe_files(spark: SparkSession, path: str, schema: str) -> Row:
    """Return whether modification times match id order (``follow_ids``), and the ``largest`` and ``total`` size."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    metadata = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time AS time",
    )
    ids = df.selectExpr(f"{df.columns[0]} AS id", *metadata)
    files = ids.groupBy("file_path", "file_size", "time").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    unordered = "low < lag(high) OVER (ORDER BY low) OR time <= lag(time) OVER (ORDER BY low) AS overtakes"
    sizes = (
        "coalesce(max(file_size), 0) AS largest",
        "coalesce(sum(file_size), 0) AS total",
    )
    return (
        files.selectExpr("file_size", unordered)
        .selectExpr("count_if(overtakes) = 0 AS follow_ids", *sizes)
        .first()
    )


def _repartition_for_parsing(df: DataFrame, table: str, path: str) -> DataFrame:
    """Repartition a single-file document table. It may have only one row group, which a single task would parse."""
    spark = df.sparkSession
    if table in _DOCUMENT_TABLES and Folder(spark, path).is_file():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = 0,
    batch_bytes: int = 0,
) -> DataFrame:
    """Read Parquet files as a stream, oldest first. By default a batch includes all available files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Folder(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        path = re.sub(r"(.)$", r"[\1]", path)
    return reader.parquet(path)


@cache
def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a local relation from a few Python rows. Keys not in the schema are ignored; missing keys become null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(schema)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").where(
        "false"
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it has not been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else create_empty_df(spark, schema)
    )
