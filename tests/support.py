"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import JOBS
from tickloom.operators.cuts import BLOCK_ROWS_SETTING
from tickloom.sources.tables import SCHEMAS, arrow_schema

START = datetime(2025, 3, 1, 23, 50, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string; missing fields default to null."""
    return pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS.get(schema, schema)))


def frame(spark: SparkSession, schema: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(
    data_dir: Path, table_name: str, rows: pa.Table | Sequence[dict]
) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def records(df: DataFrame, *order: str) -> list[dict]:
    return (df.orderBy(*order) if order else df).toArrow().to_pylist()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    if value is not None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def override_block_size(
    spark: SparkSession, block_rows: int | None
) -> AbstractContextManager:
    """Temporarily split series into blocks of about ``block_rows`` rows; None leaves small tables unsplit."""
    return setting(spark, BLOCK_ROWS_SETTING, block_rows)


def crash_after(function: Callable) -> Callable:
    def call_then_raise(*args: object) -> None:
        function(*args)
        raise OSError("a crash staged by the test")

    return call_then_raise


def count_spark_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def reference_auc(targets: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    is_positive = np.array(targets) == 1
    scores = np.array(scores)
    return float(
        (
            np.sign(scores[is_positive][:, None] - scores[~is_positive][None, :]).mean()
            + 1
        )
        / 2
    )


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@cache
def expected(job: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(get_reference_sql(job)).to_arrow_table()


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-10, abs_tol=5e-8)
    return actual == wanted


def _describe_type(column_type: pa.DataType) -> str:
    if pa.types.is_timestamp(column_type):
        return "timestamp"
    return (
        f"list of {_describe_type(column_type.value_type)}"
        if pa.types.is_list(column_type)
        else str(column_type)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, wanted)
    ]
    schemas = [
        [(field.name, _describe_type(field.type)) for field in table.schema]
        for table in tables
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        tables[0].num_rows == tables[1].num_rows
    ), f"{tables[0].num_rows} rows instead of {tables[1].num_rows}"
    sort_fields = sorted(
        (field for field in schemas[0] if "list" not in field[1]),
        key=lambda field: field[1] == "double",
    )
    sorted_rows = [
        table.sort_by([(name, "ascending") for name, _ in sort_fields]).to_pylist()
        for table in tables
    ]
    for row, expected_row in zip(*sorted_rows):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
