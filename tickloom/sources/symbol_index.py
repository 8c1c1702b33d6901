"""Catalog tables clustered by symbol and time, so that downstream jobs avoid full scans and shuffles.

Rows are bucketed by symbol, with one sorted file per bucket: reading a symbol opens one file, and windows and joins by
symbol need no shuffle. Skewed symbols that would overfill a bucket go to a second table, range-partitioned by symbol
and time. Parquet statistics prune those files, and windows split skewed symbols into blocks as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.cuts import PartitionSizing
from tickloom.operators.series import BLOCK_COLUMN, Series
from tickloom.sources.sinks import write_small_file
from tickloom.workspace import Folder

# Spark's upper limit on the number of buckets.
MAX_BUCKETS = 100_000
_LAYOUT_SCHEMA = "columns string, buckets int, order array<string>"


class SymbolIndex:
    """An indexed copy of a table, registered as ``<name>_short`` and ``<name>_long``. Use ``build`` or ``open``."""

    def __init__(self, spark: SparkSession, name: str, order: Sequence[str]):
        self.order = tuple(order)
        self.short = spark.table(f"{name}_short")
        self.long = spark.table(f"{name}_long")

    @classmethod
    def build(
        cls, df: DataFrame, name: str, path: str, order: Sequence[str]
    ) -> SymbolIndex:
        """Write ``df`` as the next version under ``path`` and open it. A version is visible only once complete."""
        spark = df.sparkSession
        root = Folder(spark, path)
        version = (
            root / f"version={max(map(int, root.partitions('version')), default=0) + 1}"
        )
        sizing = PartitionSizing.of(df, "symbol")
        is_skewed = F.coalesce(
            F.col("symbol").isin(list(sizing.long_keys)), F.lit(False)
        )
        num_buckets = min(sizing.tasks, MAX_BUCKETS)

        _drop_external_table(spark, f"{name}_draft")
        # Repartitioning uses the same hash as bucketing, so each task writes exactly one file.
        writer = (
            df.filter(~is_skewed)
            .repartition(num_buckets, "symbol")
            .write.bucketBy(num_buckets, "symbol")
        )
        writer.sortBy("symbol", *order).option(
            "path", (version / "short").qualified()
        ).saveAsTable(f"{name}_draft")
        _drop_external_table(spark, f"{name}_draft")
        ranges = max(sum(sizing.long_keys.values()) // sizing.block_rows, 1)
        skewed = (
            df.filter(is_skewed)
            .repartitionByRange(ranges, "symbol", *order)
            .sortWithinPartitions("symbol", *order)
        )
        skewed.write.parquet((version / "long").path)
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "buckets": num_buckets,
            "order": order,
        }
        write_small_file(version, "layout", _LAYOUT_SCHEMA, [layout])
        return cls.open(spark, name, path)

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str) -> SymbolIndex:
        """Register the latest complete version in the session catalog as external tables, which own no files."""
        root = Folder(spark, path)
        complete = [
            n
            for n in root.partitions("version")
            if (root / f"version={n}/layout.parquet").is_file()
        ]
        if not complete:
            raise FileNotFoundError(f"No index has been built under {path}.")
        version = root / f"version={max(map(int, complete))}"
        columns, buckets, order = (
            spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(f"{version.path}/layout.parquet")
            .first()
        )
        bucket_clause = f"CLUSTERED BY (symbol) SORTED BY (symbol, {', '.join(order)}) INTO {buckets} BUCKETS"
        for suffix, layout in {"short": bucket_clause, "long": ""}.items():
            _drop_external_table(spark, f"{name}_{suffix}")
            location = (
                (version / suffix).qualified().replace("\\", "\\\\").replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {name}_{suffix} ({columns}) USING parquet {layout} LOCATION '{location}'"
            )
        return cls(spark, name, order)

    def read(self) -> DataFrame:
        """Return all rows. Filters on ``symbol`` prune buckets, and filters on time skip row groups."""
        return self.short.unionByName(self.long)

    def windowed(
        self,
        func: Callable[[DataFrame, Series], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply windows over ``before`` preceding and ``after`` following rows. Only skewed symbols are shuffled."""
        series = Series.plan(self.long, self.order, before=before, after=after)
        skewed = series.trim(func(series.spread(self.long), series)).drop(BLOCK_COLUMN)
        return func(self.short, Series(self.order)).unionByName(skewed)


def _drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"The name {table} is taken by a table that is no index.")
        spark.sql(f"DROP TABLE {table}")
