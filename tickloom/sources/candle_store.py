"""Candle history storage: a versioned store, a per-symbol cache and an append-only table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.operators.asof import filter_by_keys
from tickloom.operators.bars import OHLCV
from tickloom.sources.sinks import cluster_for_write, replace_partitions
from tickloom.sources.tables import SCHEMAS, create_empty_df, read_if_present
from tickloom.workspace import Folder, stage, stage_and_measure

CANDLE_COLUMNS = ("symbol", "ts", *OHLCV)
TRAINING_CANDLE_THRESHOLD = 50_000
SYMBOL_BUCKETS = 16


def _safe_folder_name(column: str) -> str:
    """Build a SQL expression that converts a string column to a safe directory name.

    Values can be empty, too long for a file name, or differ only in case or whitespace; the hash avoids collisions.
    """
    return f"concat(regexp_replace(left({column}, 24), '[^A-Za-z0-9]', '_'), '-', hex(xxhash64({column})))"


class CandleHistoryStore:
    """Stores one candle history per value of ``keys``. Each history is replaced in full, independently of the others.

    A write adds a *load* containing the changed histories and a manifest; reads use each history's latest load.
    Loads are committed by an atomic rename and files are immutable, so a crash loses no data. Within a load, symbols
    are hashed into ``SYMBOL_BUCKETS`` buckets, sorted by symbol and time; other keys get their own partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: tuple[str, ...] = ("symbol",),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)

    def read(self) -> DataFrame:
        manifest = stage(self._listed())
        active_loads = self._use_of_loads(manifest).filter("needed").collect()
        candles = self._part("candles", self.schema, [row.load for row in active_loads])
        if not all(row.whole for row in active_loads):
            candles = candles.join(
                manifest.filter("NOT is_current"), [*self.keys, "load"], "left_anti"
            )
        return candles.drop("load")

    def replace(self, candles: DataFrame) -> DataFrame:
        """Replace the history of each key in ``candles`` and return those keys. Other histories are unchanged."""
        candles = stage(candles.select(*StructType.fromDDL(self.schema).names))
        checksum_expr = (
            f"string(sum(CAST(xxhash64({', '.join(candles.columns)}) AS decimal(20))))"
        )
        incoming = stage(aggregate_by(candles, self.keys, checksum=checksum_expr))
        existing = self._listed().filter("is_current")
        changed, (changed_count,) = stage_and_measure(
            incoming.join(existing, incoming.columns, "left_anti"), "count(*)"
        )
        if changed_count:
            self._add_load(candles.join(changed, self.keys, "left_semi"), changed)
        return incoming.select(*self.keys)

    def stored_keys(self) -> DataFrame:
        return self._listed().filter("is_current").select(*self.keys)

    def released(self) -> list[str]:
        """Return the paths of fully superseded loads, which are no longer needed."""
        superseded_loads = self._use_of_loads(self._listed()).filter("NOT needed")
        return [
            f"{self.folder.path}/load={row.load}"
            for row in sorted(superseded_loads.collect())
        ]

    @staticmethod
    def _use_of_loads(manifest: DataFrame) -> DataFrame:
        return aggregate_by(
            manifest,
            ["load"],
            needed="bool_or(is_current)",
            whole="bool_and(is_current)",
        )

    def _loads(self) -> list[int]:
        return sorted(map(int, self.folder.partitions("load")))

    def _listed(self) -> DataFrame:
        """Read every load's manifest, returning each history's keys, ``checksum`` and ``is_current`` flag."""
        schema = ", ".join(f"{name} string" for name in (*self.keys, "checksum"))
        latest_load = f"max(load) OVER (PARTITION BY {', '.join(self.keys)})"
        return with_exprs(
            self._part("contents", schema, self._loads()),
            is_current=f"load = {latest_load}",
        )

    def _part(self, part_name: str, schema: str, load_ids: Sequence[int]) -> DataFrame:
        schema = f"{schema}, load int"
        if not load_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(
            *(
                f"{self.folder.path}/load={load_id}/part={part_name}"
                for load_id in load_ids
            )
        )
        return df.select(*StructType.fromDDL(schema).names)

    def _add_load(self, candles: DataFrame, manifest: DataFrame) -> None:
        partition_exprs = {
            f"{key}_folder": _safe_folder_name(key)
            for key in self.keys
            if key != "symbol"
        }
        partition_exprs["bucket"] = f"int(pmod(xxhash64(symbol), {SYMBOL_BUCKETS}))"
        clustered = cluster_for_write(
            with_exprs(candles, **partition_exprs),
            list(partition_exprs),
            ["symbol", "ts"],
        )
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        try:
            clustered.write.partitionBy(*partition_exprs).parquet(
                f"{staging_dir.path}/part=candles"
            )
            manifest.write.parquet(f"{staging_dir.path}/part=contents")
            if not staging_dir.move_to(
                self.folder / f"load={max(self._loads(), default=0) + 1}"
            ):
                raise FileExistsError(
                    f"Another writer has just added a load to {self.folder.path}."
                )
        finally:
            staging_dir.remove()


class CandleCache(CandleHistoryStore):
    """Caches one history per symbol, refreshing it until it has enough candles for training."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMAS["candles"])

    def seed(self, candles: DataFrame) -> None:
        """Insert the histories of symbols that are not cached yet."""
        self.replace(candles.join(self.stored_keys(), "symbol", "left_anti"))

    def refresh(
        self, fetched: DataFrame, long_enough: int = TRAINING_CANDLE_THRESHOLD
    ) -> DataFrame:
        """Replace short histories with fetched ones, and return summary statistics for each resulting history.

        ``origin`` is 'cache' if the history had more than ``long_enough`` candles, 'rebuilt' if it was replaced,
        and 'stale' if it is short but no replacement was fetched.
        """
        combined = select_exprs(self.read(), "symbol", cached="true").unionByName(
            select_exprs(fetched, "symbol", cached="false")
        )
        origin_expr = (
            f"CASE WHEN count_if(cached) > {long_enough} THEN 'cache'"
            " WHEN bool_and(cached) THEN 'stale' ELSE 'rebuilt' END"
        )
        origins = stage(aggregate_by(combined, ["symbol"], origin=origin_expr))
        rebuilt = fetched.join(
            origins.filter("origin = 'rebuilt'"), "symbol", "left_semi"
        )
        self.replace(rebuilt)
        history_stats = aggregate_by(
            self.read(),
            ["symbol"],
            candle_count="count(*)",
            first_ts="min(ts)",
            last_ts="max(ts)",
            last_close="max_by(close, ts)",
            total_volume="sum(volume)",
        )
        return origins.join(history_stats, "symbol")


def filter_new_candles(candles: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candles whose symbol and open time are not in ``existing``."""
    return candles.join(existing, ["symbol", "ts"], "left_anti")


class AppendOnlyHistory:
    """An append-only candle table: existing candles are never updated."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_if_present(
            self.spark, self.path, f"{SCHEMAS['candles']}, page_id bigint"
        ).drop("load")

    def insert(self, candles: DataFrame) -> None:
        """Atomically append the missing candles as one sorted load.

        The duplicate check reads only candles of the incoming symbols, from the earliest incoming timestamp onward.
        """
        load_id = (
            max(map(int, Folder(self.spark, self.path).partitions("load")), default=0)
            + 1
        )
        incoming = candles.select(*CANDLE_COLUMNS, "page_id")
        if load_id > 1:
            (min_ts_micros,) = incoming.selectExpr(
                "coalesce(unix_micros(min(ts)), 0)"
            ).first()
            existing = filter_by_keys(
                self.read().filter(f"ts >= timestamp_micros({min_ts_micros})"),
                incoming,
                ["symbol"],
            )
            incoming = filter_new_candles(incoming, existing)
        clustered = with_exprs(
            incoming.hint("rebalance", "symbol"), load=str(load_id)
        ).sortWithinPartitions("load", "symbol", "ts")
        replace_partitions(clustered, self.path, ["load"])
