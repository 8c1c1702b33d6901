"""Jobs that create and load the stored tables, and jobs that take advantage of their storage layout."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs, aggregate_by
from tickloom.functions.timing import utc_day
from tickloom.operators.live_indicators import (
    BUFFER_TICKS,
    LIVE_FEATURES,
    TICK_ORDER,
    add_live_indicators,
)
from tickloom.operators.profiling import profile_features
from tickloom.session import run_concurrently
from tickloom.sources.market_store import TABLES, MarketStore
from tickloom.sources.snapshot_archive import SnapshotArchive
from tickloom.sources.symbol_index import SymbolIndex
from tickloom.sources.tables import read_table
from tickloom.workspace import resolve_output_root


def create_market_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the store's five tables, and count the loaded and rejected rows per table and day."""
    store = MarketStore(spark, f"{resolve_output_root(spark, output_dir)}/market_store")

    def load_table(table: str) -> DataFrame:
        rejected = store.load(table, read_table(spark, data_dir, table))
        stored = select_exprs(store.read(table), "day", loaded="true")
        combined = stored.unionByName(
            select_exprs(rejected, day=utc_day("ts"), loaded="false")
        )
        return select_exprs(combined, "day", "loaded", table_name=f"'{table}'")

    load_results = reduce(
        DataFrame.unionByName, run_concurrently(spark, load_table, TABLES)
    )
    return aggregate_by(
        load_results,
        ["table_name", "day"],
        loaded_rows="count_if(loaded)",
        refused_rows="count_if(NOT loaded)",
    )


def indexed_tick_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Index the tick archive by symbol and time as catalog tables, and compute the live features from the index.

    The tables are ``<table>_short`` and ``<table>_long``; the default prefix is derived from a hash of the index path.
    If ``rebuild`` is false, reuse the existing index in ``output_dir``.
    """
    path = f"{resolve_output_root(spark, output_dir)}/tick_index"
    table_prefix = table or f"ticks_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if rebuild:
        index = SymbolIndex.build(
            read_table(spark, data_dir, "market_ticks"), table_prefix, path, TICK_ORDER
        )
    else:
        index = SymbolIndex.open(spark, table_prefix, path)
    features = index.windowed(add_live_indicators, before=BUFFER_TICKS - 1)
    return features.select("tick_id", "symbol", "ts", *LIVE_FEATURES)


def _build_snapshot_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SnapshotArchive:
    archive = SnapshotArchive(
        spark, f"{resolve_output_root(spark, output_dir)}/snapshot_archive"
    )
    archive.load(read_table(spark, data_dir, "feature_snapshots"))
    return archive


def audit_feature_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store snapshots as VARIANT values, and profile each feature by day to detect missing or invalid data and drift."""
    return profile_features(_build_snapshot_archive(spark, data_dir, output_dir).read())


def order_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: tuple[str, ...] = ("rsi_14",),
) -> DataFrame:
    """Look up point-in-time features for each executed order, reading only the requested features from the store."""
    orders = read_table(spark, data_dir, "executed_orders").select(
        "order_id", "symbol", "ts"
    )
    return _build_snapshot_archive(spark, data_dir, output_dir).as_of(orders, features)
