"""Jobs that build and maintain candle histories from fetched kline pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs
from tickloom.functions.timing import DEFAULT_TIMEFRAME
from tickloom.operators.candle_indicators import (
    IndicatorPeriods,
    compute_candle_indicators,
)
from tickloom.operators.training_sets import MIN_CANDLES
from tickloom.sources.candle_store import (
    TRAINING_CANDLE_THRESHOLD,
    CandleCache,
    AppendOnlyHistory,
    CandleHistoryStore,
    filter_new_candles,
)
from tickloom.sources.klines import (
    get_failed_pages,
    compute_fetch_cursors,
    deduplicate_candles,
    explode_candles,
    parse_pages,
)
from tickloom.sources.tables import read_table
from tickloom.workspace import resolve_output_root, stage

log = logging.getLogger(__name__)


def _load_parsed_candles(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Parse the pages once, log failure counts by reason and return the candles from valid pages."""
    pages = read_table(spark, data_dir, "kline_pages")
    parsed = stage(
        parse_pages(pages.filter(pages.timeframe == timeframe) if timeframe else pages)
    )
    for reason, count in get_failed_pages(parsed).groupBy("failure").count().collect():
        log.warning(
            "Skipped %d pages because %s; the job failed_kline_pages lists them",
            count,
            reason,
        )
    return explode_candles(parsed)


def _read_fetched_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fetched candles that match the stored history's timeframe."""
    return deduplicate_candles(
        _load_parsed_candles(spark, data_dir, DEFAULT_TIMEFRAME)
    ).drop("timeframe")


def decode_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all candles from valid pages, including duplicates from overlapping pages."""
    return _load_parsed_candles(spark, data_dir)


def failed_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that need to be refetched, with their failure reasons."""
    return get_failed_pages(parse_pages(read_table(spark, data_dir, "kline_pages")))


def build_candle_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sorted, deduplicated history per symbol and timeframe, keeping the first fetch of each candle.

    Only histories present in the fetched pages are overwritten and returned. The others are left unchanged.
    """
    history = deduplicate_candles(_load_parsed_candles(spark, data_dir))
    path = f"{resolve_output_root(spark, output_dir)}/candle_history"
    store = CandleHistoryStore(
        spark, path, history.schema.toNullable().toDDL(), ("symbol", "timeframe")
    )
    replaced_keys = store.replace(history)
    return (
        store.read()
        .join(replaced_keys, store.keys, "left_semi")
        .select(*history.columns)
    )


def candle_fetch_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next fetch start time and the number of preceding gaps for each symbol and timeframe."""
    return compute_fetch_cursors(_load_parsed_candles(spark, data_dir))


def refresh_candle_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candle_threshold: int = TRAINING_CANDLE_THRESHOLD,
) -> DataFrame:
    """Keep cached histories longer than ``candle_threshold`` and rebuild the rest from fetched pages.

    The ``trainable`` column flags histories that are not stale and have enough candles for training.
    """
    cache = CandleCache(spark, f"{resolve_output_root(spark, output_dir)}/candle_cache")
    cache.seed(read_table(spark, data_dir, "candles"))
    histories = cache.refresh(_read_fetched_candles(spark, data_dir), candle_threshold)
    return with_exprs(
        histories, trainable=f"origin != 'stale' AND candle_count >= {MIN_CANDLES}"
    )


def merge_candle_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly fetched candles to a copy of the stored history; only appended rows have a ``page_id``."""
    history = AppendOnlyHistory(
        spark, f"{resolve_output_root(spark, output_dir)}/merged_candles"
    )
    history.insert(
        with_exprs(read_table(spark, data_dir, "candles"), page_id="bigint(NULL)")
    )
    history.insert(_read_fetched_candles(spark, data_dir))
    return history.read()


def extend_candle_features(
    spark: SparkSession, data_dir: str, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Compute features for newly fetched candles, using the stored history to avoid a new warm-up period."""
    stored_candles = read_table(spark, data_dir, "candles")
    new_candles = stage(
        filter_new_candles(_read_fetched_candles(spark, data_dir), stored_candles)
    )
    affected_history = stored_candles.join(
        new_candles.select("symbol").distinct(), "symbol", "left_semi"
    )
    merged = affected_history.unionByName(new_candles, allowMissingColumns=True)
    features = compute_candle_indicators(
        merged, kept=("symbol", "ts", "close", "page_id"), periods=periods
    )
    return features.filter("page_id IS NOT NULL").drop("page_id")
