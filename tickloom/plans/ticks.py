"""Batch jobs that compute features and OHLCV bars from the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs
from tickloom.functions.timing import TIMEFRAMES
from tickloom.operators.bars import OHLCV, resample_all, ticks_to_partial_bars
from tickloom.operators.feature_store import snapshot_columns
from tickloom.operators.history_indicators import (
    BAND_FEATURES,
    MOMENTUM_FEATURES,
    history_features,
)
from tickloom.operators.live_indicators import (
    QUOTE_FEATURES,
    add_quote_features,
    live_features,
)
from tickloom.operators.smoothing import MACD_COLUMNS
from tickloom.operators.training_sets import compute_serving_skew
from tickloom.sources.sinks import upsert_by_day
from tickloom.sources.tables import read_table
from tickloom.workspace import resolve_output_root, stage

_ID_COLUMNS = ("tick_id", "symbol", "ts")


def _select_live_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return live_features(read_table(spark, data_dir, "market_ticks")).selectExpr(
        *_ID_COLUMNS, *features
    )


def tick_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the 25 live features for every archived tick, and store them as snapshots partitioned by day.

    Only the (symbol, day) pairs present in the archive are overwritten and returned; all others are left unchanged.
    """
    features = stage(live_features(read_table(spark, data_dir, "market_ticks")))
    path = f"{resolve_output_root(spark, output_dir)}/feature_snapshots"
    upsert_by_day(features, path, ["symbol"], ["symbol", "ts"], **snapshot_columns())
    return features


def tick_quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each tick's missing fields and compute its bid-ask spread."""
    return add_quote_features(read_table(spark, data_dir, "market_ticks")).selectExpr(
        *_ID_COLUMNS, *QUOTE_FEATURES
    )


def tick_sma_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live 20-tick simple moving average (SMA) and the price's percentage deviation from it."""
    return _select_live_features(
        spark, data_dir, "sma_20", "price_vs_sma", "buffer_size"
    )


def tick_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live exponential moving averages (EMAs) and MACD, using only the last 50 ticks."""
    return _select_live_features(spark, data_dir, *MACD_COLUMNS)


def tick_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live relative strength index (RSI) and rate of change (ROC)."""
    return _select_live_features(spark, data_dir, "rsi_14", "roc_10")


def tick_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live Bollinger bands over a 20-tick window."""
    return _select_live_features(
        spark, data_dir, "bb_upper", "bb_middle", "bb_lower", "bb_width"
    )


def tick_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live average true range (ATR) from the ticks' 24-hour highs and lows."""
    return _select_live_features(spark, data_dir, "atr_14")


def tick_volume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live on-balance volume (OBV) and relative volume."""
    return _select_live_features(spark, data_dir, "obv", "volume_sma", "volume_ratio")


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all training features for every tick, including warm-up rows, to explore more than the model's inputs."""
    return history_features(read_table(spark, data_dir, "market_ticks"))


def series_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs and MACD as defined for training, over each symbol's full history."""
    return history_features(read_table(spark, data_dir, "market_ticks"), MACD_COLUMNS)


def series_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SMA and Bollinger bands as defined for training; values are 0 until 20 ticks are available."""
    return history_features(read_table(spark, data_dir, "market_ticks"), BAND_FEATURES)


def series_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, ROC and relative volume as defined for training."""
    return history_features(
        read_table(spark, data_dir, "market_ticks"), MOMENTUM_FEATURES
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew of each model input, per symbol."""
    return compute_serving_skew(read_table(spark, data_dir, "market_ticks"))


def ticks_to_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample the archive into OHLCV bars for all six timeframes, and store them partitioned by timeframe and day.

    Only the (symbol, day) pairs present in the archive are overwritten and returned; all others are left unchanged.
    """
    ticks = read_table(spark, data_dir, "market_ticks")
    bars = resample_all(ticks_to_partial_bars(ticks), list(TIMEFRAMES))
    bars = stage(
        select_exprs(bars, "symbol", "timeframe", "ts", *OHLCV, tick_count="pieces")
    )
    upsert_by_day(
        bars,
        f"{resolve_output_root(spark, output_dir)}/bars",
        ["symbol"],
        ["symbol", "ts"],
        within=["timeframe"],
    )
    return bars
