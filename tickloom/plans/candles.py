"""Candle feature and rollup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs
from tickloom.functions.timing import DEFAULT_TIMEFRAME
from tickloom.operators.bars import (
    OHLCV,
    candles_to_partial_bars,
    resample,
    resample_all,
    ticks_to_partial_bars,
)
from tickloom.operators.candle_indicators import (
    IndicatorPeriods,
    compute_candle_indicators,
)
from tickloom.operators.smoothing import MACD_COLUMNS
from tickloom.operators.studies import compute_column_indicators
from tickloom.sources.tables import read_table


def _compute_indicators(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return compute_candle_indicators(read_table(spark, data_dir, "candles"), features)


def candle_features(
    spark: SparkSession, data_dir: str, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Compute all 31 training features for each stored candle."""
    return compute_candle_indicators(
        read_table(spark, data_dir, "candles"),
        kept=("symbol", "ts", *OHLCV),
        periods=periods,
    )


def candle_returns_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns, plus the UTC hour and day of week."""
    return _compute_indicators(
        spark, data_dir, "returns", "log_returns", "hour", "day_of_week"
    )


def candle_sma_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of close and volume, and the trend features derived from them."""
    trend_features = ("sma_10", "sma_20", "sma_50", "price_vs_sma20", "sma_cross")
    return _compute_indicators(
        spark, data_dir, *trend_features, "volume_sma", "volume_ratio"
    )


def candle_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history."""
    return _compute_indicators(spark, data_dir, *MACD_COLUMNS)


def candle_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) and flag oversold (-1) or overbought (1) values."""
    return _compute_indicators(spark, data_dir, "rsi", "rsi_category")


def candle_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed stochastic oscillator."""
    return _compute_indicators(spark, data_dir, "stoch_k", "stoch_d")


def candle_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commodity channel index (CCI)."""
    return _compute_indicators(spark, data_dir, "cci")


def candle_mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the money flow index (MFI)."""
    return _compute_indicators(spark, data_dir, "mfi")


def candle_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands, their width and the relative position of the close (%B)."""
    return _compute_indicators(
        spark, data_dir, "bb_upper", "bb_lower", "bb_width", "bb_position"
    )


def candle_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range (ATR), in price units and as a percentage of the close."""
    return _compute_indicators(spark, data_dir, "atr", "atr_pct")


def candle_adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average directional index (ADX) and the +DI and -DI indicators."""
    return _compute_indicators(spark, data_dir, "adx", "plus_di", "minus_di")


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored candles to hourly, four-hour and daily timeframes."""
    resampled = resample_all(
        candles_to_partial_bars(read_table(spark, data_dir, "candles")),
        ("1h", "4h", "1d"),
    )
    return select_exprs(
        resampled, "symbol", "timeframe", "ts", *OHLCV, candle_count="pieces"
    )


def bar_features_from_ticks(
    spark: SparkSession, data_dir: str, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Compute the 31 candle features on 15-minute bars of archived ticks so the ensemble can score the live feed."""
    ticks = read_table(spark, data_dir, "market_ticks")
    bars = resample(ticks_to_partial_bars(ticks), DEFAULT_TIMEFRAME).select(
        "symbol", "ts", *OHLCV
    )
    return compute_candle_indicators(
        bars,
        kept=("symbol", "ts", "close", "volume"),
        periods=periods,
        derived_from=ticks,
    )


def column_indicators(
    spark: SparkSession,
    data_dir: str,
    table: str = "candles",
    key: str = "symbol",
    order: tuple[str, ...] = ("ts",),
    columns: tuple[str, ...] = ("close", "high", "volume"),
    periods: tuple[int, ...] = (200, 30, 7),
    deviations: float = 2.0,
) -> DataFrame:
    """Compute moving averages, RSI and Bollinger Bands for the given numeric columns, each with its own period."""
    column_periods = list(zip(columns, periods, strict=True))
    return compute_column_indicators(
        read_table(spark, data_dir, table), column_periods, key, order, deviations
    )
