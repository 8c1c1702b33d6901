"""Labelled feature tables. Each table's features, labels and splits are computed in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.numeric import finite
from tickloom.functions.timing import MINUTE, floor_time
from tickloom.operators.candle_indicators import (
    CANDLE_FEATURES,
    CANDLE_ORDER,
    IndicatorPeriods,
    add_candle_features,
)
from tickloom.operators.history_indicators import add_history_features
from tickloom.operators.labels import HORIZON, add_target, add_time_split
from tickloom.operators.live_indicators import (
    BUFFER_TICKS,
    TICK_ORDER,
    add_live_indicators,
)
from tickloom.operators.series import Series

WARM_UP_TICKS = 30
# Minimum row counts for a useful training set.
MIN_TICKS = 500
MIN_CANDLES = 1000

# The tick classifier's inputs, in feature vector order.
MODEL_INPUTS = (
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_histogram",
    "bb_width",
    "price_vs_sma",
    "roc_10",
    "volume_ratio",
    "spread_pct",
    "ema_12",
    "ema_26",
)


def build_candle_examples(
    candles: DataFrame,
    horizon: int = HORIZON,
    periods: IndicatorPeriods = IndicatorPeriods(),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each candle with its 31 features, ``target`` and chronological ``split``.

    ``extra_cols`` may include candle columns and ``label_known_at``, the timestamp of the candle that determines the target.
    """
    series = Series.plan(candles, CANDLE_ORDER, before=periods.reach, after=horizon)
    df = with_exprs(
        series.spread(candles), label_known_at=f"lead(ts, {horizon}) {series.in_order}"
    )
    df = add_time_split(add_target(df, series, "close", horizon), series, candles)
    df = add_candle_features(
        df, series, CANDLE_FEATURES, ("target", "split", *extra_cols), periods
    )
    return df.selectExpr(
        "symbol", "ts", *CANDLE_FEATURES, "target", "split", *extra_cols
    )


def build_tick_examples(ticks: DataFrame, include_positions: bool = False) -> DataFrame:
    """Return each tick after its symbol's warm-up, with the model inputs and a label for whether the next price is higher.

    ``include_positions`` adds each tick's ``position`` and its symbol's ``length``, both including warm-up ticks.
    """
    series = Series.plan(ticks, TICK_ORDER, before=WARM_UP_TICKS, after=1)
    df = add_target(series.spread(ticks), series, "price", 1)
    extra_cols = ("target", "position", "length") if include_positions else ("target",)
    return _compute_model_inputs(
        series.numbered(df, ticks) if include_positions else df, series, extra_cols
    )


def _compute_model_inputs(
    df: DataFrame, series: Series, extra_cols: Sequence[str]
) -> DataFrame:
    """Compute the training features, then drop the warm-up rows needed to initialize them."""
    df = add_history_features(df, series, MODEL_INPUTS, ("_seen", *extra_cols)).filter(
        f"_seen > {WARM_UP_TICKS}"
    )
    return df.selectExpr("tick_id", "symbol", "ts", *MODEL_INPUTS, *extra_cols)


def build_numbered_live_inputs(ticks: DataFrame, after: str = "0") -> DataFrame:
    """Return ticks with their price, ``position``, their symbol's ``length`` and the serving-time model inputs.

    Only ticks whose position exceeds ``after``, a SQL expression over ``length``, are returned. Earlier ticks are
    filtered out before the indicator windows, except for one buffer's worth, which covers the maximum lookback.
    """
    series = Series.plan(ticks, TICK_ORDER, before=BUFFER_TICKS - 1)
    with_lookback_df = series.numbered(series.spread(ticks), ticks).filter(
        f"position > ({after}) - {BUFFER_TICKS}"
    )
    df = series.trim(add_live_indicators(with_lookback_df, series)).filter(
        f"position > ({after})"
    )
    input_exprs = {name: finite(name) for name in MODEL_INPUTS}
    return select_exprs(
        df, "tick_id", "symbol", "ts", "price", "position", "length", **input_exprs
    )


def compute_serving_skew(ticks: DataFrame) -> DataFrame:
    """Compute training-serving skew per symbol and model input, as the mean and maximum absolute difference."""
    series = Series.plan(ticks, TICK_ORDER, before=BUFFER_TICKS - 1)
    live_cols = {f"_live_{name}": name for name in MODEL_INPUTS}
    df = with_exprs(add_live_indicators(series.spread(ticks), series), **live_cols)
    df = _compute_model_inputs(
        series.keep(df, [*ticks.columns, *live_cols]), series, list(live_cols)
    )
    skew_structs = ", ".join(
        f"named_struct('feature', '{name}', 'tick_count', count(*),"
        f" 'mean_abs_diff', avg(abs({name} - {live_col})), 'max_abs_diff', max(abs({name} - {live_col})))"
        for live_col, name in live_cols.items()
    )
    return aggregate_by(df, ["symbol"], gaps=f"array({skew_structs})").selectExpr(
        "symbol", "inline(gaps)"
    )


def get_latest_ticks(ticks: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` ticks across all symbols, numbered in chronological order.

    Per-minute counts determine a cutoff timestamp. The top-k then scans only ticks from the cutoff onward,
    instead of collecting ``count`` candidates from every file in the archive.
    """
    minute_counts_df = (
        select_exprs(ticks, minute=f"unix_micros({floor_time('ts', MINUTE)})")
        .groupBy("minute")
        .count()
    )
    recent_minutes_df = with_exprs(
        minute_counts_df.orderBy("minute", ascending=False).limit(count),
        newer="sum(count) OVER (ORDER BY minute DESC) - count",
    )
    (cutoff_micros,) = (
        recent_minutes_df.filter(f"newer < {count}")
        .selectExpr("coalesce(min(minute), 0)")
        .first()
    )
    latest_df = (
        ticks.filter(f"ts >= timestamp_micros({cutoff_micros})")
        .orderBy(*TICK_ORDER, ascending=False)
        .limit(count)
    )
    return with_exprs(
        latest_df, position="bigint(row_number() OVER (ORDER BY ts, tick_id))"
    )
