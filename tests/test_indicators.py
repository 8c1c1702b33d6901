"""Tests for indicator edge cases: warm-up, constant prices, zeros, custom periods and batch boundaries."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pytest import approx

from tests.support import (
    assert_tables_equal,
    at,
    override_block_size,
    frame,
    records,
    setting,
)
from tickloom.operators.asof import newest
from tickloom.operators.candle_indicators import (
    CANDLE_FEATURES,
    IndicatorPeriods,
    _build_formulas,
    compute_candle_indicators,
    compute_latest_indicators,
)
from tickloom.operators.history_indicators import _FORMULAS, history_features
from tickloom.operators.live_indicators import live_features
from tickloom.sources.tables import read_table

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ticks(spark, prices, volume=100.0):
    rows = [
        {"tick_id": n, "ts": at(n), "symbol": "A", "price": price, "volume": volume}
        for n, price in enumerate(prices)
    ]
    return frame(spark, "market_ticks", rows)


def candles(spark, closes, reach=0.0, volume=1.0, symbol="A"):
    rows = [
        {
            "symbol": symbol,
            "ts": at(900 * n),
            "open": close,
            "close": close,
            "volume": volume,
        }
        | {"high": close + reach * (1 + n % 3), "low": close - reach * (1 + n % 4)}
        for n, close in enumerate(closes)
    ]
    return frame(spark, "candles", rows)


def random_walk(count, seed=0):
    rng = random.Random(seed)
    return list(accumulate((rng.gauss(0, 1) for _ in range(count - 1)), initial=500.0))


def reference_ema(values, span):
    return list(
        accumulate(values, lambda ema, value: ema + (value - ema) * 2 / (span + 1))
    )


def test_live_indicators_are_neutral_until_their_window_is_full(spark):
    rows = records(
        live_features(ticks(spark, [10.0 + n for n in range(60)])), "tick_id"
    )
    assert [
        rows[0][name]
        for name in ("sma_20", "ema_12", "bb_upper", "bid", "atr_14", "obv")
    ] == [10, 10, 10, 10, 0, 0]
    assert (rows[9]["roc_10"], rows[10]["roc_10"]) == (0, 100)
    assert (rows[13]["rsi_14"], rows[14]["rsi_14"]) == (50, 100)
    assert rows[18]["bb_width"] == 0 < rows[19]["bb_width"]
    assert rows[24]["macd"] == 0 < rows[25]["macd"]
    assert [(row["obv"], row["buffer_size"]) for row in rows[48:51]] == [
        (4800, 49),
        (4900, 50),
        (4900, 50),
    ]


def test_live_ema_excludes_ticks_evicted_from_buffer(spark):
    prices = [1e12, *random_walk(80)]
    for index, row in enumerate(
        records(live_features(ticks(spark, prices)), "tick_id")
    ):
        assert row["ema_26"] == approx(
            reference_ema(prices[max(0, index - 49) : index + 1], 26)[-1], rel=1e-12
        )


def test_large_constant_prices_produce_exact_zeros(spark):
    flat_df = ticks(spark, [98765432.1] * 70, volume=None)
    live, history = (
        records(feature_fn(flat_df), "tick_id")[-1]
        for feature_fn in (live_features, history_features)
    )
    assert [
        live[name] for name in ("bb_width", "macd", "atr_14", "rsi_14", "volume_ratio")
    ] == [0, 0, 0, 100, 1]
    assert [
        history[name] for name in ("bb_width", "macd", "rsi_14", "volume_ratio")
    ] == [0, 0, 50, 1]


def test_flat_zero_volume_candles_use_default_values(spark):
    first, *_, last = records(
        compute_candle_indicators(candles(spark, [0.1] * 60, volume=0.0)), "ts"
    )
    assert [
        first[name] for name in ("bb_upper", "bb_lower", "bb_position", "returns")
    ] == [0, 0, 0.5, 0]
    names = (
        "stoch_k",
        "stoch_d",
        "cci",
        "mfi",
        "bb_position",
        "sma_cross",
        "adx",
        "volume_ratio",
        "rsi_category",
    )
    assert [last[name] for name in names] == [5000, 5000, 0, 50, 0.5, 0, 0, 0, 1]
    assert last["rsi"] == approx(99.00990099)


def test_candle_features_stay_finite_on_zeros_and_extremes(spark):
    features_df = compute_candle_indicators(
        candles(spark, [0.0, 0.0, 5.0, 0.0, -3.0, 1e-300, 1e300, 2.0])
    ).select(*CANDLE_FEATURES)
    assert all(
        abs(value) < float("inf")
        for row in records(features_df)
        for value in row.values()
    )


@pytest.mark.parametrize("block_rows", [None, 9])
def test_moving_averages_preserve_state_across_blocks_and_arrow_batches(
    spark, block_rows
):
    """Use EMA spans long enough that the first close still affects results hundreds of candles later."""
    periods = IndicatorPeriods(
        ema_short=3,
        ema_long=5000,
        macd_fast=400,
        macd_slow=900,
        macd_signal=400,
        sma_long=33,
        bollinger=5,
    )
    closes = random_walk(400)
    candles_df = candles(spark, closes).union(candles(spark, [1e9] * 5, symbol="B"))
    with override_block_size(spark, block_rows), setting(spark, ARROW_BATCH_ROWS, 7):
        result = (
            compute_candle_indicators(candles_df, periods=periods)
            .toArrow()
            .to_pandas()
            .query("symbol == 'A'")
            .sort_values("ts")
        )
    macd_line = [
        fast - slow
        for fast, slow in zip(reference_ema(closes, 400), reference_ema(closes, 900))
    ]
    window = pd.Series(closes).rolling(5, min_periods=1)
    assert list(result.ema_12) == approx(reference_ema(closes, 3), rel=1e-12)
    assert list(result.ema_26) == approx(reference_ema(closes, 5000), rel=1e-12)
    assert list(result.macd_signal) == approx(reference_ema(macd_line, 400), abs=1e-9)
    assert list(result.sma_50) == approx(
        list(pd.Series(closes).rolling(33, min_periods=1).mean()), rel=1e-12
    )
    assert list(result.bb_upper) == approx(
        list((window.mean() + 2 * window.std()).fillna(0)), rel=1e-9
    )


@pytest.mark.parametrize(
    "periods",
    [
        IndicatorPeriods(adx=40),
        IndicatorPeriods(stochastic=50, stochastic_smoothing=9),
        IndicatorPeriods(rsi=70),
    ],
)
def test_block_overlap_scales_with_indicator_periods(spark, periods):
    candles_df = candles(spark, random_walk(300), reach=0.5)
    features = ("adx", "stoch_d", "rsi", "mfi", "atr")
    with override_block_size(spark, 30):
        split_df = compute_candle_indicators(candles_df, features, periods=periods)
    assert_tables_equal(
        split_df,
        compute_candle_indicators(candles_df, periods=periods).select(
            *split_df.columns
        ),
    )


def test_periods_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        IndicatorPeriods(rsi=0)


def test_every_formula_declares_all_its_inputs(spark):
    for formula in (*_build_formulas(IndicatorPeriods()).values(), *_FORMULAS.values()):
        inputs = (
            f"{'timestamp' if name == 'ts' else 'double'}(id) AS {name}"
            for name in formula.inputs
        )
        assert spark.range(1).selectExpr(*inputs).selectExpr(formula.sql).columns


def test_latest_indicators_match_full_history_computation(spark, data_root):
    history_df = read_table(spark, str(data_root / "sf0.001"), "candles")
    assert_tables_equal(
        compute_latest_indicators(history_df),
        newest(
            compute_candle_indicators(history_df, kept=("symbol", "ts", "close")),
            ["ts"],
        ),
    )
