"""Compute live indicators for new ticks from a per-symbol buffer, for use in streaming state handlers.

Sums are accumulated in the same order as the window functions in ``live_indicators``, so streaming and backfill
produce bit-identical model features.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tickloom.operators.live_indicators import BUFFER_TICKS, INDICATOR_FEATURES
from tickloom.operators.smoothing import weight

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFERED_COLUMNS = ("price", "volume", "high_24h", "low_24h")
LOOKBACK_TICKS = BUFFER_TICKS - 1


def compute_buffer_indicators(
    tick_num: np.ndarray,
    price: np.ndarray,
    volume: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
) -> np.ndarray:
    """Compute ``INDICATOR_FEATURES`` for the new ticks at the end of the input arrays.

    ``tick_num`` holds each new tick's 1-based sequence number within its symbol.
    """
    new_ticks = slice(len(price) - len(tick_num), None)
    tick_num = tick_num[-1] - np.arange(len(price))[::-1]
    prev_price = np.concatenate([price[:1], price[:-1]])
    change = price - prev_price
    true_range = np.maximum.reduce(
        [high - low, abs(high - prev_price), abs(low - prev_price)]
    ) * (tick_num > 1)
    gain = _window_sum(np.maximum(change, 0), 14)
    loss = _window_sum(np.maximum(-change, 0), 14)
    sma, volume_sma = (
        _window_sum(values, 20) / np.minimum(tick_num, 20) for values in (price, volume)
    )
    fast_ema, slow_ema = (
        price - (1 - weight(span)) * _buffer_sum(change, 1 - weight(span))
        for span in (12, 26)
    )
    macd = np.where(tick_num < 26, 0, fast_ema - slow_ema)
    bb_middle = np.where(tick_num < 20, price, sma)
    bb_offset = np.where(tick_num < 20, 0, 2 * _deviation(price, 20))
    features = {
        "sma_20": sma,
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "price_vs_sma": _safe_divide(100 * (price - sma), sma, sma > 0),
        "rsi_14": np.where(
            tick_num <= 14, 50, 100 * _safe_divide(gain, gain + loss, loss != 0, 1)
        ),
        "macd": macd,
        "macd_signal": 0.2 * macd,
        "macd_histogram": macd - 0.2 * macd,
        "roc_10": _safe_divide(
            100 * (price - _lag(price, 10)), _lag(price, 10), _lag(price, 10) != 0
        ),
        "bb_upper": bb_middle + bb_offset,
        "bb_middle": bb_middle,
        "bb_lower": bb_middle - bb_offset,
        "bb_width": _safe_divide(200 * bb_offset, bb_middle, bb_middle > 0),
        "atr_14": _safe_divide(
            _window_sum(true_range, 14), np.minimum(tick_num - 1, 14), tick_num > 1
        ),
        "obv": _buffer_sum(np.sign(change) * volume, 1),
        "volume_sma": volume_sma,
        "volume_ratio": _safe_divide(volume, volume_sma, volume_sma > 0, 1),
    }
    return np.column_stack([features[name][new_ticks] for name in INDICATOR_FEATURES])


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset), values])[: len(values)]


def _window_sum(values: np.ndarray, window_size: int) -> np.ndarray:
    return sum(_lag(values, offset) for offset in reversed(range(window_size)))


def _buffer_sum(values: np.ndarray, decay: float) -> np.ndarray:
    for stride in (1, 7):
        values = sum(
            decay**offset * _lag(values, offset)
            for offset in range(0, 7 * stride, stride)
        )
    return values


def _deviation(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling population standard deviation with Welford's algorithm. Only valid for full windows."""
    mean = m2 = 0
    for count, offset in enumerate(reversed(range(window_size)), start=1):
        delta = _lag(values, offset) - mean
        mean = mean + delta / count
        m2 = m2 + delta * (delta - delta / count)
    return np.sqrt(m2 / window_size)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray, default: float = 0
) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.full(len(numerator), float(default)), where=mask
    )
