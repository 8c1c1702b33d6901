"""Technical indicators as native ``Column`` expressions, for any numeric column and any period.

    spec = Line("symbol", "ts")
    candles.select("*", sma("high", 30, spec).alias("sma"), rsi(F.col("high") - F.col("low"), 7, spec).alias("rsi"))

As with the candle features, window frames are row-based, end at the current row and are partial at the start of a
series. All indicators run in the JVM. Inputs should be non-null; averages skip nulls, and a null counts as no change.
When used directly, each key is one window partition. Use ``operators.studies`` to split keys that are too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

Value = Column | str

# The EMA drops a value once its weight is below 2**-64, well beyond double precision.
_DECAY_CUTOFF_BITS = 64


class Line:
    """Window specification for a time series, partitioned by ``keys`` and ordered by ``order``.

    Tracks the history needed by the indicators built on it: ``reach`` is the maximum window lookback and ``fading``
    the maximum EMA warm-up length, both in rows.
    """

    def __init__(self, keys: str | Sequence[str], order: str | Sequence[str]):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.order = [order] if isinstance(order, str) else list(order)
        self.reach = self.fading = 0

    def looking_back(self, num_rows: int) -> WindowSpec:
        self.reach = max(self.reach, num_rows)
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def last(self, period: int, lagged: int = 0) -> WindowSpec:
        """Return a trailing window of ``period`` rows for an expression that itself looks back ``lagged`` rows."""
        _validate_period(period)
        return self.looking_back(period - 1 + lagged).rowsBetween(1 - period, 0)

    def earlier(self, value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.looking_back(offset))


class Bands(NamedTuple):
    upper: Column
    lower: Column
    width: Column
    position: Column


def sma(value: Value, period: int, line: Line) -> Column:
    """Compute the simple moving average over the last ``period`` rows."""
    return F.avg(_to_double(value)).over(line.last(period))


def ema(value: Value, period: int, line: Line) -> Column:
    """Compute the exponential moving average with smoothing factor 2 / (period + 1), seeded with the first value.

    The EMA equals the current value minus the exponentially decayed sum of all changes. The series is split into
    blocks long enough for a weight to become negligible. Scaling each change by its offset in the block turns the
    decayed sum into a running sum, plus a carry from the previous block only. The cost per row is therefore
    independent of the period.
    """
    _validate_period(period)
    value = _to_double(value)
    decay = (period - 1) / (period + 1)
    if not decay:
        return value
    block_size = math.ceil(_DECAY_CUTOFF_BITS / -math.log2(decay))
    line.fading = max(line.fading, block_size)
    row_number = F.count("*").over(
        line.looking_back(0).rowsBetween(Window.unboundedPreceding, 0)
    )
    block_id = F.floor(row_number / block_size)
    offset = row_number % block_size
    scaled_change = _change(value, line) * F.pow(decay, -offset)
    block_window = (
        Window.partitionBy(*line.keys, block_id)
        .orderBy(row_number)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prev_block_window = (
        Window.partitionBy(*line.keys).orderBy(block_id).rangeBetween(-1, -1)
    )
    carry = decay**block_size * F.coalesce(
        F.sum(scaled_change).over(prev_block_window), F.lit(0)
    )
    return value - F.pow(decay, offset + 1) * (
        F.sum(scaled_change).over(block_window) + carry
    )


def macd(value: Value, fast: int, slow: int, line: Line) -> Column:
    """Compute the MACD line: the fast EMA minus the slow EMA."""
    return ema(value, fast, line) - ema(value, slow, line)


def rsi(value: Value, period: int, line: Line) -> Column:
    """Compute the relative strength index (0 to 100). With no losses, the gain/loss ratio is 100, giving 99.0099."""
    change = _change(_to_double(value), line)
    window = line.last(period, lagged=1)
    gains, losses = (
        F.sum(F.greatest(delta, F.lit(0))).over(window) for delta in (change, -change)
    )
    return 100 - 100 / (1 + _safe_divide(gains, losses, 100))


def roc(value: Value, period: int, line: Line) -> Column:
    """Compute the percentage rate of change over ``period`` rows, or 0 if the lagged value is missing or 0."""
    _validate_period(period)
    base = line.earlier(_to_double(value), period)
    return _safe_divide(100 * (_to_double(value) - base), base)


def bollinger(value: Value, period: int, line: Line, deviations: float = 2) -> Bands:
    """Compute Bollinger Bands, their width as a percentage of the mean, and the value's position within them (%B).

    The bands lie ``deviations`` sample standard deviations from the mean. For a single value the standard deviation
    is undefined, so the bands and width are 0. The position is 0.5 when the bands coincide.
    """
    middle = sma(value, period, line)
    half_width = deviations * F.stddev_samp(_to_double(value)).over(line.last(period))
    upper, lower = (
        F.coalesce(band, F.lit(0))
        for band in (middle + half_width, middle - half_width)
    )
    return Bands(
        upper,
        lower,
        _safe_divide(200 * half_width, middle),
        0.5 + _safe_divide(_to_double(value) - middle, 2 * half_width),
    )


def atr(high: Value, low: Value, close: Value, period: int, line: Line) -> Column:
    """Compute the average true range as a simple moving average over ``period`` rows."""
    high = _to_double(high)
    low = _to_double(low)
    prev_close = line.earlier(_to_double(close))
    true_range = F.greatest(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )
    return F.avg(true_range).over(line.last(period, lagged=1))


def _validate_period(period: int) -> None:
    if period < 1:
        raise ValueError(f"A period must be at least 1, not {period}.")


def _to_double(value: Value) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def _change(value: Column, line: Line) -> Column:
    return F.coalesce(
        value - F.last(value, ignorenulls=True).over(_preceding_rows_window(line)),
        F.lit(0),
    )


def _preceding_rows_window(line: Line) -> WindowSpec:
    return line.looking_back(1).rowsBetween(Window.unboundedPreceding, -1)


def _safe_divide(numerator: Column, denominator: Column, default: float = 0) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))
