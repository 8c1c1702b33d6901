"""Open-high-low-close-volume (OHLCV) bars.

Ticks, candles and bars are all represented as partial bars (``pieces``): OHLCV values with their first and last
event times. Merging is associative and commutative, so tasks can pre-aggregate before the shuffle, longer bars
can be rolled up from shorter ones, and a stream can update a stored bar with a late tick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.timing import TIMEFRAMES, floor_time, to_micros

OHLCV = ("open", "high", "low", "close", "volume")


def ticks_to_partial_bars(ticks: DataFrame) -> DataFrame:
    sort_key = "named_struct('ts', ts, 'id', tick_id)"
    prices = dict.fromkeys(("open", "high", "low", "close"), "price")
    return select_exprs(
        ticks,
        "symbol",
        "ts",
        **prices,
        volume="coalesce(volume, 0)",
        pieces="1L",
        opened=sort_key,
        closed=sort_key,
    )


def candles_to_partial_bars(candles: DataFrame) -> DataFrame:
    return select_exprs(
        candles, "symbol", "ts", *OHLCV, pieces="1L", opened="ts", closed="ts"
    )


def merge_pieces(
    pieces: DataFrame, keys: Sequence[str] = ("symbol", "ts")
) -> DataFrame:
    """Merge partial bars into one per key. The ``pieces`` column counts the source ticks or candles."""
    return aggregate_by(
        pieces,
        keys,
        open="min_by(open, opened)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, closed)",
        volume="sum(volume)",
        pieces="sum(pieces)",
        opened="min(opened)",
        closed="max(closed)",
    )


def resample(pieces: DataFrame, timeframe: str) -> DataFrame:
    """Resample partial bars to ``timeframe``, aligned to UTC midnight. Intervals with no trades produce no bar."""
    return merge_pieces(with_exprs(pieces, ts=floor_time("ts", TIMEFRAMES[timeframe])))


def resample_all(pieces: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Resample to several timeframes in one pass over ``pieces``, rolling up longer bars from the shortest."""
    base_bars = resample(pieces, min(timeframes, key=TIMEFRAMES.__getitem__))
    stack_args = ", ".join(
        f"'{name}', {to_micros(TIMEFRAMES[name])}L" for name in timeframes
    )
    stacked_df = base_bars.selectExpr(
        "*", f"stack({len(timeframes)}, {stack_args}) AS (timeframe, _width)"
    )
    return merge_pieces(
        with_exprs(stacked_df, ts=floor_time("ts", "_width")),
        ("symbol", "timeframe", "ts"),
    )
