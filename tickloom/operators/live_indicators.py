"""Live tick features, computed from a buffer of each symbol's last 50 ticks.

During warm-up, indicators take neutral values: RSI 50, MACD 0 and Bollinger Bands equal to the price.
Backfills and streaming jobs share these formulas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs
from tickloom.functions.numeric import double, percent_change, true_range
from tickloom.operators.series import Series
from tickloom.operators.smoothing import weight

BUFFER_TICKS = 50
TICK_ORDER = ("ts", "tick_id")
TICK_INPUTS = (
    "price",
    "volume",
    "bid",
    "ask",
    "high_24h",
    "low_24h",
    "price_change_pct",
)

QUOTE_FEATURES = (
    "price_current",
    "price_change_pct",
    "volume",
    "bid",
    "ask",
    "spread",
    "spread_pct",
)
INDICATOR_FEATURES = (
    "sma_20",
    "ema_12",
    "ema_26",
    "price_vs_sma",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_histogram",
    "roc_10",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "atr_14",
    "obv",
    "volume_sma",
    "volume_ratio",
)
LIVE_FEATURES = (*QUOTE_FEATURES, *INDICATOR_FEATURES, "buffer_size")
LIVE_FEATURE_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'buffer_size' else 'double'}" for name in LIVE_FEATURES
)


def live_features(
    ticks: DataFrame,
    order: Sequence[str] = TICK_ORDER,
    kept: Sequence[str] = ("tick_id", "symbol", "ts"),
) -> DataFrame:
    """Return the ``kept`` columns and all live features for every tick. Column pruning skips unselected features."""
    series = Series.plan(ticks, order, before=BUFFER_TICKS - 1)
    return series.trim(add_live_indicators(series.spread(ticks), series)).selectExpr(
        *kept, *LIVE_FEATURES
    )


def add_quote_features(ticks: DataFrame) -> DataFrame:
    """Fill null fields and add the bid-ask spread. A null bid or ask defaults to the price; zeros are preserved."""
    spread_expr = "(coalesce(ask, price) - coalesce(bid, price))"
    return with_exprs(
        ticks,
        price_current="price",
        price_change_pct="coalesce(price_change_pct, 0)",
        volume="coalesce(volume, 0)",
        bid="coalesce(bid, price)",
        ask="coalesce(ask, price)",
        spread=spread_expr,
        spread_pct=f"IF(price > 0, 100 * {spread_expr} / price, 0)",
    )


def add_live_indicators(rows: DataFrame, series: Series) -> DataFrame:
    """Add the live features to ticks that are already partitioned into the blocks of ``series``."""
    trailing_window = series.last
    rows = with_exprs(
        rows,
        _seen=f"row_number() {series.in_order}",
        _previous=f"lag(price) {series.in_order}",
        _ten_back=f"lag(price, 10) {series.in_order}",
        _deviation=f"stddev_pop(price) {trailing_window(20)}",
        sma_20=f"avg(price) {trailing_window(20)}",
        volume_sma=f"avg(coalesce(volume, 0)) {trailing_window(20)}",
    )
    true_range_expr = true_range(
        "coalesce(high_24h, price)", "coalesce(low_24h, price)", "_previous"
    )
    rows = with_exprs(
        rows,
        _change="coalesce(price - _previous, 0)",
        _true_range=f"IF(_previous IS NULL, NULL, {true_range_expr})",
        _flow="coalesce(sign(price - _previous) * volume, 0)",
    )
    rows = with_exprs(
        rows,
        _gain=f"sum(greatest(_change, 0)) {trailing_window(14)}",
        _loss=f"sum(greatest(-_change, 0)) {trailing_window(14)}",
        atr_14=f"coalesce(avg(_true_range) {trailing_window(14)}, 0)",
    )
    # An EMA seeded with the oldest buffered price equals the current price minus the decayed sum of buffered changes.
    fast_decay = 1 - weight(12)
    slow_decay = 1 - weight(26)
    rows = _add_buffer_sums(
        rows,
        series,
        obv=("_flow", 1),
        _fast=("_change", fast_decay),
        _slow=("_change", slow_decay),
    )
    rows = with_exprs(
        rows,
        ema_12=f"price - {double(fast_decay)} * _fast",
        ema_26=f"price - {double(slow_decay)} * _slow",
    )
    rows = with_exprs(
        rows,
        macd="IF(_seen < 26, 0, ema_12 - ema_26)",
        bb_middle="IF(_seen < 20, price, sma_20)",
        _band="IF(_seen < 20, 0, 2 * _deviation)",
    )
    return with_exprs(
        add_quote_features(rows),
        price_vs_sma=f"IF(sma_20 > 0, {percent_change('price', 'sma_20')}, 0)",
        rsi_14="CASE WHEN _seen <= 14 THEN 50 WHEN _loss = 0 THEN 100 ELSE 100 * (_gain / (_gain + _loss)) END",
        macd_signal="0.2D * macd",
        macd_histogram="macd - 0.2D * macd",
        roc_10=percent_change("price", "_ten_back"),
        bb_upper="bb_middle + _band",
        bb_lower="bb_middle - _band",
        bb_width="IF(bb_middle > 0, 200 * _band / bb_middle, 0)",
        volume_ratio="IF(volume_sma > 0, volume / volume_sma, 1)",
        buffer_size=f"least(_seen, {BUFFER_TICKS})",
    )


def _add_buffer_sums(
    rows: DataFrame, series: Series, **sum_specs: tuple[str, float]
) -> DataFrame:
    """For each (column, decay) pair, add the sum of the column's last 49 values, weighted by ``decay ** lag``.

    The sum is computed as seven partial sums of seven terms, which takes 12 lag expressions instead of 48.
    """

    def build_weighted_sum(column: str, decay: float, stride: int) -> str:
        lags = range(stride, 7 * stride, stride)
        return " + ".join(
            [
                column,
                *(
                    f"{double(decay**lag)} * lag({column}, {lag}, 0) {series.in_order}"
                    for lag in lags
                ),
            ]
        )

    rows = with_exprs(
        rows,
        **{
            name: build_weighted_sum(column, decay, 1)
            for name, (column, decay) in sum_specs.items()
        },
    )
    return with_exprs(
        rows,
        **{
            name: build_weighted_sum(name, decay, 7)
            for name, (_, decay) in sum_specs.items()
        },
    )
