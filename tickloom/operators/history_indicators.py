"""Training-style tick features, computed over a symbol's full history.

These share names with the live features but are defined differently: EMAs never restart,
the MACD signal is a true moving average, and windowed values are neutral or 0 until their window is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs
from tickloom.functions.numeric import finite, percent_change, safe_divide
from tickloom.operators.live_indicators import TICK_ORDER
from tickloom.operators.series import Series
from tickloom.operators.smoothing import Macd, add_smoothed_columns, make_formulas
from tickloom.operators.trailing import RollingStat

BAND_FEATURES = (
    "sma_20",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "price_vs_sma",
)
MOMENTUM_FEATURES = ("rsi_14", "roc_10", "volume_ratio")

_MACD = Macd("price")
_STATISTICS = {
    "_mean": RollingStat("avg", "price", 20),
    "_deviation": RollingStat("stddev_pop", "price", 20),
    "_gain": RollingStat("sum", "_rise", 14),
    "_loss": RollingStat("sum", "_fall", 14),
    "_usual_volume": RollingStat("avg", "_volume", 20),
}
_BANDS = {
    "sma_20": "_mean",
    "bb_upper": "_mean + 2 * _deviation",
    "bb_middle": "_mean",
    "bb_lower": "_mean - 2 * _deviation",
    "bb_width": safe_divide("400 * _deviation", "_mean"),
    "price_vs_sma": percent_change("price", "_mean"),
}
_RSI_SQL = f"IF(_seen < 14, 50, 100 * {safe_divide('_gain', '_gain + _loss', 0.5)})"
_VOLUME_RATIO_SQL = f"IF(_seen < 20 OR _volume = _usual_volume, 1, {safe_divide('_volume', '_usual_volume')})"
_SPREAD_SQL = safe_divide(
    "100 * (coalesce(ask, price) - coalesce(bid, price))", "price"
)
_FORMULAS = {
    **_MACD.formulas,
    **make_formulas(
        "_seen",
        "price",
        "_mean",
        "_deviation",
        **{name: f"IF(_seen < 20, 0, {expr})" for name, expr in _BANDS.items()},
    ),
    **make_formulas("_seen", "_gain", "_loss", rsi_14=_RSI_SQL),
    **make_formulas("price", "_ten_back", roc_10=percent_change("price", "_ten_back")),
    **make_formulas(
        "_seen", "_volume", "_usual_volume", volume_ratio=_VOLUME_RATIO_SQL
    ),
    **make_formulas("price", "bid", "ask", spread_pct=_SPREAD_SQL),
}


def history_features(
    ticks: DataFrame, features: Sequence[str] = tuple(_FORMULAS)
) -> DataFrame:
    """Compute the requested features for every tick."""
    series = Series.plan(ticks, TICK_ORDER, before=19)
    return add_history_features(series.spread(ticks), series, features).selectExpr(
        "tick_id", "symbol", "ts", *features
    )


def add_history_features(
    df: DataFrame, series: Series, features: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of ``features`` per tick. The input must be partitioned into the blocks of ``series``.

    ``kept`` may include ``_seen``. It equals the tick's row number up to the overlap length; after that it is only
    guaranteed to exceed that length.
    """
    df = with_exprs(
        df,
        _seen=f"row_number() {series.in_order}",
        _change=f"price - lag(price) {series.in_order}",
        _ten_back=f"lag(price, 10) {series.in_order}",
    )
    df = with_exprs(
        df,
        _rise="greatest(_change, 0)",
        _fall="greatest(-_change, 0)",
        _volume="coalesce(volume, 0)",
    )
    df = add_smoothed_columns(
        df,
        series,
        {name: _FORMULAS[name] for name in features},
        _STATISTICS,
        _MACD,
        kept,
    )
    return with_exprs(df, **{name: finite(name) for name in features})
