"""The 31 candle features that the ensemble trains on.

Windows are row-based, not time-based, and are partial at the start of a symbol's history. Undefined
values fall back to a fixed default, so no feature is ever null, NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs
from tickloom.functions.numeric import (
    double,
    finite,
    percent_change,
    safe_divide,
    true_range,
)
from tickloom.functions.timing import utc_hour, utc_weekday
from tickloom.operators.asof import newest, get_latest_per_symbol
from tickloom.operators.series import Series
from tickloom.operators.smoothing import (
    MACD_COLUMNS,
    Formula,
    Macd,
    add_smoothed_columns,
    make_formulas,
)
from tickloom.operators.trailing import MEAN_DEVIATION, RollingStat

CANDLE_ORDER = ("ts",)

# The model inputs, in the order of the feature vector.
CANDLE_FEATURES = (
    "returns",
    "log_returns",
    "sma_10",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "price_vs_sma20",
    "sma_cross",
    "rsi",
    "rsi_category",
    "macd",
    "macd_signal",
    "macd_histogram",
    "stoch_k",
    "stoch_d",
    "cci",
    "mfi",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "bb_position",
    "atr",
    "atr_pct",
    "adx",
    "plus_di",
    "minus_di",
    "volume_sma",
    "volume_ratio",
    "hour",
    "day_of_week",
)
_INTEGER_FEATURES = ("sma_cross", "rsi_category", "hour", "day_of_week")


@dataclass(frozen=True)
class IndicatorPeriods:
    """Indicator periods, in candles. Column names stay fixed when these change because models depend on them."""

    sma_short: int = 10
    sma_medium: int = 20
    sma_long: int = 50
    ema_short: int = 12
    ema_long: int = 26
    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    bollinger: int = 20
    bollinger_deviations: float = 2.0
    atr: int = 14
    adx: int = 14
    stochastic: int = 14
    stochastic_smoothing: int = 3
    cci: int = 20
    mfi: int = 14
    volume: int = 20

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError(f"Indicator periods must be positive: {self}")

    @property
    def reach(self) -> int:
        """Number of preceding candles required by the longest chain of windows."""
        simple_lookback = (
            max(
                self.sma_short,
                self.sma_medium,
                self.sma_long,
                self.bollinger,
                self.cci,
                self.volume,
            )
            - 1
        )
        stochastic_lookback = self.stochastic - 1 + 2 * (self.stochastic_smoothing - 1)
        return max(
            simple_lookback,
            self.rsi,
            self.atr,
            self.mfi,
            2 * self.adx - 1,
            stochastic_lookback,
        )

    @property
    def macd(self) -> Macd:
        ema_periods = {"ema_12": self.ema_short, "ema_26": self.ema_long}
        return Macd(
            "close", self.macd_fast, self.macd_slow, self.macd_signal, ema_periods
        )


def compute_candle_indicators(
    candles: DataFrame,
    features: Sequence[str] = CANDLE_FEATURES,
    kept: Sequence[str] = ("symbol", "ts"),
    periods: IndicatorPeriods = IndicatorPeriods(),
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Return the ``kept`` columns and the requested ``features`` for every candle.

    If the candles are expensive to compute, pass their source table as ``derived_from``.
    """
    lookback = 0 if set(features) <= set(MACD_COLUMNS) else periods.reach
    if derived_from is None:
        series = Series.plan(candles, CANDLE_ORDER, before=lookback)
    else:
        series, candles = Series.plan_derived(
            candles, derived_from, CANDLE_ORDER, before=lookback
        )
    return add_candle_features(
        series.spread(candles), series, features, kept, periods
    ).selectExpr(*kept, *features)


def compute_latest_indicators(
    candles: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Return ``close`` and all features for each symbol's latest candle. Only the EMAs use the full history."""
    window_features = [name for name in CANDLE_FEATURES if name not in MACD_COLUMNS]
    passthrough_cols = ("symbol", "ts", "close")
    recent_candles = get_latest_per_symbol(candles, CANDLE_ORDER, periods.reach + 1)
    windowed_df = add_candle_features(
        recent_candles,
        Series(CANDLE_ORDER),
        window_features,
        (*passthrough_cols, "row_no"),
        periods,
    ).filter("row_no = 1")
    macd_df = newest(
        compute_candle_indicators(candles, MACD_COLUMNS, periods=periods), CANDLE_ORDER
    ).drop("ts")
    return windowed_df.join(macd_df, "symbol").select(
        *passthrough_cols, *CANDLE_FEATURES
    )


def add_candle_features(
    df: DataFrame,
    series: Series,
    features: Sequence[str],
    kept: Sequence[str],
    periods: IndicatorPeriods,
) -> DataFrame:
    """Compute one row of ``features`` per candle. The input must be partitioned into the blocks of ``series``."""
    formulas = _build_formulas(periods)
    selected_formulas = {name: formulas[name] for name in features}
    df = add_smoothed_columns(
        _add_movements(df, series, periods),
        series,
        selected_formulas,
        _build_rolling_stats(periods),
        periods.macd,
        kept,
    )
    return with_exprs(
        df, **{name: finite(name) for name in features if name not in _INTEGER_FEATURES}
    )


def _add_movements(
    df: DataFrame, series: Series, periods: IndicatorPeriods
) -> DataFrame:
    """Add each candle's price movements relative to preceding candles, as inputs to the smoothed indicators."""
    trailing_window = series.last
    ordered_window = series.in_order
    df = with_exprs(
        with_exprs(df, _typical="(high + low + close) / 3"),
        _previous=f"lag(close) {ordered_window}",
        _previous_typical=f"lag(_typical) {ordered_window}",
        _up=f"high - lag(high) {ordered_window}",
        _down=f"lag(low) {ordered_window} - low",
        _lowest=f"min(low) {trailing_window(periods.stochastic)}",
        _highest=f"max(high) {trailing_window(periods.stochastic)}",
    )
    df = with_exprs(
        df,
        _rise="greatest(close - _previous, 0)",
        _fall="greatest(_previous - close, 0)",
        _bought="IF(_typical > _previous_typical, _typical * volume, 0)",
        _sold="IF(_typical < _previous_typical, _typical * volume, 0)",
        _true_range=true_range("high", "low", "_previous"),
        # A zero-range window yields 5000, far outside the 0-100 scale; trained models expect that value.
        _raw_k=safe_divide("100 * (close - _lowest)", "_highest - _lowest", 5000),
    )
    df = with_exprs(
        df,
        _plus=f"sum(IF(_up > greatest(_down, 0), _up, 0)) {trailing_window(periods.adx)}",
        _minus=f"sum(IF(_down > greatest(_up, 0), _down, 0)) {trailing_window(periods.adx)}",
        _travel=f"sum(_true_range) {trailing_window(periods.adx)}",
        _smooth_k=f"avg(_raw_k) {trailing_window(periods.stochastic_smoothing)}",
    )
    df = with_exprs(
        df,
        _plus_di=safe_divide("100 * _plus", "_travel"),
        _minus_di=safe_divide("100 * _minus", "_travel"),
    )
    return with_exprs(
        df, _dx=safe_divide("100 * abs(_plus_di - _minus_di)", "_plus_di + _minus_di")
    )


def _build_rolling_stats(periods: IndicatorPeriods) -> dict[str, RollingStat]:
    return {
        "_short": RollingStat("avg", "close", periods.sma_short),
        "_medium": RollingStat("avg", "close", periods.sma_medium),
        "_long": RollingStat("avg", "close", periods.sma_long),
        "_middle": RollingStat("avg", "close", periods.bollinger),
        "_deviation": RollingStat("stddev_samp", "close", periods.bollinger),
        "_usual": RollingStat("avg", "_typical", periods.cci),
        "_scatter": RollingStat(MEAN_DEVIATION, "_typical", periods.cci),
        "_gain": RollingStat("sum", "_rise", periods.rsi),
        "_loss": RollingStat("sum", "_fall", periods.rsi),
        "_inflow": RollingStat("sum", "_bought", periods.mfi),
        "_outflow": RollingStat("sum", "_sold", periods.mfi),
        "_usual_range": RollingStat("avg", "_true_range", periods.atr),
        "_usual_dx": RollingStat("avg", "_dx", periods.adx),
        "_usual_k": RollingStat("avg", "_smooth_k", periods.stochastic_smoothing),
        "_usual_volume": RollingStat("avg", "volume", periods.volume),
    }


def _build_formulas(periods: IndicatorPeriods) -> dict[str, Formula]:
    """Build the formula for each feature, with null meaning undefined.

    The SMA crossover and CCI tolerances prevent false signals from floating-point noise in flat windows.
    """
    rsi = _strength_index(safe_divide("_gain", "_loss", 100))
    band_offset = f"{double(periods.bollinger_deviations)} * _deviation"
    price_ratio = "try_divide(close, _previous)"
    sma_cross = (
        "IF(abs(_short - _long) <= 1e-10 * abs(_long), 0, IF(_short > _long, 1, -1))"
    )
    # RSI below 30 or above 70 after rounding to six decimal places.
    rsi_category = (
        f"CASE WHEN {rsi} < 30 - 5e-7 THEN -1 WHEN {rsi} >= 70 + 5e-7 THEN 1 ELSE 0 END"
    )
    cci = f"IF(_scatter <= 1e-12 * abs(_usual), 0, {safe_divide('_typical - _usual', '0.015D * _scatter')})"
    bollinger_exprs = {
        "bb_upper": f"_middle + {band_offset}",
        "bb_lower": f"_middle - {band_offset}",
        "bb_width": safe_divide(f"200 * {band_offset}", "_middle"),
        "bb_position": f"0.5D + {safe_divide('close - _middle', f'2 * {band_offset}')}",
    }
    return {
        **periods.macd.formulas,
        **make_formulas(
            "close",
            "_previous",
            returns=f"{price_ratio} - 1",
            log_returns=f"ln({price_ratio})",
        ),
        **make_formulas(
            "_short", "_long", sma_10="_short", sma_50="_long", sma_cross=sma_cross
        ),
        **make_formulas(
            "close",
            "_medium",
            sma_20="_medium",
            price_vs_sma20=percent_change("close", "_medium"),
        ),
        **make_formulas("_gain", "_loss", rsi=rsi, rsi_category=rsi_category),
        **make_formulas(
            "_smooth_k", "_usual_k", stoch_k="_smooth_k", stoch_d="_usual_k"
        ),
        **make_formulas("_typical", "_usual", "_scatter", cci=cci),
        **make_formulas(
            "_inflow",
            "_outflow",
            mfi=_strength_index(safe_divide("_inflow", "_outflow", 1)),
        ),
        **make_formulas("close", "_middle", "_deviation", **bollinger_exprs),
        **make_formulas(
            "close",
            "_usual_range",
            atr="_usual_range",
            atr_pct=safe_divide("100 * _usual_range", "close"),
        ),
        **make_formulas("_usual_dx", adx="_usual_dx"),
        **make_formulas(
            "_plus_di", "_minus_di", plus_di="_plus_di", minus_di="_minus_di"
        ),
        **make_formulas("_usual_volume", volume_sma="_usual_volume"),
        **make_formulas(
            "volume",
            "_usual_volume",
            volume_ratio=safe_divide("volume", "_usual_volume"),
        ),
        **make_formulas("ts", hour=utc_hour("ts"), day_of_week=utc_weekday("ts")),
    }


def _strength_index(ratio: str) -> str:
    """Return SQL that maps a ratio of upward to downward movement onto a 0-100 scale."""
    return f"100 - try_divide(100, 1 + {ratio})"
