"""DuckDB reference queries for the candle feature and rollup jobs."""

from tickloom.plans.common_sql import (
    CANDLE_WINDOW,
    bucket,
    last,
    safe_divide,
    with_macd,
)
from tickloom.plans.ticks_sql import TICKS_TO_BARS

FEATURES = """returns, log_returns, sma_10, sma_20, sma_50, ema_12, ema_26, price_vs_sma20, sma_cross, rsi,
    rsi_category, macd, macd_signal, macd_histogram, stoch_k, stoch_d, cci, mfi, bb_upper, bb_lower, bb_width,
    bb_position, atr, atr_pct, adx, plus_di, minus_di, volume_sma, volume_ratio, hour, day_of_week"""


def _window_features_sql(source: str) -> str:
    return f"""
    WITH neighbours AS (
        SELECT *, (high + low + close) / 3 AS typical, lag((high + low + close) / 3) OVER w AS previous_typical,
            lag(close) OVER w AS previous, coalesce(high - lag(high) OVER w, 0) AS up,
            coalesce(lag(low) OVER w - low, 0) AS down, avg(close) {last(10)} AS sma_10,
            avg(close) {last(20)} AS sma_20, avg(close) {last(50)} AS sma_50, avg(volume) {last(20)} AS volume_sma,
            stddev_samp(close) {last(20)} AS deviation, min(low) {last(14)} AS lowest, max(high) {last(14)} AS highest,
            list((high + low + close) / 3) {last(20)} AS typicals, avg((high + low + close) / 3) {last(20)} AS usual
        FROM {source} WINDOW {CANDLE_WINDOW}
    ), ranges AS (
        SELECT *, greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
            list_avg(list_transform(typicals, lambda price: abs(price - usual))) AS scatter
        FROM neighbours
    ), sums AS (
        SELECT *, sum(if(close > previous, close - previous, 0)) {last(14)} AS gain,
            sum(if(close < previous, previous - close, 0)) {last(14)} AS loss,
            sum(if(typical > previous_typical, typical * volume, 0)) {last(14)} AS inflow,
            sum(if(typical < previous_typical, typical * volume, 0)) {last(14)} AS outflow,
            avg(if(highest = lowest, 5000, 100 * (close - lowest) / (highest - lowest))) {last(3)} AS stoch_k,
            avg(true_range) {last(14)} AS atr,
            {safe_divide(f"100 * avg(if(up > down AND up > 0, up, 0)) {last(14)}", "atr")} AS plus_di,
            {safe_divide(f"100 * avg(if(down > up AND down > 0, down, 0)) {last(14)}", "atr")} AS minus_di
        FROM ranges WINDOW {CANDLE_WINDOW}
    )
    SELECT *, {safe_divide("close", "previous", 1)} AS growth, growth - 1 AS returns,
        ln(if(growth > 0, growth, 1)) AS log_returns, {safe_divide("100 * (close - sma_20)", "sma_20")} AS price_vs_sma20,
        if(abs(sma_10 - sma_50) <= 1e-10 * abs(sma_50), 0, sign(sma_10 - sma_50))::INT AS sma_cross,
        100 - 100 / (1 + {safe_divide("gain", "loss", 100)}) AS rsi,
        (round(rsi, 6) > 70)::INT - (round(rsi, 6) < 30)::INT AS rsi_category,
        avg(stoch_k) {last(3)} AS stoch_d,
        if(scatter <= 1e-12 * abs(usual), 0, (typical - usual) / (0.015 * scatter)) AS cci,
        100 - 100 / (1 + {safe_divide("inflow", "outflow", 1)}) AS mfi,
        coalesce(sma_20 + 2 * deviation, 0) AS bb_upper, coalesce(sma_20 - 2 * deviation, 0) AS bb_lower,
        {safe_divide("400 * deviation", "sma_20")} AS bb_width,
        {safe_divide("close - bb_lower", "4 * deviation", 0.5)} AS bb_position,
        {safe_divide("100 * atr", "close")} AS atr_pct,
        avg({safe_divide("100 * abs(plus_di - minus_di)", "plus_di + minus_di")}) {last(14)} AS adx,
        {safe_divide("volume", "volume_sma")} AS volume_ratio,
        hour(timezone('UTC', ts))::INT AS hour, (isodow(timezone('UTC', ts)) - 1)::INT AS day_of_week
    FROM sums WINDOW {CANDLE_WINDOW}"""


def with_features(source: str) -> str:
    return _window_features_sql(f"({with_macd(source, 'close', 'ts')})")


def _indicators_sql(columns: str) -> str:
    return f"SELECT symbol, ts, {columns} FROM ({_window_features_sql('candles')})"


CANDLE_FEATURES = f"SELECT symbol, ts, open, high, low, close, volume, {FEATURES} FROM ({with_features('candles')})"
CANDLE_RETURNS_CALENDAR = _indicators_sql("returns, log_returns, hour, day_of_week")
CANDLE_SMA_TREND = _indicators_sql(
    "sma_10, sma_20, sma_50, price_vs_sma20, sma_cross, volume_sma, volume_ratio"
)
CANDLE_RSI = _indicators_sql("rsi, rsi_category")
CANDLE_STOCHASTIC = _indicators_sql("stoch_k, stoch_d")
CANDLE_CCI = _indicators_sql("cci")
CANDLE_MFI = _indicators_sql("mfi")
CANDLE_BOLLINGER = _indicators_sql("bb_upper, bb_lower, bb_width, bb_position")
CANDLE_ATR = _indicators_sql("atr, atr_pct")
CANDLE_ADX = _indicators_sql("adx, plus_di, minus_di")

CANDLE_MACD = f"""
SELECT symbol, ts, ema_12, ema_26, macd, macd_signal, macd_histogram FROM ({with_macd("candles", "close", "ts")})"""

CANDLE_ROLLUP = f"""
SELECT symbol, timeframe, {bucket("candle.ts", "minutes")} AS ts, first(open ORDER BY candle.ts) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY candle.ts) AS close, sum(volume) AS volume,
    count(*) AS candle_count
FROM (SELECT *, unnest(['1h', '4h', '1d']) AS timeframe, unnest([60, 240, 1440]) AS minutes FROM candles) AS candle
GROUP BY 1, 2, 3"""

_QUARTER_HOUR_BARS = f"(FROM ({TICKS_TO_BARS}) WHERE timeframe = '15m')"
BAR_FEATURES_FROM_TICKS = f"SELECT symbol, ts, close, volume, {FEATURES} FROM ({with_features(_QUARTER_HOUR_BARS)})"


def _column_indicators_sql(column: str, period: int) -> str:
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT symbol, ts, {column} AS value, row_number() OVER w AS step, {column} - lag({column}) OVER w AS change
        FROM candles WINDOW {CANDLE_WINDOW}
    ), averages AS (
        SELECT symbol, step, value AS ema FROM numbered WHERE step = 1
        UNION ALL
        SELECT numbered.symbol, numbered.step, ema + (value - ema) * 2 / {period + 1}
        FROM averages JOIN numbered ON numbered.symbol = averages.symbol AND numbered.step = averages.step + 1
    ), windows AS (
        SELECT *, avg(value) {last(period)} AS sma, stddev_samp(value) {last(period)} AS deviation,
            sum(greatest(change, 0)) {last(period)} AS gain, sum(greatest(-change, 0)) {last(period)} AS loss
        FROM numbered WINDOW {CANDLE_WINDOW}
    )
    SELECT symbol, ts, '{column}' AS source_column, {period} AS period, value, sma, ema,
        100 - 100 / (1 + {safe_divide("gain", "loss", 100)}) AS rsi,
        coalesce(sma + 2 * deviation, 0) AS bb_upper, coalesce(sma - 2 * deviation, 0) AS bb_lower,
        {safe_divide("400 * deviation", "sma")} AS bb_width,
        0.5 + {safe_divide("value - sma", "4 * deviation")} AS bb_position
    FROM windows JOIN averages USING (symbol, step)"""


COLUMN_INDICATORS = " UNION ALL ".join(
    f"({_column_indicators_sql(*pair)})"
    for pair in (("close", 200), ("high", 30), ("volume", 7))
)
