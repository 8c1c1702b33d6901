"""DuckDB reference queries for the tick feature and bar jobs."""

from tickloom.plans.common_sql import TICK_WINDOW, bucket, last, safe_divide, with_macd


def live_features(source: str, order: str) -> str:
    return f"""
    WITH filled AS (
        SELECT tick_id, symbol, ts, price, coalesce(price_change_pct, 0) AS price_change_pct,
            coalesce(volume, 0) AS volume, coalesce(bid, price) AS bid, coalesce(ask, price) AS ask,
            coalesce(high_24h, price) AS high, coalesce(low_24h, price) AS low,
            row_number() OVER w AS n, lag(price) OVER w AS previous, lag(price, 10) OVER w AS ten_back,
            list(price) {last(50)} AS buffer
        FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY {order})
    ), windowed AS (
        SELECT *, avg(price) {last(20)} AS sma_20, stddev_pop(price) {last(20)} AS deviation,
            list_reduce(buffer, lambda mean, next: mean + (next - mean) * 2 / 13) AS ema_12,
            list_reduce(buffer, lambda mean, next: mean + (next - mean) * 2 / 27) AS ema_26,
            sum(if(price > previous, price - previous, 0)) {last(14)} AS gain,
            sum(if(price < previous, previous - price, 0)) {last(14)} AS loss,
            avg(if(n > 1, greatest(high - low, abs(high - previous), abs(low - previous)), NULL)) {last(14)} AS atr,
            sum(CASE WHEN price > previous THEN volume WHEN price < previous THEN -volume ELSE 0 END) {last(49)} AS obv,
            avg(volume) {last(20)} AS volume_sma
        FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY {order})
    )
    SELECT tick_id, symbol, ts, price AS price_current, price_change_pct, volume, bid, ask, ask - bid AS spread,
        if(price > 0, 100 * spread / price, 0) AS spread_pct, sma_20, ema_12, ema_26,
        if(sma_20 > 0, 100 * (price - sma_20) / sma_20, 0) AS price_vs_sma,
        CASE WHEN n < 15 THEN 50 WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi_14,
        if(n < 26, 0, ema_12 - ema_26) AS macd, macd * 0.2 AS macd_signal, macd * 0.8 AS macd_histogram,
        {safe_divide("100 * (price - ten_back)", "ten_back")} AS roc_10,
        if(n < 20, price, sma_20 + 2 * deviation) AS bb_upper, if(n < 20, price, sma_20) AS bb_middle,
        if(n < 20, price, sma_20 - 2 * deviation) AS bb_lower,
        if(bb_middle > 0, 100 * (bb_upper - bb_lower) / bb_middle, 0) AS bb_width,
        coalesce(atr, 0) AS atr_14, obv, volume_sma, if(volume_sma > 0, volume / volume_sma, 1) AS volume_ratio,
        len(buffer)::INT AS buffer_size
    FROM windowed"""


def _select_live_features(columns: str) -> str:
    return f"SELECT tick_id, symbol, ts, {columns} FROM ({TICK_FEATURES})"


TICK_FEATURES = live_features("market_ticks", "ts, tick_id")
TICK_QUOTE_FEATURES = _select_live_features(
    "price_current, price_change_pct, volume, bid, ask, spread, spread_pct"
)
TICK_SMA_TREND = _select_live_features("sma_20, price_vs_sma, buffer_size")
TICK_MACD = _select_live_features("ema_12, ema_26, macd, macd_signal, macd_histogram")
TICK_MOMENTUM = _select_live_features("rsi_14, roc_10")
TICK_BOLLINGER = _select_live_features("bb_upper, bb_middle, bb_lower, bb_width")
TICK_ATR = _select_live_features("atr_14")
TICK_VOLUME_FLOW = _select_live_features("obv, volume_sma, volume_ratio")

SERIES_MACD = f"""
SELECT tick_id, symbol, ts, ema_12, ema_26, macd, macd_signal, macd_histogram
FROM ({with_macd("market_ticks", "price", "ts, tick_id")})"""

SERIES_BANDS = f"""
SELECT tick_id, symbol, ts, mean AS sma_20, mean + 2 * deviation AS bb_upper, mean AS bb_middle,
    mean - 2 * deviation AS bb_lower, {safe_divide("400 * deviation", "mean")} AS bb_width,
    {safe_divide("100 * (price - mean)", "mean")} AS price_vs_sma
FROM (
    SELECT *, if(row_number() OVER w < 20, 0, avg(price) {last(20)}) AS mean,
        if(row_number() OVER w < 20, 0, stddev_pop(price) {last(20)}) AS deviation
    FROM market_ticks WINDOW {TICK_WINDOW}
)"""

SERIES_MOMENTUM = f"""
WITH changes AS (
    SELECT tick_id, symbol, ts, price, coalesce(volume, 0) AS size, row_number() OVER w AS n,
        coalesce(price - lag(price) OVER w, 0) AS change, lag(price, 10) OVER w AS ten_back,
        avg(coalesce(volume, 0)) {last(20)} AS usual
    FROM market_ticks WINDOW {TICK_WINDOW}
)
SELECT tick_id, symbol, ts,
    if(n < 14, 50, {safe_divide(f"100 * sum(greatest(change, 0)) {last(14)}", f"sum(abs(change)) {last(14)}", 50)})
        AS rsi_14,
    {safe_divide("100 * (price - ten_back)", "ten_back")} AS roc_10,
    if(n < 20 OR (size = 0 AND usual = 0), 1, {safe_divide("size", "usual")}) AS volume_ratio
FROM changes WINDOW {TICK_WINDOW}"""

SERIES_FEATURES = f"""
FROM ({SERIES_MACD}) NATURAL JOIN ({SERIES_BANDS}) NATURAL JOIN ({SERIES_MOMENTUM}) NATURAL JOIN (
    SELECT tick_id, {safe_divide("100 * (coalesce(ask, price) - coalesce(bid, price))", "price")} AS spread_pct
    FROM market_ticks
)"""

MODEL_INPUTS = (
    "rsi_14, macd, macd_signal, macd_histogram, bb_width, price_vs_sma, "
    "roc_10, volume_ratio, spread_pct, ema_12, ema_26"
)

TRAINING_FEATURES = f"""
SELECT tick_id, symbol, ts, {MODEL_INPUTS}, target
FROM (
    SELECT tick_id, symbol, ts, row_number() OVER w AS n, if(lead(price) OVER w > price, 1, 0) AS target
    FROM market_ticks WINDOW {TICK_WINDOW}
) NATURAL JOIN ({SERIES_FEATURES})
WHERE n > 30"""

TRAINING_SERVING_SKEW = f"""
WITH training AS ({TRAINING_FEATURES}), live AS ({TICK_FEATURES})
SELECT symbol, feature, count(*) AS tick_count, avg(abs(trained - served)) AS mean_abs_diff,
    max(abs(trained - served)) AS max_abs_diff
FROM (FROM training UNPIVOT (trained FOR feature IN ({MODEL_INPUTS})))
JOIN (FROM live UNPIVOT (served FOR feature IN ({MODEL_INPUTS}))) USING (tick_id, symbol, feature)
GROUP BY ALL"""

TICKS_TO_BARS = f"""
SELECT symbol, timeframe, {bucket("tick.ts", "minutes")} AS ts, first(price ORDER BY tick.ts, tick_id) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY tick.ts, tick_id) AS close,
    coalesce(sum(volume), 0) AS volume, count(*) AS tick_count
FROM (
    SELECT *, unnest(['1m', '5m', '15m', '1h', '4h', '1d']) AS timeframe, unnest([1, 5, 15, 60, 240, 1440]) AS minutes
    FROM market_ticks
) AS tick
GROUP BY 1, 2, 3"""
