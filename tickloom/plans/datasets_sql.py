"""DuckDB reference queries for the label, split and training set jobs."""

from tickloom.plans.candles_sql import CANDLE_FEATURES, FEATURES
from tickloom.plans.common_sql import CANDLE_WINDOW, TICK_WINDOW
from tickloom.plans.ticks_sql import TRAINING_FEATURES

LATEST_TICKS = """
SELECT tick_id, row_number() OVER (ORDER BY ts, tick_id) AS position, symbol, ts, price, volume
FROM (FROM market_ticks ORDER BY ts DESC, tick_id DESC LIMIT 15000)"""

TICK_DIRECTION_LABELS = f"""
SELECT tick_id, symbol, ts, next_price, 100 * (next_price - price) / nullif(price, 0) AS change_pct,
    if(change_pct > 0 OR (price = 0 AND next_price > 0), 1, 0) AS target
FROM (SELECT *, lead(price) OVER w AS next_price FROM market_ticks WINDOW {TICK_WINDOW})"""

CANDLE_DIRECTION_LABELS = f"""
SELECT symbol, ts, close, lead(close, 4) OVER w AS future_close, if(future_close > close, 1, 0) AS target
FROM candles WINDOW {CANDLE_WINDOW}"""

CANDLE_TIME_SPLIT = f"""
SELECT symbol, ts, position,
    CASE WHEN 10 * position <= 7 * n THEN 'train' WHEN 10 * position <= 8 * n THEN 'val' ELSE 'test' END AS split,
    10 * position <= 8 * n AS in_final_fit
FROM (
    SELECT *, row_number() OVER w AS position, count(*) OVER (PARTITION BY symbol) AS n
    FROM candles WINDOW {CANDLE_WINDOW}
)"""

LABEL_BALANCE = f"""
SELECT symbol, split, count(*) AS candle_count, count(*) FILTER (target = 1) AS up_count,
    count(*) FILTER (target = 0) AS down_count, avg(target) AS up_share
FROM ({CANDLE_DIRECTION_LABELS}) NATURAL JOIN ({CANDLE_TIME_SPLIT}) GROUP BY ALL"""

TICK_TRAINING_SET = TRAINING_FEATURES

CANDLE_TRAINING_SET = f"""
SELECT symbol, ts, {FEATURES}, target, split
FROM ({CANDLE_FEATURES}) NATURAL JOIN ({CANDLE_DIRECTION_LABELS}) NATURAL JOIN ({CANDLE_TIME_SPLIT})"""
