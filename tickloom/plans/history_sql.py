"""DuckDB reference queries for the candle history jobs."""

from tickloom.plans.candles_sql import FEATURES, with_features
from tickloom.plans.common_sql import extract_json_integer, try_parse_json, number

DECODE_KLINE_PAGES = f"""
WITH pages AS (
    SELECT *, json_extract({try_parse_json("body", "ARRAY")}, '$[*]') AS elements FROM kline_pages WHERE http_status = 200
), decoded AS (
    SELECT page_id, position::INT AS position, symbol, timeframe,
        timezone('UTC', epoch_ms({extract_json_integer("cells", "$[0]")})) AS ts,
        {number("cells", "$[1]")} AS open, {number("cells", "$[2]")} AS high, {number("cells", "$[3]")} AS low,
        {number("cells", "$[4]")} AS close, {number("cells", "$[5]")} AS volume
    FROM (
        SELECT page_id, symbol, timeframe, unnest(elements) AS cells, generate_subscripts(elements, 1) AS position
        FROM pages
    )
)
FROM decoded
QUALIFY bool_and(ts IS NOT NULL AND open + high + low + close + volume IS NOT NULL) OVER (PARTITION BY page_id)"""

BUILD_CANDLE_HISTORY = f"""
SELECT DISTINCT ON (symbol, timeframe, ts) symbol, timeframe, ts, open, high, low, close, volume, page_id
FROM ({DECODE_KLINE_PAGES}) ORDER BY page_id, position"""

CANDLE_FETCH_CURSOR = f"""
SELECT symbol, timeframe, step_ms, count(*) AS candle_count, min(ts) AS first_ts, max(ts) AS last_ts,
    max(ts) + to_milliseconds(step_ms) AS next_start, count(*) FILTER (distance > step_ms) AS gap_count
FROM (
    SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS distance,
        60000::BIGINT * CASE timeframe
            WHEN '1m' THEN 1 WHEN '5m' THEN 5 WHEN '1h' THEN 60 WHEN '4h' THEN 240 WHEN '1d' THEN 1440 ELSE 15
        END AS step_ms
    FROM ({BUILD_CANDLE_HISTORY})
)
GROUP BY 1, 2, 3"""

_FETCHED_CANDLES = f"SELECT * EXCLUDE (timeframe) FROM ({BUILD_CANDLE_HISTORY}) WHERE timeframe = '15m'"

REFRESH_CANDLE_CACHE = f"""
WITH long AS (SELECT symbol FROM candles GROUP BY symbol HAVING count(*) > 50000),
rebuilt AS (SELECT * EXCLUDE (page_id) FROM ({_FETCHED_CANDLES}) ANTI JOIN long USING (symbol)),
refreshed AS (
    SELECT *, 'rebuilt' AS origin FROM rebuilt
    UNION ALL
    SELECT *, if(symbol IN (FROM long), 'cache', 'stale') FROM candles ANTI JOIN rebuilt USING (symbol)
)
SELECT symbol, origin, count(*) AS candle_count, min(ts) AS first_ts, max(ts) AS last_ts,
    last(close ORDER BY ts) AS last_close, sum(volume) AS total_volume,
    origin != 'stale' AND count(*) >= 1000 AS trainable
FROM refreshed GROUP BY symbol, origin"""

MERGE_CANDLE_HISTORY = f"""
SELECT *, NULL::BIGINT AS page_id FROM candles
UNION ALL
FROM ({_FETCHED_CANDLES}) ANTI JOIN candles USING (symbol, ts)"""

EXTEND_CANDLE_FEATURES = f"""
SELECT symbol, ts, close, {FEATURES} FROM ({with_features(f"({MERGE_CANDLE_HISTORY})")}) WHERE page_id IS NOT NULL"""
