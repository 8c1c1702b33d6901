"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tickloom.plans.common_sql import (
    TRADE_METRICS,
    bucket,
    extract_json_integer,
    try_parse_json,
    deduplicate_by_timestamp,
    milliseconds_between,
    number,
    string,
    with_drawdown,
)
from tickloom.plans.lookups_sql import build_asof_lookup
from tickloom.plans.monitoring_sql import EVALUATED_PREDICTIONS
from tickloom.plans.ticks_sql import TICKS_TO_BARS, live_features
from tickloom.plans.trading_sql import strategy_orders

_FRAME_FIELDS = {
    "price": "$.c",
    "volume": "$.v",
    "bid": "$.b",
    "ask": "$.a",
    "high_24h": "$.h",
    "low_24h": "$.l",
    "price_change_24h": "$.p",
    "price_change_pct": "$.P",
    "trades_count": "$.n",
}
_FRAME_NUMBERS = ", ".join(
    f"if(json_exists(frame, '{path}'), {number('frame', path)}, 0) AS {name}"
    for name, path in _FRAME_FIELDS.items()
)

PUBLISH_TICKER_STREAM = f"""
SELECT * REPLACE (trades_count::BIGINT AS trades_count), 'exchange' AS source
FROM (
    SELECT frame_id, received_at AS ts, {extract_json_integer("frame", "$.E")} AS event_time, symbol, {_FRAME_NUMBERS}
    FROM (SELECT *, {try_parse_json("payload")} AS frame FROM ticker_frames) WHERE frame IS NOT NULL
)
WHERE {" + ".join(_FRAME_FIELDS)} IS NOT NULL AND trades_count = floor(trades_count)"""

_MESSAGE_NUMBERS = ", ".join(
    f"{number('message', '$.' + name)} AS {name}"
    for name in (
        "price",
        "volume",
        "bid",
        "ask",
        "high_24h",
        "low_24h",
        "price_change_pct",
    )
)

_MESSAGES = rf"""(
    SELECT *, message_id AS tick_id, logged_at AS ts, {string("message", "$.symbol")} AS symbol, {_MESSAGE_NUMBERS},
        {string("message", "$.source")} AS source, {string("message", "$.timestamp")} AS stamp,
        regexp_matches(stamp, 'T.*(Z|[+-]\d\d:\d\d)$') AS has_zone,
        try_cast(if(has_zone, stamp, stamp || 'Z') AS TIMESTAMPTZ) AS "timestamp"
    FROM (SELECT DISTINCT message_id, logged_at, {try_parse_json("payload")} AS message FROM tick_messages)
    WHERE message IS NOT NULL
)"""

_NULL_OR_PARSEABLE = " AND ".join(
    f"""(coalesce(json_type(message, '$.{name}'), 'NULL') = 'NULL' OR "{name}" IS NOT NULL)"""
    for name in ("timestamp", "price", "volume", "bid", "ask", "source")
)

INGEST_TICK_STREAM = f"""
SELECT message_id, coalesce("timestamp", logged_at) AS ts, symbol, coalesce(price, 0) AS price,
    coalesce(volume, 0) AS volume, coalesce(bid, 0) AS bid, coalesce(ask, 0) AS ask,
    coalesce(source, 'unknown') AS source
FROM {_MESSAGES}
WHERE length(symbol) <= 20 AND coalesce(length(source), 0) <= 50 AND {_NULL_OR_PARSEABLE}"""

TICK_LATENCY_MONITOR = f"""
SELECT message_id, row_number() OVER w AS message_number, symbol, latency_ms, avg(latency_ms) OVER w AS avg_latency_ms
FROM (SELECT *, greatest(0, {milliseconds_between('"timestamp"', "logged_at")}) AS latency_ms FROM {_MESSAGES})
WINDOW w AS (ORDER BY message_id)"""

FEED_THROUGHPUT_STREAM = f"""
SELECT {bucket("logged_at", 1)} AS minute_start, count(DISTINCT message_id) AS message_count,
    count(*) - message_count AS redelivered,
    count(DISTINCT message_id) FILTER ({try_parse_json("payload")} IS NULL) AS unreadable,
    (message_count - unreadable) / 60 AS ticks_per_second
FROM tick_messages GROUP BY 1"""

TICK_FEATURE_STREAM = live_features("market_ticks", "tick_id")

STATEFUL_FEATURE_STREAM = TICK_FEATURE_STREAM

FEED_TICKS = f"FROM {_MESSAGES} WHERE symbol IS NOT NULL AND price IS NOT NULL"

_DATA_AGE = f"""coalesce(if(has_zone, {milliseconds_between('"timestamp"', "logged_at")}, 0), 0)"""

ONLINE_FEATURE_STREAM = f"""
WITH ticks AS ({FEED_TICKS})
SELECT ticks.symbol, message_id, logged_at AS updated_at, logged_at + INTERVAL 1 HOUR AS features_expire_at,
    logged_at + INTERVAL 60 SECONDS AS price_expires_at,
    {_DATA_AGE} AS data_age_ms,
    features.* EXCLUDE (tick_id, symbol, ts)
FROM ticks JOIN ({live_features("ticks", "tick_id")}) AS features USING (tick_id)
QUALIFY message_id = max(message_id) OVER (PARTITION BY ticks.symbol)"""

EXPIRE_ONLINE_STORE = f"""
WITH ticks AS ({FEED_TICKS}),
clocks AS (
    SELECT DISTINCT message_id AS tick_id, max(logged_at) OVER (ORDER BY message_id) AS clock FROM tick_messages
),
writes AS (
    SELECT *, ts + to_seconds(lifetime) AS expiry, clock > lag(ts) OVER w + to_seconds(lifetime) AS lapsed
    FROM ({live_features("ticks", "tick_id")}) JOIN clocks USING (tick_id),
        (VALUES ('price', 60), ('features', 3600)) AS entries (entry, lifetime)
    WINDOW w AS (PARTITION BY symbol, entry ORDER BY tick_id)
)
SELECT symbol, entry, min(tick_id) AS first_message_id, max(tick_id) AS last_message_id, count(*) AS writes,
    arg_max(expiry, tick_id) AS expires_at,
    arg_max(expiry, tick_id) < (SELECT max(logged_at) FROM tick_messages) AS removed,
    arg_max(price_current, tick_id) AS price, arg_max(sma_20, tick_id) FILTER (entry = 'features') AS sma_20,
    arg_max(buffer_size, tick_id) FILTER (entry = 'features') AS buffer_size
FROM (SELECT *, count(*) FILTER (lapsed) OVER (PARTITION BY symbol, entry ORDER BY tick_id) AS stay FROM writes)
GROUP BY symbol, entry, stay"""

LIVE_FEATURE_HISTORY = f"""
WITH ticks AS ({FEED_TICKS})
SELECT order_id, orders.symbol, orders.ts, tick_id AS snapshot_id, known_at AS feature_ts,
    features.* EXCLUDE (tick_id, symbol, ts, buffer_size), data_age_ms, tick_id IS NOT NULL AS has_latency
FROM ({build_asof_lookup("executed_orders", "ticks", "tick_id", 3600)}) AS orders
LEFT JOIN ({live_features("ticks", "tick_id")}) AS features USING (tick_id)
LEFT JOIN (SELECT tick_id, {_DATA_AGE} AS data_age_ms FROM ticks) USING (tick_id)"""

ONLINE_STORE_UPSERT = f"""
SELECT symbol, replace(symbol, '/', '_') AS store_key, snapshot_id, ts, features,
    if(ts >= max(ts) OVER () - INTERVAL 60 SECONDS, {number(try_parse_json("features"), "$.price_current")}, NULL) AS price
FROM (SELECT DISTINCT ON (symbol) * FROM feature_snapshots ORDER BY ts DESC, snapshot_id DESC)
QUALIFY ts >= max(ts) OVER () - INTERVAL 1 HOUR"""

MINUTE_BAR_STREAM = (
    f"SELECT * EXCLUDE (timeframe) FROM ({TICKS_TO_BARS}) WHERE timeframe = '1m'"
)

ACCURACY_WINDOW_STREAM = f"""
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS judged,
    count(*) FILTER (correct) AS correct_predictions, avg(correct::INT) AS accuracy
FROM (
    SELECT *, {bucket("ts", 5)} - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM ({EVALUATED_PREDICTIONS}) WHERE correct IS NOT NULL
)
GROUP BY symbol, window_start"""

JUDGE_PREDICTION_STREAM = f"""
SELECT prediction_id, made.symbol, made.ts,
    CASE WHEN base.ts IS NULL THEN 'no_base' WHEN later.ts IS NULL THEN 'waiting' ELSE 'judged' END AS status,
    base.tick_id AS base_tick_id, later.tick_id AS next_tick_id, (later.price > base.price)::INT AS outcome,
    direction = outcome AS correct
FROM prediction_log AS made
ASOF LEFT JOIN {deduplicate_by_timestamp("market_ticks", "tick_id")} AS base ON made.symbol = base.symbol AND made.ts >= base.ts
ASOF LEFT JOIN (FROM market_ticks QUALIFY tick_id = min(tick_id) OVER (PARTITION BY symbol, ts)) AS later
    ON made.symbol = later.symbol AND made.ts < later.ts"""

_PRICED_TICKS = f"(SELECT tick_id, symbol, ts, coalesce(price, 0) AS price FROM {_MESSAGES} WHERE symbol IS NOT NULL)"

TRADING_BOT_STREAM = f"""
SELECT tick_id AS message_id, ts, symbol, side, price, quantity, 'EXECUTED' AS status, pnl, model_version, confidence
FROM ({strategy_orders(_PRICED_TICKS, "tick_id")})"""

TRADING_STATS_STREAM = f"""
SELECT * EXCLUDE (max_drawdown), max_drawdown FROM (
    SELECT symbol, {TRADE_METRICS}, max(peak_pnl) AS max_pnl, least(0, min(cumulative_pnl)) AS min_pnl
    FROM ({with_drawdown("executed_orders", "order_id")}) GROUP BY symbol
)"""
