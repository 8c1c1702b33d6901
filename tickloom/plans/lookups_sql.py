"""DuckDB reference queries for the point-in-time lookup jobs."""

from tickloom.plans.common_sql import (
    try_parse_json,
    deduplicate_by_timestamp,
    milliseconds_between,
    number,
)
from tickloom.plans.ticks_sql import MODEL_INPUTS

STORED_FEATURE_NAMES = """price_current price_change_pct volume bid ask spread spread_pct sma_20 ema_12 ema_26 price_vs_sma
    rsi_14 macd macd_signal macd_histogram roc_10 bb_upper bb_middle bb_lower bb_width atr_14 obv volume_sma
    volume_ratio latency_ms data_age_ms""".split()


def build_asof_lookup(
    left_table: str, right_table: str, id_column: str, ttl_seconds: int
) -> str:
    """Build an as-of join that adds the latest right row's ID and timestamp, or nulls if missing or expired."""
    within_ttl = f"asking.ts <= known.ts + to_seconds({ttl_seconds})"
    return f"""
    SELECT asking.*, if({within_ttl}, known.{id_column}, NULL) AS {id_column}, if({within_ttl}, known.ts, NULL) AS known_at
    FROM {left_table} AS asking ASOF LEFT JOIN {deduplicate_by_timestamp(right_table, id_column)} AS known
        ON asking.symbol = known.symbol AND asking.ts >= known.ts"""


SERVING_FEATURE_VECTORS = f"""
WITH entries AS (
    SELECT snapshot_id, symbol, ts, {try_parse_json("features")} AS document,
        unnest(string_split('{MODEL_INPUTS}', ', ')) AS name, unnest(range(11)) AS slot
    FROM feature_snapshots
), judged AS (
    SELECT *, {number("json_extract(document, name)", "$")} AS amount,
        NOT json_exists(document, name) OR json_extract_string(document, name) IN ('nan', 'inf', '-inf') AS is_default
    FROM entries
)
SELECT snapshot_id, symbol, ts,
    if(count(amount) + count(*) FILTER (is_default) = 11, list(coalesce(amount, 0) ORDER BY slot), NULL)
        AS feature_vector,
    if(feature_vector IS NULL, NULL, 11 - count(amount))::INT AS defaulted
FROM judged GROUP BY 1, 2, 3"""

_LIVE_REQUESTS = "(FROM predict_requests WHERE route = 'live')"

LIVE_FEATURE_LOOKUP = f"""
SELECT request_id, symbol, ts, snapshot_id, {milliseconds_between("known_at", "ts")} AS age_ms, feature_vector,
    feature_vector IS NOT NULL AS available
FROM ({build_asof_lookup(_LIVE_REQUESTS, "feature_snapshots", "snapshot_id", 3600)})
LEFT JOIN (SELECT snapshot_id, feature_vector FROM ({SERVING_FEATURE_VECTORS})) USING (snapshot_id)"""

POINT_IN_TIME_FEATURES = f"""
SELECT order_id, symbol, ts, snapshot_id, known_at AS feature_ts,
    {", ".join(number("document", "$." + name) + " AS " + name for name in STORED_FEATURE_NAMES)}
FROM ({build_asof_lookup("executed_orders", "feature_snapshots", "snapshot_id", 3600)})
LEFT JOIN (SELECT snapshot_id, {try_parse_json("features")} AS document FROM feature_snapshots) USING (snapshot_id)"""

LATEST_PRICE_LOOKUP = f"""
SELECT request_id, symbol, ts, tick_id, price, {milliseconds_between("known_at", "ts")} AS age_ms
FROM ({build_asof_lookup("predict_requests", "market_ticks", "tick_id", 60)})
LEFT JOIN (SELECT tick_id, price FROM market_ticks) USING (tick_id)"""

TICK_PREDICTION_ASOF = f"""
SELECT tick_id, tick.symbol, tick.ts, price, prediction_id, prediction, confidence, model_version,
    {milliseconds_between("known.ts", "tick.ts")} AS age_ms
FROM market_ticks AS tick ASOF LEFT JOIN {deduplicate_by_timestamp("prediction_log", "prediction_id")} AS known
    ON tick.symbol = known.symbol AND tick.ts >= known.ts"""
