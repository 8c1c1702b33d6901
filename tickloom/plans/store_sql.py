"""DuckDB reference queries for the stored-table jobs."""

from tickloom.plans.common_sql import try_parse_json, number
from tickloom.plans.lookups_sql import POINT_IN_TIME_FEATURES, STORED_FEATURE_NAMES
from tickloom.plans.ticks_sql import TICK_FEATURES

CREATE_MARKET_STORE = f"""
SELECT table_name, timezone('UTC', ts)::DATE AS day, count(*) FILTER (refused IS NOT TRUE) AS loaded_rows,
    count(*) FILTER (refused) AS refused_rows
FROM (
    SELECT 'market_ticks' AS table_name, ts, length(symbol) > 20 OR length(source) > 50 AS refused FROM market_ticks
    UNION ALL
    SELECT 'executed_orders', ts, length(symbol) > 20 OR length(side) > 10 OR length(status) > 20
        OR length(model_version) > 100 OR length(strategy) > 50
    FROM executed_orders
    UNION ALL
    SELECT 'feature_snapshots', ts, length(symbol) > 20 OR {try_parse_json("features")} IS NULL FROM feature_snapshots
    UNION ALL
    SELECT 'candles', ts, length(symbol) > 20 FROM candles
    UNION ALL
    SELECT 'performance_metrics', ts, length(metric_name) > 100 OR (tags IS NOT NULL AND {try_parse_json("tags")} IS NULL)
    FROM performance_metrics
)
GROUP BY ALL"""

INDEXED_TICK_FEATURES = TICK_FEATURES

AUDIT_FEATURE_SNAPSHOTS = f"""
WITH stored AS (
    SELECT timezone('UTC', ts)::DATE AS day, {try_parse_json("features")} AS document FROM feature_snapshots
    WHERE document IS NOT NULL
), names AS (
    SELECT unnest(json_keys(document)) AS feature FROM stored UNION SELECT unnest({list(STORED_FEATURE_NAMES)})
), held AS (
    SELECT day, feature, json_extract(document, '$."' || feature || '"') AS value,
        json_type(document, '$."' || feature || '"') AS kind
    FROM stored, names
)
SELECT day, feature, feature IN {tuple(STORED_FEATURE_NAMES)} AS declared, count(*) AS snapshots,
    count(number) AS numeric_count, count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind IS NULL) AS absent_count,
    snapshots - numeric_count - null_count - absent_count AS other_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_pop(number) AS stddev_value
FROM (SELECT *, {number("value", "$")} AS number FROM held)
GROUP BY day, feature"""

ORDER_FEATURE_LOOKUP = (
    f"SELECT order_id, symbol, ts, snapshot_id, rsi_14 FROM ({POINT_IN_TIME_FEATURES})"
)
