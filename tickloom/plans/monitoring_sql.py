"""DuckDB reference queries for the prediction quality and service health reports."""

from tickloom.plans.common_sql import (
    TICK_WINDOW,
    bucket,
    try_parse_json,
    deduplicate_by_timestamp,
    safe_divide,
    string,
)
from tickloom.plans.trading_sql import risk_metrics

_OUTCOMES = f"(SELECT *, (lead(price) OVER w > price)::INT AS outcome FROM market_ticks WINDOW {TICK_WINDOW})"

EVALUATED_PREDICTIONS = f"""
SELECT made.*, outcome, direction = outcome AS correct
FROM prediction_log AS made ASOF LEFT JOIN {deduplicate_by_timestamp(_OUTCOMES, "tick_id")} AS tick
    ON made.symbol = tick.symbol AND made.ts >= tick.ts"""

PREDICTION_QUALITY = f"""
SELECT model_version, count(*) AS judged,
    count(*) FILTER (direction = 1 AND outcome = 1) AS true_pos,
    count(*) FILTER (direction = 1 AND outcome = 0) AS false_pos,
    count(*) FILTER (direction != 1 AND outcome = 0) AS true_neg,
    count(*) FILTER (direction != 1 AND outcome = 1) AS false_neg,
    (true_pos + true_neg) / judged AS accuracy, {safe_divide("true_pos", "true_pos + false_pos")} AS "precision",
    {safe_divide("true_pos", "true_pos + false_neg")} AS recall,
    {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1_score
FROM ({EVALUATED_PREDICTIONS}) WHERE outcome IS NOT NULL GROUP BY model_version"""

PREDICTION_ROC_AUC = f"""
WITH scored AS (
    SELECT model_version, outcome, if(direction = 1, confidence, 1 - confidence) AS score
    FROM ({EVALUATED_PREDICTIONS}) WHERE outcome IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM scored WINDOW w AS (PARTITION BY model_version ORDER BY score)
)
SELECT model_version, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
    (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_version"""

CONFIDENCE_BAND_ACCURACY = f"""
SELECT model_version,
    CASE WHEN confidence < 0.55 THEN 'Low' WHEN confidence < 0.6 THEN 'Moderate' ELSE 'High' END AS band,
    count(*) AS predictions_count, avg(confidence) AS avg_confidence, count(outcome) AS judged,
    avg(correct::INT) AS accuracy
FROM ({EVALUATED_PREDICTIONS}) GROUP BY ALL"""

ROLLING_ACCURACY = f"""
SELECT prediction_id, symbol, ts, correct,
    avg(correct::INT) OVER (w RANGE INTERVAL 1 HOUR PRECEDING) AS accuracy_1h,
    avg(correct::INT) OVER (w RANGE INTERVAL 24 HOURS PRECEDING) AS accuracy_24h,
    count(*) OVER w AS predictions_count, count(*) FILTER (correct) OVER w AS correct_predictions
FROM ({EVALUATED_PREDICTIONS}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""

MODEL_METRICS_VIEW = f"""
WITH latest AS (SELECT DISTINCT ON (symbol) * FROM prediction_log ORDER BY ts DESC, prediction_id DESC),
trades AS (
    SELECT placed.* FROM executed_orders AS placed JOIN latest USING (symbol)
    WHERE placed.ts <= latest.ts AND pnl IS NOT NULL
), results AS (SELECT symbol, 100 * avg((pnl > 0)::INT) AS won, sum(pnl) AS earned FROM trades GROUP BY symbol)
SELECT symbol, ts AS as_of, ts + INTERVAL 24 HOURS AS expires_at, direction::DOUBLE AS last_prediction,
    confidence AS prediction_confidence, latency_ms AS prediction_latency_ms, accuracy_1h, accuracy_24h,
    predictions_count, correct_predictions, coalesce(won, 0) AS win_rate, profit_factor, sharpe_ratio,
    coalesce(max_drawdown, 0) AS max_drawdown, coalesce(earned, 0) AS total_pnl,
    coalesce(trades_count, 0) AS trades_count
FROM latest NATURAL JOIN ({ROLLING_ACCURACY})
LEFT JOIN results USING (symbol) LEFT JOIN ({risk_metrics("trades")}) USING (symbol)"""

MODEL_VERSION_SUMMARY = """
WITH versions AS (
    SELECT DISTINCT ON (version) version, run_id,
        list_filter(metrics, lambda metric: metric.name = 'roc_auc')[-1].value AS offline_roc_auc
    FROM model_runs WHERE model_name = 'tick_classifier' ORDER BY started_at DESC, run_id DESC
)
SELECT model_version, count(*) AS predictions_count, count(DISTINCT symbol) AS symbol_count,
    avg(latency_ms) AS avg_latency_ms, avg(confidence) AS avg_confidence, min(ts) AS first_ts, max(ts) AS last_ts,
    any_value(run_id) AS run_id, any_value(offline_roc_auc) AS offline_roc_auc,
    coalesce(any_value(version) = (SELECT max(version) FROM versions), false) AS is_latest
FROM prediction_log LEFT JOIN versions ON version::VARCHAR = model_version GROUP BY model_version"""

METRIC_HISTOGRAMS = f"""
SELECT metric_name, service, upper_bound, count(*) FILTER (metric_value <= upper_bound) AS cumulative_count,
    coalesce(sum(metric_value) FILTER (isfinite(metric_value)), 0) AS value_sum
FROM (
    SELECT *, coalesce({string(try_parse_json("tags"), "$.service")}, 'unknown') AS service,
        unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, 'inf'::DOUBLE])
            AS upper_bound
    FROM performance_metrics
    WHERE NOT isnan(metric_value) AND metric_name IN
        ('calculation_latency_seconds', 'prediction_latency_seconds', 'prediction_confidence', 'buffer_size')
)
GROUP BY ALL"""

COUNTER_HOURLY_INCREASE = f"""
WITH readings AS (
    SELECT *, {string(try_parse_json("tags"), "$.instance")} AS instance FROM performance_metrics
    WHERE metric_name IN ('messages_processed_total', 'prediction_count') AND isfinite(metric_value)
), steps AS (
    SELECT *, lag(metric_value, 1, metric_value) OVER w AS previous FROM readings WHERE instance IS NOT NULL
    WINDOW w AS (PARTITION BY metric_name, instance ORDER BY ts, metric_value)
)
SELECT metric_name, {bucket("ts", 60)} AS hour_start,
    sum(metric_value - if(metric_value < previous, 0, previous)) AS increase,
    count(*) FILTER (metric_value < previous) AS restarts, count(DISTINCT instance) AS instance_count
FROM steps GROUP BY ALL"""
