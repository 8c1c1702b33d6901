"""DuckDB reference queries for the backtest, order report and dashboard jobs."""

from tickloom.plans.common_sql import (
    TICK_WINDOW,
    TRADE_METRICS,
    deduplicate_by_timestamp,
    safe_divide,
    with_drawdown,
)


def _build_decisions_query(ticks_table: str, order: str) -> str:
    return f"""
    SELECT tick_id, tick.symbol, tick.ts, price, prediction, confidence, latency_ms, model_version
    FROM (FROM {ticks_table} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {order}) % 5 = 0) AS tick
    ASOF JOIN {deduplicate_by_timestamp("prediction_log", "prediction_id")} AS known
        ON tick.symbol = known.symbol AND tick.ts >= known.ts"""


def strategy_orders(
    ticks_table: str = "market_ticks",
    order: str = "ts, tick_id",
    threshold: float = 0.55,
) -> str:
    window = f"OVER (PARTITION BY symbol ORDER BY {order})"
    return f"""
    SELECT tick_id, symbol, ts, if(prediction = 'UP', 'BUY', 'SELL') AS side, price, 0.01::DOUBLE AS quantity,
        if(prediction = 'UP', -0.01, 0.01) * (price - nullif(lag(price) {window}, 0)) AS pnl, confidence, model_version
    FROM (
        FROM ({_build_decisions_query(ticks_table, order)}) WHERE confidence >= {threshold}::DOUBLE AND prediction IN ('UP', 'DOWN')
        QUALIFY prediction IS DISTINCT FROM lag(prediction) {window}
    )"""


_SYMBOLS = "(SELECT DISTINCT symbol FROM market_ticks)"

DECISION_TICKS = """
SELECT tick_id, symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY tick_id) AS tick_number, price
FROM market_ticks QUALIFY tick_number % 5 = 0"""

BACKTEST_ORDERS = strategy_orders()

BACKTEST_STATS = f"""
SELECT symbol, count(tick_id) AS decisions, count(tick_id) + count(pnl) AS predictions_count, {TRADE_METRICS},
    {safe_divide("sum(latency_ms) + coalesce(sum(latency_ms) FILTER (pnl IS NOT NULL), 0)", "predictions_count")}
        AS avg_latency_ms
FROM {_SYMBOLS} LEFT JOIN ({_build_decisions_query("market_ticks", "ts, tick_id")}) USING (symbol)
LEFT JOIN ({with_drawdown(f"({BACKTEST_ORDERS})", "ts, tick_id")}) USING (symbol, tick_id)
GROUP BY symbol"""

BACKTEST_POSITIONS = f"""
SELECT tick_id, symbol, ts,
    CASE last_value(side IGNORE NULLS) OVER w WHEN 'BUY' THEN 'LONG' WHEN 'SELL' THEN 'SHORT' ELSE 'FLAT' END
        AS position,
    last_value(paid IGNORE NULLS) OVER w AS entry_price, last_value(placed IGNORE NULLS) OVER w AS entry_time,
    coalesce(sum(pnl) OVER w, 0) AS realized_pnl
FROM market_ticks
LEFT JOIN (SELECT tick_id, side, price AS paid, ts AS placed, pnl FROM ({BACKTEST_ORDERS})) USING (tick_id)
WINDOW {TICK_WINDOW}"""

CONFIDENCE_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT * EXCLUDE (losing_trades) FROM (
        SELECT symbol, {threshold}::DOUBLE AS threshold, count(tick_id) AS order_count, {TRADE_METRICS}
        FROM {_SYMBOLS}
        LEFT JOIN ({with_drawdown(f"({strategy_orders(threshold=threshold)})", "ts, tick_id")}) USING (symbol)
        GROUP BY symbol
    )""" for threshold in (0.5, 0.55, 0.6))

_ORDER_CURVE = with_drawdown("executed_orders", "ts, order_id")

PNL_DRAWDOWN_CURVE = f"""
SELECT order_id, symbol, ts, row_number() OVER w AS trade_number, cumulative_pnl, peak_pnl, drawdown,
    max(drawdown) OVER w AS max_drawdown
FROM ({_ORDER_CURVE}) WINDOW w AS (PARTITION BY symbol ORDER BY ts, order_id)"""


def risk_metrics(orders_table: str) -> str:
    return f"""
    SELECT symbol, count(*) AS trades_count, coalesce(sum(pnl) FILTER (pnl > 0), 0) AS gross_profit,
        coalesce(-sum(pnl) FILTER (pnl < 0), 0) AS gross_loss, gross_profit / nullif(gross_loss, 0) AS profit_factor,
        if(count(DISTINCT pnl) > 1, avg(pnl) / stddev_samp(pnl), NULL) AS sharpe_ratio, max(drawdown) AS max_drawdown,
        1000::DOUBLE AS capital, max(100 * drawdown / (1000 + peak_pnl)) AS max_drawdown_pct
    FROM ({with_drawdown(orders_table, "ts, order_id")}) WHERE pnl IS NOT NULL GROUP BY symbol"""


RISK_RATIOS = risk_metrics("executed_orders")

CURRENT_POSITIONS = f"""
SELECT symbol, CASE WHEN side = 'BUY' THEN 'LONG' WHEN side IS NOT NULL THEN 'SHORT' ELSE 'FLAT' END AS position,
    price AS entry_price, ts AS entry_time
FROM {_SYMBOLS}
FULL JOIN (SELECT DISTINCT ON (symbol) * FROM executed_orders ORDER BY ts DESC, order_id DESC) USING (symbol)"""

RECENT_TRADES_TABLE = """
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, order_id DESC))::INT AS row_no, order_id,
    strftime(timezone('UTC', ts), '%H:%M:%S') AS time_text, if(side = 'BUY', 'BUY', 'SELL') AS side_text,
    format('${:,.2f}', price) AS price_text, printf('%.1f%%', confidence * 100) AS confidence_text,
    CASE WHEN pnl > 0 THEN printf('Profit $%.4f', pnl) WHEN pnl < 0 THEN printf('Loss $%.4f', pnl)
        WHEN pnl = 0 THEN 'Pending $0.0000' ELSE 'Pending OPEN' END AS pnl_text
FROM executed_orders QUALIFY row_no <= 20"""

TRADE_SUMMARY = """
SELECT symbol, count(*) AS order_count, count(*) FILTER (side = 'BUY') AS buy_count,
    count(*) FILTER (side != 'BUY') AS sell_count, count(*) FILTER (pnl > 0) AS winning_trades,
    count(*) FILTER (pnl <= 0) AS losing_trades, avg(confidence) AS avg_confidence, coalesce(sum(pnl), 0) AS net_pnl
FROM executed_orders GROUP BY symbol"""

DASHBOARD_KPIS = f"""
WITH serving AS (
    SELECT symbol, count(*) AS served, avg(latency_ms) AS latency,
        last(prediction ORDER BY ts, prediction_id) AS prediction,
        last(confidence ORDER BY ts, prediction_id) AS confidence
    FROM prediction_log GROUP BY symbol
), trading AS (
    SELECT symbol, {TRADE_METRICS} FROM ({_ORDER_CURVE}) FULL JOIN serving USING (symbol) GROUP BY symbol
)
SELECT symbol, total_trades, winning_trades, losing_trades, total_pnl, win_rate,
    {safe_divide("total_pnl", "total_trades")} AS avg_trade_pnl, max_drawdown,
    {safe_divide("winning_trades", "losing_trades", "if(winning_trades > 0, 'inf'::DOUBLE, 0)")} AS profit_factor,
    if(win_rate < 50, 'Low', 'Pass') AS win_status, coalesce(served, 0) AS predictions_count,
    coalesce(latency, 0) AS avg_latency_ms,
    CASE WHEN round(latency, 2) >= 50 THEN 'Poor' WHEN round(latency, 2) >= 10 THEN 'Fair' ELSE 'Good' END
        AS latency_status,
    coalesce(prediction, 'N/A') AS last_prediction, coalesce(confidence, 0) AS last_confidence
FROM trading LEFT JOIN serving USING (symbol)"""
