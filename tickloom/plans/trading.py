"""Backtests of logged predictions, executed order reports, and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs, select_exprs
from tickloom.operators.dashboard import (
    round_for_display,
    key_figures,
    recent_orders,
    build_recommendations,
)
from tickloom.operators.performance import (
    STARTING_CAPITAL,
    order_summary,
    profit_curve,
    risk_summary,
)
from tickloom.operators.strategy import (
    ORDER_STATUS,
    Replay,
    Strategy,
    every_nth,
    open_positions,
)
from tickloom.sources.sinks import publish
from tickloom.sources.tables import read_table
from tickloom.workspace import resolve_output_root, stage

_TRADE_COUNTS = ("total_trades", "winning_trades", "losing_trades")


def _build_replay(spark: SparkSession, data_dir: str, strategy: Strategy) -> Replay:
    return Replay.of(
        read_table(spark, data_dir, "market_ticks"),
        read_table(spark, data_dir, "prediction_log"),
        strategy,
    )


def _publish_report(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a report with values rounded for display, and return it at full precision."""
    report = stage(report)
    publish(
        round_for_display(report),
        f"{resolve_output_root(report.sparkSession, output_dir)}/{name}",
    )
    return report


def decision_ticks(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the live bot's decision ticks: by default, every fifth tick per symbol in arrival order."""
    ticks = read_table(spark, data_dir, "market_ticks")
    sampled_ticks = every_nth(ticks, ("tick_id",), strategy.interval)
    return select_exprs(
        sampled_ticks, "tick_id", "symbol", "ts", tick_number="position", price="price"
    )


def backtest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Replay the logged predictions against archived ticks, and write the orders that the strategy places."""
    orders = with_exprs(
        _build_replay(spark, data_dir, strategy).orders(), status=f"'{ORDER_STATUS}'"
    )
    return publish(
        orders, f"{resolve_output_root(spark, output_dir)}/backtest_orders"
    ).drop("status")


def backtest_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Backtest the strategy and publish trade counts, win rate, PnL, drawdown and latency per symbol."""
    metric_columns = (
        "decisions",
        "predictions_count",
        *_TRADE_COUNTS,
        "win_rate",
        "total_pnl",
        "max_drawdown",
        "avg_latency_ms",
    )
    report = (
        _build_replay(spark, data_dir, strategy)
        .statistics()
        .selectExpr("symbol", *metric_columns)
    )
    return _publish_report(report, output_dir, "backtest_stats")


def backtest_positions(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the backtest's position, entry price, entry time and realized PnL at every tick."""
    return _build_replay(spark, data_dir, strategy).positions()


def confidence_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = (0.5, 0.55, 0.6),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Compare backtest results across confidence thresholds."""
    metric_columns = (
        "order_count",
        "total_trades",
        "winning_trades",
        "win_rate",
        "total_pnl",
        "max_drawdown",
    )
    return (
        _build_replay(spark, data_dir, strategy)
        .sweep(thresholds)
        .selectExpr("symbol", "threshold", *metric_columns)
    )


def pnl_drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative PnL, peak PnL and drawdown after every executed order."""
    orders = read_table(spark, data_dir, "executed_orders").select(
        "order_id", "symbol", "ts", "pnl"
    )
    return profit_curve(orders).drop("pnl")


def risk_ratios(
    spark: SparkSession, data_dir: str, capital: float = STARTING_CAPITAL
) -> DataFrame:
    """Compute the gross profit factor, Sharpe ratio and maximum drawdown per symbol."""
    return risk_summary(read_table(spark, data_dir, "executed_orders"), capital).drop(
        "win_rate", "total_pnl"
    )


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each symbol's open position from the executed orders."""
    return open_positions(
        read_table(spark, data_dir, "executed_orders"),
        read_table(spark, data_dir, "market_ticks"),
    )


def recent_trades_table(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest orders for each symbol, formatted for display."""
    return recent_orders(read_table(spark, data_dir, "executed_orders"), count)


def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys, sells, wins, losses, mean confidence and net PnL per symbol."""
    return order_summary(read_table(spark, data_dir, "executed_orders"))


def _compute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_figures(
        read_table(spark, data_dir, "executed_orders"),
        read_table(spark, data_dir, "prediction_log"),
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard's trading and model serving KPIs for every symbol."""
    trading = (
        *_TRADE_COUNTS,
        "total_pnl",
        "win_rate",
        "avg_trade_pnl",
        "max_drawdown",
        "profit_factor",
        "win_status",
    )
    serving = (
        "predictions_count",
        "avg_latency_ms",
        "latency_status",
        "last_prediction",
        "last_confidence",
    )
    return _publish_report(
        _compute_kpis(spark, data_dir).selectExpr("symbol", *trading, *serving),
        output_dir,
        "dashboard_kpis",
    )


def dashboard_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prioritised recommendations for each symbol, based on KPI thresholds."""
    return build_recommendations(_compute_kpis(spark, data_dir))
