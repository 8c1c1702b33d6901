"""Tables for the trading dashboard: key metrics, recommendations and recent orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.display import (
    format_time_of_day,
    format_grouped_decimal,
    latency_status,
    format_plain_decimal,
    win_status,
)
from tickloom.functions.numeric import INFINITY, is_finite, safe_divide
from tickloom.operators.asof import get_latest_per_symbol
from tickloom.operators.evaluation import ACCURACY_SPANS, accuracy_as_of
from tickloom.operators.performance import ORDER_SORT_COLUMNS, profit_by_symbol
from tickloom.operators.strategy import open_positions
from tickloom.workspace import stage

# Decimal places for displayed metrics.
DISPLAY_DECIMALS = {
    "total_pnl": 4,
    "avg_trade_pnl": 4,
    "max_drawdown": 4,
    "win_rate": 2,
    "avg_latency_ms": 2,
}


def _round_metric_sql(metric: str) -> str:
    return f"round({metric}, {DISPLAY_DECIMALS[metric]})"


def round_for_display(report: DataFrame) -> DataFrame:
    """Round monetary values to 4 decimal places, and win rate and latency to 2."""
    return with_exprs(
        report,
        **{
            name: _round_metric_sql(name)
            for name in DISPLAY_DECIMALS
            if name in report.columns
        },
    )


def key_figures(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return trading and serving metrics for every symbol in either table; ``complete`` flags symbols in both."""
    trading_metrics = profit_by_symbol(orders)
    serving_metrics = aggregate_by(
        predictions,
        ["symbol"],
        predictions_count="count(*)",
        avg_latency_ms="avg(latency_ms)",
        _last="max_by(struct(prediction, confidence), struct(ts, prediction_id))",
    )
    df = with_exprs(
        trading_metrics.join(serving_metrics, "symbol", "full"),
        complete="total_trades + predictions_count IS NOT NULL",
    )
    return with_exprs(
        df.fillna(0),
        avg_trade_pnl=safe_divide("total_pnl", "total_trades"),
        profit_factor=f"coalesce(try_divide(winning_trades, losing_trades), IF(winning_trades > 0, {INFINITY}, 0))",
        win_status=win_status("win_rate"),
        latency_status=latency_status(_round_metric_sql("avg_latency_ms")),
        last_prediction="coalesce(_last.prediction, 'N/A')",
        last_confidence="coalesce(_last.confidence, 0)",
    ).drop("_last")


def session_summary(
    metrics: DataFrame, ticks: DataFrame, predictions: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each symbol with a prediction, return its ``key_figures``, position, and accuracy as of the latest prediction."""
    timed_count_expr = f"count_if(latency_ms > 0 AND {is_finite('latency_ms')})"
    as_of_df = stage(
        aggregate_by(
            predictions, ["symbol"], as_of="max(ts)", timed_predictions=timed_count_expr
        )
    )
    df = (
        as_of_df.join(metrics, "symbol")
        .join(
            accuracy_as_of(predictions, ticks, as_of_df).drop("predictions_count"),
            "symbol",
        )
        .join(
            aggregate_by(ticks, ["symbol"], archived_ticks="count(*)"), "symbol", "left"
        )
        .join(open_positions(orders, ticks), "symbol", "left")
    )
    return df.fillna({"archived_ticks": 0, "position": "FLAT"}).select(
        *(
            "symbol",
            "as_of",
            "archived_ticks",
            "predictions_count",
            "timed_predictions",
            "judged_predictions",
        ),
        *("correct_predictions", *ACCURACY_SPANS, "last_prediction", "last_confidence"),
        *(
            "total_trades",
            "winning_trades",
            "win_rate",
            "total_pnl",
            "max_drawdown",
            "position",
            "entry_price",
        ),
    )


@dataclass(frozen=True)
class RecommendationRule:
    """A recommendation that applies when the SQL predicate ``fires`` is true for a symbol's key metrics."""

    name: str
    priority: str
    solutions: tuple[str, ...]
    fires: str = "true"
    observed: str = "double(NULL)"


# Rules evaluate the rounded metrics so that a recommendation never contradicts the displayed value.
RULES = (
    RecommendationRule(
        "low_win_rate",
        "HIGH",
        (
            "See in confidence_band_accuracy whether confident predictions are right more often.",
            "If they are, take strategy.threshold from confidence_threshold_sweep.",
            "If rolling_accuracy has been falling, register a new version with train_from_tick_feed.",
        ),
        fires=f"{_round_metric_sql('win_rate')} < 45",
        observed="win_rate",
    ),
    RecommendationRule(
        "low_confidence",
        "MEDIUM",
        (
            "Look in training_serving_skew for inputs that differ between training and live serving.",
            "Make sure in model_version_summary that the latest version is answering.",
            "Run train_tick_classifier with more trials.",
        ),
        fires="last_confidence < 0.55",
        observed="last_confidence",
    ),
    RecommendationRule(
        "high_drawdown",
        "HIGH",
        (
            "Find the orders behind the fall in pnl_drawdown_curve.",
            "Lower strategy.quantity; the drawdown shrinks in proportion.",
            "Weigh the fall against your capital with risk_ratios.",
        ),
        fires=f"{_round_metric_sql('max_drawdown')} > 0.10",
        observed="max_drawdown",
    ),
    RecommendationRule(
        "high_latency",
        "MEDIUM",
        (
            "Find the slow service in metric_histograms, and the slow days in latency_percentiles.",
            "Start the stages at a longer interval, so that more answers share a batch's fixed cost.",
        ),
        fires=f"{_round_metric_sql('avg_latency_ms')} > 50",
        observed="avg_latency_ms",
    ),
    RecommendationRule(
        "low_profit_factor",
        "MEDIUM",
        (
            "This factor counts trades; check in risk_ratios whether money is being lost as well.",
            "Replay a longer strategy.interval with backtest_stats, which reverses less often.",
        ),
        fires="profit_factor < 1.2 AND total_trades > 5",
        observed="profit_factor",
    ),
)
UNAVAILABLE = RecommendationRule(
    "unavailable",
    "HIGH",
    ("Make sure that the scorer and the bot both cover this symbol.",),
)
PERFORMING_WELL = RecommendationRule(
    "performing_well",
    "LOW",
    ("Record the current settings and watch for a change of regime.",),
)


def build_recommendations(
    metrics: DataFrame, rules: tuple[RecommendationRule, ...] = RULES
) -> DataFrame:
    """Return one row per symbol and triggered rule; every symbol gets at least one row."""

    def to_struct(rule: RecommendationRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.priority).alias("priority"),
            F.expr(rule.observed).alias("observed"),
            F.lit(list(rule.solutions)).alias("solutions"),
        )

    triggered_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule.fires), to_struct(rule)) for rule in rules))
    )
    recommendations = (
        F.when(~F.col("complete"), F.array(to_struct(UNAVAILABLE)))
        .when(F.size(triggered_rules) == 0, F.array(to_struct(PERFORMING_WELL)))
        .otherwise(triggered_rules)
    )
    return metrics.select("symbol", F.inline(recommendations))


def recent_orders(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return each symbol's latest orders formatted for display, numbered newest first."""
    amount = format_plain_decimal("abs(pnl)", 4)
    return select_exprs(
        get_latest_per_symbol(orders, ORDER_SORT_COLUMNS, limit),
        "symbol",
        "row_no",
        "order_id",
        time_text=format_time_of_day("ts"),
        side_text="IF(side = 'BUY', 'BUY', 'SELL')",
        price_text=f"concat('$', {format_grouped_decimal('price', 2)})",
        confidence_text=f"concat({format_plain_decimal('confidence * 100', 1)}, '%')",
        pnl_text=f"""CASE
            WHEN pnl IS NULL THEN 'Pending OPEN'
            ELSE concat(CASE WHEN pnl > 0 THEN 'Profit $' WHEN pnl < 0 THEN 'Loss $-' ELSE 'Pending $' END, {amount})
        END""",
    )
