"""Tests for the trading strategy, its performance statistics and the dashboard recommendations."""

import random
from itertools import accumulate

import pytest
from pytest import approx

from tests.support import at, frame, records
from tickloom.operators.dashboard import key_figures, build_recommendations
from tickloom.operators.performance import risk_summary


def orders(spark, pnls_by_symbol):
    rows = [
        {"symbol": symbol, "pnl": pnl}
        for symbol, pnls in pnls_by_symbol.items()
        for pnl in pnls
    ]
    return frame(
        spark,
        "executed_orders",
        [row | {"order_id": n, "ts": at(0)} for n, row in enumerate(rows)],
    )


def test_undefined_risk_ratios_are_null(spark):
    orders_df = orders(
        spark,
        {"even": [0.1] * 7, "mixed": [None, 100.0, -50.0], "opening only": [None]},
    )
    even, mixed = records(risk_summary(orders_df, capital=100), "symbol")
    assert (even["profit_factor"], even["sharpe_ratio"], even["max_drawdown"]) == (
        None,
        None,
        0,
    )
    assert (mixed["profit_factor"], mixed["max_drawdown_pct"]) == (2, 25)
    assert mixed["sharpe_ratio"] == approx(25 / (150 / 2**0.5))


def test_recommendations_are_based_on_published_kpis(spark):
    pnls = {
        "fine": [1.0, -0.10004],
        "no predictions": [-5.0],
        "opening only": [None],
        "five trades": [0.01, -0.01, 0.01, -0.01, -0.01],
        "troubled": [1.0, -1.0, -1.0, 0.0, 1.0, -1.0],
    }
    serving_metrics = {
        symbol: (0.55, 50.004)
        for symbol in ("fine", "no orders", "opening only", "five trades")
    }
    predictions = [
        {
            "prediction_id": 1,
            "ts": at(0),
            "symbol": symbol,
            "prediction": "UP",
            "confidence": confidence,
            "latency_ms": latency_ms,
        }
        for symbol, (confidence, latency_ms) in (
            serving_metrics | {"troubled": (0.54, 50.006)}
        ).items()
    ]
    recommendations = records(
        build_recommendations(
            key_figures(
                orders(spark, pnls), frame(spark, "prediction_log", predictions)
            )
        )
    )
    assert {
        (row["symbol"], row["rule"]): (row["priority"], row["observed"])
        for row in recommendations
    } == {
        ("fine", "performing_well"): ("LOW", None),
        ("no orders", "unavailable"): ("HIGH", None),
        ("no predictions", "unavailable"): ("HIGH", None),
        ("opening only", "low_win_rate"): ("HIGH", 0),
        ("five trades", "low_win_rate"): ("HIGH", 40),
        ("troubled", "low_win_rate"): ("HIGH", approx(100 / 3)),
        ("troubled", "low_confidence"): ("MEDIUM", 0.54),
        ("troubled", "high_drawdown"): ("HIGH", 2),
        ("troubled", "high_latency"): ("MEDIUM", 50.006),
        ("troubled", "low_profit_factor"): ("MEDIUM", 0.5),
    }
    assert all(row["solutions"] for row in recommendations)
