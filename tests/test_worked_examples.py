"""Tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

import math

import pytest
from pytest import approx

from tests.support import at, append_input_file, records
from tickloom.catalog import JOBS

MIDNIGHT = 600


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *sort_cols, **tables):
        for table, rows in tables.items():
            append_input_file(tmp_path, table, rows)
        return [
            tuple(row.values())
            for row in records(JOBS[job](spark, str(tmp_path)), *sort_cols)
        ]

    return run_job


def make_metric_rows(name, tags, *values, every=0):
    return [
        {
            "ts": at(MIDNIGHT + n * every),
            "metric_name": name,
            "metric_value": value,
            "tags": tags,
        }
        for n, value in enumerate(values)
    ]


def test_histogram_buckets_are_cumulative_with_inclusive_upper_bounds(run):
    rows = make_metric_rows(
        "buffer_size", '{"service": "a"}', 0.005, 0.3, 0.3, 50, math.inf, math.nan
    )
    rows += make_metric_rows("buffer_size", '{"service": 1}', 1) + make_metric_rows(
        "other", None, 1
    )
    actual = run(
        "metric_histograms", "service", "upper_bound", performance_metrics=rows
    )
    assert [row[3] for row in actual] == [1] * 7 + [3] * 7 + [5] + [0] * 9 + [1] * 6
    assert (actual[14], actual[15]) == (
        ("buffer_size", "a", math.inf, 5, approx(50.605)),
        ("buffer_size", "unknown", 0.005, 0, 1),
    )


def test_counter_increase_counts_from_zero_after_reset(run):
    rows = make_metric_rows(
        "prediction_count", '{"instance": "a"}', 100, 130, 7, 12, every=1500
    )
    rows += make_metric_rows(
        "prediction_count", '{"instance": "b"}', 5, 5
    ) + make_metric_rows("prediction_count", "{}", 1, 900)
    assert run("counter_hourly_increase", "hour_start", performance_metrics=rows) == [
        ("prediction_count", at(MIDNIGHT), 30 + 7, 1, 2),
        ("prediction_count", at(MIDNIGHT + 3600), 5, 0, 1),
    ]


def prediction(prediction_id, second, direction=1, **overrides):
    defaults = {
        "symbol": "A",
        "confidence": 0.6,
        "latency_ms": 2.0,
        "model_version": "9",
    }
    return (
        {"prediction_id": prediction_id, "ts": at(second), "direction": direction}
        | defaults
        | overrides
    )


def test_model_versions_join_numerically_and_use_last_logged_score(run):
    scores = [{"name": "roc_auc", "value": 0.5}, {"name": "roc_auc", "value": 0.7}]
    runs = [
        {
            "run_id": "old",
            "started_at": at(0),
            "model_name": "tick_classifier",
            "version": 9,
            "metrics": scores,
        },
        {
            "run_id": "new",
            "started_at": at(1),
            "model_name": "tick_classifier",
            "version": 10,
        },
        {
            "run_id": "other",
            "started_at": at(2),
            "model_name": "candle_ensemble",
            "version": 11,
        },
    ]
    predictions = [
        prediction(1, 0),
        prediction(2, 5, symbol="B", confidence=0.8, latency_ms=4.0),
    ]
    predictions += [
        prediction(3, 6, model_version="10"),
        prediction(4, 7, model_version="11"),
    ]
    assert run(
        "model_version_summary",
        "model_version",
        prediction_log=predictions,
        model_runs=runs,
    ) == [
        ("10", 1, 1, 2, 0.6, at(6), at(6), "new", None, True),
        ("11", 1, 1, 2, 0.6, at(7), at(7), None, None, False),
        ("9", 2, 2, 3, approx(0.7), at(0), at(5), "old", 0.7, False),
    ]


def test_metrics_view_excludes_data_after_latest_prediction(run):
    prices = {0: 10.0, 100: 11.0, 5000: 12.0, 6000: 9.0}
    ticks = [
        {"tick_id": second, "ts": at(second), "symbol": "A", "price": price}
        for second, price in prices.items()
    ]
    predictions = [
        prediction(1, 50),
        prediction(2, 4000),
        prediction(3, 5500, confidence=0.9),
    ]
    pnls = {10: None, 20: 3.0, 30: -1.0, 5501: 100.0}
    orders = [
        {"order_id": second, "ts": at(second), "symbol": "A", "pnl": pnl}
        for second, pnl in pnls.items()
    ]
    (row,) = run(
        "model_metrics_view",
        market_ticks=ticks,
        prediction_log=predictions,
        executed_orders=orders,
    )
    assert row[:3] == ("A", at(5500), at(5500 + 86_400))
    assert row[3:] == approx(
        (1, 0.9, 2, 1 / 2, 2 / 3, 3, 2, 50, 3, 1 / math.sqrt(8), 1, 2, 2)
    )


def make_page(page_id, *minutes, timeframe="1m", **overrides):
    body = str(
        [[int(at(60 * minute).timestamp() * 1000), 1, 2, 3, 4, 5] for minute in minutes]
    )
    return {
        "page_id": page_id,
        "symbol": "A",
        "timeframe": timeframe,
        "http_status": 200,
        "body": body,
    } | overrides


PAGES = [
    make_page(1, 0, 1, 4),
    make_page(2, 4, 5, 9),
    make_page(3, 0, 30, timeframe="30m"),
    make_page(4, 99, http_status=429),
]
PAGES += [make_page(5, body="[[1, 2"), make_page(6, body="[[1, 2]]")]


def test_fetch_cursor_resumes_one_interval_after_last_valid_candle(run, caplog):
    assert run("candle_fetch_cursor", "timeframe", kline_pages=PAGES) == [
        ("A", "1m", 60_000, 5, at(0), at(9 * 60), at(10 * 60), 2),
        ("A", "30m", 900_000, 2, at(0), at(30 * 60), at(45 * 60), 1),
    ]
    assert "Skipped 1 pages because the request did not succeed" in caplog.text


def test_failed_pages_are_listed_with_their_reasons(run):
    assert run("failed_kline_pages", "page_id", kline_pages=PAGES) == [
        (4, "A", "1m", 429, "the request did not succeed"),
        (5, "A", "1m", 200, "the body is not a JSON array of arrays"),
        (6, "A", "1m", 200, "a candle is unreadable"),
    ]


def test_candle_rollup_windows_align_to_midnight(run):
    columns = ("open", "high", "low", "close", "volume")
    values = {
        -15: (1, 2, 0.5, 1.5, 10),
        0: (2, 9, 2, 3, 1),
        45: (3, 4, 1, 4, 2),
        60: (5, 6, 5, 6, 4),
    }
    rows = [
        {"symbol": "A", "ts": at(MIDNIGHT + 60 * n), **dict(zip(columns, row))}
        for n, row in values.items()
    ]
    assert [
        row[1:] for row in run("candle_rollup", "timeframe", "ts", candles=rows)
    ] == [
        ("1d", at(MIDNIGHT - 86_400), *values[-15], 1),
        ("1d", at(MIDNIGHT), 2, 9, 1, 6, 7, 3),
        ("1h", at(MIDNIGHT - 3600), *values[-15], 1),
        ("1h", at(MIDNIGHT), 2, 9, 1, 4, 3, 2),
        ("1h", at(MIDNIGHT + 3600), *values[60], 1),
        ("4h", at(MIDNIGHT - 4 * 3600), *values[-15], 1),
        ("4h", at(MIDNIGHT), 2, 9, 1, 6, 7, 3),
    ]


def test_training_set_logs_row_count_and_class_balance(run, caplog):
    ticks = [
        {"tick_id": n, "ts": at(n), "symbol": "A", "price": 1.0 + n} for n in range(34)
    ]
    with caplog.at_level("INFO", "tickloom"):
        assert [
            row[-1] for row in run("tick_training_set", "ts", market_ticks=ticks)
        ] == [1, 1, 1, 0]
    assert "Tick training set: 4 rows, 75.0% rising" in caplog.text
