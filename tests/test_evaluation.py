"""Tests for prediction evaluation and latency metrics."""

import random

import pandas as pd
import pytest
from pytest import approx

from tests.support import at, records
from tickloom.plans.monitoring import latency_percentiles


def test_latency_percentiles_are_within_rank_error_tolerance(spark, data_root):
    prediction_log = pd.read_parquet(data_root / "sf0.1" / "prediction_log.parquet")
    latencies_by_day = dict(
        list(prediction_log.groupby(prediction_log.ts.dt.date).latency_ms)
    )
    rows = records(latency_percentiles(spark, str(data_root / "sf0.1")), "day")
    assert [row["day"] for row in rows] == list(latencies_by_day)
    for row, latencies in zip(rows, latencies_by_day.values()):
        expected_stats = [
            len(latencies),
            latencies.mean(),
            latencies.max(),
            (latencies < 10).mean(),
        ]
        assert [
            row[name]
            for name in (
                "predictions_count",
                "avg_latency_ms",
                "max_latency_ms",
                "share_under_10ms",
            )
        ] == approx(expected_stats)
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted(latencies), start=1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 1 + len(latencies) / 1000
            )
