"""Service health metrics: histograms, counter increases, latency and traffic by model version.

All samples of a time series share the same tags, so each distinct tags string is parsed once rather than per sample.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.json_values import JsonObject, as_string
from tickloom.functions.numeric import double, finite, is_finite
from tickloom.functions.timing import HOUR, floor_time, utc_day
from tickloom.operators.asof import newest
from tickloom.operators.series import Series
from tickloom.workspace import stage, stage_and_measure

HISTOGRAM_METRICS = (
    "calculation_latency_seconds",
    "prediction_latency_seconds",
    "prediction_confidence",
    "buffer_size",
)
COUNTER_METRICS = ("messages_processed_total", "prediction_count")
# Standard upper bounds for latency histogram buckets, in seconds.
BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
    math.inf,
)
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


class TimedResult(NamedTuple):
    """A staged DataFrame with its row count, mean compute time per row (``latency_ms``) and observed metrics."""

    rows: DataFrame
    row_count: int
    latency_ms: float
    measures: tuple


def timed(rows: DataFrame, *aggregates: str) -> TimedResult:
    """Stage ``rows`` and time the computation, observing the row count and any ``aggregates`` in the same pass."""
    start_time = time.perf_counter()
    staged_df, (row_count, *observed_metrics) = stage_and_measure(
        rows, "count(*)", *aggregates
    )
    latency_ms = 1000 * (time.perf_counter() - start_time) / max(row_count, 1)
    return TimedResult(
        with_exprs(staged_df, latency_ms=double(latency_ms)),
        row_count,
        latency_ms,
        tuple(observed_metrics),
    )


def build_service_metrics(
    rows: DataFrame, service: str, **metric_exprs: str
) -> DataFrame:
    """Unpivot the metric expressions into ``performance_metrics`` rows, with one instance per service and symbol."""
    tags_expr = f"to_json(named_struct('service', '{service}', 'instance', concat('{service}:', symbol), 'symbol', symbol))"
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in metric_exprs.items()
    )
    tagged_df = select_exprs(rows, "*", tags=tags_expr)
    return tagged_df.selectExpr(
        "ts",
        f"stack({len(metric_exprs)}, {stack_args}) AS (metric_name, metric_value)",
        "tags",
    )


def hourly_activity(metrics: DataFrame) -> DataFrame:
    """Aggregate calculator and scorer metrics by symbol tag and UTC hour."""
    tags = JsonObject("tags", ["symbol"])
    by_tags_df = aggregate_by(
        with_exprs(metrics, hour_start=floor_time("ts", HOUR)),
        ["tags", "metric_name", "hour_start"],
        timed=f"count_if(metric_value > 0 AND {is_finite('metric_value')})",
        highest="max(metric_value)",
        total="sum(metric_value)",
        readings="count(metric_value)",
    )

    def agg_metric(name: str, agg_expr: str) -> str:
        return f"{agg_expr} FILTER (WHERE metric_name = '{name}')"

    def avg_metric(name: str) -> str:
        return f"try_divide({agg_metric(name, 'sum(total)')}, {agg_metric(name, 'sum(readings)')})"

    return aggregate_by(
        with_exprs(tags.parse(by_tags_df), symbol=as_string(tags["symbol"])),
        ["symbol", "hour_start"],
        timed_calculations=f"coalesce({agg_metric('calculation_latency_seconds', 'sum(timed)')}, 0)",
        messages_processed_total=f"bigint({agg_metric('messages_processed_total', 'max(highest)')})",
        avg_buffer_size=avg_metric("buffer_size"),
        timed_predictions=f"coalesce({agg_metric('prediction_latency_seconds', 'sum(timed)')}, 0)",
        prediction_count=f"bigint({agg_metric('prediction_count', 'max(highest)')})",
        avg_confidence=avg_metric("prediction_confidence"),
    )


def compute_histograms(
    metrics: DataFrame,
    metric_names: Sequence[str] = HISTOGRAM_METRICS,
    bounds: Sequence[float] = BUCKET_BOUNDS,
) -> DataFrame:
    """Compute cumulative bucket counts and the sum of finite values per metric and service, ignoring NaN."""
    tags = JsonObject("tags", ["service"])
    valid_df = metrics.filter(F.col("metric_name").isin(*metric_names)).filter(
        "NOT isnan(metric_value)"
    )
    count_exprs = {
        f"_count_{i}": f"count_if(metric_value <= {double(bound)})"
        for i, bound in enumerate(bounds)
    }
    by_tags_df = aggregate_by(
        valid_df,
        ["metric_name", "tags"],
        **count_exprs,
        value_sum=f"sum({finite('metric_value')})",
    )
    bucket_structs = ", ".join(
        f"named_struct('upper_bound', {double(bound)}, 'cumulative_count', sum({count_col}))"
        for bound, count_col in zip(bounds, count_exprs)
    )
    return aggregate_by(
        with_exprs(
            tags.parse(by_tags_df),
            service=f"coalesce({as_string(tags['service'])}, 'unknown')",
        ),
        ["metric_name", "service"],
        buckets=f"array({bucket_structs})",
        value_sum="sum(value_sum)",
    ).selectExpr("metric_name", "service", "inline(buckets)", "value_sum")


def hourly_increase(
    metrics: DataFrame, metric_names: Sequence[str] = COUNTER_METRICS
) -> DataFrame:
    """Compute the hourly increase of cumulative counters. A decrease is treated as a counter reset to 0."""
    tags = JsonObject("tags", ["instance"])
    counters_df = metrics.filter(F.col("metric_name").isin(*metric_names)).filter(
        is_finite("metric_value")
    )
    instances_df = select_exprs(
        tags.parse(counters_df.select("tags").distinct()),
        "tags",
        instance=as_string(tags["instance"]),
    )
    # Staging gives the lookup table a known size, so Spark broadcasts it if small and otherwise splits skewed join keys.
    instances_df = stage(instances_df.filter("instance IS NOT NULL"))
    samples_df = counters_df.join(instances_df, "tags").select(
        "metric_name", "ts", "metric_value", "instance"
    )
    # Deduplicate before the window: duplicates add nothing to the increase and cannot be split across blocks.
    samples_df = with_exprs(
        samples_df.distinct(), counter="to_json(array(metric_name, instance))"
    )
    series, samples_df = Series.plan_derived(
        samples_df, metrics, ("ts", "metric_value"), "counter", before=1
    )
    deltas_df = series.trim(
        with_exprs(
            series.spread(samples_df),
            _step=f"metric_value - lag(metric_value) {series.in_order}",
        )
    )
    return aggregate_by(
        with_exprs(deltas_df, hour_start=floor_time("ts", HOUR)),
        ["metric_name", "hour_start"],
        increase="sum(IF(_step < 0, metric_value, coalesce(_step, 0)))",
        restarts="count_if(_step < 0)",
        instance_count="count(DISTINCT instance)",
    )


def daily_latency(predictions: DataFrame) -> DataFrame:
    """Summarize prediction latency per UTC day. Percentiles use a mergeable sketch; other statistics are exact."""
    daily_df = aggregate_by(
        with_exprs(predictions, day=utc_day("ts")),
        ["day"],
        predictions_count="count(*)",
        avg_latency_ms="avg(latency_ms)",
        max_latency_ms="max(latency_ms)",
        share_under_10ms="avg(int(latency_ms < 10))",
        _at=f"percentile_approx(latency_ms, array(0.5D, 0.95D, 0.99D), {PERCENTILE_ACCURACY})",
    )
    return with_exprs(daily_df, p50_ms="_at[0]", p95_ms="_at[1]", p99_ms="_at[2]").drop(
        "_at"
    )


def traffic_by_version(
    predictions: DataFrame, runs: DataFrame, model_name: str
) -> DataFrame:
    """Aggregate serving metrics per logged model version and join the training run that registered it, if any."""
    traffic_df = aggregate_by(
        predictions,
        ["model_version"],
        predictions_count="count(*)",
        symbol_count="count(DISTINCT symbol)",
        avg_latency_ms="avg(latency_ms)",
        avg_confidence="avg(confidence)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    registered_df = runs.filter(F.col("model_name") == model_name).filter(
        "version IS NOT NULL"
    )
    versions_df = select_exprs(
        newest(
            registered_df.drop("params"),
            ("started_at", "run_id"),
            ("model_name", "version"),
        ),
        "run_id",
        model_version="string(version)",
        offline_roc_auc="try_element_at(filter(metrics, metric -> metric.name = 'roc_auc'), -1).value",
        is_latest="version = max(version) OVER (PARTITION BY model_name)",
    )
    return traffic_df.join(versions_df, "model_version", "left").fillna(
        False, ["is_latest"]
    )
