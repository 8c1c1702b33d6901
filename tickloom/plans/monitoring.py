"""Prediction quality and service health reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs
from tickloom.models.registry import TICK_CLASSIFIER
from tickloom.operators.asof import newest
from tickloom.operators.evaluation import (
    accuracy_by_band,
    add_outcomes,
    confusion_metrics,
    model_metrics,
    roc_auc,
    trailing_accuracy,
)
from tickloom.operators.monitoring import (
    daily_latency,
    compute_histograms,
    hourly_increase,
    traffic_by_version,
)
from tickloom.sources.tables import read_table
from tickloom.streaming.tables import KeyedTable
from tickloom.workspace import resolve_output_root, scratch_scope


def _read_predictions_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "market_ticks"
    )


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model version against actual price moves."""
    return confusion_metrics(
        add_outcomes(*_read_predictions_and_ticks(spark, data_dir)), ["model_version"]
    )


def prediction_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    predictions, ticks = _read_predictions_and_ticks(spark, data_dir)
    scored = with_exprs(
        add_outcomes(predictions, ticks),
        p_up="IF(direction = 1, confidence, 1 - confidence)",
    )
    return roc_auc(scored, "model_version", size_like=predictions)


def confidence_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model version and confidence band."""
    return accuracy_by_band(add_outcomes(*_read_predictions_and_ticks(spark, data_dir)))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour accuracy per symbol as of each prediction."""
    return trailing_accuracy(*_read_predictions_and_ticks(spark, data_dir))


def model_metrics_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest prediction, recent accuracy and trading results into a materialized view."""
    with scratch_scope():
        metrics = model_metrics(
            *_read_predictions_and_ticks(spark, data_dir),
            read_table(spark, data_dir, "executed_orders"),
        )
        view = KeyedTable(
            spark,
            f"{resolve_output_root(spark, output_dir)}/model_metrics",
            metrics.schema.toDDL(),
        )
        view.upsert(
            metrics, view.next_batch(), partial(newest, order=["as_of", "is_new"])
        )
    return view.read()


def model_version_summary(
    spark: SparkSession, data_dir: str, model_name: str = TICK_CLASSIFIER
) -> DataFrame:
    """Join per-version serving metrics to the model registry to identify traffic on outdated or unknown versions."""
    predictions = read_table(spark, data_dir, "prediction_log")
    return traffic_by_version(
        predictions, read_table(spark, data_dir, "model_runs"), model_name
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily prediction latency percentiles against the 10 ms target."""
    return daily_latency(read_table(spark, data_dir, "prediction_log"))


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of latency, confidence and buffer size per service."""
    return compute_histograms(read_table(spark, data_dir, "performance_metrics"))


def counter_hourly_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly increase in message and prediction counters, accounting for resets on restart."""
    return hourly_increase(read_table(spark, data_dir, "performance_metrics"))
