"""Metric reports parse each distinct tag string once and group equivalent tags together. All tags are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, records
from tickloom.functions.json_values import JsonObject
from tickloom.operators.monitoring import (
    compute_histograms,
    hourly_activity,
    hourly_increase,
)

TAGS = [
    '{"service": "scorer", "instance": "one", "symbol": "A"}',
    '{"symbol":"A","instance":"one","service":"scorer"}',
    '{"service": "cut off',
    None,
]
METRIC_NAMES = ("prediction_count", "prediction_confidence")


@pytest.fixture
def metrics(spark):
    """Build two metrics rising from 0 to 99. The first 90 samples share a tag string; the next 8 use an equivalent one."""
    tags = [text for text, count in zip(TAGS, (90, 8, 1, 1)) for _ in range(count)]
    samples = [
        {"ts": at(n), "metric_value": float(n), "tags": text}
        for n, text in enumerate(tags)
    ]
    return frame(
        spark,
        "performance_metrics",
        [row | {"metric_name": name} for row in samples for name in METRIC_NAMES],
    )


@pytest.fixture
def parsed(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    parse = JsonObject.parse
    counting_udf = F.udf(lambda text: parse_count.add(1) or text)
    monkeypatch.setattr(
        JsonObject,
        "parse",
        lambda self, df: parse(self, df.withColumn("tags", counting_udf("tags"))),
    )
    return parse_count


def test_hourly_activity_weights_samples_equally(metrics, parsed):
    columns = (
        "prediction_count",
        "avg_confidence",
        "timed_predictions",
        "avg_buffer_size",
    )
    activity_by_symbol = {
        row["symbol"]: [row[name] for name in columns]
        for row in records(hourly_activity(metrics))
    }
    assert activity_by_symbol == {"A": [97, 48.5, 0, None], None: [99, 98.5, 0, None]}
    assert parsed.value == len(TAGS) * len(METRIC_NAMES)


def test_histograms_aggregate_by_service_across_tag_strings(metrics, parsed):
    buckets = records(
        compute_histograms(metrics, bounds=(94, math.inf)).drop("metric_name")
    )
    assert sorted(tuple(row.values()) for row in buckets) == [
        ("scorer", 94, 95, 4753),
        ("scorer", math.inf, 98, 4753),
        ("unknown", 94, 0, 197),
        ("unknown", math.inf, 2, 197),
    ]
    assert parsed.value == len(TAGS)


def test_counter_treats_equivalent_tags_as_one_series(metrics, parsed):
    (hour,) = records(hourly_increase(metrics))
    assert (hour["increase"], hour["restarts"], hour["instance_count"]) == (97, 0, 1)
    assert parsed.value == len(TAGS)
