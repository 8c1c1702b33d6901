"""Point-in-time lookups of features, prices and predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs
from tickloom.functions.timing import elapsed_ms
from tickloom.operators.asof import asof_join, identity_mapping
from tickloom.operators.feature_store import (
    FEATURE_TTL,
    PRICE_TTL,
    features_as_of,
    lookup_prices,
    lookup_vectors,
    snapshot_vectors,
)
from tickloom.sources.tables import read_table


def serving_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored snapshot to the tick classifier's feature vector, or null if it cannot be parsed."""
    vectors = snapshot_vectors(read_table(spark, data_dir, "feature_snapshots"))
    return vectors.select("snapshot_id", "symbol", "ts", "feature_vector", "defaulted")


def live_feature_lookup(
    spark: SparkSession, data_dir: str, ttl: timedelta = FEATURE_TTL
) -> DataFrame:
    """Look up the online store's feature vector as of each live request."""
    requests = read_table(spark, data_dir, "predict_requests").filter("route = 'live'")
    snapshots = read_table(spark, data_dir, "feature_snapshots")
    return lookup_vectors(requests.select("request_id", "symbol", "ts"), snapshots, ttl)


def point_in_time_features(
    spark: SparkSession, data_dir: str, ttl: timedelta = FEATURE_TTL
) -> DataFrame:
    """Join each executed order to the stored features that were valid at its timestamp."""
    orders = read_table(spark, data_dir, "executed_orders").select(
        "order_id", "symbol", "ts"
    )
    return features_as_of(
        orders,
        read_table(spark, data_dir, "feature_snapshots"),
        ttl,
        entity_id="order_id",
    )


def latest_price_lookup(
    spark: SparkSession, data_dir: str, ttl: timedelta = PRICE_TTL
) -> DataFrame:
    """Look up the symbol's latest unexpired price as of each request."""
    requests = read_table(spark, data_dir, "predict_requests").select(
        "request_id", "symbol", "ts"
    )
    return lookup_prices(requests, read_table(spark, data_dir, "market_ticks"), ttl)


def tick_prediction_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tick to the latest prediction as of its timestamp, with no TTL."""
    ticks = read_table(spark, data_dir, "market_ticks").select(
        "tick_id", "symbol", "ts", "price"
    )
    fields = {
        "_made_at": "ts",
        **identity_mapping(
            "prediction_id", "prediction", "confidence", "model_version"
        ),
    }
    joined = asof_join(
        ticks,
        read_table(spark, data_dir, "prediction_log"),
        "prediction_id",
        fields,
        left_id="tick_id",
    )
    return with_exprs(joined, age_ms=elapsed_ms("_made_at", "ts")).drop("_made_at")
