"""Daily profiles of stored features for detecting missing, invalid and drifting model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import select_exprs, aggregate_by
from tickloom.operators.feature_store import STORED_FEATURES
from tickloom.sources.snapshot_archive import to_finite_number
from tickloom.sources.tables import create_local_df
from tickloom.workspace import stage

_STATISTICS = {
    "min_value": "min",
    "max_value": "max",
    "mean_value": "avg",
    "stddev_value": "stddev_pop",
}


def profile_features(
    snapshots: DataFrame, declared: Sequence[str] = STORED_FEATURES
) -> DataFrame:
    """Count numeric, null, absent and other values per ``day`` and feature, and summarize the numeric ones.

    The ``features`` column is a variant object. Profiles cover the declared features and any other key in any snapshot.
    """
    spark = snapshots.sparkSession
    exploded_df = snapshots.selectExpr(
        "day", "explode(CAST(features AS map<string, variant>)) AS (feature, value)"
    )
    stats_df = aggregate_by(
        exploded_df.withColumn("number", to_finite_number(F.col("value"))),
        ["day", "feature"],
        present="count(*)",
        numeric_count="count(number)",
        null_count="count_if(value IS NULL OR is_variant_null(value))",
        **{name: f"{agg_func}(number)" for name, agg_func in _STATISTICS.items()},
    )
    stats_df = stage(stats_df)
    declared_df = create_local_df(
        spark, "feature string", [{"feature": name} for name in declared]
    )
    features_df = (
        stats_df.select("feature")
        .union(declared_df)
        .distinct()
        .withColumn("declared", F.col("feature").isin(*declared))
    )
    # Only one row per calendar day is collected to the driver.
    daily_counts = snapshots.groupBy("day").count().collect()
    day_structs = [
        F.struct(F.lit(day), F.lit(count).cast("long")) for day, count in daily_counts
    ]
    days_array = F.array(*day_structs).cast(
        "array<struct<day: date, snapshots: bigint>>"
    )
    profile_df = features_df.select("*", F.inline(days_array)).join(
        stats_df, ["day", "feature"], "left"
    )
    return select_exprs(
        profile_df.fillna(0, ["present", "numeric_count", "null_count"]),
        *("day", "feature", "declared", "snapshots", "numeric_count", "null_count"),
        absent_count="snapshots - present",
        other_count="present - numeric_count - null_count",
        **{name: name for name in _STATISTICS},
    )
