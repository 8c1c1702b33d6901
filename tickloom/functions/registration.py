"""Register the library's scalar expressions as SQL UDFs. Spark inlines them into the plan, so they run no Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.functions import display, numeric, timing

# Function name -> (parameters, return type, body).
FUNCTIONS = {
    "safe_divide": (
        "numerator DOUBLE, denominator DOUBLE, fallback DOUBLE DEFAULT 0",
        "DOUBLE",
        f"IF({numeric.is_finite('try_divide(numerator, denominator)')}, try_divide(numerator, denominator), fallback)",
    ),
    "finite_or_zero": ("value DOUBLE", "DOUBLE", numeric.finite("value")),
    "percent_change": (
        "value DOUBLE, base DOUBLE",
        "DOUBLE",
        numeric.percent_change("value", "base"),
    ),
    "true_range": (
        "high DOUBLE, low DOUBLE, previous DOUBLE",
        "DOUBLE",
        numeric.true_range("high", "low", "previous"),
    ),
    "utc_day": ("ts TIMESTAMP", "DATE", timing.utc_day("ts")),
    "utc_hour": ("ts TIMESTAMP", "INT", timing.utc_hour("ts")),
    "utc_weekday": ("ts TIMESTAMP", "INT", timing.utc_weekday("ts")),
    "elapsed_ms": (
        "earlier TIMESTAMP, later TIMESTAMP",
        "DOUBLE",
        timing.elapsed_ms("earlier", "later"),
    ),
    "timeframe_ms": ("timeframe STRING", "BIGINT", timing.timeframe_ms("timeframe")),
    "bar_start": (
        "ts TIMESTAMP, timeframe STRING",
        "TIMESTAMP",
        timing.floor_time("ts", f"1000 * {timing.timeframe_ms('timeframe')}"),
    ),
    "confidence_band": (
        "confidence DOUBLE",
        "STRING",
        display.confidence_band("confidence"),
    ),
    "latency_status": (
        "latency_ms DOUBLE",
        "STRING",
        display.latency_status("latency_ms"),
    ),
}


def register_functions(spark: SparkSession, prefix: str = "") -> None:
    """Register all ``FUNCTIONS`` as temporary SQL functions in this session, prepending ``prefix`` to each name."""
    for name, (params, return_type, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}({params}) RETURNS {return_type} RETURN {body}"
        )
