"""Indicators work on any column and period, alone or cut into blocks, and scalar formulas work in SQL."""

import math
import random
import statistics
from datetime import date

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pytest import approx

from tests.support import at, override_block_size, frame, get_query_plan, records
from tickloom.functions.indicators import Line, atr, bollinger, ema, macd, roc, rsi, sma
from tickloom.functions.registration import FUNCTIONS, register_functions
from tickloom.operators.studies import with_indicators

SCHEMA = "desk string, step int, `net flow` int, other double"


def reference_ema(values, span):
    average = values[0]
    for value in values:
        average += (value - average) * 2 / (span + 1)
    return average


def reference_indicators(values, period):
    window = values[-period:]
    changes = [0, *(b - a for a, b in zip(values, values[1:]))][-period:]
    rises = sum(max(change, 0) for change in changes)
    falls = sum(max(-change, 0) for change in changes)
    mean = statistics.fmean(window)
    band = 1.5 * statistics.stdev(window) if len(window) > 1 else None
    base = values[-period - 1] if len(values) > period else 0
    return {
        "sma": mean,
        "ema": reference_ema(values, period),
        "macd": reference_ema(values, 2) - reference_ema(values, period),
        "rsi": 100 - 100 / (1 + (rises / falls if falls else 100)),
        "roc": 100 * (values[-1] - base) / base if base else 0,
        "atr": statistics.fmean(map(abs, changes)),
        "upper": 0 if band is None else mean + band,
        "lower": 0 if band is None else mean - band,
        "width": 200 * band / mean if band and mean else 0,
        "position": (values[-1] - mean + band) / (2 * band) if band else 0.5,
    }


@pytest.mark.parametrize(
    ("period", "block_rows"), [(1, None), (3, None), (3, 100), (45, None)]
)
def test_indicators_of_an_expression_match_plain_python(spark, period, block_rows):
    draw = random.Random(period)
    series = {
        "long": [draw.randint(-50, 900) for _ in range(600)] + [7] * 60 + [0] * 50,
        "single": [3],
        None: [1, 2],
    }
    rows = [
        {"desk": desk, "step": n, "net flow": flow}
        for desk in series
        for n, flow in enumerate(series[desk])
    ]
    value = 2 * F.col("net flow")

    def build(line):
        single = {
            indicator.__name__: indicator(value, period, line)
            for indicator in (sma, ema, rsi, roc)
        }
        others = {
            "macd": macd(value, 2, period, line),
            "atr": atr(value, value, value, period, line),
        }
        return (
            single | others | bollinger(value, period, line, deviations=1.5)._asdict()
        )

    table = frame(spark, SCHEMA, rows)
    with override_block_size(spark, block_rows):
        if block_rows:
            found = with_indicators(table, build, "desk", ["step"])
        else:
            found = table.withColumns(build(Line("desk", "step")))
    assert (
        found.columns[:4] == table.columns
        and len(found.columns) == 14
        and "Python" not in get_query_plan(found)
    )
    found = records(found)
    assert len(found) == len(rows)
    for row in found:
        wanted = reference_indicators(
            [2 * v for v in series[row["desk"]][: row["step"] + 1]], period
        )
        assert {name: row[name] for name in wanted} == approx(wanted, abs=1e-9)


def test_a_slow_average_is_exact_across_blocks_that_a_small_sample_has_cut(spark):
    rows = spark.range(60_000).selectExpr(
        "'hot' AS symbol", "id AS ts", "hash(id) / 1e6 + id AS price"
    )
    with override_block_size(spark, 10_000):
        found = with_indicators(rows, lambda line: {"ema": ema("price", 500, line)})
    assert "_block" in get_query_plan(found)
    found = found.orderBy("ts").toPandas()
    assert (
        found.ema - found.price.ewm(span=500, adjust=False).mean()
    ).abs().max() < 1e-8


def test_a_null_counts_as_no_change_and_a_period_must_be_positive(spark):
    table = frame(
        spark,
        SCHEMA,
        [{"desk": "a", "step": n, "other": v} for n, v in enumerate([4, None, 8])],
    )
    line = Line("desk", "step")
    assert table.select(sma("other", 3, line), ema("other", 3, line)).collect() == [
        (4, 4),
        (4, None),
        (6, 6),
    ]
    for indicator in (sma, ema, rsi, roc, bollinger):
        with pytest.raises(ValueError, match="at least 1"):
            indicator("other", 0, line)


def test_scalar_formulas_can_be_called_from_sql(spark):
    register_functions(spark, prefix="market_")
    calls = {
        "safe_divide(price, 0)": 0,
        "safe_divide(broken, 2, fallback => 7)": 7,
        "finite_or_zero(broken)": 0,
        "percent_change(price, 8)": 25,
        "true_range(price, 9, 4)": 6,
        "utc_day(ts)": date(2025, 3, 1),
        "utc_hour(ts)": 23,
        "utc_weekday(ts)": 5,
        "elapsed_ms(ts, ts + INTERVAL 2 SECONDS)": 2000,
        "timeframe_ms('1h')": 3_600_000,
        "bar_start(ts, '15m')": at(-300),
        "confidence_band(0.55D)": "Moderate",
        "latency_status(price)": "Fair",
    }
    assert {call.split("(")[0] for call in calls} == set(FUNCTIONS)
    row = frame(
        spark,
        "ts timestamp, price double, broken double",
        [{"ts": at(0), "price": 10, "broken": math.nan}],
    )
    assert records(
        row.selectExpr(*(f"market_{call} AS `{call}`" for call in calls))
    ) == [calls]


def test_more_rows_make_more_tasks_instead_of_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    rows = spark.range(2_000_000).selectExpr(
        "id % 1000 AS desk", "id AS step", "id % 7 AS other"
    )
    computed = with_indicators(
        rows, lambda line: {"sma": sma("other", 3, line)}, "desk", ["step"]
    )
    assert (
        max(
            count
            for _, count in computed.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200_000
    )
