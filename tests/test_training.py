"""Training jobs fit predictive models without test data leakage and log the results they return.

These tests use few trees because training time scales with the number of passes over the data.
"""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pytest import approx

from tests.support import at, expected, setting
from tickloom.models.boosting import Booster
from tickloom.models.learners import build_assembler, training_rows
from tickloom.models.trees import BoostingParams
from tickloom.plans import serving
from tickloom.session import (
    CONCURRENT_FITS_SETTING,
    get_fit_semaphore,
    run_concurrently,
)
from tickloom.sources.tables import read_table
from tickloom.workspace import stage_and_measure

FAST_BOOSTING = BoostingParams(trees=4, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def examples(data_dir):
    return (
        expected("candle_training_set", data_dir)
        .to_pandas()
        .sort_values(["symbol", "ts"], ignore_index=True)
    )


def table(df, *order):
    return df.orderBy(*order).toArrow().to_pandas()


def get_logged_run(registry):
    """Return the status, version, parameters and metrics of the registry's only run."""
    (run,) = registry.runs().collect()
    return run.status, run.version, dict(run.params), dict(run.metrics)


def assert_trades_match_predictions(trades, price_col):
    """Assert that order sides, positions and PnL are consistent with the predicted probabilities."""
    assert trades.pnl.notna().any()
    for _, symbol_rows in trades.groupby("symbol"):
        position, entry_price = 0, 0
        for row in symbol_rows.itertuples():
            target_position = (
                1 if row.p_up >= 0.55 else -1 if 1 - row.p_up >= 0.55 else position
            )
            should_trade = target_position != position
            fill_price = getattr(row, price_col)
            assert row.side == (
                {1: "BUY", -1: "SELL"}[target_position] if should_trade else None
            )
            assert row.position == {0: "FLAT", 1: "LONG", -1: "SHORT"}[target_position]
            assert row.pnl == approx(
                (
                    0.01 * position * (fill_price - entry_price)
                    if should_trade and entry_price
                    else np.nan
                ),
                nan_ok=True,
            )
            position = target_position
            entry_price = fill_price if should_trade else entry_price


def test_random_forest_is_independent_of_core_count(spark, monkeypatch):
    df = spark.range(90_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y"
    )
    df = df.selectExpr("*", "int(x + y > hash(id, 2) / 1e9) AS target")
    probabilities = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = RandomForestClassifier(numTrees=3, seed=1).fit(
            training_rows(df.repartition(cores), "xy", ["id"])
        )
        scored = forest.transform(build_assembler("xy").transform(df.where("id < 500")))
        probabilities.append(
            [row.probability[1] for row in scored.orderBy("id").collect()]
        )
    assert probabilities[0] == approx(probabilities[1], abs=1e-12)


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (
            serving.score_tick_stream,
            {"trees": 100, "max_depth": 5, "learning_rate": 0.1},
        ),
    ],
)
def test_default_hyperparameters_are_passed_to_estimator(
    spark, data_dir, monkeypatch, job, wanted
):
    def raise_with_params(get_param):
        raise InterruptedError({name: get_param(name) for name in wanted})

    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda forest, _: raise_with_params(forest.getOrDefault),
    )
    monkeypatch.setattr(
        Booster,
        "request",
        lambda booster: raise_with_params(vars(booster.fit.settings).get),
    )
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, str(data_dir))
    assert exc_info.value.args == (wanted,)


def test_nested_fits_respect_concurrency_setting(spark):
    active_fits, active_counts = set(), []

    def fit(name):
        with get_fit_semaphore(spark):
            active_fits.add(name)
            time.sleep(0.05)
            active_counts.append(len(active_fits))
            active_fits.remove(name)

    with setting(spark, CONCURRENT_FITS_SETTING, 2):
        run_concurrently(
            spark,
            lambda fold: run_concurrently(
                spark, fit, [(fold, member) for member in "abc"]
            ),
            range(3),
        )
    assert (len(active_counts), max(active_counts)) == (9, 2)


def test_mllib_model_fitted_on_training_rows_scores_after_observing_metrics(spark):
    examples, _ = stage_and_measure(
        spark.range(40).selectExpr("id", "id % 2 AS x", "id % 2 AS target"), "count(*)"
    )
    forest = RandomForestClassifier(numTrees=1, seed=1).fit(
        training_rows(examples, ["x"], ["id"])
    )
    scored = forest.transform(build_assembler(["x"]).transform(examples))
    assert scored.where("prediction = target").count() == 40
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'training_rows*'").isEmpty()
