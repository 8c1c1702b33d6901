"""Jobs that build labels, dataset splits and training sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs
from tickloom.operators.candle_indicators import IndicatorPeriods
from tickloom.operators.labels import (
    HORIZON,
    SEED,
    add_stratified_split,
    class_balance,
    label_candles,
    label_ticks,
)
from tickloom.operators.training_sets import (
    build_candle_examples,
    get_latest_ticks,
    build_tick_examples,
)
from tickloom.sources.sinks import publish
from tickloom.sources.tables import read_table
from tickloom.workspace import resolve_output_root

log = logging.getLogger(__name__)


def latest_ticks(spark: SparkSession, data_dir: str, count: int = 15_000) -> DataFrame:
    """Return the latest ``count`` archived ticks, numbered chronologically, for quick retraining."""
    ticks = get_latest_ticks(read_table(spark, data_dir, "market_ticks"), count)
    return ticks.select("tick_id", "position", "symbol", "ts", "price", "volume")


def tick_direction_labels(
    spark: SparkSession, data_dir: str, lookahead: int = 1, threshold_pct: float = 0.0
) -> DataFrame:
    """Label each tick by whether the price is up by more than ``threshold_pct`` after ``lookahead`` ticks."""
    return label_ticks(
        read_table(spark, data_dir, "market_ticks"), lookahead, threshold_pct
    )


def tick_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly split labelled ticks 70/15/15, stratified by target."""
    labelled = label_ticks(read_table(spark, data_dir, "market_ticks"))
    return add_stratified_split(labelled.select("tick_id", "target"), seed=seed)


def candle_direction_labels(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    unknown_as_null: bool = False,
) -> DataFrame:
    """Label each candle by whether the close is higher ``horizon`` candles later."""
    return label_candles(
        read_table(spark, data_dir, "candles"), horizon, unknown_as_null
    ).drop("position", "split")


def candle_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's candles 70/10/20 chronologically, so that no test row precedes a training row."""
    labelled = label_candles(read_table(spark, data_dir, "candles"))
    return select_exprs(
        labelled, "symbol", "ts", "position", "split", in_final_fit="split != 'test'"
    )


def label_balance(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Compute the class balance per symbol and chronological split."""
    labelled = label_candles(read_table(spark, data_dir, "candles"), horizon)
    return class_balance(labelled, ("symbol", "split")).withColumnRenamed(
        "row_count", "candle_count"
    )


def tick_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled 11-feature training set for the tick classifier."""
    examples = build_tick_examples(read_table(spark, data_dir, "market_ticks"))
    training_set = publish(
        examples, f"{resolve_output_root(spark, output_dir)}/tick_training_set"
    )
    balance = class_balance(training_set, ()).first()
    log.info(
        "Tick training set: %d rows, %.1f%% rising",
        balance.row_count,
        100 * (balance.up_share or 0),
    )
    return training_set


def candle_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Write the labelled, chronologically split 31-feature training set for the ensemble."""
    examples = build_candle_examples(
        read_table(spark, data_dir, "candles"), horizon, periods
    )
    training_set = publish(
        examples, f"{resolve_output_root(spark, output_dir)}/candle_training_set"
    )
    for row in class_balance(training_set, ("split",)).collect():
        log.info(
            "Candle training set, %s: %d rows, %.1f%% rising",
            row.split,
            row.row_count,
            100 * row.up_share,
        )
    return training_set
