"""Tests for labels, train/validation/test splits and cross-validation folds."""

import math

import pytest

from tests.support import (
    assert_tables_equal,
    at,
    override_block_size,
    expected,
    frame,
    records,
)
from tickloom.operators.labels import (
    add_folds,
    add_stratified_split,
    label_candles,
    label_ticks,
)
from tickloom.operators.training_sets import get_latest_ticks
from tickloom.plans.datasets import tick_stratified_split


def test_lookahead_and_threshold_are_configurable(spark):
    prices = [100.0, 0.0, 101.0, 5.0, 103.0, 5.0]
    ticks_df = frame(
        spark,
        "market_ticks",
        [
            {"tick_id": n, "ts": at(0), "symbol": "A", "price": p}
            for n, p in enumerate(prices)
        ],
    )
    rows = records(label_ticks(ticks_df, lookahead=2, threshold_pct=1), "tick_id")
    assert [row["target"] for row in rows] == [0, 1, 1, 0, 0, 0]
    assert [row["change_pct"] is None for row in rows] == [
        False,
        True,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(("unknown_as_null", "tail"), [(False, 0), (True, None)])
def test_candles_without_lookahead_are_labelled_zero_or_null(
    spark, unknown_as_null, tail
):
    rows = [{"symbol": "A", "ts": at(n), "close": float(n)} for n in range(10)] + [
        {"symbol": "B", "ts": at(0), "close": 1.0}
    ]
    labelled = records(
        label_candles(frame(spark, "candles", rows), 2, unknown_as_null), "symbol", "ts"
    )
    assert [row["target"] for row in labelled] == [1] * 8 + [tail] * 3
    assert [row["split"] for row in labelled] == ["train"] * 7 + ["val"] + ["test"] * 3


def test_stratified_split_preserves_proportions_per_class_and_day(spark, data_root):
    data_dir = data_root / "sf0.01"
    split_df = tick_stratified_split(spark, str(data_dir))
    labels = expected("tick_direction_labels", data_dir).to_pandas()
    joined = split_df.toArrow().to_pandas().merge(labels, on=["tick_id", "target"])
    assert len(joined) == len(labels)
    for _, group in [*joined.groupby("target"), *joined.groupby(joined.ts.dt.date)]:
        for name, fraction in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            assert abs(
                (group.split == name).sum() - fraction * len(group)
            ) <= 1 + 2 * math.sqrt(len(group))
    for _, group in joined.groupby("target"):
        assert list(
            group.split.value_counts()[["train", "val", "test"]]
        ) == pytest.approx(
            [fraction * len(group) for fraction in (0.7, 0.15, 0.15)], abs=1
        )
    assert_tables_equal(
        add_stratified_split(split_df.drop("split").repartition(5)), split_df
    )


@pytest.mark.parametrize("block_rows", [None, 4])
def test_folds_are_contiguous_within_each_class(spark, block_rows):
    rows = [{"symbol": "A", "ts": at(n), "target": int(n % 4 == 0)} for n in range(28)]
    with override_block_size(spark, block_rows):
        folds = records(
            add_folds(
                frame(spark, "symbol string, ts timestamp, target int", rows), ("ts",)
            ),
            "ts",
        )
    for target, count in ((1, 7), (0, 21)):
        assert [row["fold"] for row in folds if row["target"] == target] == [
            1 + 5 * n // count for n in range(count)
        ]


def test_latest_ticks_break_ties_by_id(spark):
    seconds_by_id = {1: 500, 2: 0, 3: 130, 4: 130, 5: 130, 6: 125}
    ticks_df = frame(
        spark,
        "market_ticks",
        [{"tick_id": n, "ts": at(second)} for n, second in seconds_by_id.items()],
    )
    assert [
        row["tick_id"] for row in records(get_latest_ticks(ticks_df, 3), "position")
    ] == [4, 5, 1]
