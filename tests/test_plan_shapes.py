"""Tests for physical plan properties that affect performance on a cluster."""

import pytest

from tests.support import override_block_size
from tickloom.catalog import JOBS


def plan(spark, data_root, capsys, job):
    JOBS[job](spark, str(data_root / "sf0.01")).explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        "tick_macd",
        "candle_adx",
        "series_bands",
        "tick_direction_labels",
        "tick_prediction_asof",
    ],
)
@pytest.mark.parametrize("block_rows", [None, 500])
def test_bounded_windows_use_one_shuffle_and_no_python_udfs(
    spark, data_root, capsys, job, block_rows
):
    with override_block_size(spark, block_rows):
        plan_text = plan(spark, data_root, capsys, job)
    boundary_lookups = plan_text.count("EqualTo(stride")
    assert (
        plan_text.count("Join")
        == plan_text.count("BroadcastHashJoin")
        == plan_text.count("BroadcastExchange")
        == boundary_lookups
    )
    assert (
        plan_text.count("Exchange") - boundary_lookups == plan_text.count("Sort [") == 1
    )
    assert not any(
        keyword in plan_text
        for keyword in ("Arrow", "Python", "SinglePartition", "lambda")
    )
    assert ("_block" in plan_text) == bool(boundary_lookups) == bool(block_rows)


@pytest.mark.parametrize("job", ["decision_ticks", "pnl_drawdown_curve", "risk_ratios"])
@pytest.mark.parametrize("block_rows", [None, 500])
def test_running_totals_shuffle_once_with_explicit_partition_count(
    spark, data_root, capsys, job, block_rows
):
    with override_block_size(spark, block_rows):
        main_branch = plan(spark, data_root, capsys, job).split("FileScan")[0]
    assert main_branch.count("REPARTITION_BY_NUM") == 1
    assert "REPARTITION_BY_NUM" in main_branch.split("Exchange")[-1]


def test_trading_reuses_asof_join_shuffle(spark, data_root, capsys):
    assert (
        plan(spark, data_root, capsys, "confidence_threshold_sweep").count(
            "REPARTITION_BY_NUM"
        )
        == 1
    )


def test_all_candle_features_share_one_shuffle(spark, data_root, capsys):
    plan_text = plan(spark, data_root, capsys, "candle_features")
    assert (
        plan_text.count("Exchange")
        == plan_text.count("Sort [")
        == plan_text.count("MapInArrow")
        == 1
    )


def test_single_indicator_prunes_unused_columns(spark, data_root, capsys):
    plan_text = plan(spark, data_root, capsys, "tick_bollinger")
    assert (
        "ReadSchema: struct<tick_id:bigint,ts:timestamp,symbol:string,price:double>"
        in plan_text
    )


def test_lookup_pushes_down_filter_and_parses_json_once(spark, data_root, capsys):
    plan_text = plan(spark, data_root, capsys, "live_feature_lookup")
    assert "EqualTo(route,live)" in plan_text
    assert plan_text.count("from_json") == 1


def test_recent_trades_applies_window_group_limit_before_shuffle(
    spark, data_root, capsys
):
    pre_shuffle_plan = plan(spark, data_root, capsys, "recent_trades_table").split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
