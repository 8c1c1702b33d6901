"""Tests for the shared workspace directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from tickloom import cli
from tickloom.catalog import JOBS
from tickloom.workspace import (
    CHECKPOINT_SETTING,
    scratch_scope,
    get_shared_folder,
    stage,
)


def test_scratch_scope_removes_only_data_staged_inside_it(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    outer_df = stage(spark.range(3))
    paths_before = set(shared_dir.glob("stage-*"))
    with scratch_scope():
        stage(outer_df)
        assert len(set(shared_dir.glob("stage-*")) - paths_before) == 1
    assert set(shared_dir.glob("stage-*")) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_cli_lists_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


def test_cli_runs_job(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--output-dir",
        str(tmp_path),
        "--set",
        "strategy.quantity=3",
        "--save",
        str(tmp_path / "result"),
    ]
    assert (
        cli.main(["run", "backtest_orders", str(data_root / "sf0.001"), *options]) == 0
    )
    stored_df = spark.read.parquet(str(tmp_path / "backtest_orders"))
    assert {tuple(row) for row in stored_df.select("quantity", "status").collect()} == {
        (3, "EXECUTED")
    }
    assert spark.read.parquet(str(tmp_path / "result")).count() == stored_df.count()
