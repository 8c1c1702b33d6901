"""Model-independent stages do not block on training, and the scorer loads its model only once."""

from threading import Event

import pytest

from tickloom.models.learners import NotEnoughData
from tickloom.plans import serving
from tickloom.streaming.features import FeatureCalculator
from tickloom.streaming.scoring import TickScorer


def assert_features_computed_during_fit(spark, data_dir, output_dir, monkeypatch, job):
    features_computed, wait_results = Event(), []

    def fake_fit(*_):
        wait_results.append(features_computed.wait(120))
        raise NotEnoughData("A failure staged by the test.")

    monkeypatch.setattr(
        FeatureCalculator, "_process_and_tidy", lambda *_: features_computed.set()
    )
    monkeypatch.setattr(serving, "_scorer", fake_fit)
    with pytest.raises(NotEnoughData):
        job(spark, str(data_dir), str(output_dir))
    assert wait_results == [True]


def test_tick_features_are_computed_during_fit(spark, data_root, tmp_path, monkeypatch):
    assert_features_computed_during_fit(
        spark, data_root / "sf0.001", tmp_path, monkeypatch, serving.score_tick_stream
    )


def test_model_is_loaded_once(spark, tmp_path):
    load_calls = []
    scorer = TickScorer(spark, str(tmp_path), lambda: load_calls.append("model"))
    for _ in range(2):
        scorer.load_during(lambda: None)
    assert load_calls == ["model"]


def test_live_feed_is_read_during_fit(spark, data_root, tmp_path, monkeypatch):
    assert_features_computed_during_fit(
        spark, data_root / "sf0.001", tmp_path, monkeypatch, serving.live_trading_loop
    )
