"""Tests for streaming prediction evaluation: pending predictions, late-tick updates and arrival-order independence."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_tables_equal,
    at,
    crash_after,
    append_input_file,
    expected,
    frame,
    records,
)
from tickloom.operators.asof import newest
from tickloom.plans.streams import judge_prediction_stream
from tickloom.streaming.verdicts import PredictionEvaluator

SECONDS_PER_DAY = 86_400


def test_stream_matches_batch_result_with_interleaved_inputs_and_crash(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.01"
    predictions = pq.read_table(data_dir / "prediction_log.parquet").sort_by(
        "prediction_id"
    )
    ticks = pq.read_table(data_dir / "market_ticks.parquet").sort_by("tick_id")
    run_stream = partial(judge_prediction_stream, spark, str(tmp_path), str(tmp_path))
    append_input_file(tmp_path, "prediction_log", predictions[:2000])
    append_input_file(tmp_path, "market_ticks", ticks[:3000])
    assert run_stream().filter("status = 'waiting'").count() > 500
    append_input_file(tmp_path, "market_ticks", ticks[3000:13_000])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged by the test"
    ):
        patch.setattr(
            PredictionEvaluator, "process", crash_after(PredictionEvaluator.process)
        )
        run_stream()
    append_input_file(tmp_path, "prediction_log", predictions[1900:])
    append_input_file(tmp_path, "market_ticks", ticks[12_000:])
    expected_table = expected("judge_prediction_stream", data_dir)
    assert_tables_equal(run_stream(), expected_table)

    rolling_df = spark.createDataFrame(expected("rolling_accuracy", data_dir))
    latest_df = newest(
        rolling_df.select("symbol", "ts", "accuracy_1h", "accuracy_24h"), ["ts"]
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "prediction_judge" / "accuracy")), latest_df
    )
    counts_df = (
        spark.createDataFrame(expected_table)
        .groupBy("symbol")
        .pivot("status", ["waiting", "no_base", "judged"])
        .count()
    )
    unevaluated_df = counts_df.fillna(0).filter("waiting + no_base > 0")
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "prediction_judge" / "unjudged")),
        unevaluated_df,
    )


def test_pending_predictions_resolve_days_later_and_only_changes_are_written(
    spark, tmp_path
):
    def process_batch(batch_id, ticks, predicted_at=()):
        times = enumerate(predicted_at)
        prediction_rows = [
            {"prediction_id": n, "symbol": "A", "ts": at(time), "direction": 1}
            for n, time in times
        ]
        tick_rows = [
            {"tick_id": n, "symbol": "A", "ts": at(time), "price": price}
            for n, time, price in ticks
        ]
        evaluator.process(
            evaluator.merged(
                frame(spark, "prediction_log", prediction_rows),
                frame(spark, "market_ticks", tick_rows),
            ),
            batch_id,
        )
        results = records(evaluator.verdicts.read(), "prediction_id")
        return [
            (row["status"], row["base_tick_id"], row["next_tick_id"], row["correct"])
            for row in results
        ]

    evaluator = PredictionEvaluator(spark, str(tmp_path))
    assert process_batch(0, [(1, 0, 5)], predicted_at=[-9 * SECONDS_PER_DAY, 0]) == [
        ("no_base", None, 1, None),
        ("waiting", 1, None, None),
    ]
    assert process_batch(
        1, [(2, 30 * SECONDS_PER_DAY, 6), (3, -40 * SECONDS_PER_DAY, 1)]
    ) == [("judged", 3, 1, True), ("judged", 1, 2, True)]
    assert process_batch(2, [(4, 12 * SECONDS_PER_DAY, 4)]) == [
        ("judged", 3, 1, True),
        ("judged", 1, 4, False),
    ]
    assert [
        pq.read_table(path)["prediction_id"].to_pylist()
        for path in tmp_path.glob("verdicts/*/batch=2")
    ] == [[1]]
    assert evaluator.tallies.read().select(
        "judged", "correct_predictions"
    ).collect() == [(2, 1)]
    assert evaluator.unjudged().isEmpty()
