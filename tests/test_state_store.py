"""State store jobs match the table-based jobs, run few Spark jobs per batch, and evict entries when they expire."""

import os
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_tables_equal,
    at,
    crash_after,
    append_input_file,
    expected,
    records,
)
from tickloom.models.trees import BoostingParams
from tickloom.operators.buffer_indicators import (
    BUFFERED_COLUMNS,
    LOOKBACK_TICKS,
    compute_buffer_indicators,
)
from tickloom.operators.live_indicators import INDICATOR_FEATURES, live_features
from tickloom.plans.serving import live_trading_loop, stateful_trading_loop
from tickloom.plans.streams import stateful_feature_stream
from tickloom.sources.tables import (
    BacklogTooLarge,
    read_table,
    stream_in_bounded_batches,
    stream_table,
)
from tickloom.streaming.expiry import ExpiringStore, EntryTTLs
from tickloom.streaming.stateful import StatefulCalculator

FAST_BOOSTING = BoostingParams(trees=4, learning_rate=0.5)


def test_buffer_indicators_exactly_match_window_functions(spark, data_root):
    ticks = read_table(spark, str(data_root / "sf0.01"), "market_ticks")
    passthrough_exprs = (
        "symbol",
        "tick_id",
        "price",
        *(f"coalesce({name}, price) AS {name}" for name in ("high_24h", "low_24h")),
    )
    for _, symbol_rows in (
        live_features(ticks, ["tick_id"], passthrough_exprs)
        .orderBy("tick_id")
        .toArrow()
        .to_pandas()
        .groupby("symbol")
    ):
        for start in range(0, len(symbol_rows), 17):
            batch = symbol_rows[start : start + 17]
            buffer = symbol_rows[max(start - LOOKBACK_TICKS, 0) : start + 17]
            actual = compute_buffer_indicators(
                start + np.arange(1, len(batch) + 1),
                *buffer[list(BUFFERED_COLUMNS)].to_numpy().T,
            )
            assert (
                actual.tolist() == batch[list(INDICATOR_FEATURES)].to_numpy().tolist()
            )


def test_batch_size_is_bounded_and_unsplittable_backlog_raises(
    spark, data_root, tmp_path
):
    ticks = pq.read_table(data_root / "sf0.001" / "market_ticks.parquet").sort_by(
        "tick_id"
    )
    for part in (ticks[:700], ticks[700:]):
        append_input_file(tmp_path, "market_ticks", part)
    first_file, second_file = sorted((tmp_path / "market_ticks.parquet").iterdir())
    os.utime(first_file, (second_file.stat().st_mtime - 9,) * 2)
    run = partial(
        stateful_feature_stream, spark, str(tmp_path), str(tmp_path), state_partitions=2
    )
    max_file_bytes = max(path.stat().st_size for path in (first_file, second_file))
    with pytest.raises(BacklogTooLarge):
        stream_in_bounded_batches(
            spark, str(tmp_path), "market_ticks", max_file_bytes - 1
        )
    split_result = stateful_feature_stream(
        spark,
        str(tmp_path),
        str(tmp_path / "divided"),
        max_file_bytes - 1,
        state_partitions=2,
    )
    assert_tables_equal(split_result, expected("tick_feature_stream", tmp_path))
    assert len(list(tmp_path.glob("divided/stateful_calculator/features/batch=*"))) > 1
    assert (
        max(
            path.stat().st_size
            for path in tmp_path.glob("divided/*/inbox/pieces/*/*.parquet")
        )
        < max_file_bytes
    )
    assert_tables_equal(
        run(batch_bytes=max_file_bytes), expected("tick_feature_stream", tmp_path)
    )
    assert len(list(tmp_path.glob("stateful_calculator/features/batch=*"))) == 2


def test_resumed_job_processes_large_interleaved_backlog_exactly_once(spark, tmp_path):
    for id_ranges in (
        [range(100)],
        [range(101, 1500, 2), range(100, 1500, 2)],
        [range(1500, 1510)],
    ):
        for ids in id_ranges:
            ticks = [
                {"tick_id": n, "ts": at(n), "symbol": "A", "price": 1 + n % 17}
                for n in ids
            ]
            append_input_file(tmp_path, "market_ticks", ticks)
        features = stateful_feature_stream(
            spark, str(tmp_path), str(tmp_path), 20_000, state_partitions=1
        )
    assert_tables_equal(features, expected("tick_feature_stream", tmp_path))
    assert len(list(tmp_path.glob("stateful_calculator/inbox/pieces/*"))) == 2
    assert (
        StatefulCalculator(spark, str(tmp_path / "stateful_calculator"))
        .rejected.read()
        .isEmpty()
    )


def test_drops_duplicates_and_quarantines_out_of_order_ticks(spark, tmp_path):
    for ids in ([4, 2, 2], [4, 3, 6], [1]):
        append_input_file(
            tmp_path,
            "market_ticks",
            [{"tick_id": n, "ts": at(n), "symbol": "A", "price": n} for n in ids],
        )
        calculator = StatefulCalculator(
            spark, str(tmp_path / "job"), state_partitions=1
        )
        calculator.catch_up(stream_table(spark, str(tmp_path), "market_ticks"))
    features = (
        calculator.features.read()
        .select("tick_id", "tick_number", "sma_20")
        .orderBy("tick_id")
    )
    assert features.collect() == [(2, 1, 2), (4, 2, 3), (6, 3, 4)]
    assert [
        row["tick_id"] for row in records(calculator.rejected.read(), "tick_id")
    ] == [1, 3]


def test_idle_symbol_price_is_evicted_before_its_features(spark, tmp_path, monkeypatch):
    def ingest_and_get_entries(message_id, seconds, payload=None):
        append_input_file(
            tmp_path,
            "tick_messages",
            [{"message_id": message_id, "logged_at": at(seconds), "payload": payload}],
        )
        store.catch_up(stream_table(spark, str(tmp_path), "tick_messages"))
        return {
            row.entry: (row.price_current, row.sma_20, row.writes)
            for row in store.entries().collect()
        }

    store = ExpiringStore(spark, str(tmp_path / "store"), state_partitions=2)
    assert EntryTTLs() == EntryTTLs(timedelta(seconds=60), timedelta(hours=1))
    ingest_and_get_entries(1, 0, '{"symbol": "A", "price": 2}')
    assert ingest_and_get_entries(2, 60) == {
        "price": (2, None, 1),
        "features": (2, 2, 1),
    }
    assert ingest_and_get_entries(3, 60.000001) == {"features": (2, 2, 1)}
    # A late tick does not move the event-time clock, so its price is already expired on arrival.
    assert ingest_and_get_entries(4, 0, '{"symbol": "A", "price": 4}') == {
        "features": (4, 3, 2)
    }
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged by the test"
    ):
        patch.setattr(
            store.keeper.removals, "append", crash_after(store.keeper.removals.append)
        )
        ingest_and_get_entries(5, 3600.000001)
    assert ingest_and_get_entries(6, 3601, '{"symbol": "A", "price": 9}') == {
        "price": (9, None, 1),
        "features": (9, 5, 1),
    }
    removals = store.removals().select("entry", "first_message_id", "last_message_id")
    assert sorted(removals.collect()) == [
        ("features", 1, 4),
        ("price", 1, 1),
        ("price", 4, 4),
    ]
