"""Streaming job output is unaffected by micro-batch boundaries, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_tables_equal,
    at,
    override_block_size,
    crash_after,
    append_input_file,
    expected,
    frame,
    records,
    setting,
)
from tickloom.catalog import JOBS
from tickloom.operators import cuts
from tickloom.operators.asof import newest
from tickloom.operators.series import Series
from tickloom.sources.tables import stream_table
from tickloom.streaming import tables
from tickloom.streaming.arrivals import QUARANTINE_SETTING
from tickloom.streaming.features import FeatureService
from tickloom.streaming.job import StreamJob
from tickloom.streaming.tables import AppendTable, KeyedTable
from tickloom.streaming.trading import TradingBot

# Job name -> (source table, lookup tables, whether the source arrives in id order).
STREAMS = {
    "publish_ticker_stream": ("ticker_frames", (), False),
    "ingest_tick_stream": ("tick_messages", (), False),
    "tick_latency_monitor": ("tick_messages", (), True),
    "feed_throughput_stream": ("tick_messages", (), False),
    "tick_feature_stream": ("market_ticks", (), True),
    "online_feature_stream": ("tick_messages", (), True),
    "live_feature_history": ("tick_messages", ("executed_orders",), True),
    "expire_online_store": ("tick_messages", (), True),
    "online_store_upsert": ("feature_snapshots", (), False),
    "minute_bar_stream": ("market_ticks", (), False),
    "accuracy_window_stream": ("prediction_log", ("market_ticks",), False),
    "trading_bot_stream": ("tick_messages", ("prediction_log",), True),
    "trading_stats_stream": ("executed_orders", (), True),
}


def run_stream_with_crashes(spark, data_root, work_dir, job):
    """Run a job four times, yielding after each run. The second and third runs are expected to crash."""
    source_table, lookup_tables, is_id_ordered = STREAMS[job]
    data_dir = work_dir / "data"
    for table in lookup_tables:
        append_input_file(
            data_dir, table, pq.read_table(data_root / "sf0.01" / f"{table}.parquet")
        )
    rows = pq.read_table(data_root / "sf0.01" / f"{source_table}.parquet")
    rows = rows.sort_by(rows.column_names[0])
    count = rows.num_rows
    file_indices = [
        list(
            range(n * count // 3, (n + 1) * count // 3)
            if is_id_ordered
            else range(n, count, 3)
        )
        for n in range(3)
    ]
    if source_table == "tick_messages":
        file_indices[1] += file_indices[0][-200:]
    run = partial(JOBS[job], spark, str(data_dir), str(work_dir / "out"))

    append_input_file(data_dir, source_table, rows.take(file_indices[0]))
    yield run()
    append_input_file(data_dir, source_table, rows.take(file_indices[1]))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="staged by the test"):
            run()
        yield
    append_input_file(data_dir, source_table, rows.take(file_indices[2]))
    yield run().toArrow(), expected(job, data_dir)


@pytest.fixture(scope="module")
def resumed(request, spark, data_root, tmp_path_factory):
    """Return futures for each selected job's four runs. Planning dominates runtime, so jobs run concurrently in lockstep."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    runs = [
        run_stream_with_crashes(spark, data_root, tmp_path_factory.mktemp(job), job)
        for job in jobs
    ]

    def advance_jobs():
        with ThreadPoolExecutor(5) as pool:
            return [pool.submit(next, run) for run in runs]

    futures = [advance_jobs()]
    for target, attr_name in (
        (tables, "replace_partitions"),
        (StreamJob, "_process_and_tidy"),
    ):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target, attr_name, crash_after(getattr(target, attr_name)))
            futures.append(advance_jobs())
    with override_block_size(spark, 40):
        futures.append(advance_jobs())
    return dict(zip(jobs, zip(*futures)))


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crashes_between_deliveries(resumed, job):
    *_, (actual_table, expected_table) = (future.result() for future in resumed[job])
    assert_tables_equal(actual_table, expected_table)


def test_trading_bot_persists_positions_and_statistics(spark, tmp_path):
    for n in range(3):
        ticks = [
            {
                "tick_id": 4 * n + k,
                "ts": at(n),
                "symbol": "A",
                "price": 10.0 + 4 * n + k,
            }
            for k in range(4)
        ]
        append_input_file(tmp_path, "market_ticks", ticks)
    scored = stream_table(
        spark, str(tmp_path), "market_ticks", files_per_batch=1
    ).selectExpr(
        "*",
        "IF(tick_id < 5, 'UP', 'DOWN') AS prediction",
        "0.55D AS confidence",
        "'1' AS model_version",
    )
    bot = TradingBot(spark, str(tmp_path / "bot"))
    bot.catch_up(scored)
    assert records(bot.positions()) == [
        {
            "symbol": "A",
            "tick_count": 12,
            "position": "SHORT",
            "entry_price": 19,
            "entry_time": at(2),
        }
    ]
    assert tuple(
        bot.statistics.current().select("total_trades", "total_pnl").first()
    ) == (1, 0.05)


def test_feature_service_processes_and_reports_each_valid_message_once(
    spark, tmp_path, caplog
):
    messages = [
        {
            "message_id": n,
            "logged_at": at(n),
            "payload": f'{{"symbol":"A","price":{n}}}',
        }
        for n in range(120)
    ]
    invalid_message = {"message_id": 120, "logged_at": at(0), "payload": "{}"}
    service = FeatureService(spark, str(tmp_path))
    with caplog.at_level("INFO", "tickloom"):
        service.process(
            frame(
                spark, "tick_messages", [*messages[:70], messages[0], invalid_message]
            ),
            0,
        )
        service.process(frame(spark, "tick_messages", messages[60:]), 1)
    assert (
        "Batch 0: 70 messages processed" in caplog.text
        and "Batch 1: 50 messages processed" in caplog.text
    )
    assert [
        row["tick_number"] for row in records(service.features.read(), "tick_id")
    ] == list(range(1, 121))
    assert [
        row["snapshot_id"] for row in records(service.snapshots.read(), "ts")
    ] == list(range(120))
    assert service.entries.read().select("message_id", "sma_20").collect() == [
        (119, 109.5)
    ]


def test_online_prices_expire_before_features(spark, tmp_path):
    append_input_file(
        tmp_path,
        "tick_messages",
        [
            {
                "message_id": 1,
                "logged_at": at(0),
                "payload": '{"symbol": "A", "price": 2}',
            }
        ],
    )
    store = FeatureService(spark, str(tmp_path / "store"))
    store.catch_up(stream_table(spark, str(tmp_path), "tick_messages"))
    counts = [
        (store.prices_at(at(age)).count(), store.features_at(at(age)).count())
        for age in (60, 61, 3600, 3601)
    ]
    assert counts == [(1, 1), (0, 1), (0, 1), (0, 0)]


def test_keyed_table_writes_only_affected_partitions_and_prunes_only_its_own_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ERA_BATCHES", 2)
    schema = "symbol string, ts timestamp, value int"
    keys = ("symbol", "ts")

    def upsert(table, batch_id, *seconds):
        changes = frame(
            spark,
            schema,
            [
                {"symbol": "A", "ts": at(second), "value": batch_id}
                for second in seconds
            ],
        )
        table.upsert(changes, batch_id, partial(newest, order=["is_new"], keys=keys))

    upsert(
        KeyedTable(spark, str(tmp_path), schema, keys, dated_by="ts"), 0, 0, 3600, 3601
    )
    reopened_table = KeyedTable(spark, str(tmp_path), schema, keys, dated_by="ts")
    for batch_id in range(1, 6):
        upsert(reopened_table, batch_id, 3600)
    assert [row["value"] for row in records(reopened_table.read(), "ts")] == [0, 5, 0]
    assert [path.name for path in tmp_path.glob("day=2025-03-01/*")] == ["batch=0"]
    row_counts = {
        path.name: pq.read_table(path).num_rows
        for path in tmp_path.glob("day=2025-03-02/*")
    }
    assert row_counts == {
        "batch=0": 2,
        "batch=2": 2,
        "batch=3": 1,
        "batch=4": 2,
        "batch=5": 1,
    }


def test_single_tick_writes_state_only_for_its_symbol(spark, tmp_path):
    run = partial(JOBS["tick_feature_stream"], spark, str(tmp_path), str(tmp_path))
    ticks = [
        {"tick_id": n, "ts": at(0), "symbol": str(n), "price": 1} for n in range(10_000)
    ]
    append_input_file(tmp_path, "market_ticks", ticks)
    run()
    append_input_file(
        tmp_path,
        "market_ticks",
        [{"tick_id": 10_000, "ts": at(1), "symbol": "7", "price": 3}],
    )
    assert run().filter("tick_id = 10000").first().sma_20 == 2
    assert pq.read_table(tmp_path / "feature_calculator" / "buffers" / "batch=1")[
        "symbol"
    ].to_pylist() == ["7"]


def split_input_by_id(data_root, data_dir, job):
    source_table, lookup_tables, _ = STREAMS[job]
    for table in lookup_tables:
        append_input_file(
            data_dir, table, pq.read_table(data_root / "sf0.001" / f"{table}.parquet")
        )
    rows = pq.read_table(data_root / "sf0.001" / f"{source_table}.parquet")
    rows = rows.sort_by(rows.column_names[0])
    return source_table, rows[: rows.num_rows // 2], rows[rows.num_rows // 2 :]


@pytest.mark.parametrize(
    "job", [name for name, (_, _, is_id_ordered) in STREAMS.items() if is_id_ordered]
)
def test_out_of_order_files_give_same_result_or_raise(spark, data_root, tmp_path, job):
    source_table, low_id_rows, high_id_rows = split_input_by_id(
        data_root, tmp_path, job
    )
    delayed_rows = low_id_rows[:20]
    low_id_rows = low_id_rows[20:]
    append_input_file(tmp_path, source_table, high_id_rows)
    append_input_file(tmp_path, source_table, low_id_rows)
    os.utime(
        tmp_path / f"{source_table}.parquet" / "part-0000.parquet",
        (time.time() - 60,) * 2,
    )
    run = partial(
        JOBS[job], spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_tables_equal(run(), expected(job, tmp_path))

    append_input_file(tmp_path, source_table, delayed_rows)
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        run()


def test_failed_stream_resumes_by_quarantining_out_of_order_row(spark, tmp_path):
    run = partial(JOBS["tick_feature_stream"], spark, str(tmp_path), str(tmp_path))
    ticks = [{"tick_id": n, "ts": at(n), "symbol": "A", "price": n} for n in (2, 1, 4)]
    append_input_file(tmp_path, "market_ticks", ticks[:1])
    run()
    append_input_file(tmp_path, "market_ticks", ticks[1:])
    with pytest.raises(StreamingQueryException, match=QUARANTINE_SETTING):
        run()
    with setting(spark, QUARANTINE_SETTING, "true"):
        assert [row["sma_20"] for row in records(run(), "tick_id")] == [2, 3]
    assert pq.read_table(tmp_path / "feature_calculator" / "features_out_of_order")[
        "tick_id"
    ].to_pylist() == [1]


def test_deduplicates_redelivered_rows_after_many_batches(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 90):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    incoming_df = frame(spark, "id bigint", [{"id": 0}, {"id": 5}, {"id": 90}])
    assert records(log.without_logged(incoming_df, ["id"], 91)) == [{"id": 5}]


def test_latency_monitor_splits_large_topic_into_blocks(spark, tmp_path, monkeypatch):
    messages = [
        {"message_id": n, "logged_at": at(n), "payload": '{"symbol": "A"}'}
        for n in range(60_000)
    ]
    append_input_file(tmp_path, "tick_messages", messages)
    was_split = []

    def spy_on_running(series, rows, running=Series.running, **kwargs):
        was_split.append(series.is_split)
        return running(series, rows, **kwargs)

    monkeypatch.setattr(Series, "running", spy_on_running)
    monkeypatch.setattr(cuts, "SMALL_TABLE_BYTES", 300_000)
    latencies = records(
        JOBS["tick_latency_monitor"](spark, str(tmp_path)), "message_id"
    )
    assert was_split == [True]
    assert [row["message_number"] for row in latencies] == list(
        range(1, len(messages) + 1)
    )
