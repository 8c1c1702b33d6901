"""Tests for the persisted output of batch jobs, including after reruns and interrupted writes."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    at,
    crash_after,
    append_input_file,
    expected,
    frame,
    records,
)
from tickloom.catalog import JOBS
from tickloom.operators.feature_store import features_as_of
from tickloom.operators.live_indicators import LIVE_FEATURES
from tickloom.sources.candle_store import (
    SYMBOL_BUCKETS,
    CandleCache,
    AppendOnlyHistory,
    CandleHistoryStore,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.workspace import Folder

STORING_JOBS = (
    "tick_features",
    "ticks_to_bars",
    "build_candle_history",
    "refresh_candle_cache",
    "merge_candle_history",
    "create_market_store",
    "backtest_orders",
    "dashboard_kpis",
    "model_metrics_view",
)


@pytest.mark.parametrize("job", STORING_JOBS)
def test_rerun_is_idempotent(spark, data_root, tmp_path, job):
    data_dir = data_root / "sf0.001"
    JOBS[job](spark, str(data_dir), str(tmp_path))
    assert_tables_equal(
        JOBS[job](spark, str(data_dir), str(tmp_path)), expected(job, data_dir)
    )


def test_backfilled_snapshots_match_features_and_support_as_of_lookup(
    spark, data_root, tmp_path
):
    features = records(
        JOBS["tick_features"](spark, str(data_root / "sf0.001"), str(tmp_path)),
        "ts",
        "tick_id",
    )
    snapshots = spark.read.schema(SCHEMAS["feature_snapshots"]).parquet(
        str(tmp_path / "feature_snapshots")
    )
    for row, snapshot in zip(
        features, records(snapshots, "ts", "snapshot_id"), strict=True
    ):
        assert json.loads(snapshot["features"]) == {
            name: row[name] for name in LIVE_FEATURES
        }
        assert snapshot["day"] == row["ts"].date()

    latest = features[-1]
    entity_rows = [
        {
            "symbol": latest["symbol"],
            "seen at": latest["ts"] + timedelta(seconds=age),
            "volume": age,
        }
        for age in (5, 6)
    ]
    entities = frame(
        spark, "symbol string, `seen at` timestamp, volume int", entity_rows
    )
    actual = records(
        features_as_of(
            entities, snapshots, timedelta(seconds=5), time="seen at", prefix="at_"
        ),
        "volume",
    )
    assert [row["at_snapshot_id"] for row in actual] == [latest["tick_id"], None]
    assert [row["at_sma_20"] for row in actual] == [latest["sma_20"], None]


def test_published_reports_are_rounded(spark, data_root, tmp_path):
    unrounded = records(
        JOBS["backtest_stats"](spark, str(data_root / "sf0.001"), str(tmp_path)),
        "symbol",
    )
    for row, published in zip(
        unrounded,
        records(spark.read.parquet(str(tmp_path / "backtest_stats")), "symbol"),
        strict=True,
    ):
        for name, decimals in {
            "total_pnl": 4,
            "max_drawdown": 4,
            "win_rate": 2,
            "avg_latency_ms": 2,
        }.items():
            assert (
                published[name]
                == round(published[name], decimals)
                == pytest.approx(row[name], abs=0.501 * 10**-decimals)
            )


def candles(spark, close, **counts):
    rows = [
        {"symbol": symbol, "ts": at(n), "close": close}
        for symbol, count in counts.items()
        for n in range(count)
    ]
    return frame(spark, f"{SCHEMAS['candles']}, page_id bigint", rows)


def test_cache_rewrites_only_rebuilt_symbols(spark, tmp_path):
    cache = CandleCache(spark, str(tmp_path / "cache"))
    cache.seed(candles(spark, 1.0, **{"long": 4, "a/b": 3, "a b": 3, "": 1}))

    def list_long_history_files():
        return {
            path
            for path in tmp_path.rglob("*.parquet")
            if "long" in pq.read_table(path)["symbol"].to_pylist()
        }

    files_before = list_long_history_files()
    report = records(
        cache.refresh(
            candles(spark, 2.0, **{"long": 1, "a/b": 2, "new": 1}), long_enough=3
        )
    )
    assert {
        row["symbol"]: (row["origin"], row["candle_count"], row["last_close"])
        for row in report
    } == {
        "long": ("cache", 4, 1),
        "a/b": ("rebuilt", 2, 2),
        "a b": ("stale", 3, 1),
        "": ("stale", 1, 1),
        "new": ("rebuilt", 1, 2),
    }
    assert files_before and files_before == list_long_history_files()


def test_rebuilding_one_symbol_writes_only_its_rows(spark, tmp_path, monkeypatch):
    def count_rows_by_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/part=candles/*/*.parquet")
        }

    store = CandleHistoryStore(spark, str(tmp_path), SCHEMAS["candles"])
    store.replace(candles(spark, 1.0, **{f"S{number}": 2 for number in range(300)}))
    initial_counts = count_rows_by_file()
    assert len(initial_counts) == SYMBOL_BUCKETS
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="staged by the test"
    ):
        patch.setattr(Folder, "move_to", crash_after(lambda *_: None))
        store.replace(candles(spark, 9.0, S9=1))
    for close in (3.0, 2.0, 2.0):
        store.replace(candles(spark, close, S7=1).union(candles(spark, 1.0, S8=2)))
    assert (
        count_rows_by_file().items() > initial_counts.items()
        and sum(count_rows_by_file().values()) == 602
    )
    assert [row["close"] for row in records(store.read(), "close")] == [1] * 598 + [2]
    assert store.released() == [str(tmp_path / "load=2")]


@pytest.mark.parametrize(
    ("job", "table", "changed"),
    [
        ("build_candle_history", "kline_pages", "symbol"),
        ("tick_features", "market_ticks", "ts"),
        ("ticks_to_bars", "market_ticks", "ts"),
    ],
)
def test_rerun_on_input_subset_returns_only_subset_results(
    spark, data_root, tmp_path, job, table, changed
):
    initial_count = JOBS[job](
        spark, str(data_root / "sf0.01"), str(tmp_path / "out")
    ).count()
    folders = [path.parent for path in (tmp_path / "out").rglob("*.parquet")]
    assert len(folders) == len(
        set(folders)
    ), "Little data makes one file per folder, however many tasks there are."

    rows = pq.read_table(data_root / "sf0.01" / f"{table}.parquet").sort_by(changed)
    append_input_file(tmp_path, table, rows[: rows.num_rows // 5])
    assert_tables_equal(
        JOBS[job](spark, str(tmp_path), str(tmp_path / "out")), expected(job, tmp_path)
    )
    stored_count = sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out").rglob("*.parquet")
    )
    if job == "build_candle_history":
        path = str(tmp_path / "out" / "candle_history")
        keys = ("symbol", "timeframe")
        stored_count = (
            CandleHistoryStore(spark, path, "symbol string, timeframe string", keys)
            .read()
            .count()
        )
    assert expected(job, tmp_path).num_rows < stored_count <= initial_count


@pytest.mark.parametrize(
    ("job", "store"),
    [("tick_features", "feature_snapshots"), ("ticks_to_bars", "bars")],
)
def test_single_symbol_backfill_preserves_other_symbols(
    spark, data_root, tmp_path, job, store
):
    JOBS[job](spark, str(data_root / "sf0.001"), str(tmp_path))
    before = spark.read.parquet(str(tmp_path / store)).toArrow()
    ticks = pq.read_table(data_root / "sf0.001" / "market_ticks.parquet").to_pylist()
    append_input_file(
        tmp_path,
        "market_ticks",
        [tick for tick in ticks if tick["symbol"] == ticks[0]["symbol"]],
    )
    JOBS[job](spark, str(tmp_path), str(tmp_path))
    assert_tables_equal(spark.read.parquet(str(tmp_path / store)), before)


def test_features_as_of_accepts_custom_entity_id_and_rejects_column_collisions(spark):
    snapshots = frame(
        spark,
        "feature_snapshots",
        [{"snapshot_id": 1, "ts": at(0), "symbol": "A", "features": "{}"}],
    )
    entities = frame(
        spark,
        "id string, symbol string, ts timestamp",
        [{"id": "x", "symbol": "A", "ts": at(1)}],
    )
    assert features_as_of(entities, snapshots, entity_id="id").select(
        "id", "snapshot_id"
    ).first() == ("x", 1)
    with pytest.raises(ValueError, match="Volume"):
        features_as_of(entities.withColumnRenamed("id", "Volume"), snapshots)


def test_failed_insert_leaves_no_partial_data(spark, tmp_path):
    history = AppendOnlyHistory(spark, str(tmp_path / "history"))
    history.insert(candles(spark, 1.0, A=2))
    fetched_df = candles(spark, 2.0, A=40)
    failing_df = fetched_df.filter(
        "assert_true(second(ts) < 39, 'a crash staged by the test') IS NULL"
    )
    with pytest.raises(Exception, match="staged by the test"):
        history.insert(failing_df)
    history.insert(fetched_df)
    assert [row["close"] for row in records(history.read(), "ts")] == [1] * 2 + [2] * 38


def test_snapshots_compress_better_than_default_snappy(spark, tmp_path):
    ticks = [
        {"tick_id": n, "ts": at(0), "symbol": "A", "price": 100 + n**3 % 1009 / 7}
        for n in range(2000)
    ]
    append_input_file(tmp_path, "market_ticks", ticks)
    JOBS["tick_features"](spark, str(tmp_path), str(tmp_path))
    (snapshot_file,) = tmp_path.glob("feature_snapshots/*/*.parquet")
    pq.write_table(
        pq.read_table(snapshot_file), tmp_path / "snappy.parquet", compression="snappy"
    )
    assert (
        snapshot_file.stat().st_size
        < 0.75 * (tmp_path / "snappy.parquet").stat().st_size
    )
