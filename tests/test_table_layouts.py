"""The symbol index prunes scans and avoids shuffles; the snapshot archive reads single features without parsing JSON."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    at,
    override_block_size,
    frame,
    get_query_plan,
    records,
)
from tickloom.operators.live_indicators import TICK_ORDER, add_live_indicators
from tickloom.operators.profiling import profile_features
from tickloom.operators.series import Series
from tickloom.sources.snapshot_archive import SnapshotArchive
from tickloom.sources.symbol_index import SymbolIndex
from tickloom.sources.tables import read_table


def test_index_prunes_buckets_and_avoids_window_shuffle(spark, data_root, tmp_path):
    ticks = read_table(spark, str(data_root / "sf0.01"), "market_ticks")
    SymbolIndex.build(ticks.filter("false"), "indexed", str(tmp_path), TICK_ORDER)
    with override_block_size(spark, 700):
        SymbolIndex.build(ticks, "indexed", str(tmp_path), TICK_ORDER)
    (tmp_path / "version=3" / "short").mkdir(parents=True)
    index = SymbolIndex.open(spark, "reopened", str(tmp_path))
    assert_tables_equal(index.read(), ticks)
    row_counts = dict(ticks.groupBy("symbol").count().collect())
    skewed_symbols = {name for name, count in row_counts.items() if count > 700}
    assert {row.symbol for row in index.long.collect()} == skewed_symbols != set()

    symbol = index.short.first().symbol
    symbol_df = index.read().filter(index.read().symbol == symbol)
    bucketed_df = index.short.filter(index.short.symbol == symbol)
    assert "SelectedBucketsCount: 1 out of 4" in get_query_plan(
        bucketed_df.groupBy("symbol").count()
    )
    assert symbol_df.count() == row_counts[symbol]
    assert (bucketed_df.rdd.getNumPartitions(), index.short.rdd.getNumPartitions()) == (
        1,
        4,
    )
    window_plan = get_query_plan(add_live_indicators(index.short, Series(TICK_ORDER)))
    assert "Window" in window_plan and "Exchange" not in window_plan
    for path in (tmp_path / "version=2").glob("*/*.parquet"):
        rows = pq.read_table(path, columns=["symbol", *TICK_ORDER])
        assert rows == rows.sort_by([(name, "ascending") for name in rows.column_names])


def test_index_never_drops_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}/database'")
    ticks = frame(spark, "market_ticks", [{"tick_id": 1, "ts": at(0), "symbol": "A"}])
    ticks.write.saveAsTable("owned.ticks_short")
    with pytest.raises(ValueError, match="no index"):
        SymbolIndex.build(ticks, "owned.ticks", str(tmp_path / "index"), TICK_ORDER)
    assert spark.table("owned.ticks_short").count() == 1


def snapshots(spark, payloads, first_id=0):
    rows = [
        {"snapshot_id": n, "ts": at(0), "symbol": "A", "features": payload}
        for n, payload in enumerate(payloads, first_id)
    ]
    return frame(spark, "feature_snapshots", rows)


def test_snapshots_preserve_types_and_keys_and_can_be_profiled(spark, tmp_path):
    # Synthetic snapshots, mostly deliberate edge cases or malformed payloads.
    valid_payloads = [
        '{"rsi": 9, "rsi": 1, "RSI": 5, "a.b \\"c\\"": 7, "deep": {"k": 1, "k": [true]}}',
        ' {"rsi": "3e0"} ',
        *(
            f'{{"rsi": {value}}}'
            for value in ("null", '"nan"', '" 4"', "true", "1e999", "[1]", '"0x10"')
        ),
        "{}",
    ]
    invalid_payloads = [
        "null",
        "[{}]",
        '{"rsi": 1} x',
        '{"rsi": 1}]',
        "{}, {}",
        "{'rsi': 1}",
        '{"rsi": NaN}',
        '{"rsi',
        "",
    ]
    archive = SnapshotArchive(spark, str(tmp_path))
    assert archive.load(snapshots(spark, valid_payloads + invalid_payloads)) == len(
        invalid_payloads
    )
    assert archive.load(snapshots(spark, valid_payloads[3:5], first_id=3)) == 0
    assert [
        row["features"] for row in records(archive.set_aside(), "snapshot_id")
    ] == invalid_payloads

    values = records(archive.values("rsi").select("snapshot_id", "rsi"), "snapshot_id")
    assert [row["rsi"] for row in values] == [1, 3, *[None] * 8]
    assert archive.values("RSI", 'a.b "c"').filter("snapshot_id = 0").first()[-2:] == (
        5,
        7,
    )
    json_df = (
        archive.read()
        .orderBy("snapshot_id")
        .selectExpr("to_json(features:deep)", "to_json(features)")
    )
    assert (json_df.first()[0], json_df.take(2)[1][1]) == (
        '{"k":[true]}',
        '{"rsi":"3e0"}',
    )

    profile = {
        row.feature: row[2:]
        for row in profile_features(archive.read(), ["rsi", "obv"]).collect()
    }
    assert profile == {
        "rsi": (True, 10, 2, 1, 1, 6, 1, 3, 2, 1),
        "obv": (True, 10, 0, 0, 10, 0, None, None, None, None),
        "RSI": (False, 10, 1, 0, 9, 0, 5, 5, 5, 0),
        'a.b "c"': (False, 10, 1, 0, 9, 0, 7, 7, 7, 0),
        "deep": (False, 10, 0, 0, 9, 1, None, None, None, None),
    }


def test_single_feature_read_is_pushed_down_without_json_parsing(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    archive.load(snapshots(spark, ['{"rsi": 1.5, "obv": 2}']))
    plan = get_query_plan(archive.values("rsi"))
    assert not re.search("from_json|parse_json|parseJson|get_json", plan)
    assert re.search(r"ReadSchema: .*features:struct<0:\w+>", plan)
