"""Compaction produces a few sorted files, and readers see each row exactly once even if it is interrupted."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    assert_tables_equal,
    at,
    crash_after,
    append_input_file,
    expected,
    records,
)
from tickloom.functions.timing import timestamp_literal
from tickloom.plans.streams import compact_ingested_ticks, ingest_tick_stream
from tickloom.session import run_concurrently
from tickloom.streaming import tables
from tickloom.streaming.compaction import Compactor, RunCompactor
from tickloom.streaming.tables import AppendTable
from tickloom.workspace import Folder

SCHEMA = "tick_id bigint, symbol string, ts timestamp, price double"
SECONDS_PER_DAY = 86_400


def ticks(spark, ids, seconds):
    """Generate synthetic ticks, with half of the rows skewed to one symbol."""
    symbol = "IF(id % 2 = 0, 'HOT', concat('S', id % 7))"
    ts = f"{timestamp_literal(START)} + make_dt_interval(0, 0, 0, {seconds})"
    columns = (
        "id AS tick_id",
        f"{symbol} AS symbol",
        f"{ts} AS ts",
        "hash(id) / 7 AS price",
    )
    return spark.range(ids.start, ids.stop).selectExpr(*columns)


def make_append_table(spark, folder):
    return AppendTable(spark, str(folder), SCHEMA, dated_by="ts")


def list_parquet_files(folder):
    return sorted(folder.rglob("*.parquet"))


def test_compacts_batches_into_few_sorted_files_per_closed_day(spark, tmp_path):
    table = make_append_table(spark, tmp_path)
    ticks_df = ticks(spark, range(40_000), "600 + 5 * id")
    table.append_batches(ticks_df, "tick_id div 200")
    first_day, second_day, open_day = sorted(tmp_path.glob("day=*"))
    open_day_files = list_parquet_files(open_day)
    compactor = Compactor(table, target_bytes=100_000)
    assert len(compactor.compact()) == 2 and compactor.release() == []
    assert_tables_equal(table.read(), ticks_df)
    for day in records(compactor.layout().filter("closed")):
        assert 1 < day["files_left"] <= 1 + 2 * day["stored_bytes"] / 100_000 < 12
    stored_rows = [
        row
        for path in list_parquet_files(first_day)
        for row in pq.read_table(path).to_pylist()
    ]
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row["symbol"], -row["tick_id"])
    )

    first_day_files = list_parquet_files(first_day)
    late_df = ticks(spark, range(40_000, 40_003), 2 * SECONDS_PER_DAY)
    assert table.next_batch() == 200
    table.append(late_df, 200)
    assert (
        compactor.compact() == [second_day.name.removeprefix("day=")]
        and compactor.release() == []
    )
    assert (
        list_parquet_files(first_day),
        list_parquet_files(open_day),
        len(list(second_day.iterdir())),
    ) == (first_day_files, open_day_files, 1)
    assert_tables_equal(table.read(), ticks_df.union(late_df))
    assert compactor.compact() == []

    hour_df = table.read_span(at(3600), at(7200))
    assert hour_df.filter("symbol = 'HOT'").count() == 360
    assert {Path(path).parts[-3] for path in hour_df.inputFiles()} == {first_day.name}


def test_small_files_do_not_inflate_compacted_file_count(spark, tmp_path):
    table = make_append_table(spark, tmp_path)
    table.append_batches(
        ticks(spark, range(31), f"IF(id < 30, 0, {SECONDS_PER_DAY})"), "tick_id"
    )
    compactor = Compactor(table, target_bytes=10_000)
    compactor.compact()
    assert [day["files_left"] for day in records(compactor.layout())] == [1, 1]


@pytest.mark.parametrize(
    ("owner", "step"), [(Compactor, "_write"), (AppendTable, "put_merged")]
)
def test_compaction_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, owner, step
):
    ticks_df = ticks(spark, range(30), f"id % 3 * {SECONDS_PER_DAY}")
    make_append_table(spark, tmp_path).append_batches(ticks_df, "tick_id div 10")
    in_flight_df = make_append_table(spark, tmp_path).read()
    batch_files = list_parquet_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="staged by the test"
    ):
        patch.setattr(owner, step, crash_after(getattr(owner, step)))
        Compactor(make_append_table(spark, tmp_path)).compact()
    assert_tables_equal(make_append_table(spark, tmp_path).read(), ticks_df)

    compactor = Compactor(make_append_table(spark, tmp_path))
    compactor.compact()
    assert [day["files_left"] for day in records(compactor.layout(), "day")] == [
        1,
        1,
        3,
    ]
    assert compactor.release() == [str(path.parent) for path in batch_files[:6]]
    assert_tables_equal(compactor.table.read(), ticks_df)
    assert_tables_equal(in_flight_df, ticks_df)

    compactor.table.append(ticks_df.filter("tick_id >= 20 AND tick_id % 3 = 1"), 2)
    assert_tables_equal(compactor.table.read(), ticks_df)
    assert compactor.release() == [str(path.parent) for path in batch_files[:5]]


def test_concurrent_writes_to_same_marker_succeed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    run_concurrently(
        spark,
        lambda attempt: folder.put(f"marker-{attempt // 8}", b""),
        range(400),
        at_most=8,
    )
    assert sorted(folder.names()) == sorted(f"marker-{number}" for number in range(50))


def test_undated_log_compacts_by_size_and_still_deduplicates_redeliveries(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    compactor = RunCompactor(table, target_bytes=100_000)
    ticks_df = ticks(spark, range(10_000), "id")
    for first, last, expected_runs in [
        (0, 9, {0: 8}),
        (10, 79, {0: 78}),
        (80, 89, {0: 78, 79: 88}),
        (90, 99, {0: 78, 79: 98}),
    ]:
        table.append_batches(
            ticks_df.filter(f"tick_id div 100 BETWEEN {first} AND {last}"),
            "tick_id div 100",
        )
        assert (
            compactor.compact() == list(range(max(first - 1, 0), last))
            and table.runs() == expected_runs
        )
        assert (
            table.read().count() == 100 * (last + 1) and compactor.release(None) == []
        )
    assert compactor.compact() == [] and table.next_batch() == 100
    assert [
        str(folder)
        for folder in sorted({path.parent for path in list_parquet_files(tmp_path)})
    ] == table.live_folders()
    assert [
        n
        for path in list_parquet_files(tmp_path)
        for n in pq.read_table(path)["tick_id"].to_pylist()
    ] == list(range(10_000))
    assert_tables_equal(table.read(), ticks_df)
    incoming_df = ticks(spark, range(10_003), "id")
    assert_tables_equal(
        table.without_logged(incoming_df, ["tick_id"], 100),
        incoming_df.filter("tick_id >= 10000"),
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(RunCompactor, "_write"), (AppendTable, "put_run")]
)
def test_lagging_consumer_reads_exactly_once_after_compaction_crash(
    spark, tmp_path, monkeypatch, owner, step
):
    def consume_stream():
        writer = (
            table.stream()
            .writeStream.trigger(availableNow=True)
            .option("checkpointLocation", f"{tmp_path}/seen")
        )
        writer.start(f"{tmp_path}/copy").awaitTermination()

    ticks_df = ticks(spark, range(60), "id")
    previous_writer, table = (
        AppendTable(spark, f"{tmp_path}/log", SCHEMA) for _ in range(2)
    )
    previous_writer.append(ticks_df.filter("tick_id < 10"), 0)
    table.append(ticks_df.filter("tick_id div 10 = 1"), 1)
    consume_stream()
    table.append_batches(ticks_df.filter("tick_id >= 20"), "tick_id div 10")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="staged by the test"
    ):
        patch.setattr(owner, step, crash_after(getattr(owner, step)))
        RunCompactor(table).compact()
    assert_tables_equal(table.read(), ticks_df)

    RunCompactor(table).compact()
    assert RunCompactor(table).release(first_unread=2) == [f"{tmp_path}/log/batch=0"]
    assert sorted(table.folder.partitions("batch")) == [
        "0",
        "2",
        "3",
        "4",
        "5",
    ] and table.runs() == {0: 4}
    consume_stream()
    assert_tables_equal(table.read(), ticks_df)
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/copy"), ticks_df)


def test_archiver_resumes_after_compaction_and_deduplicates_redeliveries(
    spark, data_root, tmp_path
):
    messages = pq.read_table(data_root / "sf0.001" / "tick_messages.parquet").sort_by(
        "message_id"
    )
    ingest = partial(ingest_tick_stream, spark, str(tmp_path), str(tmp_path))
    compact = partial(compact_ingested_ticks, spark, str(tmp_path), str(tmp_path))
    append_input_file(tmp_path, "tick_messages", messages[:200])
    compact()
    append_input_file(tmp_path, "tick_messages", messages[50:])
    expected_table = expected("ingest_tick_stream", data_root / "sf0.001")
    assert_tables_equal(ingest(), expected_table)
    days = records(compact())
    assert sum(day["tick_count"] for day in days) == expected_table.num_rows
    assert {day["files_left"] for day in days if day["closed"]} == {1}
    released_paths = pq.read_table(tmp_path / "archiver" / "released")[
        "path"
    ].to_pylist()
    assert released_paths and all(Path(path).exists() for path in released_paths)


@pytest.mark.parametrize("dated_by", ["ts", None])
def test_append_tracks_written_folders_without_building_per_row_paths(
    spark, tmp_path, monkeypatch, dated_by
):
    observed_aggregates = []

    def measure_spy(df, write, *aggregates, measure=tables.measure):
        observed_aggregates.extend(aggregates)
        return measure(df, write, *aggregates)

    monkeypatch.setattr(tables, "measure", measure_spy)
    table = AppendTable(spark, str(tmp_path), SCHEMA, dated_by)
    ticks_df = ticks(spark, range(30), f"id div 10 * {SECONDS_PER_DAY}")
    assert (
        table.append(ticks_df, 7),
        table.append(ticks_df.filter("tick_id < 0"), 8),
    ) == (30, 0)
    assert table._own_folders == set(map(str, tmp_path.rglob("batch=*")))
    assert len(table._own_folders) == (3 if dated_by else 1)
    assert not [
        aggregate
        for aggregate in observed_aggregates
        if "collect_set(concat(" in aggregate
    ]
