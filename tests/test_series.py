"""Splitting a series into blocks distributes the work without changing results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest

from tests.support import at, override_block_size, frame, records
from tickloom.functions.columns import with_exprs
from tickloom.operators.asof import asof_join, prune_history_for_batch
from tickloom.operators.cuts import MAX_CUTS, PartitionSizing
from tickloom.operators.series import BLOCK_COLUMN, Series

SCHEMA = "id bigint, symbol string, ts timestamp, value bigint"
ORDER = ("ts", "id")
BLOCK_SIZES = [None, 1, 7, 150]


def make_skewed_rows(count: int, seed: int) -> list[dict]:
    """Generate rows with a hot key and easily confused symbols. About half of the rows share one timestamp."""
    rng = random.Random(seed)
    symbols = ["HOT"] * 6 + ["hot", "HOT ", "", "雲'\\\""]
    return [
        {
            "id": 2**62 - row_id,
            "symbol": rng.choice(symbols),
            "ts": at(rng.choice([50, rng.randrange(100)])),
            "value": rng.randrange(-9, 10),
        }
        for row_id in rng.sample(range(10 * count), count)
    ]


def group_by_symbol(rows: list[dict]) -> dict[str, list[dict]]:
    by_symbol = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["ts"], row["id"])):
        by_symbol[row["symbol"]].append(row)
    return by_symbol


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_block_overlap_covers_every_window_frame(spark, block_rows):
    rows = make_skewed_rows(900, seed=1)
    df = frame(spark, SCHEMA, rows)
    with override_block_size(spark, block_rows):
        series = Series.plan(df, ORDER, before=9, after=3)
    assert series.is_split == bool(block_rows)
    windowed_df = with_exprs(
        series.spread(df),
        total=f"sum(value) {series.last(10)}",
        ahead=f"lead(id, 3) {series.in_order}",
    )
    expected = [
        (
            row["id"],
            sum(other["value"] for other in group[max(0, index - 9) : index + 1]),
            lead_row and lead_row["id"],
        )
        for group in group_by_symbol(rows).values()
        for index, (row, lead_row) in enumerate(
            zip(group, [*group[3:], None, None, None])
        )
    ]
    assert [
        (row["id"], row["total"], row["ahead"])
        for row in records(series.trim(windowed_df), "id")
    ] == sorted(expected)


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_running_state_propagates_across_blocks_of_filtered_rows(spark, block_rows):
    df = frame(spark, SCHEMA, make_skewed_rows(900, seed=2))
    with override_block_size(spark, block_rows):
        series = Series.plan(df, ORDER)
    result_df = series.numbered(
        series.running(series.assign(df.filter("id % 3 = 0")), total="value")
    )
    result_df = series.previous(result_df, "IF(value = 9, id, NULL)", "last_nine")
    for group in group_by_symbol(records(result_df)).values():
        last_nine_ids = accumulate(
            group, lambda acc, row: row["id"] if row["value"] == 9 else acc, initial=0
        )
        assert [row["total"] for row in group] == list(
            accumulate(row["value"] for row in group)
        )
        assert [(row["position"], row["length"]) for row in group] == [
            (n + 1, len(group)) for n in range(len(group))
        ]
        assert [row["last_nine"] or 0 for row in group] == list(last_nine_ids)[:-1]


def test_hot_key_with_identical_timestamps_is_split_by_default(spark):
    total_rows = 60_000 * spark.sparkContext.defaultParallelism + 1_500_000
    df = spark.range(total_rows).selectExpr(
        "id",
        "IF(id % 4 > 0, 'HOT', string(id % 1000)) AS symbol",
        "timestamp_seconds(0) AS ts",
    )
    series = Series.plan(df, ORDER, before=49)
    block_counts_df = series.spread(df).groupBy("symbol", BLOCK_COLUMN).count()
    max_block_rows, rows_with_overlap, other_keys_split = block_counts_df.selectExpr(
        "max(count)", "sum(count)", f"any(symbol != 'HOT' AND {BLOCK_COLUMN} > 0)"
    ).first()
    assert max_block_rows < total_rows / 8
    assert rows_with_overlap < 1.15 * total_rows
    assert not other_keys_split


@pytest.mark.parametrize("block_rows", [None, 40])
@pytest.mark.parametrize(
    "moment",
    [
        "timestamp_ntz'2025-01-01' + make_dt_interval(id)",
        "date'2025-01-01' + id",
        "format_string('%04d', id)",
    ],
)
def test_supports_any_sort_key_type_with_and_without_splitting(
    spark, block_rows, moment
):
    df = (
        spark.range(400)
        .selectExpr("int(id) AS id")
        .selectExpr("id", "'A' AS symbol", f"{moment} AS moment")
    )
    with override_block_size(spark, block_rows):
        series = Series.plan(df, ["moment"], before=2)
    assert series.is_split == bool(block_rows)
    lagged_df = series.trim(
        with_exprs(series.spread(df), earlier=f"lag(id, 2) {series.in_order}")
    )
    assert [row["earlier"] for row in records(lagged_df, "id")] == [
        None,
        None,
        *range(398),
    ]


def test_planning_scans_input_at_most_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with override_block_size(spark, 50):
        assert Series.plan(
            frame(spark, SCHEMA, make_skewed_rows(900, 5)).mapInArrow(
                count_rows, SCHEMA
            ),
            ORDER,
        ).is_split
    assert rows_read.value == 2 * 900


def test_split_point_count_is_bounded_for_large_inputs():
    sizing = PartitionSizing.for_rows(2 * 10**12, cores=8000)
    assert sizing.total / sizing.block_rows <= MAX_CUTS
    assert sizing.tasks >= 8000


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
@pytest.mark.parametrize("known_count", [6, 700])
def test_asof_join_matches_brute_force_search(spark, block_rows, known_count):
    left_rows, right_rows = make_skewed_rows(500, seed=3), make_skewed_rows(
        known_count, seed=4
    )
    left_rows += [
        {"id": 1, "symbol": None, "ts": at(50)},
        {"id": 2, "symbol": "HOT", "ts": None},
    ]
    with override_block_size(spark, block_rows):
        joined_df = asof_join(
            frame(spark, SCHEMA, left_rows),
            frame(spark, SCHEMA, right_rows),
            "id",
            {"earlier": "id"},
            following={"later": "id"},
            max_age=timedelta(seconds=20),
            left_id="id",
        )
    right_by_symbol = group_by_symbol(right_rows)
    joined_rows = records(joined_df)
    assert sorted(row["id"] for row in joined_rows) == sorted(
        row["id"] for row in left_rows
    )
    for row in joined_rows:
        candidates = right_by_symbol[row["symbol"]] if row["ts"] else []
        earlier_ids = [
            other["id"]
            for other in candidates
            if timedelta(0) <= row["ts"] - other["ts"] <= timedelta(seconds=20)
        ]
        later_ids = [other["id"] for other in candidates if other["ts"] > row["ts"]]
        assert (row["earlier"], row["later"]) == (
            earlier_ids[-1] if earlier_ids else None,
            later_ids[0] if later_ids else None,
        )


@pytest.mark.parametrize("listed_symbols", [0, 1000])
def test_prunes_history_to_rows_needed_by_batch(spark, monkeypatch, listed_symbols):
    monkeypatch.setattr("tickloom.operators.asof._MAX_LISTED_SYMBOLS", listed_symbols)
    seconds = {
        "A": [-700_000, *range(0, 100, 10)],
        "quiet": [-900_000, -800_000],
        "not in the batch": [-600_000],
    }
    seconds |= {"resumes": [500_000, 600_000], "busy but not in the batch": [41, 42]}
    rows = [
        {"id": second, "symbol": symbol, "ts": at(second)}
        for symbol in seconds
        for second in seconds[symbol]
    ]
    history_df = frame(spark, SCHEMA, rows)
    lookup_keys = [("A", 35), ("A", 50), ("quiet", 5), ("resumes", 95)]
    batch_df = frame(
        spark,
        SCHEMA,
        [{"symbol": symbol, "ts": at(second)} for symbol, second in lookup_keys],
    )
    retained_rows = records(
        prune_history_for_batch(history_df, "id", batch_df, following=True), "id"
    )
    assert [row["id"] for row in retained_rows] == [-800_000, 30, 40, 50, 60, 500_000]
    assert prune_history_for_batch(history_df, "id", batch_df.filter("false")).isEmpty()
