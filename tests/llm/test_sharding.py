import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    documents,
    preserves_extra_columns,
    uses_python_udf,
)
from tests.support import records
from tickloom.llm.jobs import balanced_shards
from tickloom.llm.sharding import ShardingConfig, assign_shards, write_shards


def size(row):
    return len((row["text"] or "").encode()) + 16


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


@pytest.mark.parametrize("part_bytes", [1 << 20, 9000])
def test_shard_sizes_are_within_tolerance_when_a_third_of_rows_are_duplicates(
    spark, part_bytes
):
    rng = random.Random(0)
    rows = [
        (n, "a copy " * 9 if n % 3 == 0 else f"{n // 2}" + "é" * (n // 2 % 40))
        for n in range(6000)
    ]
    rows = rng.sample(rows, len(rows)) + EDGE_CASE_DOCUMENTS
    sharded_df = assign_shards(
        documents(spark, rows, ["shard", "_key", "_part"]),
        ShardingConfig(8, 0.005, part_bytes),
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not uses_python_udf(sharded_df)

    actual = records(sharded_df)
    assert to_sorted_tuples(actual, "doc_id", "text") == sorted(
        rows, key=repr
    ) and preserves_extra_columns(actual, "_key", "_part")
    shards = group_by_shard(actual)
    target_bytes = sum(map(size, actual)) / 8
    cumulative_bytes = 0
    assert sorted(shards) == list(range(8))
    for shard in range(8):
        cumulative_bytes += sum(map(size, shards[shard]))
        assert (
            abs(cumulative_bytes - (shard + 1) * target_bytes) <= 0.005 * target_bytes
        )
    small_groups = {
        (row["text"], row["shard"]) for row in actual if row["text"] != "a copy " * 9
    }
    assert len(small_groups) == len({text for text, _ in small_groups})


def test_shard_boundaries_match_full_sort_with_zero_tolerance(spark):
    rng = random.Random(1)
    rows = sorted(
        (key, "x" * rng.randrange(900)) for key in rng.sample(range(2**40), 2000)
    )
    shards = group_by_shard(
        records(
            assign_shards(
                documents(spark, rows[::-1]),
                ShardingConfig(7, tolerance=0),
                F.col("doc_id"),
            )
        )
    )
    offsets = list(accumulate((len(text) + 16 for _, text in rows), initial=0))
    bounds = [
        min(
            range(2001), key=lambda count: abs(offsets[count] - shard * offsets[-1] / 7)
        )
        for shard in range(8)
    ]
    for shard, (start, end) in enumerate(pairwise(bounds)):
        assert [(row["doc_id"], row["text"]) for row in shards[shard]] == rows[
            start:end
        ]


def test_custom_sort_key_gives_total_order(spark):
    descending_df = documents(spark, [(n, "x") for n in range(99, -1, -1)])
    actual = records(assign_shards(descending_df, ShardingConfig(4), F.col("doc_id")))
    assert all(row["doc_id"] == 25 * row["shard"] + row["slot"] for row in actual)


def test_unsplittable_input_leaves_shards_empty(spark):
    shards = group_by_shard(
        records(
            assign_shards(documents(spark, [(1, "x" * 3_000_000), *[(2, "same")] * 50]))
        )
    )
    assert (
        sum(map(len, shards.values())) == 51
        and len(shards) <= 2
        and set(shards) <= set(range(40))
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_job_writes_balanced_shards_and_returns_manifest(spark, data_root, tmp_path):
    input_rows = (
        pq.read_table(data_root / "sf0.1" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    actual = records(
        balanced_shards(spark, str(data_root / "sf0.1"), output_dir=str(tmp_path)),
        "doc_id",
    )
    assert [(row["size"], row["text_crc32"]) for row in actual] == [
        (size(row), zlib.crc32(row["text"].encode())) for row in input_rows
    ]
    shard_sizes = [
        sum(row["size"] for row in rows) for rows in group_by_shard(actual).values()
    ]
    assert (
        len(shard_sizes) == len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 40
    )
    assert max(shard_sizes) - sum(shard_sizes) / 40 <= max(
        row["size"] for row in actual
    )
