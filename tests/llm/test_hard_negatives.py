import random
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.embeddings import (
    INVALID_VECTORS,
    scale_and_pad,
    run_reference_sql,
    make_embeddings_df,
)
from tests.support import assert_tables_equal
from tickloom.llm.hard_negatives import NegativeMiningSettings, mine_hard_negatives
from tickloom.llm.heaps import TopKHeaps
from tickloom.llm.jobs import hard_negatives
from tickloom.llm.jobs_sql import HARD_NEGATIVES
from tickloom.llm.strassen import inner_products

SIDES = st.integers(0, 13)


@settings(deadline=None)
@given(SIDES, SIDES, SIDES, st.integers(1, 5))
def test_inner_products_are_exact_beyond_double_precision_for_any_shape(
    n_rows, n_cols, dim, leaf_size
):
    rng = np.random.default_rng(n_rows)
    left, right = (
        rng.integers(-(2**29), 2**29, (count, dim)) for count in (n_rows, n_cols)
    )
    assert inner_products(left, right, leaf_size).tolist() == (left @ right.T).tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3), st.integers(0, 20))),
    st.integers(0, 9),
)
def test_merged_heaps_keep_global_top_k(entries, split_index):
    entry_array = np.array(entries, np.int64).reshape(-1, 3)
    first, second = TopKHeaps(3, 2), TopKHeaps(3, 2)
    first.merge(*entry_array[:split_index].T)
    second.merge(*entry_array[split_index:].T)
    second.merge(*first.contents())
    ranked = sorted(entries, key=lambda entry: (-entry[1], entry[2]))
    expected = [
        entry
        for heap_id in range(3)
        for entry in [entry for entry in ranked if entry[0] == heap_id][:2]
    ]
    assert list(zip(*second.contents())) == expected


def reference_triplets(rows, anchor_stride, config):
    rows = [
        (vec_id, scale_and_pad(vector, config.scale), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label)
    ]
    for anchor in (row for row in rows if row[0] % anchor_stride == 0):
        candidates = sorted(
            (-sum(map(mul, anchor[1], row[1])), row[0], row[2])
            for row in rows
            if row is not anchor
        )
        ranked = [
            (-negated_score, vec_id, label == anchor[2])
            for negated_score, vec_id, label in candidates
        ]
        for positive_score, positive_id, _ in [
            candidate for candidate in ranked if candidate[2]
        ][: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                (vec_id, score)
                for score, vec_id, same_label in ranked
                if not same_label and low <= 100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor[0], positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    ("count", "length", "every", "mining"),
    [
        (150, 3, 5, NegativeMiningSettings(scale=2, block_components=60)),
        (
            150,
            3,
            5,
            NegativeMiningSettings(
                scale=2, positives=40, negatives=2, low_percent=35, high_percent=120
            ),
        ),
        (6000, 35, 40, NegativeMiningSettings()),
    ],
)
def test_triplets_match_brute_force(spark, count, length, every, mining):
    rng = random.Random(count)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(length)], rng.choice([0, 0, 1, 2]))
        for vec_id in range(count)
    ]
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector, label)
        for vec_id, vector, label in rows
    ]
    rows += [
        rows[0],
        rows[7],
        (None, [1.0], 0),
        (-40, [1.0], None),
        (-80, [], 1),
        (-120, [0.9], 2),
        (-160, [1.0], 9),
    ]
    df = make_embeddings_df(
        spark, rows + INVALID_VECTORS, ["row", "pair", "is_anchor", "score", "rank"]
    )
    actual = mine_hard_negatives(df, F.col("vec_id") % every == 0, mining).collect()
    assert (
        sorted(map(tuple, actual))
        == sorted(reference_triplets(rows, every, mining))
        != []
    )


def test_score_bounds_are_inclusive_and_string_labels_are_supported(spark):
    rows = [
        (0, [1.0], 0),
        (1, [10.0], 0),
        (2, [-5.0], 0),
        *((n, [float(n)], 1) for n in (-5, -4, 7, 8, 10, 11)),
    ]
    df = make_embeddings_df(spark, rows).withColumn(
        "label", F.col("label").cast("string")
    )
    triplets_df = mine_hard_negatives(
        df, F.col("vec_id") == 0, NegativeMiningSettings(scale=1)
    )
    assert sorted(map(tuple, triplets_df.collect())) == [
        (0, 1, 1, 10, 10, 10),
        (0, 1, 2, 8, 10, 8),
    ]


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(1, [1.0], 0), (3, [1.0], 1)], [(0, [], 0)]]
)
def test_returns_no_triplets_without_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, rows), F.col("vec_id") % 2 == 0
        ).collect()
        == []
    )


def test_oversized_components_raise_overflow_error(spark):
    with pytest.raises(OverflowError):
        mine_hard_negatives(make_embeddings_df(spark, [(0, [1e308], 0)]), F.lit(True))


def test_job_matches_reference_sql(spark, data_root):
    sample_dir = data_root / "sf0.1"
    assert_tables_equal(
        hard_negatives(spark, str(sample_dir)),
        run_reference_sql(HARD_NEGATIVES, sample_dir / "embeddings.parquet"),
    )
