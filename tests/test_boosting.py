"""Tests for histogram boosting: parity with exact boosting, shared passes, early stopping and cache loss recovery."""

import pickle
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD, SparkContext
from pytest import approx

from tests.support import reference_auc, at, count_spark_jobs, records
from tickloom.models import binned_rows, gradients
from tickloom.models.boosting import Booster, FitSpec, fit_boosters
from tickloom.models.gradients import (
    TREE,
    GrowingTree,
    PassRequest,
    _accumulate,
    _is_drawn,
    sum_gradients,
)
from tickloom.models.learners import get_feature_importances, score
from tickloom.models.trees import NO_SPLIT, BoostingParams
from tickloom.sources.tables import read_table
from tickloom.workspace import get_shared_folder, stage

FEATURES = ["a", "b", "c", "flat"]
NO_SUBSAMPLING = BoostingParams(
    trees=6,
    max_depth=3,
    learning_rate=0.3,
    row_share=1,
    feature_share=1,
    min_split_gain=1,
    l1=2,
    l2=3,
)
WITH_SUBSAMPLING = BoostingParams(trees=9, max_depth=3)


@pytest.fixture(scope="module")
def table():
    """Generate synthetic examples with low-cardinality features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(-10, 10, (1500, 3)) / 7, columns=FEATURES[:3]
    ).assign(flat=1.0, id=range(1500))
    return pdf.assign(
        target=(pdf.a * pdf.b + pdf.a > rng.normal(size=1500)).astype(int),
        fold=pdf.id % 3,
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return stage(spark.createDataFrame(table))


def predict_probabilities(booster, examples):
    return np.array(
        [
            row["p_up"]
            for row in records(
                score(booster.model(examples.sparkSession), examples), "id"
            )
        ]
    )


def leaf_value_and_gain(g, h, settings):
    thresholded_grad = np.sign(g.sum()) * max(abs(g.sum()) - settings.l1, 0)
    return (
        -settings.learning_rate * thresholded_grad / (h.sum() + settings.l2),
        thresholded_grad**2 / (h.sum() + settings.l2) / 2,
    )


def reference_tree_predictions(x, g, h, depth, settings):
    """Return each row's leaf value from a tree grown by exhaustive split search on unbinned features."""
    leaf_value, parent_gain = leaf_value_and_gain(g, h, settings)
    best_split = None
    best_gain = settings.min_split_gain
    for left in (
        (column <= threshold for column in x.T for threshold in np.unique(column))
        if depth
        else ()
    ):
        gain = (
            sum(
                leaf_value_and_gain(g[mask], h[mask], settings)[1]
                for mask in (left, ~left)
            )
            - parent_gain
        )
        if (
            gain > best_gain + 1e-9
            and min(h[left].sum(), h[~left].sum()) >= settings.min_leaf_weight
        ):
            best_split, best_gain = left, gain
    predictions = np.full(len(g), leaf_value)
    for mask in () if best_split is None else (best_split, ~best_split):
        predictions[mask] = reference_tree_predictions(
            x[mask], g[mask], h[mask], depth - 1, settings
        )
    return predictions


def test_model_matches_exact_greedy_boosting(spark, table, examples):
    margins = np.zeros(len(table))
    for _ in range(NO_SUBSAMPLING.trees):
        p = 1 / (1 + np.exp(-margins))
        margins += reference_tree_predictions(
            table[FEATURES].to_numpy(),
            p - table.target.to_numpy(),
            p * (1 - p),
            3,
            NO_SUBSAMPLING,
        )
    (booster,) = fit_boosters(examples, FEATURES, ["id"], [FitSpec(NO_SUBSAMPLING)])
    assert predict_probabilities(booster, examples) == approx(
        1 / (1 + np.exp(-margins)), abs=1e-5
    )
    importances = get_feature_importances(booster.classifier(spark), FEATURES)
    assert (
        importances["a"]
        > importances["b"]
        > importances["c"]
        >= importances["flat"]
        == 0
    )


def test_overlapping_trees_use_fewer_passes_and_fit_leaves_to_current_gradients(
    spark, table, examples
):
    settings = replace(NO_SUBSAMPLING, learning_rate=0.1)
    job_counts = [count_spark_jobs(spark)]
    for overlap in (0, 0.3):
        (booster,) = fit_boosters(
            examples, FEATURES, ["id"], [FitSpec(replace(settings, overlap=overlap))]
        )
        job_counts.append(count_spark_jobs(spark))
    assert (job_counts[1] - job_counts[0]) - (
        job_counts[2] - job_counts[1]
    ) == 6 * 3 - (6 + 2)

    p_after = predict_probabilities(booster, examples)
    last_tree = booster.trees.pop()
    p_before = predict_probabilities(booster, examples)
    margin_deltas = np.log(p_after / (1 - p_after)) - np.log(p_before / (1 - p_before))
    for leaf_value, (g, h) in zip(last_tree.values, last_tree.totals):
        if leaf_value:
            in_leaf = np.isclose(margin_deltas, leaf_value, atol=1e-10)
            assert (g, h) == approx(
                (
                    (p_before - table.target)[in_leaf].sum(),
                    (p_before * (1 - p_before))[in_leaf].sum(),
                ),
                abs=1e-3,
            )


def test_models_share_passes_and_never_train_on_validation_fold(spark, examples):
    job_counts = [count_spark_jobs(spark)]
    fit_specs = [
        FitSpec(replace(WITH_SUBSAMPLING, seed=seed), fold)
        for seed in (1, 2)
        for fold in range(3)
    ]
    boosters = fit_boosters(examples, FEATURES, ["id"], fit_specs, "fold")
    job_counts.append(count_spark_jobs(spark))
    flipped_df = examples.selectExpr(
        *FEATURES, "id", "fold", "IF(fold = 0, 1 - target, target) AS target"
    )
    (single_booster,) = fit_boosters(
        flipped_df, FEATURES, ["id"], fit_specs[:1], "fold"
    )
    assert count_spark_jobs(spark) - job_counts[1] == job_counts[1] - job_counts[0]
    same_seed_probs, other_seed_probs = (
        list(predict_probabilities(boosters[i], examples)) for i in (0, 3)
    )
    assert (
        list(predict_probabilities(single_booster, examples))
        == same_seed_probs
        != other_seed_probs
    )


def test_fit_is_deterministic_across_partitioning_and_cache_loss(spark, monkeypatch):
    df = spark.range(400_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y"
    )
    df = df.selectExpr("*", "int(x + y > hash(id, 2) / 1e9) AS target")
    checkpoints = set(
        Path(get_shared_folder(spark).removeprefix("file:")).rglob("rdd-*")
    )
    (first,) = fit_boosters(df, ["x", "y"], ["id"], [FitSpec(WITH_SUBSAMPLING)])

    def unpersist_and_scan(binned, requests, scan=binned_rows.BinnedRows.scan):
        binned._blocks.unpersist(blocking=True)
        return scan(binned, requests)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(binned_rows, "UPDATES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(binned_rows.BinnedRows, "scan", unpersist_and_scan)
    (second,) = fit_boosters(
        df.repartition(3), ["x", "y"], ["id"], [FitSpec(WITH_SUBSAMPLING)]
    )
    assert [tree.totals.tolist() for tree in first.trees] == [
        tree.totals.tolist() for tree in second.trees
    ]
    assert first.trees[0].totals[:, 1].sum() == approx(0.8 * 400_000 / 4, rel=0.01)
    assert (
        set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("rdd-*"))
        <= checkpoints
    )


def test_early_stopping_triggers_exactly_at_patience_limit(table, examples):
    overfit_params = BoostingParams(
        trees=300, max_depth=4, learning_rate=0.8, min_leaf_weight=0.1
    )
    fit_specs = [
        FitSpec(overfit_params, 0, patience=4),
        FitSpec(replace(overfit_params, overlap=9), 0, 3),
        FitSpec(replace(overfit_params, trees=2), 0, 4),
    ]
    *early_stopped, two_tree_booster = fit_boosters(
        examples, FEATURES, ["id"], fit_specs, "fold"
    )
    assert len(two_tree_booster.trees) == len(two_tree_booster.val_auc) == 2
    for booster in early_stopped:
        assert (
            len(booster.trees)
            == len(booster.val_auc)
            == booster.best_round + booster.fit.patience
        )
        val_mask = table.fold == 0
        expected_auc = reference_auc(
            table.target[val_mask], predict_probabilities(booster, examples)[val_mask]
        )
        assert (
            booster.best_auc == max(booster.val_auc) == approx(expected_auc, abs=1e-5)
        )


@pytest.mark.parametrize(("depth", "sweeps"), [(0, 3), (5, 3), (10, 5)])
def test_joint_histograms_use_fewer_scans_and_match_per_feature_sums(
    monkeypatch, depth, sweeps
):
    rng = np.random.default_rng(depth)
    row_ids = np.arange(100_000)
    bins = rng.integers(0, 32, (6, len(row_ids)), np.uint8)
    gradients = rng.integers(-9, 9, len(row_ids)) + 1j
    is_sampled = rng.random(len(row_ids)) < 0.8
    levels = []
    num_leaves = 1
    leaf_ids = np.zeros(len(row_ids), int)
    for _ in range(depth):
        is_split = np.arange(num_leaves) % 7 != 3
        feature = rng.integers(0, 6, num_leaves, np.int32)
        right_child = np.int32(num_leaves - 1 + is_split.cumsum())
        threshold = np.where(
            is_split, rng.integers(8, 24, num_leaves), NO_SPLIT
        ).astype(np.uint8)
        levels.append((feature, threshold, right_child))
        leaf_ids = np.where(
            bins[feature[leaf_ids], row_ids] > threshold[leaf_ids],
            right_child[leaf_ids],
            leaf_ids,
        )
        num_leaves += int(is_split.sum())
    features = np.array([0, 1, 3, 4, 5])
    expected, actual = np.zeros((2, num_leaves, len(features), 32), complex)
    for i, feature in enumerate(features):
        np.add.at(
            expected,
            (leaf_ids[is_sampled], i, bins[feature, is_sampled]),
            gradients[is_sampled],
        )

    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    _accumulate(
        actual,
        GrowingTree(levels, num_leaves, features, 0),
        bins,
        gradients,
        is_sampled,
    )
    assert np.add.at.call_count == sweeps
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize(
    ("rows", "tasks"), [(1_000, 2), (9_000_000, 12), (15_000_000, 12), (90_000_000, 84)]
)
def test_task_count_is_a_multiple_of_cores_for_large_inputs(rows, tasks):
    assert binned_rows.compute_task_count(rows, models=1, cores=12) == tasks


def test_large_histograms_are_merged_on_executors_with_same_result(spark, monkeypatch):
    df = spark.range(400_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y", "hash(id, 3) AS z"
    )
    df = df.selectExpr("*", "int(x + y > hash(id, 2) / 1e9) AS target")
    result_sizes = []

    def collect_and_record_size(rdd, collect=RDD.collect):
        collected = collect(rdd)
        result_sizes.append(len(pickle.dumps(collected)))
        return collected

    def fit():
        result_sizes.clear()
        (booster,) = fit_boosters(
            df,
            "xyz",
            ["id"],
            [FitSpec(BoostingParams(trees=3, max_depth=4), 1, 5)],
            "id % 2",
        )
        return booster.val_auc, [tree.totals.tolist() for tree in booster.trees]

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    shuffled_result = fit()
    assert max(result_sizes[-3:]) < 4000
    monkeypatch.setattr(binned_rows, "DIRECT_BYTES", 1 << 40)
    assert fit() == shuffled_result
    assert max(result_sizes[-3:]) > 40_000


def test_low_subsample_rate_scans_only_sampled_rows(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (3, 1000), np.uint8)
    is_sampled = rng.random(1000) < 0.5
    gradients = rng.integers(-9, 9, 1000) + 1j
    features = np.array([0, 2])
    expected, actual = np.zeros((2, 2, len(features), 32), complex)
    for i, feature in enumerate(features):
        np.add.at(
            expected,
            (np.int8(bins[2, is_sampled] > 9), i, bins[feature, is_sampled]),
            gradients[is_sampled],
        )

    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    _accumulate(
        actual,
        GrowingTree([(np.int32([2]), np.uint8([9]), np.int32([1]))], 2, features, 0),
        bins,
        gradients,
        is_sampled,
    )
    assert {len(call.args[2]) for call in np.add.at.call_args_list} == {
        is_sampled.sum()
    }
    assert np.array_equal(actual, expected)


def test_small_trees_share_scans_and_skip_validation_rows(monkeypatch):
    rng = np.random.default_rng(0)
    row_ids = np.arange(100_000)
    bins = rng.integers(0, 32, (6, len(row_ids)), np.uint8)
    target = rng.integers(0, 2, len(row_ids), np.int8)
    block = {
        "bins": bins,
        "target": target,
        "key": np.uint64(row_ids),
        "part": row_ids // 20_000,
        0: np.zeros(len(row_ids)),
    }
    stump = [(np.int32([2]), np.uint8([9]), np.int32([1]))]
    trees = [
        GrowingTree(stump, 2, np.array([0, 2, 3, 5]), 1),
        GrowingTree([], 1, np.array([0, 1, 3, 4]), 2),
    ]
    expected = [np.zeros((tree.leaves, 4, 32), complex) for tree in trees]
    for tree, histogram, leaf_ids in zip(
        trees, expected, (np.int8(bins[2] > 9), 0 * target)
    ):
        train_mask = _is_drawn(
            block["key"], tree.row_seed, WITH_SUBSAMPLING.row_share
        ) & (block["part"] != 3)
        for i, feature in enumerate(tree.features):
            np.add.at(
                histogram,
                (leaf_ids[train_mask], i, bins[feature, train_mask]),
                0.5 - target[train_mask] + 0.25j,
            )

    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    actual = dict(
        sum_gradients(
            [block], {0: PassRequest([], trees, WITH_SUBSAMPLING, 3, False)}, 32
        )
    )
    assert [len(call.args[2]) for call in np.add.at.call_args_list] == [80_000] * 3
    assert all(
        np.array_equal(actual[0, TREE, n].view(complex)[..., 0], histogram)
        for n, histogram in enumerate(expected)
    )


def test_small_remainder_is_merged_into_last_block(spark, monkeypatch):
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 20_000)
    df = spark.range(0, 41_000, 1, 1).selectExpr(
        "array(double(id)) AS values", "1 AS target", "id key", "0 part"
    )
    keys = (
        binned_rows._blocks(df, [np.array([9.5])], 1)
        .map(lambda block: block["key"])
        .collect()
    )
    assert list(map(len, keys)) == [20_000, 21_000]
    assert np.array_equal(np.concatenate(keys), np.arange(41_000))


@pytest.mark.parametrize(
    ("rows", "models", "division"),
    [
        (1_000, 10, (1, 2)),
        (270_000, 1, (1, 5)),
        (270_000, 5, (5, 2)),
        (960_000, 12, (4, 5)),
        (9_000_000, 12, (1, 12)),
    ],
)
def test_parallelizes_across_models_only_when_blocks_are_too_few(
    rows, models, division
):
    assert binned_rows.plan_parallelism(rows, models, cores=12) == division


def test_model_groups_avoid_histogram_shuffle_and_grow_identical_trees(
    spark, monkeypatch
):
    df = spark.range(100_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y"
    )
    df = df.selectExpr("*", "int(x + y > hash(id, 2) / 1e9) AS target")
    fit_specs = [
        FitSpec(replace(WITH_SUBSAMPLING, learning_rate=rate), 1, 5)
        for rate in (0.15, 0.05, 0.1)
    ]

    def fit():
        boosters = fit_boosters(df, "xy", ["id"], fit_specs, "id % 2")
        return [
            (booster.val_auc, [tree.totals.tolist() for tree in booster.trees])
            for booster in boosters
        ]

    monkeypatch.setattr(binned_rows, "UPDATES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    single_group_result = fit()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *_: pytest.fail("The histograms of a few rows were shuffled."),
    )
    assert fit() == single_group_result


def test_rows_are_sampled_once_per_tree_not_per_pass(monkeypatch):
    rng = np.random.default_rng(0)
    settings = BoostingParams(trees=24, max_depth=4)
    sampled_seeds = []
    initial_block = {
        "bins": rng.integers(0, 32, (3, 1001), np.uint8),
        "key": rng.integers(0, 2**64, 1001, np.uint64),
    }
    initial_block |= {
        "target": np.int8(initial_block["bins"][0] > rng.integers(0, 32, 1001)),
        "part": np.zeros(1001),
        0: np.zeros(1001),
    }

    def fit(trees_per_update):
        block = initial_block
        booster = Booster(FitSpec(settings), "abc", [])
        while request := booster.request():
            if update_block := len(request.finished) >= trees_per_update:
                (block,) = gradients.with_trees_added([block], {0: request})
                request = request._replace(finished=())
            splits = gradients.conclude(
                sum_gradients([block], {0: request}, 32), {0: settings}
            )
            booster.advance(request, [level for _, level in splits], [], update_block)
            assert (
                len(block)
                <= len(initial_block)
                + settings.trees_at_once
                + binned_rows.TREES_PER_UPDATE
            )
        return [tree.totals.tolist() for tree in booster.trees], [
            tree.row_seed for tree in booster.trees
        ]

    def sampling_spy(keys, seed, fraction):
        sampled_seeds.append(seed)
        return _is_drawn(keys, seed, fraction)

    result_without_updates = fit(settings.trees + 1)
    monkeypatch.setattr(gradients, "_is_drawn", sampling_spy)
    totals, seeds = fit(binned_rows.TREES_PER_UPDATE)
    assert (totals, seeds) == result_without_updates
    assert [sampled_seeds.count(seed) for seed in seeds[8:]] == [1] * 16
