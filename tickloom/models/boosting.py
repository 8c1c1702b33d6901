"""Distributed histogram-based gradient boosting that trains multiple models at once.

Rows are binned once. In each pass, every task sums its rows' gradients by leaf, feature and bin. Spark merges these
histograms, whose size is independent of the row count, and the best splits are chosen from them. All models share a
pass, whether they are cross-validation folds, ensemble members or hyperparameter trials. The same pass evaluates each
model's latest tree on held-out rows, so early stopping takes effect immediately. When there are too few rows to give
every core a full block, the models are divided into groups whose passes run concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tickloom.models.binned_rows import TREES_PER_UPDATE, BinnedRows
from tickloom.models.gradients import GrowingTree, PassRequest, compute_roc_auc
from tickloom.models.learners import build_assembler
from tickloom.models.tree_export import to_spark_gbt
from tickloom.models.trees import BoostingParams, Splits, Tree
from tickloom.session import run_concurrently

log = logging.getLogger(__name__)

EARLY_STOPPING_ROUNDS = 10


@dataclass(frozen=True)
class FitSpec:
    """Specification for training one model on all folds except ``held_out``.

    If ``patience`` is set, training stops after that many trees without an improvement in held-out ROC AUC.
    """

    settings: BoostingParams
    held_out: int | None = None
    patience: int | None = None

    def __post_init__(self) -> None:
        if self.patience is not None and (self.held_out is None or self.patience < 1):
            raise ValueError(
                "Stopping early takes a held-out part and a patience of at least 1."
            )


class Booster:
    """Training state of one model: its finished ``trees`` and, with early stopping, the ``val_auc`` after each."""

    def __init__(
        self, spec: FitSpec, features: Sequence[str], bin_edges: Sequence[np.ndarray]
    ):
        self.fit = spec
        self.features = features
        self.borders = bin_edges
        self.trees: list[Tree] = []
        self.val_auc: list[float | None] = []
        self._growing: list[Tree] = []
        self._waiting: list[Tree] = []
        self._in_margins = 0

    @property
    def best_round(self) -> int:
        """Number of trees to keep: up to the first with the best validation AUC, or all without early stopping."""
        if self.fit.patience is None:
            return len(self.trees)
        return 1 + int(np.argmax([score or 0 for score in self.val_auc] or [0]))

    @property
    def best_auc(self) -> float | None:
        return self.val_auc[self.best_round - 1]

    def classifier(self, spark: SparkSession) -> GBTClassificationModel:
        """Export the trees up to the best round as a Spark GBT classifier."""
        return to_spark_gbt(spark, self.trees[: self.best_round], self.borders)

    def model(self, spark: SparkSession) -> PipelineModel:
        """Return a pipeline that assembles the feature columns and applies the best-round classifier."""
        return PipelineModel([build_assembler(self.features), self.classifier(spark)])

    def request(self) -> PassRequest | None:
        """Build this model's request for the next pass, or return None if training is complete."""
        settings = self.fit.settings
        patience = self.fit.patience
        # Only start trees that are required regardless of the pending validation result.
        num_required = (
            min(settings.trees, self.best_round + patience)
            if patience
            else settings.trees
        )
        num_started = len(self.trees) + len(self._growing)
        for tree_index in range(
            num_started + len(self._waiting),
            min(num_started + 1 + TREES_PER_UPDATE, settings.trees),
        ):
            self._waiting.append(Tree(settings, tree_index, len(self.features)))
        if num_started < num_required and len(self._growing) < settings.trees_at_once:
            self._growing.append(self._waiting.pop(0))
        needs_validation = bool(patience) and len(self.val_auc) < len(self.trees)
        if not self._growing and not needs_validation:
            return None
        finished = [
            (tree.levels, tree.values) for tree in self.trees[self._in_margins :]
        ]
        growing = [
            GrowingTree(tree.levels, len(tree.totals), tree.features, tree.row_seed)
            for tree in self._growing
        ]
        sample_specs = [
            (tree.row_seed, settings.row_share)
            for tree in (*self._growing, *self._waiting)
        ]
        return PassRequest(
            finished,
            growing,
            settings,
            self.fit.held_out,
            needs_validation,
            sample_specs,
        )

    def advance(
        self,
        request: PassRequest,
        splits: Sequence[Splits],
        bucket_stats: Sequence[tuple],
        margins_updated: bool,
    ) -> None:
        """Apply the results of a pass. Only the oldest tree may finish, since only its gradients are up to date."""
        if margins_updated:
            self._in_margins = len(self.trees)
        if request.validate:
            self.val_auc.append(compute_roc_auc(bucket_stats))
        for tree, level_splits in zip(self._growing, splits):
            tree.deepen(level_splits)
        if self._growing and self._growing[0].is_grown:
            self.trees.append(self._growing.pop(0))


def fit_boosters(
    examples: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    specs: Sequence[FitSpec],
    fold_expr: str = "0",
) -> list[Booster]:
    """Train one booster per spec on ``target`` in shared passes. Expects materialized examples with finite features.

    ``id_cols`` are the columns hashed for row sampling, and ``fold_expr`` is an integer SQL expression that assigns
    rows to folds. The same input produces the same models on any cluster.
    """
    held_out_folds = {spec.held_out for spec in specs}
    common_held_out = held_out_folds.pop() if len(held_out_folds) == 1 else None
    with closing(
        BinnedRows(examples, features, id_cols, len(specs), fold_expr, common_held_out)
    ) as binned_rows:
        boosters = [Booster(spec, features, binned_rows.borders) for spec in specs]
        boosters_by_cost = sorted(
            enumerate(boosters), key=lambda item: -item[1].fit.settings.trees_at_once
        )

        def train_group(group_index: int) -> int:
            with closing(binned_rows.copy()) as group_rows:
                return _train_booster_group(
                    group_rows,
                    dict(boosters_by_cost[group_index :: binned_rows.groups]),
                )

        if binned_rows.groups == 1:
            num_passes = _train_booster_group(binned_rows, dict(enumerate(boosters)))
        else:
            num_passes = max(
                run_concurrently(
                    examples.sparkSession, train_group, range(binned_rows.groups)
                )
            )
    log.info(
        "Grew %d trees for %d models in %d passes",
        sum(len(booster.trees) for booster in boosters),
        len(specs),
        num_passes,
    )
    return boosters


def _train_booster_group(
    binned_rows: BinnedRows, boosters: Mapping[int, Booster]
) -> int:
    """Train the boosters to completion in shared passes and return the number of passes."""
    num_passes = 0
    while requests := {
        model: next_request
        for model, booster in boosters.items()
        if (next_request := booster.request())
    }:
        results, margins_updated = binned_rows.scan(requests)
        for model, request in requests.items():
            boosters[model].advance(request, *results[model], margins_updated)
        num_passes += 1
    return num_passes
