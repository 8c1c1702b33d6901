"""Histogram-based decision trees, grown level by level over binned features.

The last axis of histograms and totals has size two. For boosting it holds the gradient sum G (probability minus
target) and the Hessian sum H (p(1 - p)). For random forests it holds the counts of the negative (price down) and
positive (price up) classes.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from tickloom.operators.labels import SEED

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum bin index, so splitting on it sends every row left.
NO_SPLIT = 255
# Prevents division by zero for a zero-weight leaf when there is no L2 penalty.
_EPSILON = 1e-12

# Per leaf: index into the sampled features, highest bin sent left, and gain. The last array holds the new leaf totals.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with log loss. The defaults match the untuned tick classifier.

    A leaf adds ``-learning_rate * sign(G) * max(|G| - l1, 0) / (H + l2)`` to the log-odds. A split requires H of at
    least ``min_leaf_weight`` in each child and must reduce the regularised loss by more than ``min_split_gain``.

    Training is pipelined: a tree can start before the previous one finishes, provided the learning rates of the
    unfinished trees sum to at most ``overlap``. Its upper splits then use slightly stale gradients, while its last
    split and leaf values use gradients that include all earlier trees. An ``overlap`` of 0 trains trees sequentially.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_weight: float = 3.0
    row_share: float = 0.8
    feature_share: float = 0.8
    min_split_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    overlap: float = 0.3
    seed: int = SEED

    def __post_init__(self) -> None:
        all_positive = (
            min(
                self.trees,
                self.max_depth,
                self.learning_rate,
                self.row_share,
                self.feature_share,
            )
            > 0
        )
        if (
            not all_positive
            or max(self.row_share, self.feature_share) > 1
            or min(self.l1, self.l2, self.seed) < 0
        ):
            raise ValueError(
                f"Sizes and rate must be positive, shares up to 1, penalties and seed from 0 on: {self}"
            )

    @property
    def trees_at_once(self) -> int:
        return min(
            max(int(round(self.overlap / self.learning_rate, 9)), 1), self.max_depth
        )

    def leaf_values(self, totals: np.ndarray) -> np.ndarray:
        return (
            -self.learning_rate
            * np.sign(totals[..., 0])
            * self._pull(totals)
            / self._resistance(totals)
        )

    def loss_saved(self, totals: np.ndarray) -> np.ndarray:
        """Return the second-order estimate of how much a full Newton step reduces a leaf's regularised loss."""
        return self._pull(totals) ** 2 / (2 * self._resistance(totals))

    def best_splits(self, histograms: np.ndarray) -> Splits:
        """Find each leaf's highest-gain split from histograms indexed by leaf, sampled feature and bin.

        Ties are broken by the first feature, then the lowest bin.
        """
        leaves = np.arange(len(histograms))
        left = histograms.cumsum(axis=2)
        parent = left[:, :1, -1:]
        right = parent - left
        gains = self.loss_saved(left) + self.loss_saved(right) - self.loss_saved(parent)
        gains *= np.minimum(left[..., 1], right[..., 1]) >= self.min_leaf_weight
        feature_idx, bin_idx = np.divmod(
            gains.reshape(len(leaves), -1).argmax(axis=1), gains.shape[2]
        )
        best = leaves, feature_idx, bin_idx
        is_split = gains[best] > max(self.min_split_gain, _EPSILON)
        totals = np.concatenate(
            [
                np.where(is_split[:, None], left[best], parent[:, 0, 0]),
                right[best][is_split],
            ]
        )
        return (
            feature_idx,
            np.where(is_split, bin_idx, NO_SPLIT).astype(np.uint8),
            gains[best] * is_split,
            totals,
        )

    def _pull(self, totals: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(totals[..., 0]) - self.l1, 0)

    def _resistance(self, totals: np.ndarray) -> np.ndarray:
        return totals[..., 1] + max(self.l2, _EPSILON)


class Tree:
    """A boosted tree stored as ``levels``, each holding a split feature, threshold bin and right child per leaf.

    Rows above the threshold bin move to the right child; the others keep their leaf index.
    """

    def __init__(self, settings: BoostingParams, number: int, feature_count: int):
        rng = np.random.default_rng([settings.seed, number])
        self.settings = settings
        self.row_seed = int(rng.integers(2**63))
        num_sampled = max(round(settings.feature_share * feature_count), 1)
        self.features = np.sort(rng.permutation(feature_count)[:num_sampled])
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.gains: list[np.ndarray] = []
        self.totals = np.zeros((1, 2))

    @property
    def values(self) -> np.ndarray:
        return self.settings.leaf_values(self.totals)

    @property
    def is_grown(self) -> bool:
        return len(self.levels) == self.settings.max_depth or not self.gains[-1].any()

    def deepen(self, splits: Splits) -> None:
        """Add a level using the splits from ``BoostingParams.best_splits``."""
        feature_idx, bins, gains, self.totals = splits
        right_children = (len(feature_idx) - 1 + (bins != NO_SPLIT).cumsum()).astype(
            np.int32
        )
        self.levels.append(
            (self.features[feature_idx].astype(np.int32), bins, right_children)
        )
        self.gains.append(gains)


@dataclass(frozen=True)
class RandomForestParams:
    """Random forest hyperparameters. A split requires at least ``leaf_rows`` bootstrap sample rows in each child."""

    trees: int
    max_depth: int
    leaf_rows: int
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.leaf_rows) < 1 or self.seed < 0:
            raise ValueError(f"Sizes must be positive, and the seed from 0 on: {self}")

    @property
    def params(self) -> dict[str, int]:
        """The hyperparameters keyed by their ``pyspark.ml`` names."""
        size_params = {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.leaf_rows,
        }
        return size_params | {"seed": self.seed}


class BaggedTree:
    """A random forest tree. ``levels`` is laid out as in ``Tree``; ``totals`` holds the leaf class counts per level.

    Each new leaf samples its own subset of ``features``, of size ``ceil(sqrt(feature_count))``.
    """

    def __init__(self, settings: RandomForestParams, number: int, feature_count: int):
        self._draw = np.random.default_rng([settings.seed, number])
        self._feature_count = feature_count
        self.settings = settings
        self.row_seed = int(self._draw.integers(2**63))
        self.features = self._drawn_features(1)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.gains: list[np.ndarray] = []
        self.totals: list[np.ndarray] = []

    @property
    def is_grown(self) -> bool:
        return len(self.levels) == self.settings.max_depth or not self.gains[-1].any()

    def deepen(self, splits: Splits) -> None:
        feat_idx, bins, gains, totals = splits
        is_split = bins != NO_SPLIT
        right_children = (len(feat_idx) - 1 + is_split.cumsum()).astype(np.int32)
        self.levels.append(
            (
                self.features[np.arange(len(feat_idx)), feat_idx].astype(np.int32),
                bins,
                right_children,
            )
        )
        self.gains.append(gains)
        self.totals.append(totals)
        self.features = np.concatenate(
            [self.features, self._drawn_features(is_split.sum())]
        )
        self.features[np.flatnonzero(is_split)] = self._drawn_features(is_split.sum())

    def _drawn_features(self, num_leaves: int) -> np.ndarray:
        shuffled = self._draw.random((num_leaves, self._feature_count)).argsort(axis=1)
        return shuffled[:, : math.ceil(math.sqrt(self._feature_count))].astype(
            np.min_scalar_type(self._feature_count)
        )
