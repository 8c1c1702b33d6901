"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class RuleLearningSettings:
    """Rules are fitted on at most ``max_examples`` labelled rows, sampled by content hash.

    A rule must reach ``min_precision`` on the holdout set used for pruning and cover at least ``min_covered`` rows
    in total. Learning stops at the first rule that fails either check.
    """

    max_examples: int = 200_000
    min_precision: float = 0.7
    min_covered: int = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def fits(self) -> Column:
        return reduce(
            operator.and_,
            (
                condition.holds(F.col(condition.feature))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Predicts with the first matching rule, or ``default`` if none matches. Nulls never satisfy a condition."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        return self._case([rule.verdict for rule in self.rules], F.lit(self.default))

    def deciding_rule(self) -> Column:
        return self._case(
            [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _case(self, values: Sequence[object], otherwise: Column) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, value in zip(self.rules, values):
            case_expr = case_expr.when(rule.fits(), value)
        return case_expr.otherwise(otherwise)


def learn_decision_list(
    labelled_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    settings: RuleLearningSettings = RuleLearningSettings(),
) -> DecisionList:
    """Learn rules for the minority class of the boolean ``label_col``, with the majority class as the default.

    Rows containing a null or NaN are ignored. Empty input yields an empty decision list that predicts true.
    """
    valid_df = labelled_df.select(*features, label_col).dropna()
    sample_key = F.pmod(F.xxhash64(*valid_df.columns), F.lit(1 << 53)) / (1 << 53)
    fraction = settings.max_examples / max(valid_df.count(), 1)
    sample = (
        valid_df.filter(sample_key < fraction)
        .orderBy(sample_key)
        .limit(settings.max_examples)
        .toArrow()
    )
    examples = {name: sample[name].to_numpy().astype(float) for name in features}
    return run_sequential_covering(
        examples, sample[label_col].to_numpy().astype(bool), settings
    )


def run_sequential_covering(
    examples: Examples, labels: np.ndarray, settings: RuleLearningSettings
) -> DecisionList:
    """Grow a rule on two thirds of the shuffled examples, prune it on the rest, drop covered examples, and repeat."""
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    rules = []
    while is_target.any():
        is_holdout = (
            np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 0
        )
        unpruned_conditions = _grow_rule(
            _subset(examples, ~is_holdout), is_target[~is_holdout]
        )
        if not unpruned_conditions:
            break
        conditions = _prune_rule(
            unpruned_conditions, _subset(examples, is_holdout), is_target[is_holdout]
        )
        is_covered = _coverage_mask(conditions, examples)
        eval_mask = (
            is_covered & is_holdout if (is_covered & is_holdout).any() else is_covered
        )
        if (
            is_covered.sum() < settings.min_covered
            or is_target[eval_mask].mean() < settings.min_precision
        ):
            break
        rules.append(Rule(conditions, not default))
        examples = _subset(examples, ~is_covered)
        is_target = is_target[~is_covered]
    return DecisionList(tuple(rules), default)


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _coverage_mask(conditions: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.feature]) for condition in conditions]
    )


def _grow_rule(examples: Examples, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only examples of the target class.

    Ties are broken by feature order, then ``<=`` before ``>``, then the lower threshold.
    """
    conditions = []
    while is_target.any() and not is_target.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, is_target)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = _coverage_mask([condition], examples)
        examples, is_target = _subset(examples, is_covered), is_target[is_covered]
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best split in each direction by FOIL information gain, using midpoints between adjacent values."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    count_below, targets_below = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, is_target)
    )
    split_counts = {
        "<=": (targets_below, count_below),
        ">": (is_target.sum() - targets_below, len(values) - count_below),
    }
    splits = []
    for comparison, (true_positives, num_covered) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / is_target.mean()
        )
        best = int(gains.argmax())
        splits.append(
            (
                float(gains[best]),
                Condition(
                    feature, comparison, float(unique_values[best : best + 2].mean())
                ),
            )
        )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...], examples: Examples, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule that maximizes accuracy on the holdout set."""

    def score_prefix(length: int) -> int:
        covered_labels = is_target[_coverage_mask(conditions[:length], examples)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]
