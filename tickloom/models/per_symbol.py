"""Per-symbol direction classifiers, all trained in the same two passes.

Each model uses linear discriminant analysis (LDA) with shrinkage, whose sufficient statistics are sums. Tasks
compute partial sums per partition, so there is no loop over symbols and no symbol has to fit in one task.
Models are stored as table rows and applied with a join.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import select_exprs, aggregate_by
from tickloom.models.ensemble import FITTED, HELD_OUT
from tickloom.models.learners import (
    QUALITY_METRICS,
    add_prediction_columns,
    evaluate_by_group,
)
from tickloom.models.registry import ModelRegistry
from tickloom.operators.candle_indicators import CANDLE_FEATURES
from tickloom.operators.training_sets import MIN_CANDLES, build_candle_examples
from tickloom.sources.sinks import publish
from tickloom.workspace import stage

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOL_MODELS = "symbol_classifier"
SHRINKAGE = 0.01
_VARIABLES = (*CANDLE_FEATURES, "target")


def fit_discriminants(examples: DataFrame) -> DataFrame:
    """Fit an LDA model per symbol, returning ``fit_rows``, ``centre`` (column means) and ``weights`` (intercept last)."""
    mean_exprs = ", ".join(f"avg({name})" for name in _VARIABLES)
    means_df = stage(
        aggregate_by(
            examples, ["symbol"], fit_rows="count(*)", centre=f"array({mean_exprs})"
        )
    )
    centred_exprs = {
        name: f"{name} - centre[{index}]" for index, name in enumerate(_VARIABLES)
    }
    centred_df = select_exprs(
        examples.join(means_df, "symbol"), "symbol", **centred_exprs
    ).sortWithinPartitions("symbol")
    partial_sums_df = centred_df.mapInPandas(
        _compute_cross_products, "symbol string, products array<double>"
    )
    products_sum = vector_to_array(Summarizer.sum(array_to_vector("products")))
    totals_df = partial_sums_df.groupBy("symbol").agg(products_sum.alias("products"))
    solve_udf = F.pandas_udf(_solve_discriminants, "array<double>")
    weights = solve_udf("products", "centre", "fit_rows").alias("weights")
    return means_df.join(totals_df, "symbol").select(*means_df.columns, weights)


def _compute_cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch[list(_VARIABLES)].to_numpy()
        rows_by_symbol = batch.groupby("symbol").indices
        products = [
            (values[rows].T @ values[rows]).ravel() for rows in rows_by_symbol.values()
        ]
        yield pd.DataFrame({"symbol": list(rows_by_symbol), "products": products})


def _solve_discriminants(
    products: pd.Series, centres: pd.Series, counts: pd.Series
) -> pd.Series:
    shape = (len(_VARIABLES), len(_VARIABLES))
    return pd.Series(
        [
            _solve_discriminant(sums.reshape(shape) / count, means)
            for sums, means, count in zip(products, centres, counts)
        ]
    )


def _solve_discriminant(covariance: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the weights and intercept for the log-odds of an up move. The last variable is the target."""
    prior_up = means[-1]
    if prior_up in (0, 1):
        return np.append(np.zeros(len(means) - 1), np.inf if prior_up else -np.inf)
    std = np.sqrt(np.diag(covariance)[:-1])
    # Features that are constant up to floating-point noise get zero weight.
    scale = np.divide(
        1, std, out=np.zeros_like(std), where=std > 1e-9 * np.abs(means[:-1])
    )
    mean_diff = scale * covariance[:-1, -1] / (prior_up * (1 - prior_up))
    within_class_cov = covariance[:-1, :-1] * np.outer(scale, scale) - prior_up * (
        1 - prior_up
    ) * np.outer(mean_diff, mean_diff)
    weights = np.linalg.solve(
        within_class_cov + SHRINKAGE * np.eye(len(mean_diff)), mean_diff
    )
    return np.append(
        weights * scale,
        np.log(prior_up / (1 - prior_up)) - (0.5 - prior_up) * weights @ mean_diff,
    )


def score_by_symbol(models_df: DataFrame, df: DataFrame) -> DataFrame:
    """Score each row with its symbol's model, dropping rows whose symbol has no model."""
    terms = [
        f"weights[{index}] * ({name} - centre[{index}])"
        for index, name in enumerate(CANDLE_FEATURES)
    ]
    log_odds = " + ".join([*terms, f"weights[{len(terms)}]"])
    return add_prediction_columns(
        select_exprs(
            df.join(models_df, "symbol"),
            *df.columns,
            "fit_rows",
            p_up=f"1 / (1 + exp(-({log_odds})))",
        )
    )


def train_per_symbol(
    candles: DataFrame, registry: ModelRegistry, min_candles: int = MIN_CANDLES
) -> DataFrame:
    """Fit, evaluate and register a model per symbol with enough candles, and return the scored test candles."""
    examples = stage(build_candle_examples(candles))
    counts_df = aggregate_by(candles, ["symbol"], candle_count="count(*)")
    skipped_df = publish(
        counts_df.where(f"candle_count < {min_candles}"),
        f"{registry.path}/skipped_symbols",
    )
    log.info(
        "%d symbols have too few candles for a model; see %s/skipped_symbols",
        skipped_df.count(),
        registry.path,
    )

    models_df = stage(
        fit_discriminants(
            examples.where(FITTED).join(skipped_df, "symbol", "left_anti")
        )
    )
    scored_df = stage(
        score_by_symbol(models_df, examples.where(HELD_OUT)).drop(*CANDLE_FEATURES)
    )
    metric_exprs = ", ".join(
        f"named_struct('name', '{name}', 'value', {name})" for name in QUALITY_METRICS
    )
    registry.register_rows(
        SYMBOL_MODELS,
        select_exprs(
            models_df.join(evaluate_by_group(scored_df, "symbol"), "symbol"),
            *models_df.columns,
            model_name=f"concat('{SYMBOL_MODELS}/', symbol)",
            params="array(named_struct('name', 'fit_rows', 'value', string(fit_rows)))",
            metrics=f"array({metric_exprs})",
        ),
    )
    return scored_df
