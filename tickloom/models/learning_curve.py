"""Train a gradient boosting model on candles with early stopping and report its per-round learning curve."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.models.boosting import EARLY_STOPPING_ROUNDS, FitSpec, fit_boosters
from tickloom.models.ensemble import CANDLE_IDENTITY, FITTED, prepare_examples
from tickloom.models.learners import NotEnoughData
from tickloom.models.registry import ModelRegistry
from tickloom.models.trees import BoostingParams
from tickloom.models.validation import IS_VAL
from tickloom.operators.candle_indicators import CANDLE_FEATURES
from tickloom.workspace import scratch_scope

CANDLE_BOOSTER = "candle_booster"


def fit_with_learning_curve(
    candles: DataFrame,
    registry: ModelRegistry,
    settings: BoostingParams,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> list[dict]:
    """Fit on the train split until validation AUC stops improving, and register the model from the best round.

    Returns one entry per configured round; entries after early stopping have no leaf statistics or score.
    Raises ``NotEnoughData`` if the history is too short or the validation split is missing a class.
    """
    with registry.run(
        CANDLE_BOOSTER, {**vars(settings), "patience": patience}
    ) as run, scratch_scope():
        examples = prepare_examples(candles).filter(FITTED)
        train_rows, val_rows, val_positives = examples.selectExpr(
            "count_if(split = 'train')",
            "count_if(split = 'val')",
            "count_if(split = 'val' AND target = 1)",
        ).first()
        if not 0 < val_positives < val_rows:
            raise NotEnoughData("The validation rows must hold both rises and falls.")
        (booster,) = fit_boosters(
            examples,
            CANDLE_FEATURES,
            CANDLE_IDENTITY,
            [FitSpec(settings, 1, patience)],
            IS_VAL,
        )
        split_sizes = {"train_rows": train_rows, "val_rows": val_rows}
        run.params |= {
            **split_sizes,
            "rounds": len(booster.trees),
            "best_round": booster.best_round,
        }
        run.metrics = {"val_auc": booster.best_auc}
        registry.save(run, booster.model(candles.sparkSession))

    rounds = range(1, settings.trees + 1)
    curve = [
        {"round": round_num, **split_sizes, "is_best": round_num == booster.best_round}
        for round_num in rounds
    ]
    for entry, tree, val_auc in zip(curve, booster.trees, booster.val_auc):
        entry.update(
            leaf_g=tree.totals[:, 0],
            leaf_h=tree.totals[:, 1],
            leaf_values=tree.values,
            val_auc=val_auc,
        )
    return curve
