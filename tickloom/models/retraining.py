"""Walk-forward retraining: refit on the data available at each cutoff and evaluate on the next period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, aggregate_by
from tickloom.functions.timing import from_epoch_micros
from tickloom.models.ensemble import Ensemble, vote
from tickloom.models.learners import quality
from tickloom.models.registry import ModelRegistry, Run
from tickloom.operators.series import Series
from tickloom.operators.training_sets import MIN_CANDLES

PERIODIC_CLASSIFIER = "periodic_classifier"
PERIODS = 5
# A random forest trains all its trees in the same few passes, which suits frequent retraining.
QUICK_LEARNER = Ensemble(
    members=("forest",), forest_trees=40, forest_depth=7, forest_leaf_rows=20
)


@dataclass(frozen=True)
class PeriodResult:
    period: int
    cutoff: datetime
    fit_rows: int
    scored_rows: int
    accuracy: float | None
    roc_auc: float | None
    registered: bool


def get_period_starts(
    examples: DataFrame, num_periods: int = PERIODS
) -> dict[int, datetime]:
    """Split the distinct candle timestamps into equal-count periods and return their start times in order."""
    timestamps = with_exprs(examples.select("ts").distinct(), calendar="'all'")
    series, timestamps = Series.plan_derived(
        timestamps, examples, ("ts",), key="calendar"
    )
    df = with_exprs(
        series.numbered(series.locate(timestamps)),
        period=f"{num_periods} * (position - 1) div length",
    )
    starts = aggregate_by(df, ["period"], start="unix_micros(min(ts))").collect()
    return {period: from_epoch_micros(start) for period, start in sorted(starts)}


def walk_forward(
    examples: DataFrame,
    registry: ModelRegistry,
    learner: Ensemble = QUICK_LEARNER,
    num_periods: int = PERIODS,
) -> list[PeriodResult]:
    """Retrain for each period after the first, registering every model that improves on the best ROC AUC so far.

    Logged runs with the same period, cutoff, row counts and learner are reused, so an interrupted replay resumes
    without refitting.
    """
    starts = get_period_starts(examples, num_periods)
    ends = dict(zip(starts, list(starts.values())[1:]))
    results: list[PeriodResult] = []
    for period, cutoff in starts.items():
        if period > 0:
            # Labels look ahead, so filter on when the label is known rather than the candle time to avoid leakage.
            train_df = examples.filter(F.col("label_known_at") < cutoff)
            test_df = examples.filter(F.col("ts") >= cutoff)
            test_df = (
                test_df.filter(F.col("ts") < ends[period])
                if period in ends
                else test_df
            )
            row_counts = {"fit_rows": train_df.count(), "scored_rows": test_df.count()}
            params = {
                "period": period,
                "cutoff": cutoff.isoformat(),
                **row_counts,
                "learner": learner,
            }
            best_auc = max(
                (result.roc_auc for result in results if result.roc_auc is not None),
                default=-1,
            )
            run = _find_logged_run(registry, params) or _retrain(
                train_df, test_df, registry, learner, params, best_auc
            )
            metrics = run.metrics.get("accuracy"), run.metrics.get("roc_auc")
            results.append(
                PeriodResult(
                    period,
                    cutoff,
                    *row_counts.values(),
                    *metrics,
                    run.version is not None,
                )
            )
    return results


def _retrain(
    train_df: DataFrame,
    test_df: DataFrame,
    registry: ModelRegistry,
    learner: Ensemble,
    params: dict,
    best_auc: float,
) -> Run:
    with registry.run(PERIODIC_CLASSIFIER, params) as run:
        if params["fit_rows"] >= MIN_CANDLES:
            model = learner.fit(train_df)
            run.metrics = quality(vote(model, test_df))
            if run.metrics["roc_auc"] is not None and run.metrics["roc_auc"] > best_auc:
                registry.save(run, model)
    return run


def _find_logged_run(registry: ModelRegistry, params: dict) -> Run | None:
    runs = with_exprs(
        registry.runs(),
        params="map_from_entries(params)",
        metrics="map_from_entries(metrics)",
    )
    runs = runs.filter(f"model_name = '{PERIODIC_CLASSIFIER}' AND status = 'FINISHED'")
    for name, value in params.items():
        runs = runs.filter(F.col("params")[name] == str(value))
    row = runs.first()
    return row and Run(PERIODIC_CLASSIFIER, params, row.metrics, row.version)
