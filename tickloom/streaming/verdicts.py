"""Incremental evaluation of a prediction stream against a tick stream.

A watermarked stream-stream join would evict a prediction whose next tick is hours away, and could not retract a result
invalidated by a late tick. Instead, both streams feed one job that stores the ticks and the evaluation results
(verdicts). A batch can only affect predictions between the stored ticks immediately before and after it, so only those
are read and re-evaluated, and only changed results are written.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs, aggregate_by
from tickloom.functions.timing import DAY, floor_time, to_micros, shift
from tickloom.operators.asof import asof_join, newest, prune_history_for_batch
from tickloom.operators.evaluation import ACCURACY_SPANS
from tickloom.streaming.job import StreamJob
from tickloom.workspace import stage, stage_and_measure

log = logging.getLogger(__name__)

_TICK_SCHEMA = "tick_id bigint, symbol string, ts timestamp, price double"
_PREDICTION_COLUMNS = ("prediction_id", "symbol", "ts", "direction")
_KEYS = ("symbol", "prediction_id")
_COUNT_CONDITIONS = {
    "judged": "status = 'judged'",
    "correct_predictions": "correct",
    "waiting": "status = 'waiting'",
    "no_base": "status = 'no_base'",
}


def evaluate_predictions(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Evaluate each prediction using its symbol's last tick at or before its timestamp and the first tick after it."""
    base_cols = {"base_tick_id": "tick_id", "_before": "price"}
    next_cols = {"next_tick_id": "tick_id", "_after": "price"}
    return select_exprs(
        asof_join(
            predictions,
            ticks,
            "tick_id",
            base_cols,
            following=next_cols,
            left_id="prediction_id",
        ),
        *predictions.columns,
        status="IF(base_tick_id IS NULL, 'no_base', IF(next_tick_id IS NULL, 'waiting', 'judged'))",
        base_tick_id="base_tick_id",
        next_tick_id="next_tick_id",
        outcome="int(_after > _before)",
        correct="direction = int(_after > _before)",
    )


class PredictionEvaluator(StreamJob):
    """Maintains an evaluation result per prediction. Both streams may have out-of-order, late or duplicate rows."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ticks = self.log_table("ticks", _TICK_SCHEMA, dated_by="ts")
        self.verdicts = self.keyed_table(
            "verdicts",
            """prediction_id bigint, symbol string, ts timestamp, direction int, status string, base_tick_id bigint,
            next_tick_id bigint, outcome int, correct boolean""",
            _KEYS,
            dated_by="ts",
        )
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_CONDITIONS)
        self.tallies = self.keyed_table(
            "tallies",
            f"symbol string, first_ts timestamp, last_ts timestamp, {counts_schema}",
        )

    @staticmethod
    def merged(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
        """Union predictions and ticks into the job's single input stream."""
        ticks = ticks.select("tick_id", "symbol", "ts", "price")
        return predictions.select(*_PREDICTION_COLUMNS).unionByName(
            ticks, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        ticks = staged_df.filter("tick_id IS NOT NULL").select(*self.ticks.columns)
        self.ticks.append(ticks, batch_id)
        if batch_id:
            ticks = prune_history_for_batch(
                self.ticks.read(), "tick_id", staged_df, following=True
            )
        previous_results = self._open_to_revision(staged_df, ticks, batch_id)
        predictions = (
            staged_df.filter("prediction_id IS NOT NULL")
            .select(*_PREDICTION_COLUMNS)
            .union(previous_results.select(*_PREDICTION_COLUMNS))
        )
        results, (total_count, unresolved_count) = stage_and_measure(
            evaluate_predictions(stage(predictions.distinct()), ticks),
            "count(*)",
            "count_if(status != 'judged')",
        )
        changed_results = results.subtract(previous_results)
        count_deltas = self._add_up(
            self._counted(results, 1).union(self._counted(previous_results, -1))
        )
        self.at_once(
            lambda: self.verdicts.upsert(
                changed_results, batch_id, partial(newest, order=["is_new"], keys=_KEYS)
            ),
            lambda: self.tallies.upsert(count_deltas, batch_id, self._add_up),
        )
        log.info(
            "Batch %d: %d predictions looked at, of which %d are still unjudged",
            batch_id,
            total_count,
            unresolved_count,
        )

    def _open_to_revision(
        self, batch_df: DataFrame, ticks: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the stored results between each symbol's last tick before the batch and its first tick after it."""
        if not batch_id:
            return self.verdicts.state(batch_id)
        timestamps = select_exprs(batch_df, "symbol", _new="ts").unionByName(
            ticks, allowMissingColumns=True
        )
        time_ranges = aggregate_by(
            timestamps,
            ["symbol"],
            _from="IF(min(ts) < min(_new), min(ts), NULL)",
            _to="IF(max(ts) > max(_new), max(ts), NULL)",
        )
        time_ranges = stage(
            time_ranges.join(self.tallies.state(batch_id, like=batch_df), "symbol")
        )
        stored_results = self.verdicts.state(
            batch_id,
            _explode_days(
                time_ranges, "greatest(_from, first_ts)", "least(_to, last_ts)"
            ),
        )
        in_range = "coalesce(ts >= _from, true) AND coalesce(ts < _to, true)"
        affected_results = stored_results.join(
            time_ranges.select("symbol", "_from", "_to"), "symbol"
        ).filter(in_range)
        return stage(affected_results.select(*stored_results.columns))

    @staticmethod
    def _counted(results: DataFrame, delta: int) -> DataFrame:
        delta_exprs = {
            name: f"IF({condition}, {delta}, 0)"
            for name, condition in _COUNT_CONDITIONS.items()
        }
        return select_exprs(
            results, "symbol", first_ts="ts", last_ts="ts", **delta_exprs
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in _COUNT_CONDITIONS}
        return aggregate_by(
            counts,
            ["symbol"],
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            **sum_exprs,
        )

    def unjudged(self) -> DataFrame:
        """Return counts for symbols with predictions missing a next tick (``waiting``) or a prior tick (``no_base``)."""
        return (
            self.tallies.read()
            .filter("waiting + no_base > 0")
            .select("symbol", "waiting", "no_base", "judged")
        )

    def accuracy(self) -> DataFrame:
        """Return each symbol's accuracy over the hour and day ending at its latest prediction, reading only those days."""
        end_times = self.tallies.read().select("symbol", "last_ts")
        recent_results = self.verdicts.read(
            _explode_days(
                end_times, shift("last_ts", -max(ACCURACY_SPANS.values())), "last_ts"
            )
        )
        accuracy_exprs = {
            name: f"avg(int(correct)) FILTER (WHERE ts >= {shift('last_ts', -lookback)})"
            for name, lookback in ACCURACY_SPANS.items()
        }
        return aggregate_by(
            recent_results.join(end_times, "symbol"),
            ["symbol"],
            ts="max(ts)",
            **accuracy_exprs,
        )


def _explode_days(time_ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each time range into one (``symbol``, ``ts``) row per UTC day."""
    day_starts_expr = f"sequence(unix_micros({floor_time(start, DAY)}), unix_micros({end}), {to_micros(DAY)})"
    days = time_ranges.filter(f"{start} <= {end}").selectExpr(
        "symbol", f"explode({day_starts_expr}) AS midnight"
    )
    return select_exprs(days, "symbol", ts="timestamp_micros(midnight)")
