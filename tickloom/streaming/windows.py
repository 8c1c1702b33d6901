"""Time-window aggregations that support late-arriving data.

A watermark would drop late rows, and without one Spark's state would grow unbounded. These jobs use
the stored table as their state, and each batch upserts only the windows it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs, select_exprs
from tickloom.operators.asof import prune_history_for_batch
from tickloom.operators.bars import OHLCV, merge_pieces, resample, ticks_to_partial_bars
from tickloom.operators.evaluation import add_outcomes, add_up_tallies, window_tallies
from tickloom.streaming.job import StreamJob
from tickloom.workspace import cached


class MinuteBars(StreamJob):
    """Maintains one-minute OHLCV bars from ticks that may arrive out of order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = self.keyed_table(
            "bars",
            """symbol string, ts timestamp, open double, high double, low double, close double, volume double,
            pieces bigint, opened struct<ts: timestamp, id: bigint>, closed struct<ts: timestamp, id: bigint>""",
            keys=("symbol", "ts"),
            dated_by="ts",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            resample(ticks_to_partial_bars(batch_df), "1m"), batch_id, merge_pieces
        )

    def bars(self) -> DataFrame:
        return select_exprs(
            self.table.read(), "symbol", "ts", *OHLCV, tick_count="pieces"
        )


class AccuracyTracker(StreamJob):
    """Evaluates predictions as they arrive and tracks their accuracy over sliding one-hour windows.

    ``read_ticks`` is called for every batch, and its result must already include the tick after each prediction.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, read_ticks: Callable[[], DataFrame]
    ):
        super().__init__(spark, output_dir)
        self.read_ticks = read_ticks
        self.table = self.keyed_table(
            "windows",
            "symbol string, window_start timestamp, window_end timestamp, judged bigint, correct_predictions bigint",
            keys=("symbol", "window_start"),
            dated_by="window_start",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = batch_df.select("prediction_id", "symbol", "ts", "direction")
        ticks = self.read_ticks().select("tick_id", "symbol", "ts", "price")
        results = add_outcomes(
            predictions,
            prune_history_for_batch(ticks, "tick_id", predictions, following=True),
        )
        with cached(window_tallies(results)) as window_counts:
            self.table.upsert(window_counts, batch_id, add_up_tallies)

    def windows(self) -> DataFrame:
        return with_exprs(self.table.read(), accuracy="correct_predictions / judged")
