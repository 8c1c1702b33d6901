"""Jobs for small, frequent batches that keep per-symbol state in Spark's state store using ``transformWithState``.

A tick costs one read and one write of its symbol's state regardless of the number of symbols, and a batch runs only a
few Spark jobs. The trade-off is that one task processes all of a symbol's rows in a batch. Use a source with a bounded
trigger, and process backlogs with hot symbols using the table-backed jobs, which produce the same results.
Use ``InitialState`` to resume from the state of those jobs.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.columns import with_exprs, select_exprs
from tickloom.functions.numeric import finite
from tickloom.models.tick_classifier import Scorer
from tickloom.operators.live_indicators import (
    BUFFER_TICKS,
    INDICATOR_FEATURES,
    TICK_INPUTS,
    add_quote_features,
)
from tickloom.operators.monitoring import timed
from tickloom.operators.strategy import (
    Strategy,
    as_orders,
    booked_profit,
    position_after,
    signal,
)
from tickloom.operators.training_sets import MODEL_INPUTS
from tickloom.session import settings_in_force
from tickloom.sources.messages import frames_to_messages, decode_published_ticks
from tickloom.sources.tables import SCHEMAS, create_empty_df
from tickloom.streaming.features import FeatureCalculator
from tickloom.streaming.handlers import OUT_OF_ORDER, PositionStateMachine, TickBuffer
from tickloom.streaming.job import StreamJob, BatchCounts
from tickloom.streaming.trading import TradingBot
from tickloom.workspace import Folder, stage_and_measure

BATCH_BYTES = 128 << 20

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, each commit uploads only the batch's state changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LATE_REJECTION_EXPR = (
    f"IF(tick_number = {OUT_OF_ORDER}, 'arrived after a higher id', NULL)"
)


@dataclass(frozen=True)
class InitialState:
    """State loaded before a job's first batch: one row per ``symbol`` with the processor's state columns."""

    buffers: DataFrame | None = None
    positions: DataFrame | None = None

    @classmethod
    def of(cls, calculator: FeatureCalculator, bot: TradingBot) -> InitialState:
        """Build the initial state from table-backed jobs. Both must have processed the same ticks and stopped."""
        field_exprs = {
            "tick_id": "tick.tick_id",
            "price": "tick.price",
            **_fill_missing_fields("tick."),
        }
        oldest_first = {
            name: f"transform(reverse(ticks), tick -> {expr})"
            for name, expr in field_exprs.items()
        }
        open_positions = bot.holdings.read().where("entry IS NOT NULL")
        return cls(
            select_exprs(
                calculator.buffers.read(), "symbol", "tick_count", **oldest_first
            ),
            select_exprs(
                open_positions,
                "symbol",
                "entry.side",
                entry_price="entry.price",
                entry_time="unix_micros(entry.ts)",
            ),
        )


class StatefulJob(StreamJob):
    """A job that applies stateful processors to its stream before writing each batch.

    ``state_partitions`` fixes the number of state partitions at the first start, and defaults to one per core.
    ``process`` must consume its entire batch exactly once, because that commits the state. Duplicates
    dropped by a processor never reach ``process``, so they are excluded from the batch counts.
    """

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 0):
        super().__init__(spark, folder)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the transformed stream whose micro-batches are passed to ``process``."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        transformed = self.transform(stream)
        with settings_in_force(
            self.spark,
            {
                **_STATE_STORE_CONF,
                "spark.sql.shuffle.partitions": self.state_partitions,
            },
        ):
            return super().start(transformed, interval, query_name)

    def stored_state(self, keys: str, value_schema: str) -> DataFrame:
        """Read the last processor's state as of the latest committed batch, given its key and value schemas."""
        checkpoint = Folder(self.spark, f"{self.folder}/checkpoint")
        if not (checkpoint / "commits").names():
            return create_empty_df(self.spark, f"{keys}, {value_schema}")
        reader = self.spark.read.format("statestore").option("stateVarName", "state")
        return reader.load(checkpoint.path).select("key.*", "value.*")


def _transform_per_symbol(
    df: DataFrame,
    processor: StatefulProcessor,
    added_schema: str,
    initial_state: DataFrame | None,
) -> DataFrame:
    """Apply a processor that adds columns, per symbol. ``ts`` is passed as epoch micros to avoid time zone shifts."""
    df = with_exprs(df, ts="unix_micros(ts)")
    output_schema = StructType(
        [*df.schema.toNullable(), *StructType.fromDDL(added_schema)]
    )
    grouped_state = None if initial_state is None else initial_state.groupBy("symbol")
    processed = df.groupBy("symbol").transformWithStateInPandas(
        processor, output_schema, "append", "none", grouped_state
    )
    return with_exprs(processed, ts="timestamp_micros(ts)")


def _fill_missing_fields(prefix: str = "") -> dict[str, str]:
    """Return SQL expressions that replace nulls in the optional buffered fields with defaults."""
    defaults = {
        "volume": "0",
        "high_24h": f"{prefix}price",
        "low_24h": f"{prefix}price",
    }
    return {
        name: f"coalesce({prefix}{name}, {default})"
        for name, default in defaults.items()
    }


def compute_buffered_features(
    ticks: DataFrame, initial_buffers: DataFrame | None = None
) -> DataFrame:
    """Compute live features and ``tick_number`` for a tick stream. Out-of-order ticks get a ``rejection`` reason."""
    filled = with_exprs(
        ticks.select("tick_id", "symbol", "ts", *TICK_INPUTS), **_fill_missing_fields()
    )
    processed = _transform_per_symbol(
        filled,
        TickBuffer(),
        "tick_number bigint, indicators array<double>",
        initial_buffers,
    )
    return with_exprs(
        add_quote_features(processed),
        **{
            name: f"indicators[{index}]"
            for index, name in enumerate(INDICATOR_FEATURES)
        },
        buffer_size=f"int(least(tick_number, {BUFFER_TICKS}))",
        rejection=_LATE_REJECTION_EXPR,
    ).drop("indicators")


def apply_strategy(
    predictions: DataFrame,
    strategy: Strategy,
    initial_positions: DataFrame | None = None,
) -> DataFrame:
    """Add ``side`` and ``pnl`` to a stream of numbered, scored ticks; both are null where there is no order."""
    signal_expr = (
        f"IF(tick_number % {strategy.interval} = 0, {signal(strategy.threshold)}, NULL)"
    )
    with_orders = _transform_per_symbol(
        with_exprs(predictions, signal=signal_expr),
        PositionStateMachine(),
        "side string, entry double",
        initial_positions,
    )
    return select_exprs(
        with_orders,
        *predictions.columns,
        "side",
        pnl=booked_profit("entry", strategy.quantity),
    )


class StatefulCalculator(StatefulJob):
    """Writes the same features as ``FeatureCalculator``. Out-of-order ticks are quarantined without failing the job."""

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 0):
        super().__init__(spark, folder, state_partitions)
        self.features = self.log_table("features", FeatureCalculator.SCHEMA)
        self.rejected = self.log_table(
            "rejected", "tick_id bigint, symbol string, ts timestamp, price double"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_buffered_features(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        staged_df, (row_count, rejected_count) = stage_and_measure(
            batch_df, "count(*)", "count(rejection)"
        )
        self.features.append(staged_df.where("rejection IS NULL"), batch_id)
        if rejected_count:
            self.set_aside(
                self.rejected, staged_df.where("rejection IS NOT NULL"), batch_id
            )
        return BatchCounts(row_count, row_count - rejected_count, rejected_count)


class StatefulTrader(StatefulJob):
    """Runs feature computation, scoring and the position state machine on exchange frames in one streaming query.

    Writes the same predictions and orders as ``LiveSystem``. Malformed frames, and frames that arrive after a higher id
    for the same symbol, are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        strategy: Strategy = Strategy(),
        state_partitions: int = 0,
        initial_state: InitialState = InitialState(),
    ):
        super().__init__(spark, folder, state_partitions)
        self.scorer = scorer
        self.strategy = strategy
        self.handover = initial_state
        self.predictions = self.log_table("prediction_log", SCHEMAS["prediction_log"])
        self.orders = self.log_table(
            "orders", SCHEMAS["executed_orders"], dated_by="ts"
        )
        self.rejected = self.log_table(
            "rejected",
            "tick_id bigint, symbol string, ts timestamp, price double, frame string, rejection string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = frames_to_messages(stream)
        ticks = decode_published_ticks(
            messages.where("rejection IS NULL")
        ).withColumnRenamed("message_id", "tick_id")
        vector_expr = f"IF(rejection IS NULL, array({', '.join(map(finite, MODEL_INPUTS))}), NULL)"
        features = compute_buffered_features(ticks, self.handover.buffers)
        inputs = select_exprs(
            features,
            "tick_id",
            "symbol",
            "ts",
            "price",
            "tick_number",
            feature_vector=vector_expr,
        )
        with_orders = apply_strategy(
            self.scorer.answer(inputs).drop("feature_vector"),
            self.strategy,
            self.handover.positions,
        )
        malformed_frames = select_exprs(
            messages.where("rejection IS NOT NULL"),
            "frame",
            "rejection",
            tick_id="message_id",
            symbol="message_key",
            ts="logged_at",
        )
        return with_exprs(with_orders, rejection=_LATE_REJECTION_EXPR).unionByName(
            malformed_frames, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        timed_df, row_count, _, (rejected_count, order_count) = timed(
            batch_df, "count(rejection)", "count(side)"
        )
        self.predictions.append(
            with_exprs(timed_df.where("rejection IS NULL"), prediction_id="tick_id"),
            batch_id,
        )
        if order_count:
            orders = as_orders(
                timed_df.where("side IS NOT NULL"), self.strategy.quantity
            )
            self.orders.append(orders, batch_id)
        if rejected_count:
            self.set_aside(
                self.rejected, timed_df.where("rejection IS NOT NULL"), batch_id
            )
        return BatchCounts(row_count, row_count - rejected_count, rejected_count)

    def positions(self) -> DataFrame:
        """Read the open position, entry price and entry time of each traded symbol from the state store."""
        return select_exprs(
            self.stored_state("symbol string", PositionStateMachine.STATE),
            "symbol",
            position=position_after("side"),
            entry_price="entry_price",
            entry_time="timestamp_micros(entry_time)",
        )
