"""The live trading bot and its running statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs, aggregate_by
from tickloom.operators.asof import asof_join, prune_history_for_batch, identity_mapping
from tickloom.operators.performance import (
    add_rates,
    combine_summaries,
    profit_by_symbol,
)
from tickloom.operators.series import Series
from tickloom.operators.strategy import (
    Strategy,
    as_orders,
    position_after,
    signal,
    trade,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.arrivals import enforce_id_order
from tickloom.streaming.job import StreamJob
from tickloom.workspace import stage, stage_and_measure

Predictor = Callable[[DataFrame], DataFrame]


class TradingStatistics(StreamJob):
    """Maintains per-symbol trading statistics from orders whose IDs increase within each symbol."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = self.keyed_table(
            "statistics",
            """symbol string, total_trades bigint, winning_trades bigint, total_pnl double, max_pnl double,
            min_pnl double, max_drawdown double""",
        )
        self.marks = self.keyed_table("order_marks", "symbol string, last_id bigint")
        self.seen = self.log_table("seen_orders", "order_id bigint")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        high_water_marks = self.marks.state(batch_id, like=batch_df)
        orders = enforce_id_order(
            batch_df, "order_id", high_water_marks, self.seen, batch_id
        )
        self.add(orders, batch_id)
        self.seen.append(orders, batch_id)
        max_ids = aggregate_by(orders, ["symbol"], last_id="max(order_id)")
        self.marks.upsert(
            max_ids,
            batch_id,
            lambda df: aggregate_by(df, ["symbol"], last_id="max(last_id)"),
            high_water_marks,
        )

    def add(self, orders: DataFrame, batch_id: int) -> None:
        """Update the statistics with orders that are already deduplicated and in sequence."""
        summary = profit_by_symbol(orders, ("order_id",))
        self.table.upsert(
            summary, batch_id, lambda df: combine_summaries(df, ["symbol"], "is_new")
        )

    def current(self) -> DataFrame:
        return add_rates(self.table.read())


def make_log_predictor(read_predictions: Callable[[], DataFrame]) -> Predictor:
    """Build a predictor that as-of joins each tick to the latest logged prediction for its symbol."""
    prediction_cols = ("prediction", "confidence", "model_version")

    def predict(ticks: DataFrame) -> DataFrame:
        predictions = read_predictions().select(
            "prediction_id", "symbol", "ts", *prediction_cols
        )
        candidates = prune_history_for_batch(predictions, "prediction_id", ticks)
        return asof_join(
            ticks,
            candidates,
            "prediction_id",
            identity_mapping(*prediction_cols),
            left_id="tick_id",
        )

    return predict


class TradingBot(StreamJob):
    """Trades on a stream of ticks (``tick_id``, ``symbol``, ``ts``, ``price``) whose IDs increase within each symbol.

    ``predict`` adds ``prediction``, ``confidence`` and ``model_version`` to the ticks that trigger a trading
    decision; omit it if the ticks are already scored. Each order uses its tick's ID as its order ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        strategy: Strategy = Strategy(),
        predict: Predictor | None = None,
    ):
        super().__init__(spark, output_dir)
        self.strategy = strategy
        self.predict = predict
        self.orders = self.log_table(
            "orders", SCHEMAS["executed_orders"], dated_by="ts"
        )
        self.seen = self.log_table("seen_ticks", "tick_id bigint")
        self.statistics = TradingStatistics(spark, output_dir)
        self.holdings = self.keyed_table(
            "state",
            """symbol string, tick_count bigint, last_tick_id bigint,
            entry struct<tick_id: bigint, ts: timestamp, side: string, price: double>""",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = stage(batch_df.distinct())
        state = self.holdings.state(batch_id, like=deduped_df)
        ticks = enforce_id_order(
            deduped_df,
            "tick_id",
            select_exprs(state, "symbol", last_id="last_tick_id"),
            self.seen,
            batch_id,
        )
        series = Series.plan(deduped_df, ("tick_id",))
        numbered_ticks = series.numbered(
            series.locate(
                ticks.join(state.select("symbol", "tick_count"), "symbol", "left")
            )
        )
        is_decision_tick = (
            f"(coalesce(tick_count, 0) + position) % {self.strategy.interval} = 0"
        )
        decision_ticks = stage(
            numbered_ticks.filter(is_decision_tick).select(*batch_df.columns)
        )
        orders, (order_count,) = stage_and_measure(
            self._orders(decision_ticks, state, series), "count(*)"
        )
        tick_counts = aggregate_by(
            ticks, ["symbol"], tick_count="count(*)", last_tick_id="max(tick_id)"
        )
        latest_entries = aggregate_by(
            orders, ["symbol"], entry="max(struct(tick_id, ts, side, price))"
        )
        changes = tick_counts.unionByName(latest_entries, allowMissingColumns=True)
        order_writes = [
            lambda: self.orders.append(orders, batch_id),
            lambda: self.statistics.add(orders, batch_id),
        ]
        self.at_once(
            lambda: self.seen.append(ticks, batch_id),
            lambda: self.holdings.upsert(changes, batch_id, self._advance, state),
            *(order_writes if order_count else []),
        )

    def _orders(
        self, decision_ticks: DataFrame, state: DataFrame, series: Series
    ) -> DataFrame:
        """Generate orders from new signals, first replaying each symbol's last order to restore its position and entry."""
        scored_ticks = self.predict(decision_ticks) if self.predict else decision_ticks
        signals = select_exprs(
            scored_ticks,
            *("symbol", "tick_id", "ts", "price", "confidence", "model_version"),
            signal=signal(self.strategy.threshold),
            is_new="true",
        )
        previous_signals = state.select("symbol", "entry.*").withColumnRenamed(
            "side", "signal"
        )
        signals = signals.unionByName(
            previous_signals, allowMissingColumns=True
        ).filter("signal IS NOT NULL")
        trades = trade(series.locate(signals), series, self.strategy.quantity)
        return as_orders(
            trades.filter("is_new AND side IS NOT NULL"), self.strategy.quantity
        )

    @staticmethod
    def _advance(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            ["symbol"],
            tick_count="sum(tick_count)",
            last_tick_id="max(last_tick_id)",
            entry="max(entry)",
        )

    def positions(self) -> DataFrame:
        """Return each symbol's tick count, position, entry price and entry time."""
        return select_exprs(
            self.holdings.read(),
            "symbol",
            "tick_count",
            position=position_after("entry.side"),
            entry_price="entry.price",
            entry_time="entry.ts",
        )
