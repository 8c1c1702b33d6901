"""Streaming feature computation, and the online store of each symbol's latest values."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.timing import from_epoch_micros, timestamp_literal, shift
from tickloom.operators.asof import newest, get_latest_per_symbol
from tickloom.operators.feature_store import (
    FEATURE_TTL,
    PRICE_TTL,
    STORED_FEATURES,
    snapshot_columns,
    get_unexpired_entries,
)
from tickloom.operators.live_indicators import (
    BUFFER_TICKS,
    LIVE_FEATURE_SCHEMA,
    TICK_INPUTS,
    add_live_indicators,
)
from tickloom.operators.monitoring import build_service_metrics, timed
from tickloom.operators.series import Series
from tickloom.sources.messages import IS_TICK, parse_feed_messages
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.arrivals import enforce_id_order, deduplicate_batch
from tickloom.streaming.job import StreamJob, BatchCounts
from tickloom.workspace import cached

log = logging.getLogger(__name__)

Stored = TypeVar("Stored")

_BUFFERED_FIELDS = {"tick_id": "bigint", **dict.fromkeys(TICK_INPUTS, "double")}


class FeatureCalculator(StreamJob):
    """Appends each tick's live features and per-symbol ``tick_number``. Ids must increase within each symbol.

    The state holds each symbol's tick count and last 50 ticks, which are prepended to its new ticks in every batch.
    """

    SCHEMA = f"tick_id bigint, symbol string, ts timestamp, {LIVE_FEATURE_SCHEMA}, tick_number bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in _BUFFERED_FIELDS.items()
        )
        self.buffers = self.keyed_table(
            "buffers",
            f"symbol string, tick_count bigint, ticks array<struct<{fields}>>",
        )
        self.features = self.log_table("features", self.SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> BatchCounts | None:
        with cached(batch.select("symbol", "ts", *_BUFFERED_FIELDS)) as incoming:
            self.calculate(
                incoming, batch_id, partial(self.features.append, batch_id=batch_id)
            )

    def calculate(
        self,
        incoming: DataFrame,
        batch_id: int,
        write_features: Callable[[DataFrame], Stored],
    ) -> Stored:
        """Compute features for new ticks and pass them to ``write_features``, updating the buffers concurrently."""
        buffers = self.buffers.state(batch_id, like=incoming)
        last_ids = select_exprs(buffers, "symbol", last_id="ticks[0].tick_id")
        ticks = enforce_id_order(incoming, "tick_id", last_ids, self.features, batch_id)

        def update_buffers() -> None:
            latest = get_latest_per_symbol(ticks, ["tick_id"], BUFFER_TICKS)
            arrays = aggregate_by(
                latest,
                ["symbol"],
                ticks=f"collect_list(struct({', '.join(_BUFFERED_FIELDS)}))",
            )
            delta = aggregate_by(ticks, ["symbol"], tick_count="count(*)").unionByName(
                arrays, allowMissingColumns=True
            )
            self.buffers.upsert(delta, batch_id, self._merge_buffers, buffers)

        return self.at_once(
            lambda: write_features(self._features(ticks, buffers)), update_buffers
        )[0]

    def _features(self, ticks: DataFrame, buffers: DataFrame) -> DataFrame:
        # Seed the running count: the latest buffered tick carries the symbol's total, and the others contribute zero.
        history = buffers.selectExpr(
            "symbol", "tick_count", "posexplode(ticks) AS (age, tick)"
        )
        history = select_exprs(
            history,
            "symbol",
            "tick.*",
            is_new="false",
            counts_for="IF(age = 0, tick_count, 0)",
        )
        combined = with_exprs(ticks, is_new="true", counts_for="1L").unionByName(
            history, allowMissingColumns=True
        )
        series = Series.plan(combined, ("tick_id",), before=BUFFER_TICKS - 1)
        partitioned = with_exprs(
            series.spread(combined),
            counts_for=f"IF({series.is_original}, counts_for, 0)",
        )
        numbered = series.running(partitioned, combined, tick_number="counts_for")
        return (
            series.trim(add_live_indicators(numbered, series))
            .filter("is_new")
            .select(*self.features.columns)
        )

    @staticmethod
    def _merge_buffers(combined: DataFrame) -> DataFrame:
        newest_first = (
            f"slice(sort_array(flatten(collect_list(ticks)), false), 1, {BUFFER_TICKS})"
        )
        return aggregate_by(
            combined, ["symbol"], tick_count="sum(tick_count)", ticks=newest_first
        )


class FeatureService(FeatureCalculator):
    """Computes features for each message on the tick topic, records latency, and writes to both feature stores.

    ``entries`` is the online store of each symbol's latest features and price; ``snapshots`` is the offline store.
    """

    SCHEMA = f"{FeatureCalculator.SCHEMA}, data_age_ms double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entries = self.keyed_table(
            "entries",
            f"""symbol string, message_id bigint, updated_at timestamp, features_expire_at timestamp,
            price_expires_at timestamp, data_age_ms double, {LIVE_FEATURE_SCHEMA}""",
        )
        self.snapshots = self.log_table(
            "feature_snapshots", SCHEMAS["feature_snapshots"], dated_by="ts"
        )
        self.metrics = self.log_table(
            "metrics", SCHEMAS["performance_metrics"], dated_by="ts"
        )

    def process(self, batch: DataFrame, batch_id: int) -> BatchCounts:
        messages, input_count, skipped_count = deduplicate_batch(
            parse_feed_messages(batch), f"NOT {IS_TICK}"
        )
        ticks = messages.filter(IS_TICK).withColumnRenamed("message_id", "tick_id")
        features, count, latency_ms, _ = self.calculate(ticks, batch_id, timed)
        self._publish(features, batch_id)
        log.info(
            "Batch %d: %d messages processed in %.3f s",
            batch_id,
            count,
            count * latency_ms / 1000,
        )
        return BatchCounts(input_count, count, skipped_count)

    def _publish(self, features: DataFrame, batch_id: int) -> None:
        entries = with_exprs(
            newest(features, ["tick_id"]),
            message_id="tick_id",
            updated_at="ts",
            features_expire_at=shift("ts", FEATURE_TTL),
            price_expires_at=shift("ts", PRICE_TTL),
        )
        metrics = build_service_metrics(
            features,
            "calculator",
            calculation_latency_seconds="latency_ms / 1000",
            messages_processed_total="tick_number",
            buffer_size="buffer_size",
        )
        self.at_once(
            lambda: self.features.append(features, batch_id),
            lambda: self.entries.upsert(
                entries, batch_id, partial(newest, order=["message_id"])
            ),
            lambda: self.snapshots.append(
                select_exprs(features, **snapshot_columns(STORED_FEATURES)), batch_id
            ),
            lambda: self.metrics.append(metrics, batch_id),
        )

    def features_at(self, now: datetime) -> DataFrame:
        """Return the entries whose features have not expired as of ``now``."""
        return self.entries.read().filter(
            f"features_expire_at >= {timestamp_literal(now)}"
        )

    def prices_at(self, now: datetime) -> DataFrame:
        """Return the prices that have not expired as of ``now``. Prices have a shorter TTL than features."""
        unexpired = self.entries.read().filter(
            f"price_expires_at >= {timestamp_literal(now)}"
        )
        return unexpired.selectExpr(
            "symbol", "price_current AS price", "price_expires_at"
        )


class SnapshotStore(StreamJob):
    """Stores the latest pushed snapshot for each symbol. A late-arriving older snapshot never overwrites it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entries = self.keyed_table("entries", SCHEMAS["feature_snapshots"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.entries.upsert(
            batch, batch_id, partial(newest, order=["ts", "snapshot_id"])
        )

    def current(self, now: datetime | None = None) -> DataFrame:
        """Return the entries that have not expired as of ``now``, which defaults to the latest snapshot timestamp."""
        entries = self.entries.read()
        now = now or from_epoch_micros(
            entries.selectExpr("coalesce(unix_micros(max(ts)), 0)").first()[0]
        )
        return get_unexpired_entries(entries, timestamp_literal(now))
