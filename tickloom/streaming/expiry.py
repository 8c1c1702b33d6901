"""An online store that evicts expired entries, even for symbols that receive no further ticks.

The clock is the topic's maximum ``logged_at`` so far, so a replay evicts the same entries as the live run. It spans all
symbols and is not visible to a per-key handler, so processing has two stages. The first adds the clock to each tick and
aggregates a batch into runs of consecutive writes with no expiry between them. The second keeps the entries in Spark's
state store, where event-time timers evict them. Its handler receives at most two runs per entry and batch, even for hot
symbols, and an idle symbol needs no processing until its timer fires.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.timing import EPOCH, to_micros
from tickloom.operators.asof import newest
from tickloom.operators.feature_store import FEATURE_TTL, PRICE_TTL
from tickloom.operators.live_indicators import LIVE_FEATURES
from tickloom.operators.series import Series
from tickloom.sources.messages import IS_TICK, parse_feed_messages
from tickloom.sources.tables import create_local_df
from tickloom.streaming.features import FeatureCalculator
from tickloom.streaming.handlers import ExpiringEntry, EntryState
from tickloom.streaming.stateful import StatefulJob
from tickloom.workspace import stage, stage_and_measure

_KEY_SCHEMA = "symbol string, entry string"
_ENTRY_STATE_SCHEMA = f"{_KEY_SCHEMA}, {ExpiringEntry.STATE}"
_RUN_SCHEMA = f"{_ENTRY_STATE_SCHEMA}, clock bigint, is_enclosed boolean"
# A heartbeat only advances the clock. It uses zeros because nulls would make pandas cast integer columns to float.
_HEARTBEAT_ROW = {
    "symbol": "",
    "entry": "clock",
    **EntryState(0, 0, 0, 0, [])._asdict(),
    "is_enclosed": False,
}
_CONTENT_COLUMNS = (*LIVE_FEATURES, "data_age_ms")
# Watermarks and timers use positive integer milliseconds. Pass microseconds since 1900 instead to keep full precision.
_TIMER_ORIGIN = to_micros(datetime(1900, 1, 1, tzinfo=UTC) - EPOCH)


@dataclass(frozen=True)
class EntryTTLs:
    """Time to live for each entry type, measured from the entry's last write."""

    price: timedelta = PRICE_TTL
    features: timedelta = FEATURE_TTL


class EntryWriter(FeatureCalculator):
    """Aggregates the tick topic into a log of ``runs``, adding one heartbeat row per batch to advance the clock."""

    SCHEMA = f"{FeatureCalculator.SCHEMA}, data_age_ms double, clock bigint"

    def __init__(self, spark: SparkSession, folder: str, ttls: EntryTTLs):
        super().__init__(spark, folder)
        self.lifetimes = ttls
        self.runs = self.log_table("runs", _RUN_SCHEMA)
        self.clock = self.keyed_table("clock", "topic string, clock bigint", ("topic",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = with_exprs(
            parse_feed_messages(batch).distinct(), topic="'ticks'"
        ).withColumnRenamed("message_id", "tick_id")
        messages, (max_ts,) = stage_and_measure(parsed, "max(unix_micros(ts))")
        if max_ts is None:
            return
        state = self.clock.state(batch_id)
        prev_clock = max((row.clock for row in state.collect()), default=_TIMER_ORIGIN)
        series = Series.plan(messages, ("tick_id",), key="topic")
        with_clock = series.highest(
            series.locate(messages), f"greatest(unix_micros(ts), {prev_clock})", "clock"
        )
        ticks = stage(with_clock.where(IS_TICK).select(*messages.columns, "clock"))
        features = self.calculate(ticks, batch_id, stage)

        clock_row = {"topic": "ticks", "clock": max(max_ts, prev_clock)}
        heartbeat_df = create_local_df(
            self.spark, _RUN_SCHEMA, [_HEARTBEAT_ROW | clock_row]
        )
        clock_df = create_local_df(self.spark, self.clock.schema, [clock_row])
        self.at_once(
            lambda: self.features.append(features, batch_id),
            lambda: self.runs.append(
                self._runs(features).union(heartbeat_df), batch_id
            ),
            lambda: self.clock.upsert(
                clock_df,
                batch_id,
                partial(newest, order=["clock"], keys=["topic"]),
                state,
            ),
        )

    def _runs(self, features: DataFrame) -> DataFrame:
        """Sessionize each entry's writes into runs, starting a new run after each expiry.

        A run between two others of the same entry ``is_enclosed``: it is complete regardless of the stored state.
        """
        series = Series.plan(features, ("tick_id",))
        ttls = {entry: to_micros(ttl) for entry, ttl in vars(self.lifetimes).items()}
        contents = {
            "price": "array(price_current)",
            "features": f"array({', '.join(_CONTENT_COLUMNS)})",
        }
        ticks = series.reusable(
            series.previous(series.locate(features), "unix_micros(ts)", "_written")
        )
        expiry_flags = {
            f"_{entry}_run": f"IF(clock > _written + {ttl}, 1, 0)"
            for entry, ttl in ttls.items()
        }
        stack_args = ", ".join(
            f"'{key}', _{key}_run, unix_micros(ts) + {ttls[key]}, {contents[key]}"
            for key in ttls
        )
        runs = aggregate_by(
            series.running(ticks, **expiry_flags).selectExpr(
                "symbol",
                "tick_id",
                "clock",
                f"stack({len(ttls)}, {stack_args}) AS (entry, _run, expires_at, content)",
            ),
            ["symbol", "entry", "_run"],
            first_message_id="min(tick_id)",
            last_message_id="max(tick_id)",
            writes="count(*)",
            expires_at="max_by(expires_at, tick_id)",
            content="max_by(content, tick_id)",
            clock="min(clock)",
        )
        runs = stage(runs)
        last_runs = aggregate_by(runs, ["symbol", "entry"], _last_run="max(_run)")
        flagged = with_exprs(
            runs.join(last_runs, ["symbol", "entry"]),
            is_enclosed="_run > 0 AND _run < _last_run",
        )
        return flagged.select(*self.runs.columns)


class EntryExpiryJob(StatefulJob):
    """Applies runs of writes to the state store and logs evictions to ``removals``, partitioned by expiry date."""

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 0):
        super().__init__(spark, folder, state_partitions)
        self.removals = self.log_table(
            "removals", _ENTRY_STATE_SCHEMA, dated_by="timestamp_micros(expires_at)"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = with_exprs(
            stream.where("NOT is_enclosed"),
            _event_time=f"timestamp_millis(clock - ({_TIMER_ORIGIN}))",
        )
        # Drop the event-time column so Spark discards no rows as late: writes at an unchanged clock must still apply.
        runs = events.withWatermark("_event_time", "0 seconds").drop("_event_time")
        evicted = runs.groupBy("symbol", "entry").transformWithStateInPandas(
            ExpiringEntry(_TIMER_ORIGIN), _ENTRY_STATE_SCHEMA, "append", "eventTime"
        )
        return evicted.unionByName(stream.where("is_enclosed").select(*evicted.columns))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        evicted, (count,) = stage_and_measure(batch, "count(*)")
        if count:
            self.removals.append(evicted, batch_id)


class ExpiringStore:
    """Stores each symbol's 'price' and 'features' entries from the tick topic. The stages can restart independently."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttls: EntryTTLs = EntryTTLs(),
        state_partitions: int = 0,
    ):
        self.writer = EntryWriter(spark, f"{folder}/writer", ttls)
        self.keeper = EntryExpiryJob(spark, f"{folder}/keeper", state_partitions)

    def start(self, messages: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start both stages with a trigger interval such as '5 seconds'."""
        return [
            self.writer.start(messages, interval),
            self.keeper.start(self.writer.runs.stream(), interval),
        ]

    def catch_up(self, messages: DataFrame) -> None:
        self.writer.catch_up(messages)
        self.keeper.catch_up(self.writer.runs.stream())

    def entries(self) -> DataFrame:
        """Return the live entries with their features as columns; a 'price' entry has only ``price_current``."""
        return self._unpacked(
            self.keeper.stored_state(_KEY_SCHEMA, ExpiringEntry.STATE)
        )

    def removals(self) -> DataFrame:
        """Return every evicted entry with its last written values."""
        return self._unpacked(self.keeper.removals.read())

    @staticmethod
    def _unpacked(entries: DataFrame) -> DataFrame:
        exprs = {
            name: f"get(content, {index})"
            for index, name in enumerate(_CONTENT_COLUMNS)
        }
        exprs["buffer_size"] = f"int({exprs['buffer_size']})"
        return select_exprs(
            entries,
            "symbol",
            "entry",
            *EntryState._fields[:3],
            expires_at="timestamp_micros(expires_at)",
            **exprs,
        )
