"""Stateful processors that define and update per-key state in Spark's state store. Times are in epoch microseconds.

Each processor sorts a key's rows in memory, so the number of rows per key and micro-batch must be bounded upstream.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from tickloom.operators.buffer_indicators import (
    BUFFERED_COLUMNS,
    LOOKBACK_TICKS,
    compute_buffer_indicators,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Frames = Iterator[pd.DataFrame]

# Sentinel ``tick_number`` for a tick that arrived after a higher tick id for the same symbol.
OUT_OF_ORDER = 0


class _ValueStateProcessor(StatefulProcessor):
    STATE: str

    def __init__(self) -> None:
        self._schema = StructType.fromDDL(self.STATE)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", self._schema)

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        for row in initialState[self._schema.names].itertuples(index=False):
            self.state.update(tuple(np.asarray(value).tolist() for value in row))


def _deduplicate_and_sort(rows: Frames, id_col: str) -> pd.DataFrame:
    return pd.concat(rows).drop_duplicates(id_col).sort_values(id_col)


class TickBuffer(_ValueStateProcessor):
    """Adds a sequence number and indicators to each symbol's ticks. Duplicates of buffered ticks are dropped."""

    STATE = f"tick_count bigint, tick_id array<bigint>, {', '.join(f'{name} array<double>' for name in BUFFERED_COLUMNS)}"

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        tick_count, buffered_ids, *buffers = self.state.get() or (
            0,
            [],
            *([] for _ in BUFFERED_COLUMNS),
        )
        ticks = _deduplicate_and_sort(rows, "tick_id")
        if tick_count and ticks.tick_id.iat[0] <= buffered_ids[-1]:
            late_ticks = ticks[
                (ticks.tick_id <= buffered_ids[-1]) & ~ticks.tick_id.isin(buffered_ids)
            ]
            ticks = ticks[ticks.tick_id > buffered_ids[-1]]
            if len(late_ticks):
                yield late_ticks.assign(tick_number=OUT_OF_ORDER, indicators=None)
        if len(ticks):
            series = [
                np.concatenate([buffer, ticks[name]])
                for name, buffer in zip(BUFFERED_COLUMNS, buffers)
            ]
            tick_numbers = tick_count + np.arange(1, len(ticks) + 1)
            state_arrays = [
                np.concatenate([np.array(buffered_ids, np.int64), ticks.tick_id]),
                *series,
            ]
            self.state.update(
                (
                    tick_count + len(ticks),
                    *(values[-LOOKBACK_TICKS:].tolist() for values in state_arrays),
                )
            )
            yield ticks.assign(
                tick_number=tick_numbers,
                indicators=list(compute_buffer_indicators(tick_numbers, *series)),
            )


class PositionStateMachine(_ValueStateProcessor):
    """Adds an order ``side`` wherever ``signal`` changes, and the ``entry`` price of the position being closed."""

    STATE = "side string, entry_price double, entry_time bigint"

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        current_side, entry_price, _ = self.state.get() or ("", np.nan, None)
        ticks = _deduplicate_and_sort(rows, "tick_id").reset_index(drop=True)
        signals = ticks[ticks.signal.notna()]
        orders = signals[
            signals.signal != signals.signal.shift(fill_value=current_side)
        ]
        if len(orders):
            self.state.update(
                (
                    orders.signal.iat[-1],
                    float(orders.price.iat[-1]),
                    int(orders.ts.iat[-1]),
                )
            )
        side = ticks.signal.where(ticks.index.isin(orders.index), None)
        yield ticks.assign(side=side, entry=orders.price.shift(fill_value=entry_price))


class EntryState(NamedTuple):
    first_message_id: int
    last_message_id: int
    writes: int
    expires_at: int
    content: list[float]


class ExpiringEntry(_ValueStateProcessor):
    """Stores an entry, then evicts and emits it when its timer fires or a write arrives after it has expired.

    Each input row is a run of writes, with ``clock`` taken at its first write. Timers are relative to ``timer_origin``.
    """

    STATE = "first_message_id bigint, last_message_id bigint, writes bigint, expires_at bigint, content array<double>"

    def __init__(self, timer_origin: int):
        super().__init__()
        self.timer_origin = timer_origin

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        runs = _deduplicate_and_sort(rows, "first_message_id")
        if not runs.writes.any():
            return
        entry = EntryState(*stored) if (stored := self.state.get()) else None
        if entry:
            self.handle.deleteTimer(self._due(entry))
        expired_entries = []
        for run in runs.itertuples():
            updated = EntryState(
                run.first_message_id,
                run.last_message_id,
                run.writes,
                run.expires_at,
                list(run.content),
            )
            if entry and run.clock > entry.expires_at:
                expired_entries.append(entry)
            elif entry:
                updated = updated._replace(
                    first_message_id=entry.first_message_id,
                    writes=entry.writes + run.writes,
                )
            entry = updated
        self.state.update((*entry[:-1], list(map(float, entry.content))))
        self.handle.registerTimer(self._due(entry))
        if expired_entries:
            yield self._removals(key, expired_entries)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Frames:
        entry = EntryState(*self.state.get())
        self.state.clear()
        yield self._removals(key, [entry])

    def _due(self, entry: EntryState) -> int:
        return entry.expires_at + 1 - self.timer_origin

    @staticmethod
    def _removals(key: tuple, entries: list[EntryState]) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *entry) for entry in entries],
            columns=["symbol", "entry", *EntryState._fields],
        )
