"""Exponential moving averages (EMAs) and MACD over full histories of any length.

Spark has no window function for the EMA recurrence, so it runs on partitioned, sorted Arrow batches.
The recurrence is linear, so results stay exact for split series: a block's true final state is its
cold-start final state plus the decayed difference between its true and cold-start initial states.
A first pass computes each block's cold-start final state. These few rows are then combined in order
to derive each block's true initial state, which seeds the main pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.columns import with_exprs, aggregate_by
from tickloom.operators.series import BLOCK_COLUMN, Series
from tickloom.operators.trailing import RollingStat, append_rolling_stats

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MACD_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "macd_histogram")


@dataclass(frozen=True)
class Formula:
    """A SQL expression and its ``inputs``, which may be columns, rolling statistics or EMA state columns."""

    sql: str
    inputs: tuple[str, ...]


def make_formulas(*inputs: str, **exprs: str) -> dict[str, Formula]:
    return {name: Formula(sql, inputs) for name, sql in exprs.items()}


@dataclass(frozen=True)
class Macd:
    """MACD configuration: the input column, the fast, slow and signal spans, and the spans of the EMAs to output."""

    column: str
    fast: int = 12
    slow: int = 26
    signal: int = 9
    reported: Mapping[str, int] = field(
        default_factory=lambda: {"ema_12": 12, "ema_26": 26}
    )

    @property
    def spans(self) -> list[int]:
        return sorted({self.fast, self.slow, *self.reported.values()})

    @property
    def state(self) -> list[str]:
        """The state column names: one EMA per span, followed by the signal line."""
        return [*(f"_average_{span}" for span in self.spans), "_signal"]

    @property
    def formulas(self) -> dict[str, Formula]:
        """The formulas that derive the output EMAs and the three MACD columns from the state."""
        macd_line = f"_average_{self.fast} - _average_{self.slow}"
        ema_exprs = {name: f"_average_{span}" for name, span in self.reported.items()}
        macd_exprs = {
            "macd": macd_line,
            "macd_signal": "_signal",
            "macd_histogram": f"{macd_line} - _signal",
        }
        return make_formulas(*self.state, **ema_exprs, **macd_exprs)

    def decay(self) -> np.ndarray:
        """Return the transition matrix that decays the difference between two states over one row."""
        matrix = np.diag([1 - weight(span) for span in (*self.spans, self.signal)])
        for span, sign in ((self.fast, 1), (self.slow, -1)):
            matrix[-1, self.spans.index(span)] += (
                sign * weight(self.signal) * (1 - weight(span))
            )
        return matrix


def weight(span: int) -> float:
    """Return the EMA smoothing factor (alpha) for ``span``."""
    return 2 / (span + 1)


def add_smoothed_columns(
    df: DataFrame,
    series: Series,
    formulas: Mapping[str, Formula],
    stats: Mapping[str, RollingStat],
    macd: Macd,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``formulas`` to the output of ``Series.spread`` and drop the overlap rows.

    Formulas may reference columns of ``df``, the rolling ``stats`` and the state of ``macd``, whose EMAs are
    seeded with each key's first value. Only referenced inputs are computed, using Python only when necessary.
    Columns not listed in ``passthrough_cols`` may be dropped.
    """
    input_cols = {name for formula in formulas.values() for name in formula.inputs}
    stats = {name: stat for name, stat in stats.items() if name in input_cols}
    needs_ema = not input_cols.isdisjoint(macd.state)
    if not needs_ema and all(stat.is_built_in for stat in stats.values()):
        df = with_exprs(df, **{name: stat.over(series) for name, stat in stats.items()})
    else:
        df = series.keep(
            df,
            {
                *passthrough_cols,
                *input_cols,
                macd.column,
                *(stat.column for stat in stats.values()),
            },
        )
        initial_states_df = (
            _compute_initial_states(df, series, macd)
            if needs_ema and series.is_split
            else None
        )
        df = _scan_blocks(
            df, series, stats, macd if needs_ema else None, initial_states_df
        )
    return with_exprs(
        series.trim(df), **{name: formula.sql for name, formula in formulas.items()}
    )


def _scan_blocks(
    df: DataFrame,
    series: Series,
    stats: Mapping[str, RollingStat],
    macd: Macd | None,
    initial_states_df: DataFrame | None,
) -> DataFrame:
    """Process each block in order with ``mapInArrow``, adding the rolling statistics and EMA state for each row."""
    state_cols = macd.state if macd else []
    # The recurrence resets at a block's first original row; its results for the preceding overlap rows are discarded.
    reset_expr = (
        f"NOT (lag({series.is_original}) {series.in_order} <=> ({series.is_original}))"
    )
    df = with_exprs(df, _step=f"row_number() {series.in_order}", _opens=reset_expr)
    if initial_states_df is not None:
        df = series.attach(df, initial_states_df)
    schema = _build_output_schema(
        df,
        [name for name in df.columns if name not in state_cols],
        [*state_cols, *stats],
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        return append_rolling_stats(
            _append_states(batches, macd) if macd else batches, stats
        )

    return df.sortWithinPartitions(*series.partition, *series.order).mapInArrow(
        process_partition, schema
    )


def _build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], new_cols: Sequence[str]
) -> StructType:
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *(StructField(name, DoubleType()) for name in new_cols),
        ]
    )


def _append_states(
    batches: Iterator[pa.RecordBatch], macd: Macd
) -> Iterator[pa.RecordBatch]:
    """Add the EMA state after each row. Any state columns in the input supply each block's initial state."""
    states = None
    for batch in batches:
        passthrough_cols = [
            name for name in batch.schema.names if name not in macd.state
        ]
        reset_mask = batch["_opens"].to_numpy(zero_copy_only=False)
        starts = np.union1d([0], np.flatnonzero(reset_mask))
        seeds = np.full((len(macd.state), len(starts)), np.nan)
        if len(passthrough_cols) < batch.num_columns:
            seeds[:] = [
                batch[name].take(starts).to_numpy(zero_copy_only=False)
                for name in macd.state
            ]
        if not reset_mask[0]:
            seeds[:, 0] = [column[-1] for column in states]
        values = batch[macd.column].to_numpy()
        emas = {
            span: _compute_ema(values, starts, seed, span)
            for span, seed in zip(macd.spans, seeds)
        }
        signal = _compute_ema(
            emas[macd.fast] - emas[macd.slow], starts, seeds[-1], macd.signal
        )
        states = [*emas.values(), signal]
        yield pa.record_batch(
            [*(batch[name] for name in passthrough_cols), *states],
            names=[*passthrough_cols, *macd.state],
        )


def _compute_ema(
    values: np.ndarray, starts: np.ndarray, seeds: np.ndarray, span: int
) -> np.ndarray:
    """Compute the EMA of each segment of ``values`` from its seed, or from its first value if the seed is NaN."""
    values = values.astype(float)
    values[starts] = np.where(
        np.isnan(seeds), values[starts], seeds + weight(span) * (values[starts] - seeds)
    )
    segment_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
    return (
        pd.Series(values)
        .groupby(segment_ids)
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()
    )


def _compute_initial_states(df: DataFrame, series: Series, macd: Macd) -> DataFrame:
    """Compute the EMA state before the first row of each block, for split keys only."""
    split_df = series.keep(series.cut_rows(df).where(series.is_original), [macd.column])
    summary_df = aggregate_by(
        _scan_blocks(split_df, series, {}, macd, None),
        series.partition,
        _rows="max(_step)",
        _first=f"min_by({macd.column}, _step)",
        **{name: f"max_by({name}, _step)" for name in macd.state},
    )
    partition_cols = list(series.partition)

    def propagate_states(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        blocks_pdf = blocks_pdf.sort_values(BLOCK_COLUMN, ignore_index=True)
        cold_starts = np.outer(blocks_pdf["_first"], [1.0] * len(macd.spans) + [0.0])
        states = [cold_starts[0]]
        for row_count, cold_start, cold_end in zip(
            blocks_pdf["_rows"], cold_starts, blocks_pdf[macd.state].to_numpy()
        ):
            states.append(
                cold_end
                + np.linalg.matrix_power(macd.decay(), row_count)
                @ (states[-1] - cold_start)
            )
        return blocks_pdf[partition_cols].join(
            pd.DataFrame(states[:-1], columns=macd.state)
        )

    return summary_df.groupBy(*series.keys).applyInPandas(
        propagate_states, _build_output_schema(summary_df, partition_cols, macd.state)
    )
