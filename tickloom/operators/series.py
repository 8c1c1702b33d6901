"""Ordered per-key window functions that handle data skew.

``PARTITION BY symbol`` sends every row of a symbol to one task, and one symbol may hold a third of
a table. A ``Series`` splits hot keys into consecutive *blocks* of similar size and partitions windows
by key and block. Block boundaries are rows from a bounded sample, so they follow the data distribution,
whether the rows span a microsecond or a decade. Sampling only affects partitioning, never the
results.

Windows that cross block boundaries use one of two strategies:

* **Overlap**, for bounded windows. A block also gets copies of all rows back to the n-th *sampled*
  row before its boundary. The sample is a subset of the data, so this guarantees at least n rows
  without an extra pass or shuffle. ``spread`` adds the overlap rows and ``trim`` drops them.
* **Carry**, for cumulative aggregates. Each block is reduced to one row, the rows of preceding blocks
  are aggregated, and the result is joined back (``block_summary`` and ``attach``).

Keys with few rows are never split, and a table without hot keys uses plain per-key windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.operators.cuts import (
    USUAL_BLOCK_ROWS,
    BlockBoundaries,
    PartitionSizing,
    is_small,
)
from tickloom.workspace import stage

BLOCK_COLUMN = "_block"
# A row's offset from its original block after ``spread``: 0 for the original, non-zero for an overlap row.
_HOME_OFFSET_COLUMN = "_from_home"


@dataclass(frozen=True)
class Series:
    """Window partitioning and ordering: one sequence per ``key`` and optional subkeys (``lanes``), sorted by ``order``."""

    order: tuple[str, ...]
    key: str = "symbol"
    lanes: tuple[str, ...] = ()
    cuts: BlockBoundaries | None = None
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        order: Sequence[str],
        key: str = "symbol",
        before: int = 0,
        after: int = 0,
        neighbours: str = "true",
        fading: int = 0,
        task_rows: int = USUAL_BLOCK_ROWS,
    ) -> Series:
        """Choose block boundaries for ``df`` in at most two passes: a count per key and a sample of the hot keys.

        Windows may look back ``before`` rows and ahead ``after`` rows, considering only rows that match
        the ``neighbours`` predicate. Without overlap, the boundaries are also valid for any subset of ``df``.
        ``fading`` is the much longer lookback of a decaying sum, which the overlap covers without a larger sample.
        Blocks and tasks grow in number, not in size, once they have about ``task_rows`` rows.
        """
        sizing = PartitionSizing.of(df, key, task_rows)
        boundaries = BlockBoundaries.find(
            df, key, order, sizing, before, after, neighbours, fading
        )
        return cls(tuple(order), key, cuts=boundaries, tasks=sizing.tasks)

    @classmethod
    def plan_derived(
        cls,
        df: DataFrame,
        source: DataFrame,
        order: Sequence[str],
        key: str = "symbol",
        before: int = 0,
    ) -> tuple[Series, DataFrame]:
        """Like ``plan``, for a DataFrame that is expensive to compute and not much larger than ``source``.

        ``df`` is staged first unless ``source`` is small. Use the returned DataFrame to avoid recomputing it.
        """
        if is_small(source):
            return cls(tuple(order), key), df
        df = stage(df)
        return cls.plan(df, order, key, before), df

    def by(self, *subkeys: str) -> Series:
        """Return a copy partitioned by key and ``subkeys``, whose values must come from a small, fixed set."""
        return replace(self, lanes=subkeys)

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key, *self.lanes)

    @property
    def partition(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK_COLUMN) if self.is_split else self.keys

    @property
    def in_order(self) -> str:
        """The ``OVER`` clause for ``lag``, ``lead`` and ``row_number``."""
        return self._over("")

    @property
    def so_far(self) -> str:
        """The ``OVER`` clause for a cumulative window from the start of the block to the current row."""
        return self._over("ROWS UNBOUNDED PRECEDING")

    def last(self, window_size: int) -> str:
        """Return the ``OVER`` clause for a rolling window of ``window_size`` rows ending at the current row."""
        return self._over(f"ROWS {window_size - 1} PRECEDING")

    def _over(self, frame: str) -> str:
        return f"OVER (PARTITION BY {', '.join(self.partition)} ORDER BY {', '.join(self.order)} {frame})"

    @property
    def earlier_blocks(self) -> str:
        """The ``OVER`` clause for all preceding blocks in a block summary."""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {BLOCK_COLUMN} {frame})"

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's block ID. This is enough to compute carry summaries without repartitioning the rows."""
        return (
            self.cuts.locate(df, BLOCK_COLUMN).drop("_reach") if self.is_split else df
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add block IDs and repartition by key and block."""
        return self._shuffled(self.locate(df))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key and block, replicating each row to any other block whose windows may include it."""
        return self._shuffled(self._with_copies(df) if self.is_split else df)

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition, sizing by row count because bytes understate window cost. Spark skips a redundant shuffle."""
        return df.repartition(self.tasks, *self.by().partition) if self.tasks else df

    def _with_copies(self, df: DataFrame) -> DataFrame:
        replicated_df = self.cuts.locate(df, "_home").selectExpr(
            "*", f"explode_outer(_reach) AS {_HOME_OFFSET_COLUMN}"
        )
        return with_exprs(
            replicated_df, **{BLOCK_COLUMN: f"_home + {_HOME_OFFSET_COLUMN}"}
        ).drop("_reach", "_home")

    @property
    def is_original(self) -> str:
        """The SQL predicate that is true for original rows and false for overlap rows."""
        return f"{_HOME_OFFSET_COLUMN} = 0" if self.is_split else "true"

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows added by ``spread``."""
        return (
            df.filter(self.is_original).drop(_HOME_OFFSET_COLUMN)
            if self.is_split
            else df
        )

    def keep(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Select the ``columns`` present in ``df``, plus those required for windowing."""
        required_cols = {*columns, *self.partition, *self.order, _HOME_OFFSET_COLUMN}
        return df.selectExpr(*(name for name in df.columns if name in required_cols))

    def reusable(self, df: DataFrame) -> DataFrame:
        """Stage an expensive DataFrame if the series is split, since computing a carry reads it a second time."""
        return stage(df) if self.is_split else df

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key was split into blocks."""
        return df.filter(self.cuts.is_cut)

    def block_summary(self, df: DataFrame, **agg_exprs: str) -> DataFrame:
        """Aggregate split keys to one row per block, giving at most ``2 * MAX_CUTS`` rows per subkey value."""
        return aggregate_by(self.cut_rows(df), self.partition, **agg_exprs)

    def attach(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast join a block summary onto ``df``. Summary columns are null for keys that were not split."""
        return df.join(F.broadcast(summary_df), list(self.partition), "left")

    def running(
        self, df: DataFrame, source: DataFrame | None = None, **sum_exprs: str
    ) -> DataFrame:
        """Add the per-key cumulative sum of each non-null expression.

        If ``df`` comes from ``spread``, pass the original DataFrame as ``source`` and use expressions that are 0 on overlap rows.
        """
        partitioned_df = self._shuffled(df) if source is None else df
        cumulative_df = with_exprs(
            partitioned_df,
            **{name: f"sum({expr}) {self.so_far}" for name, expr in sum_exprs.items()},
        )
        if not self.is_split:
            return cumulative_df
        carry_cols = {name: f"_carried_{name}" for name in sum_exprs}
        original_df = df if source is None else self.locate(source)
        carry_df = self.block_summary(
            original_df,
            **{carry_cols[name]: f"sum({expr})" for name, expr in sum_exprs.items()},
        )
        carry_df = with_exprs(
            carry_df,
            **{
                name: f"sum({name}) {self.earlier_blocks}"
                for name in carry_cols.values()
            },
        )
        total_exprs = {
            name: f"{name} + coalesce({carry_cols[name]}, 0)" for name in sum_exprs
        }
        return with_exprs(self.attach(cumulative_df, carry_df), **total_exprs).drop(
            *carry_cols.values()
        )

    def numbered(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add ``position``, the 1-based row number within the key, and ``length``, the key's row count.

        If ``df`` comes from ``spread``, pass the original DataFrame as ``source``; its blocks are counted without repartitioning.
        """
        numbered_df = with_exprs(
            self._shuffled(df) if source is None else df,
            position=f"count_if({'true' if source is None else self.is_original}) {self.so_far}",
            length=f"count(*) {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}",
        )
        if not self.is_split:
            return numbered_df
        offsets_df = select_exprs(
            self.block_summary(
                df if source is None else self.locate(source), _rows="count(*)"
            ),
            *self.partition,
            _offset=f"sum(_rows) {self.earlier_blocks}",
            _length=f"sum(_rows) OVER (PARTITION BY {', '.join(self.keys)})",
        )
        return with_exprs(
            self.attach(numbered_df, offsets_df),
            position="position + coalesce(_offset, 0)",
            length="coalesce(_length, length)",
        ).drop("_offset", "_length")

    def previous(self, df: DataFrame, expr: str, output_col: str) -> DataFrame:
        """Add the last non-null value of ``expr`` among the key's preceding rows, across any number of blocks."""
        lagged_df = with_exprs(
            self._shuffled(df),
            **{output_col: f"lag({expr}) IGNORE NULLS {self.in_order}"},
        )
        if not self.is_split:
            return lagged_df
        sort_key = f"IF(({expr}) IS NULL, NULL, struct({', '.join(self.order)}))"
        carry_df = self.block_summary(df, _carried=f"max_by({expr}, {sort_key})")
        carry_df = with_exprs(
            carry_df, _carried=f"last(_carried, true) {self.earlier_blocks}"
        )
        return with_exprs(
            self.attach(lagged_df, carry_df),
            **{output_col: f"coalesce({output_col}, _carried)"},
        ).drop("_carried")

    def highest(self, df: DataFrame, expr: str, output_col: str) -> DataFrame:
        """Add the per-key cumulative maximum of ``expr``."""
        cummax_df = with_exprs(
            self._shuffled(df), **{output_col: f"max({expr}) {self.so_far}"}
        )
        if not self.is_split:
            return cummax_df
        carry_df = self.block_summary(df, _carried=f"max({expr})")
        carry_df = with_exprs(carry_df, _carried=f"max(_carried) {self.earlier_blocks}")
        return with_exprs(
            self.attach(cummax_df, carry_df),
            **{output_col: f"greatest({output_col}, _carried)"},
        ).drop("_carried")
