"""Price direction labels, train/validation/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.numeric import double
from tickloom.operators.candle_indicators import CANDLE_ORDER
from tickloom.operators.live_indicators import TICK_ORDER
from tickloom.operators.selection import cut_points
from tickloom.operators.series import Series
from tickloom.workspace import stage

HORIZON = 4
SEED = 42
FOLDS = 5


def label_ticks(
    ticks: DataFrame, lookahead: int = 1, threshold_pct: float = 0
) -> DataFrame:
    """Label whether the price ``lookahead`` ticks later is higher by more than the threshold; any rise from 0 counts."""
    series = Series.plan(ticks, TICK_ORDER, after=lookahead)
    df = with_exprs(
        series.spread(ticks), next_price=f"lead(price, {lookahead}) {series.in_order}"
    )
    df = with_exprs(
        series.trim(df), change_pct="try_divide(100 * (next_price - price), price)"
    )
    target_expr = f"IF(change_pct > {double(threshold_pct)} OR (price = 0 AND next_price > 0), 1, 0)"
    return select_exprs(
        df, "tick_id", "symbol", "ts", "next_price", "change_pct", target=target_expr
    )


def add_target(
    df: DataFrame, series: Series, value_col: str, horizon: int
) -> DataFrame:
    """Add ``future_<value_col>`` and ``target``, which is 1 for a strict increase and 0 otherwise or if unknown."""
    df = with_exprs(
        df, **{f"future_{value_col}": f"lead({value_col}, {horizon}) {series.in_order}"}
    )
    return with_exprs(df, target=f"IF(future_{value_col} > {value_col}, 1, 0)")


def label_candles(
    candles: DataFrame, horizon: int = HORIZON, unknown_as_null: bool = False
) -> DataFrame:
    """Return every candle with its label and chronological split.

    A symbol's last ``horizon`` candles have no future close; their target is 0, or null if ``unknown_as_null`` is set.
    """
    series = Series.plan(candles, CANDLE_ORDER, after=horizon)
    df = add_target(series.spread(candles), series, "close", horizon)
    df = series.trim(add_time_split(df, series, candles))
    if unknown_as_null:
        df = with_exprs(df, target="IF(future_close IS NULL, NULL, target)")
    return df.select(
        "symbol", "ts", "close", "future_close", "target", "position", "split"
    )


def add_time_split(df: DataFrame, series: Series, source_df: DataFrame) -> DataFrame:
    """Add ``position`` and a chronological ``split`` per symbol: the first 70% train, the next 10% val, the rest test.

    ``df`` must hold the rows of ``source_df``, partitioned into the blocks of ``series`` with overlap not yet trimmed.
    """
    return with_exprs(
        series.numbered(df, source_df),
        split="CASE WHEN position <= 7 * length div 10 THEN 'train'"
        " WHEN position <= 8 * length div 10 THEN 'val' ELSE 'test' END",
    )


def add_stratified_split(
    df: DataFrame, id_col: str = "tick_id", seed: int = SEED
) -> DataFrame:
    """Stage the rows and add a random 70/15/15 ``split``, stratified by ``target`` and exact to within one row.

    Each class is ordered by a hash of its unique IDs and split at the 70% and 85% marks. These thresholds are found
    by counting, so no row is sorted or shuffled, and the result is independent of time and file layout.
    """
    df = stage(df)
    hash_expr = f"xxhash64({id_col}, {seed})"
    thresholds = cut_points(
        df, "target", hash_expr, lambda count: [70 * count // 100, 85 * count // 100]
    )
    split = F.lit(None).cast("string")
    for target, (val_start, test_start) in thresholds.items():
        class_split = (
            F.when(F.expr(hash_expr) < val_start, "train")
            .when(F.expr(hash_expr) < test_start, "val")
            .otherwise("test")
        )
        split = F.when(F.col("target").eqNullSafe(target), class_split).otherwise(split)
    return df.withColumn("split", split)


def add_folds(
    df: DataFrame, order: tuple[str, ...], num_folds: int = FOLDS
) -> DataFrame:
    """Add a 1-based ``fold`` that divides the rows of each symbol and target into contiguous ranges."""
    series = Series.plan(df, order).by("target")
    numbered_df = series.numbered(series.locate(df))
    return select_exprs(
        numbered_df,
        *df.columns,
        fold=f"int(1 + {num_folds} * (position - 1) div length)",
    )


def class_balance(labelled_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the class counts and the fraction of positive labels for each group."""
    return aggregate_by(
        labelled_df,
        keys,
        row_count="count(*)",
        up_count="count_if(target = 1)",
        down_count="count_if(target = 0)",
        up_share="avg(target)",
    )
