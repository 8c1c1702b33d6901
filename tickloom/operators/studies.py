"""Column indicators on tables of any size, in which one key may hold much of the data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import Line, bollinger, ema, rsi, sma
from tickloom.operators.series import BLOCK_COLUMN, Series

# Each exponential average sorts a task's rows twice more, and the sorts hold their memory at the same time.
TASK_ROWS = 100_000


def with_indicators(
    rows: DataFrame,
    build: Callable[[Line], Mapping[str, Column]],
    key: str = "symbol",
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Add the columns that ``build`` makes on a line, in one shuffle. Long keys are cut into overlapping blocks.

    The overlap is as long as the indicators look back. For an indicator of an indicator, call this twice.
    """
    trial = Line(key, order)
    build(trial)
    series = Series.plan(
        rows, order, key, before=trial.reach, fading=trial.fading, task_rows=TASK_ROWS
    )
    computed = series.spread(rows).withColumns(
        dict(build(Line(series.partition, order)))
    )
    return series.trim(computed).drop(BLOCK_COLUMN)


def compute_column_indicators(
    rows: DataFrame,
    studies: Sequence[tuple[str, int]],
    key: str = "symbol",
    order: Sequence[str] = ("ts",),
    deviations: float = 2,
) -> DataFrame:
    """For each row and each pair of a column and a period, both averages, the relative strength and the bands."""

    def study(column: str, period: int, line: Line) -> Column:
        bands = bollinger(column, period, line, deviations)._asdict()
        return F.struct(
            F.lit(column).alias("source_column"),
            F.lit(period).alias("period"),
            F.col(column).cast("double").alias("value"),
            *(
                indicator(column, period, line).alias(indicator.__name__)
                for indicator in (sma, ema, rsi)
            ),
            *(band.alias(f"bb_{name}") for name, band in bands.items()),
        )

    def build(line: Line) -> dict[str, Column]:
        return {
            "_studies": F.array(
                *(study(column, period, line) for column, period in studies)
            )
        }

    return with_indicators(rows, build, key, order).select(
        key, *order, F.inline_outer("_studies")
    )
