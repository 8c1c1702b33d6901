"""Rolling statistics, computed with window functions or on Arrow batches.

Spark recomputes a sliding window aggregate for every row. That is still preferable unless the data already
passes through Python, as it does for EMAs, in which case the statistics are much cheaper to compute there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tickloom.operators.series import Series

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEAN_DEVIATION = "mean_deviation"


@dataclass(frozen=True)
class RollingStat:
    """A rolling ``sum``, ``avg``, ``stddev_pop``, ``stddev_samp`` or ``mean_deviation`` of a non-null column."""

    function: str
    column: str
    rows: int

    @property
    def is_built_in(self) -> bool:
        return self.function != MEAN_DEVIATION

    def over(self, series: Series) -> str:
        return f"{self.function}({self.column}) {series.last(self.rows)}"

    def compute(self, padded: np.ndarray, row_numbers: np.ndarray) -> np.ndarray:
        """Compute the statistic at ``row_numbers``. ``padded`` holds those rows' values after ``rows - 1`` preceding ones."""
        lags = [
            (padded[self.rows - 1 - lag : len(padded) - lag], row_numbers > lag)
            for lag in range(self.rows)
        ]
        current = lags[0][0]
        count = np.minimum(row_numbers, self.rows)

        def sum_window(transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return sum(
                np.where(in_block, transform(values), 0)
                for values, in_block in reversed(lags)
            )

        if self.function in ("sum", "avg"):
            return sum_window(lambda values: values) / (
                count if self.function == "avg" else 1
            )
        # Center on the current value so that a constant window has a deviation of exactly 0.
        mean_offset = sum_window(lambda values: values - current) / count
        if self.function == MEAN_DEVIATION:
            return (
                sum_window(lambda values: np.abs(values - current - mean_offset))
                / count
            )
        degrees_of_freedom = (
            count
            if self.function == "stddev_pop"
            else np.where(count > 1, count - 1, np.nan)
        )
        return np.sqrt(
            sum_window(lambda values: (values - current - mean_offset) ** 2)
            / degrees_of_freedom
        )


def append_rolling_stats(
    batches: Iterator[pa.RecordBatch], stats: Mapping[str, RollingStat]
) -> Iterator[pa.RecordBatch]:
    """Append rolling statistics to a partition's sorted batches, where ``_step`` is the row number within the block."""
    lookback_buffers = {name: np.zeros(stat.rows - 1) for name, stat in stats.items()}
    for batch in batches:
        row_numbers = batch["_step"].to_numpy()
        for name, stat in stats.items():
            padded = np.concatenate(
                [lookback_buffers[name], batch[stat.column].to_numpy()]
            )
            lookback_buffers[name] = padded[len(batch) :]
            batch = batch.append_column(
                name, pa.array(stat.compute(padded, row_numbers), from_pandas=True)
            )
        yield batch
