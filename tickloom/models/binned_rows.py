"""Training data cached on the executors at one byte per feature, for the repeated passes of tree training.

As in Spark ML, the passes run on a cached RDD: planning a query for each would cost four times the pass itself.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from tickloom.functions.columns import select_exprs
from tickloom.models.gradients import (
    Block,
    PassResults,
    PassRequest,
    conclude,
    sum_gradients,
    with_trees_added,
)
from tickloom.models.learners import (
    CACHE_STORAGE_LEVEL,
    MAX_TASK_ROWS,
    TASK_OVERHEAD_ROWS,
    NotEnoughData,
)
from tickloom.models.workers import PrepickledFunction
from tickloom.workspace import Folder, get_shared_folder

BINS = 32
# Approximate sample size for computing quantile bin edges. All rows are still binned and used for training.
BORDER_SAMPLE_ROWS = 50_000
# Partial sums are merged on the driver, saving a stage, if their size or task count is within these limits.
DIRECT_BYTES = 1 << 20
DIRECT_TASKS = 2
# Otherwise they are shuffled to reducers that each merge about this many bytes.
MERGED_BYTES = 4 << 20
# Bytes per histogram cell, and the maximum bytes a held-out row adds to the score counts.
CELL_BYTES, SCORE_BYTES = 16, 8
# Cached margins are updated once a model has this many new trees, and are checkpointed periodically.
TREES_PER_UPDATE = 4
UPDATES_PER_CHECKPOINT = 8
# Rows per block: small enough to fit in the CPU cache, large enough to benefit from joint histograms.
BLOCK_ROWS = 200_000
# With one block per task, a pass is idle half the time, so saturating a core takes this many tasks from different groups.
TASKS_PER_CORE = 2

_PACKED = {"bins": np.uint8, "target": np.int8, "key": np.uint64, "part": np.int32}


class BinnedRows:
    """Binned rows with each model's current margins (log-odds). Lost partitions are rebuilt from the last checkpoint.

    ``part`` is an integer SQL expression that assigns rows to folds; bin edges are computed without ``held_out_fold``.
    ``groups`` is the recommended number of model groups, each running its own passes on a ``copy`` of the rows.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        id_cols: Sequence[str],
        models: int,
        part: str = "0",
        held_out_fold: int | None = None,
    ):
        self._spark = examples.sparkSession
        get_shared_folder(self._spark)
        values_expr = f"array({', '.join(f'double({name})' for name in features)})"
        df = select_exprs(
            examples,
            "target",
            values=values_expr,
            key=f"xxhash64({', '.join(id_cols)})",
            part=f"int({part})",
        )
        train_filter = "true" if held_out_fold is None else f"part != {held_out_fold}"
        num_rows, num_train_rows = df.selectExpr(
            "count(*)", f"count_if({train_filter})"
        ).first()
        if not num_train_rows:
            raise NotEnoughData("No rows are left to fit on.")
        sample_df = df.filter(
            f"{train_filter} AND pmod(xxhash64(key), {num_train_rows}) < {BORDER_SAMPLE_ROWS}"
        )
        self.borders = _compute_bin_edges(
            sample_df.select("values").toArrow()["values"].combine_chunks()
        )

        self.groups, self.tasks = plan_parallelism(
            num_rows, models, self._spark.sparkContext.defaultParallelism
        )
        self._add_trees, self._sum, self._conclude = map(
            PrepickledFunction, (with_trees_added, sum_gradients, conclude)
        )
        self._most_held_out = (
            num_rows if held_out_fold is None else num_rows - num_train_rows
        )
        self._blocks = _blocks(df.repartition(self.tasks, "key"), self.borders, models)
        self._blocks.persist(CACHE_STORAGE_LEVEL)
        self._updates = 0
        self._checkpoint: str | None = None

    def copy(self) -> BinnedRows:
        """Return a copy with the same rows and independent margins. Must be called before the first scan."""
        clone = copy.copy(self)
        clone._blocks = self._blocks.map(dict).persist(CACHE_STORAGE_LEVEL)
        return clone

    def scan(self, requests: Mapping[int, PassRequest]) -> tuple[PassResults, bool]:
        """Run all requests in one Spark job. Return the results and whether the cached margins were updated."""
        if (
            max(len(request.finished) for request in requests.values())
            < TREES_PER_UPDATE
        ):
            return self._summed(requests), False
        previous_blocks = self._blocks
        update_requests = {
            model: request._replace(growing=()) for model, request in requests.items()
        }
        self._blocks = previous_blocks.mapPartitions(
            partial(self._add_trees, requests=update_requests)
        ).persist(CACHE_STORAGE_LEVEL)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        try:
            results = self._summed(
                {
                    model: request._replace(finished=())
                    for model, request in requests.items()
                }
            )
        finally:
            previous_blocks.unpersist()
        if self._blocks.isCheckpointed():
            self._replace_checkpoint(self._blocks.getCheckpointFile())
        return results, True

    def reduce(self, sum_fn: Callable, merge_fn: Callable, size: int) -> dict:
        """Compute keyed sums per partition and merge them in one Spark job. ``size`` is their estimated total bytes."""
        partial_sums = self._blocks.mapPartitions(sum_fn)
        if size <= DIRECT_BYTES or self.tasks <= DIRECT_TASKS:
            return dict(merge_fn(partial_sums.collect()))
        num_reducers = min(math.ceil(size / MERGED_BYTES), self.tasks)
        return dict(
            partial_sums.partitionBy(num_reducers).mapPartitions(merge_fn).collect()
        )

    def close(self) -> None:
        self._blocks.unpersist()
        self._replace_checkpoint(None)

    def _summed(self, requests: Mapping[int, PassRequest]) -> PassResults:
        merge_fn = partial(
            self._conclude,
            settings={model: request.settings for model, request in requests.items()},
        )
        size = sum(map(self._bytes_of_sums, requests.values()))
        merged = self.reduce(
            partial(self._sum, requests=requests, bins=BINS), merge_fn, size
        )
        results: PassResults = {model: ([], []) for model in requests}
        for model, kind, index in sorted(merged):
            results[model][kind].append(merged[model, kind, index])
        return results

    def _bytes_of_sums(self, request: PassRequest) -> int:
        num_cells = sum(
            tree.leaves * len(tree.features) * BINS for tree in request.growing
        )
        return (
            self.tasks * num_cells * CELL_BYTES
            + request.validate * self._most_held_out * SCORE_BYTES
        )

    def _replace_checkpoint(self, path: str | None) -> None:
        if self._checkpoint:
            Folder(self._spark, self._checkpoint).remove()
        self._checkpoint = path


def compute_task_count(num_rows: int, models: int, cores: int) -> int:
    """Return the tasks per pass. Counts above ``cores`` are multiples of it, since a pass waits for its last task."""
    max_useful_tasks = math.isqrt(num_rows * models // (2 * TASK_OVERHEAD_ROWS))
    return max(
        min(max_useful_tasks, cores), cores * (num_rows // (cores * MAX_TASK_ROWS)), 2
    )


def plan_parallelism(num_rows: int, models: int, cores: int) -> tuple[int, int]:
    """Return the number of model groups and the number of tasks in each group's pass.

    A task builds and sends full histograms regardless of its row count. When there are fewer blocks than cores, the
    work is therefore parallelized across models instead of being split into smaller blocks.
    """
    num_tasks = compute_task_count(num_rows, models, cores)
    num_blocks = max(math.ceil(num_rows / BLOCK_ROWS), DIRECT_TASKS)
    if models == 1 or num_blocks >= num_tasks:
        return 1, num_tasks
    return min(models, TASKS_PER_CORE * num_tasks // num_blocks), num_blocks


def _compute_bin_edges(sample: pa.ListArray) -> list[np.ndarray]:
    """Return each feature's inclusive upper edges for all bins but the last, midway between observed values."""
    bin_edges = []
    for values in sample.flatten().to_numpy().reshape(len(sample), -1).T:
        distinct, counts = np.unique(values, return_counts=True)
        lower_indices = np.arange(len(distinct) - 1)
        if len(distinct) > BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), len(values) * np.arange(1, BINS) / BINS
            )
            lower_indices = np.unique(np.minimum(quantile_indices, len(distinct) - 2))
        bin_edges.append(distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2)
    return bin_edges


def _blocks(df: DataFrame, bin_edges: Sequence[np.ndarray], models: int) -> RDD:
    dtypes, block_rows = _PACKED, BLOCK_ROWS

    def bin_batch(batch: pa.RecordBatch) -> Block:
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        arrays = {name: batch[name].to_numpy() for name in ("target", "key", "part")}
        arrays["bins"] = np.array(list(map(np.searchsorted, bin_edges, values.T)))
        return {name: arrays[name].astype(dtype) for name, dtype in dtypes.items()}

    def merge_chunks(chunks: Sequence[Block]) -> pa.RecordBatch:
        arrays = {name: np.hstack([chunk[name] for chunk in chunks]) for name in dtypes}
        order = arrays["part"].argsort(kind="stable")
        return pa.record_batch(
            {
                name: [values.take(order, axis=-1).tobytes()]
                for name, values in arrays.items()
            }
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            chunks.append(bin_batch(batch))
            # Keep a third of the chunks buffered to avoid an undersized final block.
            if sum(len(chunk["target"]) for chunk in chunks) >= 1.5 * block_rows:
                num_to_flush = len(chunks) - len(chunks) // 3
                yield merge_chunks(chunks[:num_to_flush])
                chunks = chunks[num_to_flush:]
        if chunks:
            yield merge_chunks(chunks)

    def unpack_block(row: Row) -> Block:
        block = {
            name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        }
        num_rows = len(block["target"])
        return (
            block
            | {"bins": block["bins"].reshape(-1, num_rows)}
            | dict.fromkeys(range(models), np.zeros(num_rows))
        )

    return df.mapInArrow(
        pack_blocks, ", ".join(f"{name} binary" for name in dtypes)
    ).rdd.map(unpack_block)
