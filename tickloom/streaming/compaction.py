"""Compact a log's many small files into a few sorted ones, either by closed day or by run of consecutive batches.

Files are rewritten to a hidden staging directory and committed with a single rename. The directory name then tells
readers which batches it replaces. There is no other metadata to keep in sync, so if a compaction is interrupted, every
row is still read exactly once, the next compaction finishes the work, and streaming writers and readers can continue.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, aggregate_by
from tickloom.functions.timing import utc_day
from tickloom.session import run_concurrently
from tickloom.sources.tables import create_local_df
from tickloom.streaming.tables import AppendTable, is_merged
from tickloom.workspace import Folder

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
CONCURRENT_DAYS = 8
CONCURRENT_LOGS = 3
# Several row groups per file let readers skip the symbols and time ranges that they do not need.
ROW_GROUPS_PER_FILE = 8
_STAGING_PREFIX = "_draft-"
# Columns that readers filter on to select a series from a log.
_SERIES_KEYS = ("symbol", "metric_name")
_LOG_REPORT_SCHEMA = """log string, row_count bigint, files_before bigint, files_left bigint, stored_bytes bigint,
    released array<string>"""


class _FileMerger:
    """Rewrites log directories as sorted files of about ``target_bytes``."""

    def __init__(self, table: AppendTable, target_bytes: int, order: Sequence[Column]):
        if target_bytes < 1:
            raise ValueError("Compaction takes a positive file size.")
        self.table = table
        self.target_bytes = target_bytes
        self.order = order

    def _merge(
        self, paths: Sequence[str], partition: Folder, commit: Callable[[Folder], None]
    ) -> None:
        """Merge ``paths`` into a staging directory and commit it.

        Small input files inflate the size estimate, so the write is repeated if its files are under half the target.
        """
        df = self.table.read_folders(paths)
        sizes = _get_file_sizes(self.table, paths)
        num_input_files = len(sizes)
        while True:
            staging_dir = partition / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
            try:
                sizes = self._write(
                    df, staging_dir, math.ceil(sum(sizes) / self.target_bytes)
                )
                if len(sizes) <= 1 + 2 * sum(sizes) / self.target_bytes:
                    commit(staging_dir)
                    break
            finally:
                staging_dir.remove()
        log.info(
            "%s: %d files merged into %d", partition.path, num_input_files, len(sizes)
        )

    def _write(self, df: DataFrame, staging_dir: Folder, num_files: int) -> list[int]:
        """Write sorted files and return their sizes. Partitioning on the full sort key splits hot keys across files."""
        sorted_df = df.repartitionByRange(
            max(num_files, 1), *self.order
        ).sortWithinPartitions(*self.order)
        row_group_bytes = max(self.target_bytes // ROW_GROUPS_PER_FILE, 1 << 20)
        sorted_df.write.option("parquet.block.size", row_group_bytes).parquet(
            staging_dir.path
        )
        return staging_dir.file_sizes()

    def _release(
        self, partitions: Sequence[Folder], discard: Callable[[Folder], list[str]]
    ) -> list[str]:
        orphaned = []
        for partition in partitions:
            orphaned += discard(partition)
            orphaned += [
                f"{partition.path}/{name}"
                for name in partition.names()
                if name.startswith(_STAGING_PREFIX)
            ]
        if orphaned:
            log.warning(
                "%d folders of other runs under %s are no longer read",
                len(orphaned),
                self.table.folder.path,
            )
        return orphaned


class Compactor(_FileMerger):
    """Compacts a date-partitioned log into files of about ``target_bytes``, sorted by ``key`` and then newest first.

    The latest day in the log is open; all earlier days are closed.
    """

    def __init__(
        self,
        table: AppendTable,
        target_bytes: int = TARGET_BYTES,
        key: str = "symbol",
        order: Sequence[str] = ("ts", "tick_id"),
    ):
        if not table.dated_by:
            raise ValueError("This log is not stored by day; use a RunCompactor.")
        super().__init__(table, target_bytes, [F.col(key), *map(F.desc, order)])

    def compact(self) -> list[str]:
        """Compact each closed day that has received rows since its last compaction, and return those days."""
        closed = list(self.table.days().items())[:-1]
        pending = {
            day: day_dir
            for day, day_dir in closed
            if not all(map(is_merged, self.table.live_batches(day_dir)))
        }
        run_concurrently(
            self.table.spark, self._merge_day, pending.values(), at_most=CONCURRENT_DAYS
        )
        return list(pending)

    def release(self) -> list[str]:
        """Delete the superseded directories written by this run, and return the orphaned ones from other runs.

        Call this only after reads that began before the compaction have finished. The returned directories, and any
        staging directories of compactions that are no longer running, are left to the storage retention policy.
        """
        return self._release(
            list(self.table.days().values()), self.table.discard_replaced
        )

    def layout(self) -> DataFrame:
        """Return each day's ``closed`` flag and the count and total size of its active files."""
        days, rows = self.table.days(), []
        for day, day_dir in days.items():
            sizes = _get_file_sizes(self.table, self.table.folders_of(day_dir))
            rows.append(
                {
                    "day": day,
                    "closed": day < max(days),
                    "files_left": len(sizes),
                    "stored_bytes": sum(sizes),
                }
            )
        schema = "day string, closed boolean, files_left bigint, stored_bytes bigint"
        return with_exprs(
            create_local_df(self.table.spark, schema, rows), day="date(day)"
        )

    def _merge_day(self, day_dir: Folder) -> None:
        batch_ids = self.table.live_batches(day_dir)
        paths = [f"{day_dir.path}/batch={batch_id}" for batch_id in batch_ids]
        self._merge(
            paths,
            day_dir,
            lambda staging_dir: self.table.put_merged(
                staging_dir, day_dir, batch_ids[-1]
            ),
        )


class RunCompactor(_FileMerger):
    """Compacts a log without date partitions into runs of batches, sorted by its first column (the deduplication key).

    The latest run is extended until it reaches ``target_bytes`` and is then immutable, so the directory count grows
    with the log's size rather than its age. The latest batch stays open because its writer may still replay it.
    """

    def __init__(self, table: AppendTable, target_bytes: int = TARGET_BYTES):
        if table.dated_by:
            raise ValueError("This log is stored by day; use a Compactor.")
        super().__init__(table, target_bytes, [F.col(table.columns[0])])

    def compact(self) -> list[int]:
        """Compact the closed batches that are not yet part of a run, and return their ids."""
        table = self.table
        first, last = max(table.runs().items(), default=(0, -1))
        pending = [
            batch_id
            for batch_id in table.live_batches(table.folder)[:-1]
            if batch_id > last
        ]
        if pending:
            run_paths = [table.run_path(first, last)] if last >= 0 else []
            if sum(_get_file_sizes(table, run_paths)) >= self.target_bytes:
                first, run_paths = last + 1, []
            paths = [
                *run_paths,
                *(f"{table.folder.path}/batch={batch_id}" for batch_id in pending),
            ]
            self._merge(
                paths,
                table.folder,
                lambda staging_dir: table.put_run(staging_dir, first, pending[-1]),
            )
        return pending

    def release(self, first_unread: int | None) -> list[str]:
        """Like ``Compactor.release``, but retain all batches from the first one that a consumer has not committed.

        Pass None if no stream reads the log. A stream first started afterwards will not receive released batches.
        """
        return self._release(
            [self.table.folder], lambda _: self.table.discard_merged(first_unread)
        )


def _get_file_sizes(table: AppendTable, paths: Sequence[str]) -> list[int]:
    return [size for path in paths for size in Folder(table.spark, path).file_sizes()]


def compact_logs(
    spark: SparkSession,
    logs: Mapping[str, AppendTable],
    first_unread: Mapping[str, int],
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact and clean up each log according to its partitioning, and report the resulting row and file statistics.

    ``first_unread`` covers the logs with streaming consumers. ``released`` lists paths left to the retention policy.
    """

    def compact(name: str) -> dict:
        table = logs[name]
        files_before = len(_get_file_sizes(table, table.live_folders()))
        if table.dated_by:
            key = next(
                (column for column in _SERIES_KEYS if column in table.columns),
                table.columns[0],
            )
            day_compactor = Compactor(
                table, target_bytes, key, (table.dated_by, table.columns[0])
            )
            day_compactor.compact()
            released = day_compactor.release()
        else:
            run_compactor = RunCompactor(table, target_bytes)
            run_compactor.compact()
            released = run_compactor.release(first_unread.get(name))
        sizes = _get_file_sizes(table, table.live_folders())
        counts = {
            "row_count": table.read().count(),
            "files_before": files_before,
            "files_left": len(sizes),
        }
        return {"log": name, **counts, "stored_bytes": sum(sizes), "released": released}

    return create_local_df(
        spark,
        _LOG_REPORT_SCHEMA,
        run_concurrently(spark, compact, logs, at_most=CONCURRENT_LOGS),
    )


def describe_archive(compactor: Compactor) -> DataFrame:
    """Return daily statistics for a tick archive, joined with the compactor's ``layout``."""
    daily_stats = aggregate_by(
        with_exprs(compactor.table.read(), day=utc_day("ts")),
        ["day"],
        tick_count="count(*)",
        symbol_count="count(DISTINCT symbol)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        total_volume="coalesce(sum(volume), 0)",
    )
    return compactor.layout().join(daily_stats, "day")
