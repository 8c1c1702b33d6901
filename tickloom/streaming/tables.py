"""Parquet tables with exactly-once writes from a ``foreachBatch`` sink.

After a failure, Spark replays the uncommitted micro-batch with the same batch ID and rows. Writes are
idempotent because each one targets its own batch partition and depends only on earlier batches. Like Spark's
own checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs
from tickloom.functions.timing import timestamp_literal, utc_day
from tickloom.operators.asof import filter_by_keys, newest
from tickloom.sources.sinks import cluster_for_write, replace_partitions
from tickloom.sources.tables import create_empty_df, stream_files
from tickloom.workspace import Folder, measure, stage

# Number of batches per era (snapshot interval). A keyed table writes one full snapshot per era.
ERA_BATCHES = 16
# Number of eras a keyed table retains for batch replays and in-flight readers.
KEPT_ERAS = 2
# Number of recent batches checked for duplicates before any older batch is read.
RECENT_BATCHES = 16
# Marker file indicating that a log has been compacted.
_COMPACTED = "_compacted"
# Directory for an undated log's compacted runs. Spark's file listing skips this name, hiding it from streaming readers.
_RUNS = "_runs"


class _BatchTable:
    """A table partitioned as ``<path>/batch=<n>`` or, if dated, ``<path>/day=<UTC day of dated_by>/batch=<n>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.dated_by = dated_by
        self._empty = create_empty_df(spark, schema)
        self.columns = self._empty.columns

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming writer."""
        batch_ids = [
            number
            for partition in self._sections()
            for number in self._batches(partition, None)
        ]
        return 1 + max((max(number, ~number) for number in batch_ids), default=-1)

    def _sections(self, filter_df: DataFrame | None = None) -> list[Folder]:
        """Return the day partitions, pruned to the days in ``filter_df`` if given, or the root of an undated table."""
        if not self.dated_by:
            return [self.folder]
        days = self.folder.partitions("day")
        if days and filter_df is not None:
            filter_days = (
                filter_df.selectExpr(f"string({utc_day(self.dated_by)})")
                .distinct()
                .collect()
            )
            days = sorted({day for (day,) in filter_days}.intersection(days))
        return [self.folder / f"day={day}" for day in days]

    @staticmethod
    def _batches(partition: Folder, before: int | None) -> list[int]:
        batch_ids = sorted(map(int, partition.partitions("batch")))
        return [number for number in batch_ids if before is None or number < before]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, including the ``batch`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch bigint").option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).selectExpr(*self.columns, "batch")

    def _arranged(
        self, df: DataFrame, batch: int | str, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        df = df.selectExpr(*self.columns, f"{batch} AS batch")
        if self.dated_by:
            return cluster_for_write(
                with_exprs(df, day=utc_day(self.dated_by)), ["day"], ["batch", *sort_by]
            )
        return df.sortWithinPartitions("batch", *sort_by) if sort_by else df

    def _write(self, prepared_df: DataFrame) -> None:
        replace_partitions(
            prepared_df,
            self.folder.path,
            ["day", "batch"] if self.dated_by else ["batch"],
        )


class AppendTable(_BatchTable):
    """An append-only log table.

    Compaction merges a day's batches up to n into a partition with the negative batch ID ``~n``. Readers must skip the
    superseded partitions, so always read a compacted log through this class. An undated log is compacted into runs:
    ranges of batches, each named for its first and last batch ID.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        super().__init__(spark, path, schema, dated_by)
        self._own_folders: set[str] = set()

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Append a batch and return its row count, observed during the write."""
        # Rewriting a committed batch of an undated log would deliver duplicate rows to streaming readers.
        if (batch_dir := self.folder / f"batch={batch_id}").exists():
            return self.read_folders([batch_dir.path]).count()
        # The batch ID is constant, so build each partition path once instead of once per row.
        dated_paths_expr = f"transform(collect_set(day), written -> concat('day=', written, '/batch={batch_id}'))"
        undated_paths_expr = f"array_repeat('batch={batch_id}', int(count(*) > 0))"
        return self._add(
            df, str(batch_id), dated_paths_expr if self.dated_by else undated_paths_expr
        )

    def append_batches(self, df: DataFrame, batch: str) -> int:
        """Append multiple batches in one write. ``batch`` is a SQL expression for each row's batch ID."""
        path_expr = (
            "concat('day=', day, '/batch=', batch)"
            if self.dated_by
            else "concat('batch=', batch)"
        )
        return self._add(df, batch, f"collect_set({path_expr})")

    def _add(self, df: DataFrame, batch: str, paths_expr: str) -> int:
        """Write ``df`` and record the partitions collected by the ``paths_expr`` aggregate as owned by this instance."""
        _, (count, written_paths) = measure(
            self._arranged(df, batch), self._write, "count(*)", paths_expr
        )
        self._own_folders.update(
            f"{self.folder.path}/{relative_path}" for relative_path in written_paths
        )
        return count

    def read(self) -> DataFrame:
        if self._was_compacted():
            return self.read_folders(self.live_folders())
        # Exclude the output of any concurrent compaction, which would duplicate rows.
        return (
            self._read([self.folder.path]).filter("batch >= 0").drop("batch")
            if self.folder.exists()
            else self._empty
        )

    def read_span(self, start: datetime, end: datetime) -> DataFrame:
        """Read a dated log's rows in ``[start, end)`` without listing the contents of other day partitions."""
        first, last = (
            bound.astimezone(UTC).date().isoformat() for bound in (start, end)
        )
        partitions = (
            partition for day, partition in self.days().items() if first <= day <= last
        )
        df = self.read_folders(
            [path for partition in partitions for path in self.folders_of(partition)]
        )
        return df.filter(
            f"{self.dated_by} >= {timestamp_literal(start)} AND {self.dated_by} < {timestamp_literal(end)}"
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else self._empty

    def days(self) -> dict[str, Folder]:
        """Return the day partitions keyed by ISO date, oldest first."""
        return {
            day: self.folder / f"day={day}"
            for day in sorted(self.folder.partitions("day"))
        }

    def live_batches(self, partition: Folder, before: int | None = None) -> list[int]:
        """Return the IDs of the latest compacted batch, if any, and all subsequent batches."""
        batch_ids = self._batches(partition, before)
        return [
            number
            for number in batch_ids
            if number == batch_ids[0] or number > ~batch_ids[0]
        ]

    def live_folders(self) -> list[str]:
        """Return the active directories, which together contain every row exactly once."""
        return [
            path
            for partition in self.days().values() or [self.folder]
            for path in self.folders_of(partition)
        ]

    def folders_of(self, partition: Folder, before: int | None = None) -> list[str]:
        """Return the active directories of a day or an undated log's root, excluding uncompacted batches >= ``before``."""
        runs = self.runs() if partition is self.folder else {}
        last_compacted = max(runs.values(), default=-1)
        batch_ids = [
            number
            for number in self.live_batches(partition, before)
            if not 0 <= number <= last_compacted
        ]
        return [
            *map(self.run_path, runs, runs.values()),
            *(f"{partition.path}/batch={number}" for number in batch_ids),
        ]

    def runs(self) -> dict[int, int]:
        """Map each compacted run's first batch ID to its last, in order. Of runs with the same start, keep the longest."""
        return dict(self._stored_runs())

    def run_path(self, first: int, last: int) -> str:
        return f"{self.folder.path}/{_RUNS}/batches={first}-{last}"

    def _stored_runs(self) -> list[tuple[int, ...]]:
        return sorted(
            tuple(map(int, id_range.split("-")))
            for id_range in (self.folder / _RUNS).partitions("batches")
        )

    def put_merged(
        self, staging_dir: Folder, partition: Folder, last_batch_id: int
    ) -> None:
        """Commit ``staging_dir`` as the compacted replacement for a day's batches through ``last_batch_id``."""
        self._put(staging_dir, partition / f"batch={~last_batch_id}")

    def put_run(self, staging_dir: Folder, first: int, last: int) -> None:
        """Commit ``staging_dir`` as the compacted replacement for an undated log's batches ``first`` through ``last``."""
        (self.folder / _RUNS).create()
        self._put(staging_dir, Folder(self.spark, self.run_path(first, last)))

    def _put(self, staging_dir: Folder, target_dir: Folder) -> None:
        self.folder.put(_COMPACTED, b"")
        if staging_dir.move_to(target_dir):
            self._own_folders.add(target_dir.path)

    def discard_replaced(self, partition: Folder) -> list[str]:
        """Delete a day's superseded directories if this instance wrote them, and return the paths of those skipped."""
        superseded_ids = sorted(
            set(self._batches(partition, None)).difference(self.live_batches(partition))
        )
        return self._discard(
            f"{partition.path}/batch={number}" for number in superseded_ids
        )

    def discard_merged(self, before: int | None) -> list[str]:
        """Delete an undated log's superseded runs and its already compacted batches with IDs below ``before``.

        Only directories written by this instance are deleted. Return the paths of those skipped.
        """
        stored_runs = self._stored_runs()
        runs = dict(stored_runs)
        last_compacted = max((last for _, last in stored_runs), default=-1)
        superseded_paths = [
            self.run_path(first, last)
            for first, last in stored_runs
            if last < runs[first]
        ]
        batch_ids = [
            number
            for number in self._batches(self.folder, before)
            if number <= last_compacted
        ]
        return self._discard(
            [
                *superseded_paths,
                *(f"{self.folder.path}/batch={number}" for number in batch_ids),
            ]
        )

    def _discard(self, paths: Iterable[str]) -> list[str]:
        skipped_paths = []
        for path in paths:
            if path in self._own_folders:
                Folder(self.spark, path).remove()
                self._own_folders.remove(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _was_compacted(self) -> bool:
        return (self.folder / _COMPACTED).is_file()

    def without_logged(
        self, df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Deduplicate ``df`` against earlier batches on ``keys``.

        The scan is pruned to the days in ``df`` and to files that overlap its range of the first key.
        Older batches are listed only if rows remain after checking the recent ones.
        """
        lookback_start = max(batch_id - RECENT_BATCHES, 0)

        def list_recent_paths(partition: Folder) -> list[str]:
            batch_dirs = (
                partition / f"batch={number}"
                for number in range(lookback_start, batch_id)
            )
            return [batch_dir.path for batch_dir in batch_dirs if batch_dir.exists()]

        def list_older_paths(partition: Folder) -> list[str]:
            return self.folders_of(partition, lookback_start)

        for list_paths in [list_recent_paths] * bool(batch_id) + [
            list_older_paths
        ] * bool(lookback_start or self._was_compacted()):
            min_key, max_key = df.selectExpr(
                f"min({keys[0]})", f"max({keys[0]})"
            ).first()
            if min_key is None:
                return df.filter("false")
            if paths := [
                path
                for partition in self._sections(df)
                for path in list_paths(partition)
            ]:
                existing_df = self.read_folders(paths)
                df = df.join(
                    existing_df.filter(existing_df[keys[0]].between(min_key, max_key)),
                    list(keys),
                    "left_anti",
                )
        return df

    def stream(self) -> DataFrame:
        """Stream an undated log from its oldest retained batch. Batches arrive complete and in order."""
        self.folder.create()
        return stream_files(self.spark, self.folder.path, self.schema)


class KeyedTable(_BatchTable):
    """A merge-on-read table, unique on ``keys``. Batches write only changed keys, and reads return the latest rows.

    The first batch of an era to update the table, or one of its day partitions, writes a full snapshot of it.
    Readers therefore need only the batches of a single era.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = ("symbol",),
        dated_by: str | None = None,
    ):
        super().__init__(spark, path, schema, dated_by)
        self.keys = keys
        self._own_batches: set[int] = set()

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those in the day partitions of ``like`` that match it on the key columns it contains."""
        return self._current(self._sections(like), None, like)

    def state(self, batch_id: int, like: DataFrame | None = None) -> DataFrame:
        """Return the table state before ``batch_id``, filtered by ``like`` as in ``read``."""
        return (
            stage(self._current(self._sections(like), batch_id, like))
            if batch_id
            else self._empty
        )

    def _live_batches(self, partition: Folder, before: int | None) -> list[int]:
        batch_ids = self._batches(partition, before)
        return [
            number
            for number in batch_ids
            if _get_era(number) == _get_era(batch_ids[-1])
        ]

    def _current(
        self,
        partitions: Sequence[Folder],
        before: int | None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        live_batches = {
            partition.path: self._live_batches(partition, before)
            for partition in partitions
        }
        if not any(live_batches.values()):
            return self._empty
        df = self._read(
            [
                f"{path}/batch={number}"
                for path, batch_ids in live_batches.items()
                for number in batch_ids
            ]
        )
        if like is not None:
            df = filter_by_keys(
                df, like, [key for key in self.keys if key in like.columns]
            )
        needs_dedup = any(len(batch_ids) > 1 for batch_ids in live_batches.values())
        return (newest(df, ["batch"], self.keys) if needs_dedup else df).drop("batch")

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
        state: DataFrame | None = None,
    ) -> None:
        """Upsert ``changes``. ``merge`` must reduce existing (``is_new`` false) and new (true) rows to one per key.

        For an undated table, pass a previously loaded ``state`` covering all changed keys to avoid reading it again.
        """
        changes = changes.selectExpr(*self.columns)
        changes = stage(changes) if batch_id and state is None else changes
        partitions = self._sections(changes)
        snapshotted = [
            part
            for part in partitions
            if _get_era(batch_id) in map(_get_era, self._batches(part, batch_id))
        ]
        snapshot_df = self._current(
            [part for part in partitions if part not in snapshotted], batch_id
        )
        matched_df = (
            state
            if snapshotted and state is not None
            else self._current(snapshotted, batch_id, like=changes)
        )
        existing_df = with_exprs(snapshot_df.unionByName(matched_df), is_new="false")
        self._write(
            self._arranged(
                merge(existing_df.unionByName(with_exprs(changes, is_new="true"))),
                batch_id,
                self.keys,
            )
        )
        self._retire(partitions, batch_id)

    def _retire(self, partitions: Sequence[Folder], batch_id: int) -> None:
        """Delete batches from expired eras, but only those written by this instance."""
        self._own_batches.add(batch_id)
        for partition in partitions:
            batch_ids = self._batches(partition, batch_id + 1)
            retained_eras = sorted(set(map(_get_era, batch_ids)))[-KEPT_ERAS:]
            for number in self._own_batches.intersection(batch_ids):
                if _get_era(number) not in retained_eras:
                    (partition / f"batch={number}").remove()


def is_merged(number: int) -> bool:
    return number < 0


def _get_era(batch_id: int) -> int:
    return batch_id // ERA_BATCHES
