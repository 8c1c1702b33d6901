"""Shared staging directory for intermediate tables, and Hadoop file system helpers."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory if none is set.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local sessions fall back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_folder(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return the root path for a job's tables: ``output_dir`` if given, or a new path under the shared directory."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_folder_path(spark, "output")
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory so later actions and retries avoid recomputation."""
    spark = rows.sparkSession
    path = new_folder_path(spark, "stage")
    rows.write.parquet(path)
    if (staging_dirs := _staged_in_scope.get()) is not None:
        staging_dirs.append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def measure(
    rows: DataFrame, write: Callable[[DataFrame], Result], *aggregates: str
) -> tuple[Result, tuple]:
    """Write all rows using ``write``, collecting ``aggregates`` as observed metrics without an extra Spark job."""
    observation = Observation()
    metrics = {
        f"measure_{index}": F.expr(aggregate)
        for index, aggregate in enumerate(aggregates)
    }
    write_result = write(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return write_result, tuple(map(observation.get.__getitem__, metrics))


def stage_and_measure(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, tuple]:
    return measure(rows, stage, *aggregates)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged within this context on exit, so they do not accumulate in long-running jobs."""
    staging_dirs: list[Folder] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lineage is preserved, so Spark can recover from executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """List the names of the files and subdirectories directly under this directory."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def partitions(self, column: str) -> list[str]:
        """List the partition values of the immediate ``column=value`` subdirectories."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file directly under this directory."""
        statuses = self._files.listStatus(self._location)
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName().endswith(".parquet")
        ]

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._location, epoch_millis, -1)
        if (
            self._files.getFileStatus(self._location).getModificationTime()
            != epoch_millis
        ):
            raise OSError(
                f"The file system of {self.path} does not let modification times be set."
            )

    def put(self, name: str, content: bytes) -> None:
        """Write a small file atomically, without overwriting an existing file of the same name."""
        temp_file = self / f".{name}-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._location, False)) as stream:
            stream.write(content)
        if not temp_file.move_to(self / name):
            temp_file.remove()

    def move_to(self, target: Folder) -> bool:
        """Atomically rename to ``target``. Return False if it already exists or a concurrent writer creates it first."""
        if not self._files.exists(target._location) and self._files.rename(
            self._location, target._location
        ):
            return True
        if not self._files.exists(target._location):
            raise OSError(f"{self.path} could not be renamed to {target.path}.")
        return False

    def remove(self) -> None:
        self._files.delete(self._location, True)
