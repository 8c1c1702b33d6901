"""Read a backlog in size-bounded batches ordered by id, regardless of file sizes or write order."""

from __future__ import annotations

import math
import time
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame

from tickloom.functions.columns import select_exprs
from tickloom.sources.tables import (
    SCHEMAS,
    BacklogTooLarge,
    stream_files,
    stream_in_bounded_batches,
    table_path,
)
from tickloom.streaming.job import StreamJob
from tickloom.workspace import Folder

# Use several chunks per batch to allow parallel reads and leave headroom for chunks that exceed their target size.
CHUNKS_PER_BATCH = 8


def read_bounded_stream(
    job: StreamJob, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Return a stream of the table for ``job``, in id order and in batches of at most ``batch_bytes``.

    Source files are read in place when they can be batched this way. Once a backlog cannot be, the job permanently
    switches to a chunked copy in its own directory, which is updated on each call.
    """
    splitter = BacklogSplitter(job, batch_bytes)
    schema = SCHEMAS[table]
    if not splitter.pieces.exists():
        with suppress(BacklogTooLarge):
            return stream_in_bounded_batches(job.spark, data_dir, table, batch_bytes)
        splitter.pieces.create()
    df = stream_files(job.spark, table_path(data_dir, table), schema)
    splitter.catch_up(
        select_exprs(
            df,
            "*",
            _file=_strip_scheme("_metadata.file_path"),
            _bytes="_metadata.file_size",
        )
    )
    return stream_files(
        job.spark, splitter.pieces.path, schema, batch_bytes=batch_bytes
    )


class BacklogSplitter(StreamJob):
    """Copies files that ``downstream_job`` has not read directly into small chunks, range-partitioned by id.

    Spark reads files in modification time order, so the chunks' modification times are set to match id order.
    """

    def __init__(self, downstream_job: StreamJob, batch_bytes: int):
        super().__init__(downstream_job.spark, f"{downstream_job.folder}/inbox")
        self.pieces = Folder(self.spark, f"{self.folder}/pieces")
        self._piece_bytes = batch_bytes / CHUNKS_PER_BATCH
        self._taken = Folder(
            self.spark, f"{downstream_job.folder}/checkpoint/sources/0"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        target_dir = self.pieces / f"backlog-{batch_id}"
        if target_dir.exists():
            return
        if self._taken.exists():
            seen_files_df = self.spark.read.schema("path string").json(self._taken.path)
            batch_df = batch_df.join(
                select_exprs(seen_files_df, _file=_strip_scheme("path")),
                "_file",
                "left_anti",
            )
        (total_bytes,) = (
            batch_df.select("_file", "_bytes")
            .distinct()
            .selectExpr("sum(_bytes)")
            .first()
        )
        if not total_bytes:
            return
        df = batch_df.drop("_file", "_bytes")
        tmp_dir = Folder(self.spark, f"{self.folder}/draft-{uuid.uuid4().hex}")
        df.repartitionByRange(
            math.ceil(total_bytes / self._piece_bytes), df.columns[0]
        ).write.parquet(tmp_dir.path)
        filenames = [name for name in tmp_dir.names() if name.endswith(".parquet")]
        for mtime_ms, name in enumerate(
            sorted(filenames, key=_parse_partition_number),
            start=time.time_ns() // 10**6,
        ):
            (tmp_dir / name).set_modified(mtime_ms)
        tmp_dir.move_to(target_dir)


def _strip_scheme(path_col: str) -> str:
    """Build a SQL expression that strips the URI scheme, since Spark uses both ``file:/a`` and ``file:///a``."""
    return f"regexp_replace({path_col}, '^[^/]*/+', '')"


def _parse_partition_number(name: str) -> int:
    return int(name.split("-")[1])
