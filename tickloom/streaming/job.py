"""Base class and batch row counts shared by all streaming jobs.

Most jobs keep their state in tables and process each micro-batch with the batch operators, which split a hot
symbol's rows to handle skew and so scale to any backlog. The jobs in ``stateful`` use Spark's state store instead,
which makes small batches much cheaper.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import run_concurrently
from tickloom.streaming.tables import AppendTable, KeyedTable
from tickloom.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCounts:
    """Input, accepted and rejected row counts for one micro-batch."""

    rows_in: int
    accepted: int
    rejected: int

    @property
    def redelivered(self) -> int:
        return self.rows_in - self.accepted - self.rejected


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and outputs in one folder, and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.logs: dict[str, AppendTable] = {}
        self.recorder: Callable[[int, BatchCounts | None, float], None] | None = None

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts | None:
        """Process one micro-batch. Must be idempotent under full or partial replay."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 seconds'; without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._process_and_tidy).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start(
            queryName=query_name
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until it is written."""
        self.start(stream).awaitTermination()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        with scratch_scope():
            batch_counts = self.process(batch_df, batch_id)
        if self.recorder:
            self.recorder(batch_id, batch_counts, time.perf_counter() - start_time)

    def at_once(self, *writes: Callable[[], object]) -> list:
        """Run a batch's writes concurrently. Each depends only on earlier batches, so order does not matter."""
        return run_concurrently(self.spark, call, writes)

    @staticmethod
    def set_aside(table: AppendTable, rejected_rows: DataFrame, batch_id: int) -> int:
        """Append rejected rows to a quarantine table, log a warning if there are any, and return their count."""
        if count := table.append(rejected_rows, batch_id):
            log.warning(
                "Batch %d: %d rejected rows set aside in %s",
                batch_id,
                count,
                table.folder.path,
            )
        return count

    def log_table(
        self, name: str, schema: str, dated_by: str | None = None
    ) -> AppendTable:
        self.logs[name] = AppendTable(
            self.spark, f"{self.folder}/{name}", schema, dated_by
        )
        return self.logs[name]

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: tuple[str, ...] = ("symbol",),
        dated_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, dated_by)
