"""Records health metrics for streaming stages in a metrics table, without running extra Spark jobs.

Row counts are observed during each batch's writes and saved before Spark commits the batch, under a deterministic file
name that makes replays idempotent. A crash therefore cannot lose or duplicate them. Throughput, state size and
termination status come from a query listener afterwards, and may be missing if the process is killed.
"""

from __future__ import annotations

import json
import math
import uuid
from datetime import UTC, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.numeric import is_finite
from tickloom.sources.sinks import write_small_file
from tickloom.sources.tables import SCHEMAS, read_if_present
from tickloom.streaming.job import StreamJob, BatchCounts
from tickloom.workspace import Folder

COUNTS = ("rows_in", "redelivered", "accepted", "rejected")
# How long the monitor waits on exit for the termination event of each query that has stopped.
_LISTENER_TIMEOUT_SECONDS = 60


class StageMonitor(StreamingQueryListener):
    """Context manager that records metrics for jobs started through it, using the ``performance_metrics`` schema."""

    def __init__(self, spark: SparkSession, path: str):
        self._session = spark
        self.folder = Folder(spark, path)
        self._stage_by_name: dict[str, str] = {}
        self._runs: dict[str, tuple[str, Event]] = {}

    def __enter__(self) -> StageMonitor:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        active_run_ids = {query.runId for query in self._session.streams.active}
        for run_id, (_, terminated) in list(self._runs.items()):
            if run_id not in active_run_ids:
                terminated.wait(_LISTENER_TIMEOUT_SECONDS)
        self._session.streams.removeListener(self)

    def start(
        self, stage: str, job: StreamJob, stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a job with ``StreamJob.start`` and record its metrics under ``stage``."""
        query_name = f"{stage}-{uuid.uuid4().hex}"
        self._stage_by_name[query_name] = stage
        job.recorder = partial(self._record_batch, stage)
        return job.start(stream, interval, query_name)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if stage := self._stage_by_name.pop(event.name, None):
            self._runs[str(event.runId)] = stage, Event()
            self._record(
                stage, f"start-{event.runId}", {"status": "running"}, stage_running=1
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) in self._runs and "addBatch" in progress.durationMs:
            rate = progress.processedRowsPerSecond
            self._record(
                self._runs[str(progress.runId)][0],
                f"progress-{progress.batchId}",
                {"batch": progress.batchId},
                rows_per_second=rate if math.isfinite(rate) else 0,
                trigger_duration_seconds=progress.batchDuration / 1000,
                state_rows=sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) in self._runs:
            stage, terminated = self._runs[str(event.runId)]
            tags = (
                {"status": "failed", "error": event.exception[:500]}
                if event.exception
                else {"status": "stopped"}
            )
            self._record(stage, f"end-{event.runId}", tags, stage_running=0)
            terminated.set()

    def _record_batch(
        self,
        stage: str,
        batch_id: int,
        batch_counts: BatchCounts | None,
        seconds: float,
    ) -> None:
        counts = (
            {name: getattr(batch_counts, name) for name in COUNTS}
            if batch_counts
            else {}
        )
        self._record(
            stage,
            f"batch-{batch_id}",
            {"batch": batch_id},
            **counts,
            batch_duration_seconds=seconds,
        )

    def _record(
        self, stage: str, name: str, tags: dict[str, object], **values: float
    ) -> None:
        common_fields = {
            "ts": datetime.now(UTC),
            "tags": json.dumps({"service": stage, "stage": stage, **tags}),
        }
        rows = [
            common_fields | {"metric_name": metric, "metric_value": value}
            for metric, value in values.items()
        ]
        write_small_file(
            self.folder / f"stage={stage}", name, SCHEMAS["performance_metrics"], rows
        )

    def metrics(self) -> DataFrame:
        return read_if_present(
            self._session, self.folder.path, SCHEMAS["performance_metrics"]
        ).drop("stage")


def _parse_tags(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "*", "inline(array(from_json(tags, 'stage string, batch int, status string')))"
    )


def _aggregate_metric(metric: str, agg_expr: str = "sum(metric_value)") -> str:
    return f"{agg_expr} FILTER (WHERE metric_name = '{metric}')"


def summarize_batch_counts(metrics: DataFrame) -> DataFrame:
    """Return row counts per stage and non-empty batch, and whether a valid batch duration was recorded."""
    batches = aggregate_by(
        _parse_tags(metrics),
        ["stage", "batch"],
        **{name: f"bigint({_aggregate_metric(name)})" for name in COUNTS},
        seconds=_aggregate_metric("batch_duration_seconds"),
    )
    return select_exprs(
        batches.filter("rows_in > 0"),
        "stage",
        "batch",
        *COUNTS,
        accepted_total="sum(accepted) OVER (PARTITION BY stage ORDER BY batch)",
        timed=f"coalesce(seconds > 0 AND {is_finite('seconds')}, false)",
    )


def stage_status(metrics: DataFrame) -> DataFrame:
    """Return each stage's status ('running', 'stopped' or 'failed'), when it was set, and the latest throughput."""
    stages = aggregate_by(
        _parse_tags(metrics).filter("stage IS NOT NULL"),
        ["stage"],
        status=_aggregate_metric("stage_running", "max_by(status, ts)"),
        since=_aggregate_metric("stage_running", "max(ts)"),
        failures="count_if(status = 'failed')",
        last_batch="max(batch)",
        rows_per_second=_aggregate_metric(
            "rows_per_second", "max_by(metric_value, batch)"
        ),
    )
    return with_exprs(stages, rows_per_second="coalesce(rows_per_second, 0)")
