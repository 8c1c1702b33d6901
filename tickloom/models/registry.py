"""File-based registry of versioned models and their training runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, aggregate_by
from tickloom.sources.sinks import replace_partitions
from tickloom.sources.tables import SCHEMAS, read_if_present, create_local_df
from tickloom.workspace import Folder, resolve_output_root, scratch_scope, stage

log = logging.getLogger(__name__)

TICK_CLASSIFIER = "tick_classifier"
CANDLE_ENSEMBLE = "candle_ensemble"


@dataclass
class Run:
    """Parameters and metrics of a single training run."""

    model_name: str
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    version: int | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


class ModelRegistry:
    """Stores model versions and the run log.

    A version is committed only when its run is logged as finished, so a partially saved model is never served.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None) -> ModelRegistry:
        """Return the registry shared by all jobs that use ``output_dir``."""
        return cls(spark, f"{resolve_output_root(spark, output_dir)}/registry")

    def runs(self) -> DataFrame:
        """Read the run log using the ``model_runs`` schema."""
        return read_if_present(
            self.spark, f"{self.path}/runs", SCHEMAS["model_runs"]
        ).drop("entry")

    def _append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows to a registry table."""
        replace_partitions(
            with_exprs(df, entry=f"'log-{uuid.uuid4().hex}'"),
            f"{self.path}/{table}",
            ["entry"],
        )

    @contextmanager
    def run(
        self, model_name: str, params: Mapping[str, object] | None = None
    ) -> Iterator[Run]:
        """Yield a run and log it on exit as FINISHED, or as FAILED with no version if the block raises."""
        run = Run(model_name, dict(params or {}))
        try:
            yield run
        except Exception:
            run.version = None
            self._record(run, "FAILED")
            raise
        self._record(run, "FINISHED")

    def _record(self, run: Run, status: str) -> None:
        log.info(
            "%s run %s, version %s: %s %s",
            run.model_name,
            status.lower(),
            run.version,
            run.params,
            run.metrics,
        )
        entry = {
            **vars(run),
            "status": status,
            "params": [
                {"name": name, "value": str(value)}
                for name, value in run.params.items()
            ],
            "metrics": [
                {"name": name, "value": value} for name, value in run.metrics.items()
            ],
        }
        self._append(
            create_local_df(self.spark, SCHEMAS["model_runs"], [entry]), "runs"
        )

    def save(self, run: Run, model: PipelineModel) -> None:
        """Save ``model`` as the next version of ``run.model_name``. Existing versions are never modified."""
        model_dir = Folder(self.spark, f"{self.path}/models/{run.model_name}")
        version = max(map(int, model_dir.partitions("version")), default=0) + 1
        model.save(f"{model_dir.path}/version={version}")
        run.version = version

    def register_rows(self, family: str, models: DataFrame) -> None:
        """Register each row of ``models`` as the next version of its ``model_name``.

        Each row holds a model's coefficients and the ``params`` and ``metrics`` of its run.
        """
        runs = self.runs()
        latest_versions = aggregate_by(runs, ["model_name"], version="max(version)")
        versioned_df = with_exprs(
            models.join(latest_versions, "model_name", "left"),
            version="coalesce(version, 0) + 1",
            run_id=f"md5(concat('{uuid.uuid4().hex}', model_name))",
            started_at="current_timestamp()",
            status="'FINISHED'",
        )
        versioned_df = stage(versioned_df)
        self._append(
            versioned_df.drop("params", "metrics", "started_at", "status"),
            f"models/{family}",
        )
        self._append(versioned_df.select(*runs.columns), "runs")

    def latest_rows(self, family: str) -> DataFrame:
        """Return the latest version of each model that ``register_rows`` stored under ``family``."""
        latest = aggregate_by(
            self.runs(), ["model_name"], run_id="max_by(run_id, version)"
        )
        return (
            self.spark.read.parquet(f"{self.path}/models/{family}")
            .drop("entry")
            .join(latest, "run_id", "left_semi")
        )

    def latest_version(self, model_name: str) -> int | None:
        return (
            self.runs()
            .filter(F.col("model_name") == model_name)
            .agg(F.max("version"))
            .first()[0]
        )

    def latest_or_fitted(
        self,
        model_name: str,
        params: Mapping[str, object],
        fit: Callable[[], PipelineModel],
    ) -> tuple[PipelineModel, int]:
        """Return the latest model and its version, first registering the result of ``fit`` if none exists."""
        version = self.latest_version(model_name)
        if version is None:
            with self.run(model_name, params) as run, scratch_scope():
                self.save(run, fit())
            version = run.version
        return self.load(model_name, version), version

    def load(self, model_name: str, version: int) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/models/{model_name}/version={version}")
