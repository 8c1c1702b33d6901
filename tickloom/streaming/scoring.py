"""Streaming inference on live features, and the end-to-end pipeline from exchange frames to orders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import select_exprs
from tickloom.functions.numeric import finite
from tickloom.models.tick_classifier import ANSWER_SCHEMA, Scorer
from tickloom.operators.monitoring import build_service_metrics, timed
from tickloom.operators.strategy import Strategy
from tickloom.operators.training_sets import MODEL_INPUTS
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.compaction import TARGET_BYTES, compact_logs
from tickloom.streaming.features import FeatureService
from tickloom.streaming.feed import TickArchiver, TickerPublisher
from tickloom.streaming.job import StreamJob
from tickloom.streaming.tables import AppendTable
from tickloom.streaming.trading import TradingBot


class TickScorer(StreamJob):
    """Scores each row of live features and appends the prediction and its latency to a log, keyed by tick id.

    ``scorer`` may be a function that loads or fits the model. It is called once, no later than job start.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer | Callable[[], Scorer]
    ):
        super().__init__(spark, folder)
        self._scorer = cache(scorer) if callable(scorer) else lambda: scorer
        self.predictions = self.log_table(
            "prediction_log", f"{ANSWER_SCHEMA}, price double"
        )
        self.metrics = self.log_table(
            "metrics", SCHEMAS["performance_metrics"], dated_by="ts"
        )

    def load_during(self, task: Callable[[], object]) -> None:
        """Load or fit the model while ``task`` runs. Fitting alone leaves cores idle between its short Spark jobs."""
        self.at_once(self._scorer, task)

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        self._scorer()
        return super().start(stream, interval, query_name)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        vector_expr = f"array({', '.join(map(finite, MODEL_INPUTS))})"
        inputs = select_exprs(
            batch_df,
            "symbol",
            "ts",
            "tick_number",
            prediction_id="tick_id",
            price="price_current",
            feature_vector=vector_expr,
        )
        predictions = timed(self._scorer().answer(inputs)).rows
        # There is one prediction per tick, so tick_number is also the running prediction count for the symbol.
        metrics = build_service_metrics(
            predictions,
            "scorer",
            prediction_latency_seconds="latency_ms / 1000",
            prediction_confidence="confidence",
            prediction_count="tick_number",
        )
        self.at_once(
            lambda: self.predictions.append(predictions, batch_id),
            lambda: self.metrics.append(metrics, batch_id),
        )


@dataclass(frozen=True)
class LiveStores:
    """The output tables of a ``LiveSystem``, read with the input schemas that the batch operators expect."""

    ticks: DataFrame
    snapshots: DataFrame
    predictions: DataFrame
    orders: DataFrame
    metrics: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LiveStores:
        def read_table(path: str, schema_name: str) -> DataFrame:
            return AppendTable(spark, f"{folder}/{path}", SCHEMAS[schema_name]).read()

        calculator_metrics, scorer_metrics = (
            read_table(f"{stage}/metrics", "performance_metrics")
            for stage in ("calculator", "scorer")
        )
        return cls(
            ticks=read_table("archiver/archive", "market_ticks"),
            snapshots=read_table("calculator/feature_snapshots", "feature_snapshots"),
            predictions=read_table("scorer/prediction_log", "prediction_log"),
            orders=read_table("bot/orders", "executed_orders"),
            metrics=calculator_metrics.unionByName(scorer_metrics),
        )


class LiveSystem:
    """A pipeline of publisher, feature calculator, scorer and bot, with the archiver on a parallel branch.

    Stages communicate only through the logs they consume, so each can stop and resume independently.
    The bot consumes scored ticks, so its orders do not depend on scorer lag.
    """

    FOLLOWERS = {
        "publisher/topic": ("archiver", "calculator"),
        "calculator/features": ("scorer",),
        "scorer/prediction_log": ("bot",),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frames: DataFrame,
        scorer: Scorer | Callable[[], Scorer],
        strategy: Strategy = Strategy(),
    ):
        self.publisher = TickerPublisher(spark, f"{folder}/publisher")
        self.archiver = TickArchiver(spark, f"{folder}/archiver")
        self.calculator = FeatureService(spark, f"{folder}/calculator")
        self.scorer = TickScorer(spark, f"{folder}/scorer", scorer)
        self.bot = TradingBot(spark, f"{folder}/bot", strategy)
        topic = self.publisher.topic.stream()
        scored_ticks = self.scorer.predictions.stream().drop(
            "feature_vector", "latency_ms"
        )
        self.stages: dict[str, tuple[StreamJob, DataFrame]] = {
            "publisher": (self.publisher, frames),
            "archiver": (self.archiver, topic),
            "calculator": (self.calculator, topic),
            "scorer": (self.scorer, self.calculator.features.stream()),
            "bot": (
                self.bot,
                scored_ticks.withColumnRenamed("prediction_id", "tick_id"),
            ),
        }
        self.logs = {
            f"{stage}/{name}": table
            for stage, (job, _) in self.stages.items()
            for name, table in job.logs.items()
        }
        self._first_unread = dict.fromkeys(self.FOLLOWERS, 0)

    def start(self, stage: str, interval: str | None = None) -> StreamingQuery:
        """Start one stage with a trigger interval; without one, process available data and stop."""
        job, stream = self.stages[stage]
        return job.start(stream, interval)

    def catch_up(self) -> None:
        """Process all available data through every stage. Stages upstream of the scorer run while its model loads."""

        def run_upstream_stages() -> None:
            self.start("publisher").awaitTermination()
            self._follow("publisher/topic")

        self.scorer.load_during(run_upstream_stages)
        self._follow("calculator/features")
        self._follow("scorer/prediction_log")

    def _follow(self, log_name: str) -> None:
        """Run a log's consumer stages until they catch up, and record the first unconsumed batch id."""
        next_batch_id = self.logs[log_name].next_batch()
        for query in [self.start(stage) for stage in self.FOLLOWERS[log_name]]:
            query.awaitTermination()
        self._first_unread[log_name] = next_batch_id

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Compact all stage logs and return a summary of each. Call only while no stage or report is reading them.

        For logs with consumers, only batches that ``catch_up`` has run through every consumer are eligible.
        """
        return compact_logs(
            self.publisher.spark, self.logs, self._first_unread, target_bytes
        )
