"""Streaming jobs that process all available input and then stop.

Each call resumes from the checkpoint in ``output_dir``, so it can be rerun on a schedule as new files
arrive. To run a job continuously instead, call ``start`` on its class with a trigger interval.

By default one micro-batch reads all new files. ``files_per_batch`` splits a backlog into several batches, oldest file
first, without affecting the results. Jobs that process rows in id order raise ``OutOfOrder`` if a later run receives
a new row with an id lower than one already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs, select_exprs
from tickloom.operators.feature_store import STORED_FEATURES, features_as_of
from tickloom.operators.strategy import Strategy
from tickloom.session import run_concurrently
from tickloom.sources.messages import parse_feed_ticks, decode_published_ticks
from tickloom.sources.sinks import publish
from tickloom.sources.tables import (
    read_table,
    create_local_df,
    stream_in_id_order,
    stream_table,
)
from tickloom.streaming.backlog import read_bounded_stream
from tickloom.streaming.compaction import TARGET_BYTES, Compactor, describe_archive
from tickloom.streaming.expiry import ExpiringStore, EntryTTLs
from tickloom.streaming.features import FeatureCalculator, FeatureService, SnapshotStore
from tickloom.streaming.feed import (
    LatencyMonitor,
    ThroughputMonitor,
    TickArchiver,
    TickerPublisher,
)
from tickloom.streaming.health import StageMonitor, summarize_batch_counts, stage_status
from tickloom.streaming.stateful import BATCH_BYTES, StatefulCalculator
from tickloom.streaming.trading import TradingBot, TradingStatistics, make_log_predictor
from tickloom.streaming.verdicts import PredictionEvaluator
from tickloom.streaming.windows import AccuracyTracker, MinuteBars
from tickloom.workspace import resolve_output_root


def publish_ticker_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Publish exchange frames as tick messages, and return the decoded ticks as consumers receive them."""
    job = TickerPublisher(spark, f"{resolve_output_root(spark, output_dir)}/publisher")
    job.catch_up(stream_table(spark, data_dir, "ticker_frames", files_per_batch))
    return decode_published_ticks(job.topic.read()).withColumnRenamed(
        "message_id", "frame_id"
    )


def ingest_tick_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Deduplicate and archive valid messages from the tick topic, quarantine invalid ones, and return the archive."""
    job = TickArchiver(spark, f"{resolve_output_root(spark, output_dir)}/archiver")
    job.catch_up(stream_table(spark, data_dir, "tick_messages", files_per_batch))
    return (
        job.archive.read()
        .withColumnRenamed("tick_id", "message_id")
        .drop(*job.NOT_ARCHIVED)
    )


def compact_ingested_ticks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Bring the ``ingest_tick_stream`` archive up to date, compact its closed day partitions, and summarise each day.

    Directories superseded in earlier runs are listed in the ``archiver/released`` table, not deleted.
    """
    job = TickArchiver(spark, f"{resolve_output_root(spark, output_dir)}/archiver")
    job.catch_up(stream_table(spark, data_dir, "tick_messages", files_per_batch))
    compactor = Compactor(job.archive, target_bytes)
    compactor.compact()
    released_paths = [{"path": path} for path in compactor.release()]
    publish(
        create_local_df(spark, "path string", released_paths), f"{job.folder}/released"
    )
    return describe_archive(compactor)


def tick_latency_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Consume the tick topic, and return each message's delivery latency with the running mean."""
    job = LatencyMonitor(
        spark, f"{resolve_output_root(spark, output_dir)}/latency_monitor"
    )
    job.catch_up(stream_in_id_order(spark, data_dir, "tick_messages", files_per_batch))
    job.report()
    return job.latencies.read()


def feed_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Consume the tick topic, and return per-minute throughput and counts of redelivered and malformed messages."""
    job = ThroughputMonitor(
        spark, f"{resolve_output_root(spark, output_dir)}/throughput_monitor"
    )
    job.catch_up(stream_table(spark, data_dir, "tick_messages", files_per_batch))
    return job.per_minute()


def tick_feature_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Compute the 25 live features for every tick, in arrival order."""
    job = FeatureCalculator(
        spark, f"{resolve_output_root(spark, output_dir)}/feature_calculator"
    )
    job.catch_up(stream_in_id_order(spark, data_dir, "market_ticks", files_per_batch))
    return job.features.read().drop("tick_number")


def stateful_feature_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int = 0,
) -> DataFrame:
    """Compute the ``tick_feature_stream`` output in small batches, with each symbol's buffer in Spark's state store."""
    job = StatefulCalculator(
        spark,
        f"{resolve_output_root(spark, output_dir)}/stateful_calculator",
        state_partitions,
    )
    job.catch_up(read_bounded_stream(job, data_dir, "market_ticks", batch_bytes))
    return job.features.read().drop("tick_number")


def online_feature_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each symbol's latest features and price from the tick topic, and return all entries, even expired ones."""
    return _run_feature_service(
        spark, data_dir, output_dir, files_per_batch
    ).entries.read()


def expire_online_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    ttls: EntryTTLs = EntryTTLs(),
) -> DataFrame:
    """Maintain an online store with TTL eviction, and return one row per entry lifetime, whether evicted or active."""
    store = ExpiringStore(
        spark, f"{resolve_output_root(spark, output_dir)}/expiring_store", ttls
    )
    store.catch_up(
        stream_in_id_order(spark, data_dir, "tick_messages", files_per_batch)
    )
    return select_exprs(
        with_exprs(store.removals(), removed="true").unionByName(
            with_exprs(store.entries(), removed="false")
        ),
        *(
            "symbol",
            "entry",
            "first_message_id",
            "last_message_id",
            "writes",
            "expires_at",
            "removed",
        ),
        price="price_current",
        sma_20="sma_20",
        buffer_size="buffer_size",
    )


def live_feature_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    entities: str = "executed_orders",
) -> DataFrame:
    """Store a feature snapshot per tick message, and look up point-in-time features for each row of ``entities``."""
    snapshots = _run_feature_service(
        spark, data_dir, output_dir, files_per_batch
    ).snapshots.read()
    entity_df = read_table(spark, data_dir, entities)
    id_columns = [
        *(name for name in entity_df.columns if name.endswith("_id")),
        "symbol",
        "ts",
    ]
    return select_exprs(
        features_as_of(entity_df.select(*id_columns), snapshots),
        *id_columns,
        "snapshot_id",
        "feature_ts",
        *(name for name in STORED_FEATURES if name != "latency_ms"),
        has_latency="coalesce(latency_ms > 0, false)",
    )


def _run_feature_service(
    spark: SparkSession, data_dir: str, output_dir: str | None, files_per_batch: int
) -> FeatureService:
    job = FeatureService(
        spark, f"{resolve_output_root(spark, output_dir)}/feature_service"
    )
    job.catch_up(stream_in_id_order(spark, data_dir, "tick_messages", files_per_batch))
    return job


def online_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each symbol's latest snapshot, and return those not expired as of the latest snapshot overall."""
    job = SnapshotStore(
        spark, f"{resolve_output_root(spark, output_dir)}/snapshot_store"
    )
    job.catch_up(stream_table(spark, data_dir, "feature_snapshots", files_per_batch))
    return job.current()


def minute_bar_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Aggregate the tick stream into one-minute bars, updating them for late-arriving ticks with no lateness limit."""
    job = MinuteBars(spark, f"{resolve_output_root(spark, output_dir)}/minute_bars")
    job.catch_up(stream_table(spark, data_dir, "market_ticks", files_per_batch))
    return job.bars()


def accuracy_window_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track each symbol's prediction accuracy over one-hour windows that slide every five minutes."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/accuracy_windows"
    job = AccuracyTracker(
        spark, job_dir, lambda: read_table(spark, data_dir, "market_ticks")
    )
    job.catch_up(stream_table(spark, data_dir, "prediction_log", files_per_batch))
    return job.windows()


def judge_prediction_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Evaluate streamed predictions against ticks, and return each prediction's result or the reason it is pending.

    Each symbol's latest accuracy and unevaluated predictions are published alongside the results.
    """
    job = PredictionEvaluator(
        spark, f"{resolve_output_root(spark, output_dir)}/prediction_judge"
    )
    streams = (
        stream_table(spark, data_dir, table, files_per_batch)
        for table in ("prediction_log", "market_ticks")
    )
    job.catch_up(job.merged(*streams))
    publish(job.accuracy(), f"{job.folder}/accuracy")
    publish(job.unjudged(), f"{job.folder}/unjudged")
    return job.verdicts.read().drop("direction")


def trading_bot_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Run the trading strategy on the tick topic using logged predictions, and return the stored orders."""
    predict = make_log_predictor(lambda: read_table(spark, data_dir, "prediction_log"))
    job = TradingBot(
        spark,
        f"{resolve_output_root(spark, output_dir)}/trading_bot",
        strategy,
        predict,
    )
    ticks = parse_feed_ticks(
        stream_in_id_order(spark, data_dir, "tick_messages", files_per_batch),
        ("price",),
    )
    job.catch_up(
        select_exprs(
            ticks, "symbol", "ts", tick_id="message_id", price="coalesce(price, 0)"
        )
    )
    return (
        job.orders.read().withColumnRenamed("order_id", "message_id").drop("strategy")
    )


def trading_stats_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update each symbol's trading statistics as orders arrive."""
    job = TradingStatistics(
        spark, f"{resolve_output_root(spark, output_dir)}/trading_statistics"
    )
    orders = stream_in_id_order(spark, data_dir, "executed_orders", files_per_batch)
    job.catch_up(orders.select("order_id", "symbol", "pnl"))
    count_columns = ("total_trades", "winning_trades", "losing_trades")
    return job.current().select(
        "symbol",
        *count_columns,
        "win_rate",
        "total_pnl",
        "max_pnl",
        "min_pnl",
        "max_drawdown",
    )


def monitored_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    metrics_table: str | None = None,
) -> DataFrame:
    """Run the publisher, archiver and calculator concurrently, and reconcile the input row counts of their batches.

    Metrics are written to ``metrics_table``. Stage status and rate are published as ``stage_status``, even on failure.
    """
    root = resolve_output_root(spark, output_dir)
    frames = stream_table(spark, data_dir, "ticker_frames", files_per_batch)
    messages = stream_in_id_order(spark, data_dir, "tick_messages", files_per_batch)
    stages = {
        "publisher": (TickerPublisher(spark, f"{root}/publisher"), frames),
        "archiver": (TickArchiver(spark, f"{root}/archiver"), messages),
        "calculator": (FeatureService(spark, f"{root}/feature_service"), messages),
    }
    monitor = StageMonitor(spark, metrics_table or f"{root}/stream_metrics")
    try:
        with monitor:
            run_concurrently(
                spark,
                lambda stage: monitor.start(stage, *stages[stage]).awaitTermination(),
                stages,
            )
    finally:
        publish(stage_status(monitor.metrics()), f"{root}/stage_status")
    return summarize_batch_counts(monitor.metrics())
