"""Batch and streaming inference with the latest registered tick classifier.

Models are loaded from the registry that the training jobs write to in the same ``output_dir``. If no tick
classifier is registered, one is first trained on the archive with the hyperparameters in ``boosting``.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import with_exprs
from tickloom.models.registry import ModelRegistry
from tickloom.models.tick_classifier import ANSWER_COLUMNS, ANSWER_SCHEMA, Scorer
from tickloom.models.trees import BoostingParams
from tickloom.operators.dashboard import (
    round_for_display,
    key_figures,
    build_recommendations,
    session_summary,
)
from tickloom.operators.feature_store import lookup_vectors, parse_request_vectors
from tickloom.operators.monitoring import (
    daily_latency,
    compute_histograms,
    hourly_activity,
    hourly_increase,
    timed,
)
from tickloom.operators.strategy import Strategy
from tickloom.sources.sinks import publish
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.backlog import read_bounded_stream
from tickloom.streaming.compaction import TARGET_BYTES
from tickloom.streaming.features import FeatureCalculator
from tickloom.streaming.scoring import LiveStores, LiveSystem, TickScorer
from tickloom.streaming.stateful import BATCH_BYTES, InitialState, StatefulTrader
from tickloom.streaming.tables import AppendTable
from tickloom.streaming.trading import TradingBot
from tickloom.workspace import resolve_output_root, stage

log = logging.getLogger(__name__)

# HTTP status codes for prediction responses.
SCORED, INVALID_BODY, NO_FEATURES = 200, 422, 503


def _scorer(
    spark: SparkSession, data_dir: str, root: str, boosting: BoostingParams
) -> Scorer:
    return Scorer.latest(
        ModelRegistry.under(spark, root),
        read_table(spark, data_dir, "market_ticks"),
        boosting,
    )


def _serve_requests(
    requests: DataFrame, scorer: Scorer, error_status: int, log_path: str
) -> DataFrame:
    """Score requests, report per-prediction latency, and append predictions not yet logged for this model version."""
    responses, _, latency_ms, _ = timed(scorer.answer(requests))
    responses = with_exprs(
        responses, status=f"IF(feature_vector IS NULL, {error_status}, {SCORED})"
    )
    scored = with_exprs(
        responses.filter(f"status = {SCORED}"), prediction_id="request_id"
    )
    log.info(
        "Version %d made %d predictions, at %.3f ms each",
        scorer.version,
        scored.count(),
        latency_ms,
    )

    prediction_log = AppendTable(
        requests.sparkSession, log_path, f"request_id bigint, {ANSWER_SCHEMA}"
    )
    batch_id = prediction_log.next_batch()
    prediction_log.append(
        prediction_log.without_logged(
            scored, ["request_id", "model_version"], batch_id
        ),
        batch_id,
    )
    return responses


def serve_live_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score each live request with its symbol's latest stored features; the status is 503 if none are usable."""
    root = resolve_output_root(spark, output_dir)
    requests = (
        read_table(spark, data_dir, "predict_requests")
        .filter("route = 'live'")
        .select("request_id", "symbol", "ts")
    )
    vectors = lookup_vectors(requests, read_table(spark, data_dir, "feature_snapshots"))
    responses = _serve_requests(
        vectors,
        _scorer(spark, data_dir, root, boosting),
        NO_FEATURES,
        f"{root}/live_predictions",
    )
    return responses.select(
        "request_id", "symbol", "ts", "status", "snapshot_id", *ANSWER_COLUMNS
    )


def serve_posted_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score each request that supplies features in its body; the status is 422 if the body is invalid."""
    root = resolve_output_root(spark, output_dir)
    vectors = parse_request_vectors(
        read_table(spark, data_dir, "predict_requests").filter("route = 'posted'")
    )
    responses = _serve_requests(
        vectors.drop("route", "body"),
        _scorer(spark, data_dir, root, boosting),
        INVALID_BODY,
        f"{root}/posted_predictions",
    )
    return responses.select(
        "request_id", "symbol", "status", "feature_vector", *ANSWER_COLUMNS
    )


def score_tick_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score every tick in the stream using its live features, and return the prediction log."""
    root = resolve_output_root(spark, output_dir)
    scorer = TickScorer(
        spark, f"{root}/tick_scorer", partial(_scorer, spark, data_dir, root, boosting)
    )
    calculator = FeatureCalculator(spark, f"{root}/feature_calculator")
    scorer.load_during(
        partial(calculator.catch_up, stream_table(spark, data_dir, "market_ticks"))
    )
    scorer.catch_up(calculator.features.stream())
    predictions = scorer.predictions.read().withColumnRenamed(
        "prediction_id", "tick_id"
    )
    return predictions.select(
        "tick_id", "symbol", "ts", "feature_vector", *ANSWER_COLUMNS
    )


def _catch_up_live_system(
    spark: SparkSession,
    data_dir: str,
    root: str,
    strategy: Strategy,
    boosting: BoostingParams,
) -> LiveSystem:
    frames = stream_table(spark, data_dir, "ticker_frames")
    system = LiveSystem(
        spark,
        f"{root}/live",
        frames,
        partial(_scorer, spark, data_dir, root, boosting),
        strategy,
    )
    system.catch_up()
    return system


def live_trading_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Run the live system end to end on the exchange's ticker frames, and return the stored orders."""
    return _catch_up_live_system(
        spark, data_dir, resolve_output_root(spark, output_dir), strategy, boosting
    ).bot.orders.read()


def compact_live_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: BoostingParams = BoostingParams(),
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Bring the ``live_trading_loop`` system up to date, compact the small files in its logs, and summarise each log.

    Directories superseded in earlier runs are listed in the ``released`` column, not deleted.
    """
    return _catch_up_live_system(
        spark, data_dir, resolve_output_root(spark, output_dir), strategy, boosting
    ).compact(target_bytes)


def stateful_trading_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: BoostingParams = BoostingParams(),
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int = 0,
    take_over: bool = False,
) -> DataFrame:
    """Trade on ticker frames in small micro-batches, keeping buffers and positions in Spark's state store.

    Returns the same orders as ``live_trading_loop`` at a fraction of the cost per batch. Set ``take_over`` to start
    from that job's state in the same ``output_dir`` after it has processed a backlog, and supply only later frames.
    """
    root = resolve_output_root(spark, output_dir)
    scorer = _scorer(spark, data_dir, root, boosting)
    initial_state = InitialState()
    if take_over:
        live_dir = f"{root}/live"
        initial_state = InitialState.of(
            FeatureCalculator(spark, f"{live_dir}/calculator"),
            TradingBot(spark, f"{live_dir}/bot"),
        )
    trader = StatefulTrader(
        spark,
        f"{root}/stateful_trader",
        scorer,
        strategy,
        state_partitions,
        initial_state,
    )
    trader.catch_up(read_bounded_stream(trader, data_dir, "ticker_frames", batch_bytes))
    return trader.orders.read()


def live_service_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: BoostingParams = BoostingParams(),
    catch_up: bool = True,
) -> DataFrame:
    """Aggregate the live stages' service metrics by symbol and hour, and publish histograms and rates.

    If ``catch_up`` is false, read the live system's existing output in ``output_dir`` without processing new input.
    """
    root = resolve_output_root(spark, output_dir)
    if catch_up:
        live_trading_loop(spark, data_dir, root, strategy, boosting)
    metrics = LiveStores.read(spark, f"{root}/live").metrics
    publish(compute_histograms(metrics), f"{root}/service_report/histograms")
    publish(hourly_increase(metrics), f"{root}/service_report/hourly_increase")
    return hourly_activity(metrics)


def live_session_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: Strategy = Strategy(),
    boosting: BoostingParams = BoostingParams(),
    catch_up: bool = True,
) -> DataFrame:
    """Publish the dashboard and return each symbol's trading results, accuracy and position from the live stores.

    If ``catch_up`` is false, read the live system's existing output in ``output_dir`` without processing new input.
    """
    root = resolve_output_root(spark, output_dir)
    if catch_up:
        live_trading_loop(spark, data_dir, root, strategy, boosting)
    stores = LiveStores.read(spark, f"{root}/live")
    kpis = stage(key_figures(stores.orders, stores.predictions))
    publish(round_for_display(kpis), f"{root}/session_report/key_figures")
    publish(build_recommendations(kpis), f"{root}/session_report/recommendations")
    publish(daily_latency(stores.predictions), f"{root}/session_report/daily_latency")
    return session_summary(kpis, stores.ticks, stores.predictions, stores.orders)
