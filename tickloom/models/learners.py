"""Helpers for preparing ``pyspark.ml`` training data, scoring rows and evaluating predictions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from tickloom.functions.columns import with_exprs
from tickloom.operators.evaluation import confusion_metrics, roc_auc
from tickloom.workspace import cached, get_shared_folder

# Training runs hundreds of short passes, and scheduling a task costs about as much as processing this many rows.
TASK_OVERHEAD_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000
# Row blocks are already pickled. With PySpark's default storage level, every pass would also have to decompress them.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NotEnoughData(Exception):
    """Raised when there is not enough history to train a model."""


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the first stage of every model pipeline, which assembles the named feature columns into a vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def training_rows(
    examples: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return a ``features`` vector and ``label`` per example, checkpointed to truncate lineage for iterative training.

    Spark seeds its sampling per partition. To make training reproducible on any cluster, rows are partitioned
    and sorted by ``id_cols``, and the number of partitions depends only on the row count.
    """
    get_shared_folder(examples.sparkSession)
    num_rows = examples.count()
    if not num_rows:
        raise NotEnoughData("No rows are left to fit on.")
    num_partitions = max(
        math.isqrt(num_rows // TASK_OVERHEAD_ROWS), math.ceil(num_rows / MAX_TASK_ROWS)
    )
    assembled_df = build_assembler(features).transform(
        examples.repartition(num_partitions, *id_cols).sortWithinPartitions(*id_cols)
    )
    label = assembled_df.target.cast("double").alias(
        "label", metadata=_BINARY_LABEL_METADATA
    )
    return _copy_to_new_session(assembled_df.select("features", label).checkpoint())


def _copy_to_new_session(df: DataFrame) -> DataFrame:
    """Return the same data bound to a new SparkSession.

    A fitted model's summary references the training data's session and is serialized with the model for scoring.
    A session in which any job has observed metrics is not serializable, so scoring would fail.
    """
    spark = df.sparkSession
    view_name = f"training_rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.newSession().table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_feature_importances(
    model: Transformer, features: Sequence[str]
) -> dict[str, float]:
    """Return a tree model's normalized impurity-based importances, keyed by feature name."""
    return dict.fromkeys(features, 0.0) | dict(
        zip(features, model.featureImportances.toArray().tolist())
    )


def up_probability(probability_col: str = "probability") -> Column:
    return vector_to_array(probability_col)[1]


def add_prediction_columns(df: DataFrame) -> DataFrame:
    """Derive the predicted class (``direction``), its name (``prediction``) and its ``confidence`` from ``p_up``."""
    return with_exprs(
        df,
        direction="int(p_up > 0.5)",
        prediction="CASE WHEN p_up > 0.5 THEN 'UP' WHEN p_up <= 0.5 THEN 'DOWN' END",
        confidence="greatest(p_up, 1 - p_up)",
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with a single classifier, adding ``p_up`` and the prediction columns."""
    return add_prediction_columns(
        model.transform(df).select(*df.columns, up_probability().alias("p_up"))
    )


QUALITY_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def evaluate_by_group(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute classification metrics for each group of scored rows."""
    return (
        confusion_metrics(scored_df, [group_col])
        .join(roc_auc(scored_df, group_col), group_col)
        .select(group_col, *QUALITY_METRICS)
    )


def quality(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute classification metrics over all scored rows."""
    with cached(
        scored_df.selectExpr("'all' AS scope", "target", "direction", "p_up")
    ) as cached_df:
        metrics = evaluate_by_group(cached_df, "scope").first()
    return {name: metrics[name] if metrics else None for name in QUALITY_METRICS}
