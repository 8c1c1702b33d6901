"""Export fitted trees as standard ``pyspark.ml`` models, which score in the JVM and load in any Spark application.

PySpark cannot construct these models directly, so the trees are written in Spark's persistence format and loaded back.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from tickloom.models.trees import BaggedTree, Tree
from tickloom.sources.sinks import write_small_file
from tickloom.workspace import Folder, new_folder_path

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
# Spark computes the log-odds as twice the weighted sum of the tree predictions.
_TREE_WEIGHT = 0.5
# Approximate number of nodes buffered as Python objects before they are flushed to a file.
_NODES_PER_FILE = 30_000


def to_spark_gbt(
    spark: SparkSession, trees: Sequence[Tree], bin_edges: Sequence[np.ndarray]
) -> GBTClassificationModel:
    """Build a Spark GBT model with the same probabilities. Feature importances are the normalised total split gains."""
    class_names = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    params = {"impurity": "variance"}
    model_meta = _metadata(
        spark, class_names[0], params, numFeatures=len(bin_edges), numTrees=len(trees)
    )
    tree_meta = {
        "metadata": _metadata(spark, class_names[1], params),
        "weights": _TREE_WEIGHT,
    }
    with _temp_model_dir(
        spark,
        (_build_boosted_nodes(t, bin_edges) for t in trees),
        model_meta,
        tree_meta,
    ) as path:
        return GBTClassificationModel.load(path)


def to_spark_random_forest(
    spark: SparkSession, trees: Sequence[BaggedTree], bin_edges: Sequence[np.ndarray]
) -> RandomForestClassificationModel:
    """Build a Spark random forest whose probability is the mean positive-class fraction across a row's leaves."""
    class_names = (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    )
    params = {"impurity": "gini"}
    sizes = {"numFeatures": len(bin_edges), "numClasses": 2, "numTrees": len(trees)}
    model_meta = _metadata(
        spark, class_names[0], params | trees[0].settings.params, **sizes
    )
    tree_meta = {"metadata": _metadata(spark, class_names[1], params), "weights": 1.0}
    with _temp_model_dir(
        spark, (_build_bagged_nodes(t, bin_edges) for t in trees), model_meta, tree_meta
    ) as path:
        return RandomForestClassificationModel.load(path)


@contextmanager
def _temp_model_dir(
    spark: SparkSession, trees: Iterable[list[dict]], whole: str, member: dict
) -> Iterator[str]:
    """Yield a temporary directory with the nodes, ensemble metadata (``whole``) and per-tree metadata (``member``)."""
    model_dir = Folder(spark, new_folder_path(spark, "trees"))
    node_rows, tree_rows = [], []
    try:
        for tree_id, tree in enumerate(trees):
            if len(node_rows) >= _NODES_PER_FILE:
                write_small_file(
                    model_dir / "data", f"nodes-{tree_id}", _NODE_SCHEMA, node_rows
                )
                node_rows = []
            node_rows += ({"treeID": tree_id, "nodeData": node} for node in tree)
            tree_rows.append(member | {"treeID": tree_id})
        write_small_file(model_dir / "data", "nodes", _NODE_SCHEMA, node_rows)
        write_small_file(
            model_dir / "treesMetadata", "trees", _TREE_METADATA_SCHEMA, tree_rows
        )
        (model_dir / "metadata").put("part-00000", whole.encode())
        yield model_dir.path
    finally:
        model_dir.remove()


def _metadata(spark: SparkSession, kind: str, params: dict, **sizes: int) -> str:
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": f"trees_{uuid.uuid4().hex[:12]}",
        "timestamp": 0,
    }
    return json.dumps(
        {
            **header,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )


def _build_boosted_nodes(tree: Tree, bin_edges: Sequence[np.ndarray]) -> list[dict]:
    nodes: list[dict] = []

    def add_leaf() -> dict:
        # Use a count of 1: Spark weights each split's gain by the node count, and these gains are already totals.
        stats = {
            "prediction": 0,
            "impurity": 0,
            "impurityStats": [1, 0, 0],
            "rawCount": 1,
            "gain": -1,
        }
        nodes.append(
            {
                "id": len(nodes),
                **stats,
                "leftChild": -1,
                "rightChild": -1,
                "split": _build_split(-1),
            }
        )
        return nodes[-1]

    leaves = [add_leaf()]
    for (features, bins, _), gains in zip(tree.levels, tree.gains):
        for leaf_idx in np.flatnonzero(gains):
            left, right = add_leaf(), add_leaf()
            split = _build_split(
                features[leaf_idx], bin_edges[features[leaf_idx]][bins[leaf_idx]]
            )
            leaves[leaf_idx].update(
                gain=gains[leaf_idx],
                leftChild=left["id"],
                rightChild=right["id"],
                split=split,
            )
            leaves[leaf_idx] = left
            leaves.append(right)
    for leaf, value in zip(leaves, tree.values, strict=True):
        leaf["prediction"] = value
    return nodes


def _build_bagged_nodes(
    tree: BaggedTree, bin_edges: Sequence[np.ndarray]
) -> list[dict]:
    nodes: list[dict] = []

    def add_leaf(class_counts: np.ndarray) -> dict:
        negatives, positives = class_counts.tolist()
        impurity = 2 * negatives * positives / max(negatives + positives, 1) ** 2
        counts = {
            "impurityStats": [negatives, positives],
            "rawCount": int(negatives + positives),
        }
        stats = {
            "prediction": float(positives > negatives),
            "impurity": impurity,
            **counts,
            "gain": -1,
        }
        nodes.append(
            {
                "id": len(nodes),
                **stats,
                "leftChild": -1,
                "rightChild": -1,
                "split": _build_split(-1),
            }
        )
        return nodes[-1]

    leaves = [add_leaf(tree.totals[0].sum(axis=0))]
    for (features, bins, right_children), gains, totals in zip(
        tree.levels, tree.gains, tree.totals
    ):
        for leaf_idx in np.flatnonzero(gains):
            left = add_leaf(totals[leaf_idx])
            right = add_leaf(totals[right_children[leaf_idx]])
            split = _build_split(
                features[leaf_idx], bin_edges[features[leaf_idx]][bins[leaf_idx]]
            )
            leaves[leaf_idx].update(
                gain=gains[leaf_idx],
                leftChild=left["id"],
                rightChild=right["id"],
                split=split,
            )
            leaves[leaf_idx] = left
            leaves.append(right)
    return _prune_nodes(nodes)


def _prune_nodes(nodes: list[dict]) -> list[dict]:
    """Collapse splits whose two leaves predict the same class, working bottom-up as Spark does."""
    retained = dict(enumerate(nodes))
    for node in reversed(nodes):
        left = nodes[node["leftChild"]]
        right = nodes[node["rightChild"]]
        if (
            node["gain"] > 0 > max(left["gain"], right["gain"])
            and left["prediction"] == right["prediction"]
        ):
            del retained[left["id"]], retained[right["id"]]
            node.update(gain=-1, leftChild=-1, rightChild=-1, split=_build_split(-1))
    id_map = {old_id: new_id for new_id, old_id in enumerate(retained)} | {-1: -1}
    return [
        node | {key: id_map[node[key]] for key in ("id", "leftChild", "rightChild")}
        for node in retained.values()
    ]


def _build_split(feature_idx: int, *threshold: float) -> dict:
    return {
        "featureIndex": feature_idx,
        "leftCategoriesOrThreshold": threshold,
        "numCategories": -1,
    }
