"""Batch scoring with fitted tree models directly on binned columns, without assembling feature vectors."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import to_column_matrix
from loanlab.functions.digits import pack_bit_groups, unpack_bit_groups
from loanlab.operators.features import BINNED_OFFSET, Encoding
from loanlab.operators.histograms import Split, get_leaf_indices
from loanlab.workspace import new_shared_path, ship_library


def extract_tree_nodes(spark: SparkSession, model: Model) -> dict[int, dict[int, Row]]:
    """Return the model's nodes, keyed by tree ID and node ID.

    PySpark only exposes nodes in the persisted model, so the model is saved and read back.
    """
    model_path = new_shared_path(spark, "trees")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    is_single_tree = isinstance(model, DecisionTreeClassificationModel)
    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in (
        nodes_df.withColumn("treeID", F.lit(0))
        if is_single_tree
        else nodes_df.select("treeID", "nodeData.*")
    ).collect():
        nodes_by_tree[row.treeID][row.id] = row
    return nodes_by_tree


def approval_probability(
    spark: SparkSession, model: Model, encoding: Encoding, bin_counts: Mapping[str, int]
) -> Column:
    """Compute the same approval probability as ``model.transform`` from the binned columns named in ``bin_counts``."""
    is_single_tree = isinstance(model, DecisionTreeClassificationModel)
    boosting_weights = (
        list(model.treeWeights) if isinstance(model, GBTClassificationModel) else None
    )
    feature_slots = list(encoding.places.values())
    n_numeric = len(encoding.numbers)

    def build_splits(nodes: Mapping[int, Row], node_id: int) -> Split | None:
        node = nodes[node_id]
        if node.leftChild < 0:
            return None
        slot, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        feature_index = next(
            index for index, slots in enumerate(feature_slots) if slot in slots
        )
        split_bin = (
            math.floor(threshold - BINNED_OFFSET)
            if feature_index < n_numeric
            else feature_slots[feature_index].index(slot)
        )
        return Split(
            feature_index,
            split_bin,
            feature_index < n_numeric,
            build_splits(nodes, node.leftChild),
            build_splits(nodes, node.rightChild),
        )

    def compute_leaf_outputs(tree_id: int, nodes: Mapping[int, Row]) -> np.ndarray:
        """Return each leaf's contribution to the margin or to each class, one column per leaf from left to right."""
        leaves = [node for _, node in sorted(nodes.items()) if node.leftChild < 0]
        if boosting_weights:
            return np.array(
                [[boosting_weights[tree_id] * leaf.prediction for leaf in leaves]]
            )
        class_counts = np.array([leaf.impurityStats for leaf in leaves]).T.copy()
        return (
            class_counts
            if is_single_tree
            else class_counts
            / np.where(class_counts.any(axis=0), class_counts.sum(axis=0), 1.0)
        )

    trees = [
        (build_splits(nodes, 0), compute_leaf_outputs(tree_id, nodes))
        for tree_id, nodes in sorted(extract_tree_nodes(spark, model).items())
    ]

    def score_batch(batch: pa.Array) -> pa.Array:
        bins = np.stack(
            list(unpack_bit_groups(to_column_matrix(batch), bin_counts).values())
        )
        raw_predictions = sum(
            leaf_outputs.take(get_leaf_indices(bins, splits), axis=1)
            for splits, leaf_outputs in trees
        )
        return pa.array(
            1 / (1 + np.exp(-2 * raw_predictions[0]))
            if boosting_weights
            else raw_predictions[1] / raw_predictions.sum(axis=0)
        )

    ship_library(spark)
    return F.arrow_udf(score_batch, "double")(F.array(*pack_bit_groups(bin_counts)))
