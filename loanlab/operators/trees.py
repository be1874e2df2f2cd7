"""Tree model inspection: nodes, decision rules, feature importances and per-iteration boosting results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.concurrency import map_concurrently
from loanlab.frames import create_literal_df
from loanlab.functions.literals import array_literal
from loanlab.functions.loans import is_labelled, label
from loanlab.operators.copies import explode_weighted_rows
from loanlab.operators.features import BINNED_OFFSET
from loanlab.operators.training import TREE_MODELS, FittedModel, TrainedModels
from loanlab.operators.votes import extract_tree_nodes


class TreeNode(NamedTuple):
    """A tree node. Rows whose ``slot`` value is at most ``threshold`` go to the first child; a leaf has no children.

    ``cover`` is the number of training rows that reached the node. Summing a row's leaf ``output`` over all trees
    gives the approval probability or, for boosted trees, its log-odds.
    """

    cover: float
    output: float
    slot: int | None = None
    threshold: float | None = None
    children: tuple[TreeNode, ...] = ()

    def leaves(self) -> list[TreeNode]:
        """Return the leaves of this subtree, from left to right."""
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def splits(self) -> list[TreeNode]:
        """Return the internal nodes of this subtree in preorder."""
        return (
            [self, *(node for child in self.children for node in child.splits())]
            if self.children
            else []
        )


def extract_trees(spark: SparkSession, model: Model) -> list[TreeNode]:
    """Return the root node of each tree in the model."""
    nodes_by_tree = extract_tree_nodes(spark, model)
    boosting_weights = (
        model.treeWeights if isinstance(model, GBTClassificationModel) else None
    )
    # A tree with an empty bootstrap sample does not contribute to the prediction.
    n_nonempty_trees = sum(
        any(nodes[0].impurityStats) for nodes in nodes_by_tree.values()
    )

    def build_node(tree_id: int, node_id: int) -> TreeNode:
        row = nodes_by_tree[tree_id][node_id]
        if boosting_weights:
            # Spark's GBT margin is half the log-odds.
            cover = row.impurityStats[0]
            output = 2 * boosting_weights[tree_id] * row.prediction
        else:
            cover = sum(row.impurityStats)
            output = row.impurityStats[1] / cover / n_nonempty_trees if cover else 0.0
        if row.leftChild < 0:
            return TreeNode(cover, output)
        children = (
            build_node(tree_id, row.leftChild),
            build_node(tree_id, row.rightChild),
        )
        return TreeNode(
            cover,
            output,
            row.split.featureIndex,
            row.split.leftCategoriesOrThreshold[0],
            children,
        )

    return [build_node(tree_id, 0) for tree_id in sorted(nodes_by_tree)]


def extract_rules(spark: SparkSession, fitted_model: FittedModel) -> DataFrame:
    """Return one row per decision tree node, numbered so that node k has children 2k and 2k + 1.

    Thresholds are in the original units of the imputed features; a one-hot slot is 0 or 1.
    """
    (root,) = extract_trees(spark, fitted_model.classifier)
    bin_edges = fitted_model.encoder.encoding.edges
    split_slots_df = fitted_model.encoder.slot_rows(spark).filter(
        F.col("slot").isin([node.slot for node in root.splits()])
    )
    feature_names = dict(split_slots_df.select("slot", "feature").collect())

    def get_split_condition(node: TreeNode) -> tuple[str | None, float | None]:
        if not node.children:
            return None, None
        name = feature_names[node.slot]
        threshold = node.threshold - BINNED_OFFSET
        return name, bin_edges[name][int(threshold)] if name in bin_edges else threshold

    def iter_node_rows(node: TreeNode, node_id: int) -> Iterator[tuple]:
        n_rows = round(node.cover)
        n_approved = round(node.cover * node.output)
        yield node_id, *get_split_condition(node), n_rows, n_approved, int(
            2 * n_approved > n_rows
        )
        for child_index, child in enumerate(node.children):
            yield from iter_node_rows(child, 2 * node_id + child_index)

    schema = "node_id int, feature string, threshold double, n_rows bigint, n_approved bigint, prediction int"
    return create_literal_df(spark, sorted(iter_node_rows(root, 1)), schema)


def get_top_importances(
    spark: SparkSession, trained_models: TrainedModels, top_n: int
) -> DataFrame:
    """Return each tree model's ``top_n`` slots by :func:`compute_feature_importances`, with their feature names."""

    def rank_features(model_name: str) -> list[tuple]:
        encoder, classifier = trained_models.fits[model_name]
        importance = F.get(
            array_literal(compute_feature_importances(classifier).tolist(), "double"),
            "slot",
        ).alias("share")
        top_rows = (
            encoder.slot_rows(spark)
            .select("feature", importance)
            .orderBy(F.desc("share"), "feature")
            .take(top_n)
        )
        return [(model_name, rank, *row) for rank, row in enumerate(top_rows, 1)]

    rankings = map_concurrently(
        spark,
        rank_features,
        (name for name in TREE_MODELS if name in trained_models.fits),
    )
    return create_literal_df(
        spark,
        chain(*rankings),
        "model string, rank int, feature string, importance double",
    )


def compute_feature_importances(model: Model) -> np.ndarray:
    """Compute each slot's normalised impurity reduction, averaged over the trees that have at least one split."""
    if not isinstance(model, GBTClassificationModel):
        return model.featureImportances.toArray()
    # For GBTs only, MLlib sums the gains across trees before normalising, so use the per-tree importances instead.
    importances = np.sum(
        [tree.featureImportances.toArray() for tree in model.trees], axis=0
    )
    return importances / (importances.sum() or 1.0)


def compute_loss_curve(
    fitted_model: FittedModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute the mean log loss on the labelled training and test rows after each boosting round.

    ``is_best`` marks the earliest round with the lowest test loss.
    """
    spark = train_df.sparkSession
    model = fitted_model.classifier

    def evaluate_split(df: DataFrame) -> tuple[int, list[float | None]]:
        labelled_df = df.filter(is_labelled())
        if (n_rows := labelled_df.count()) == 0:
            return 0, [None] * model.getNumTrees
        features_df = fitted_model.encoder.transform(labelled_df).select(
            "features", label().alias("label"), F.lit(1.0).alias("weight")
        )
        # Spark reports the deviance, which is twice the log loss.
        return n_rows, [
            deviance / 2 for deviance in model.evaluateEachIteration(features_df)
        ]

    (n_train, train_losses), (n_test, test_losses) = map_concurrently(
        spark, evaluate_split, [train_df, test_df]
    )
    best_iteration = test_losses.index(min(test_losses)) if n_test else 0
    rows = [
        (
            iteration + 1,
            n_train,
            n_test,
            train_loss,
            test_loss,
            iteration == best_iteration,
        )
        for iteration, (train_loss, test_loss) in enumerate(
            zip(train_losses, test_losses, strict=True)
        )
    ]
    schema = "rounds int, n_train bigint, n_test bigint, train_loss double, test_loss double, is_best boolean"
    return create_literal_df(spark, rows, schema)


def compute_staged_log_odds(
    fitted_model: FittedModel, weighted_df: DataFrame, stages: Sequence[int]
) -> DataFrame:
    """Return each row's ``label`` and cumulative ``log_odds`` for every number of ``rounds`` in ``stages``.

    ``weighted_df`` is the output of ``count_binned_rows``; its weights are expanded back into individual rows.
    Boosting is additive, so the first k trees are the same as a model trained for k rounds.
    """
    encoder, model = fitted_model
    trees = extract_trees(weighted_df.sparkSession, model)
    leaf_outputs = array_literal(
        ([leaf.output for leaf in root.leaves()] for root in trees), "array<double>"
    )
    features_df = weighted_df.select(
        "label", "weight", encoder.vector().alias("features")
    )
    tree_outputs = F.zip_with(
        leaf_outputs,
        vector_to_array(F.col("leaves")),
        lambda outputs, leaf_index: F.get(outputs, leaf_index.cast("int")),
    )
    cumulative_log_odds = F.aggregate(
        F.slice("steps", 1, "rounds"), F.lit(0.0), lambda acc, x: acc + x
    )
    staged_df = (
        model.transform(features_df, {model.leafCol: "leaves"})
        .select("label", "weight", tree_outputs.alias("steps"))
        .withColumn("rounds", F.explode(array_literal(stages, "int")))
        .select("label", "weight", "rounds", cumulative_log_odds.alias("log_odds"))
    )
    return explode_weighted_rows(staged_df).drop("weight", "copy")
