"""Train tree models on the weighted rows of a large table, following MLlib's algorithms and returning MLlib models.

Each tree level runs one Spark job that aggregates the rows into histograms by leaf and bin. Splits are selected from
these histograms, whose size is independent of the row count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as ml
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession

from loanlab.frames import create_literal_df
from loanlab.operators.features import BINNED_OFFSET, Encoding
from loanlab.operators.histograms import (
    Block,
    Split,
    aggregate_blocks,
    count_bootstrap_samples,
    make_histogram_builder,
    get_leaf_indices,
    to_blocks,
)
from loanlab.workspace import new_shared_path

# Maximum number of (leaf, bin) histogram cells aggregated in one job.
MAX_CELLS = 500_000
_ROUNDS_PER_CHECKPOINT = 25
# Each forest task sends histograms for all its trees, so coalesce tasks by up to this factor once all cores are busy.
_MERGED_TASKS = 8
# Cache deserialized: serialized blocks would be compressed, then decompressed again for every tree level.
_CACHE = StorageLevel.MEMORY_AND_DISK_DESER

_NODE_SCHEMA = """
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
"""


@dataclass
class _Node:
    """A tree node. ``sums`` holds total weight and weighted sums of targets and, in final leaves, squared targets."""

    sums: np.ndarray | None = None
    gain: float = 0.0
    slot: int = -1
    split: Split | None = None
    children: tuple[_Node, ...] = ()

    @property
    def mean(self) -> float:
        return self.sums[1] / (self.sums[0] or 1.0)

    @property
    def squares(self) -> float:
        return (
            sum(child.squares for child in self.children)
            if self.children
            else self.sums[2]
        )

    @property
    def lighter_side(self) -> list[bool]:
        """Mask selecting the child with the smaller total weight, or ``[False]`` for a leaf."""
        if not self.children:
            return [False]
        left_weight, right_weight = (child.sums[0] for child in self.children)
        return [left_weight <= right_weight, left_weight > right_weight]

    @property
    def shape(self) -> Split | None:
        if not self.children:
            return None
        return self.split._replace(
            left=self.children[0].shape, right=self.children[1].shape
        )


class _Tree:
    """A tree whose splits maximize variance reduction. For a 0/1 target, variance is half the Gini impurity."""

    def __init__(self, encoding: Encoding):
        self.root = _Node()
        self.leaves = [self.root]
        # A leaf with no valid split is final and is not retried with another slot subset.
        self.is_open = np.array([True])
        self.sizes = list(encoding.bin_counts.values())
        self.n_numbers = len(encoding.numbers)
        splits = [
            (feature, value, slot_range[0 if feature < self.n_numbers else value])
            for feature, slot_range in enumerate(encoding.places.values())
            for value in range(self.sizes[feature] - 1)
        ]
        self.splits = np.array(splits, dtype=int).reshape(-1, 3)

    def deepen(
        self, histograms: np.ndarray, slot_mask: np.ndarray | None = None
    ) -> None:
        """Split each leaf with positive gain, given per-leaf histograms and an optional mask of candidate slots."""
        by_feature = np.split(histograms, np.cumsum(self.sizes)[:-1], axis=2)
        total = by_feature[0].sum(axis=2, keepdims=True)
        cumsums = (
            hist[:, :, :-1].cumsum(axis=2) for hist in by_feature[: self.n_numbers]
        )
        left = np.concatenate(
            [
                *cumsums,
                *(total - hist[:, :, :-1] for hist in by_feature[self.n_numbers :]),
            ],
            axis=2,
        )
        right = total - left
        weight_product = left[:, 0] * right[:, 0]
        is_valid = (
            weight_product > 0
            if slot_mask is None
            else (weight_product > 0) & slot_mask[:, self.splits[:, 2]]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                weight_product
                * ((left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]) / total[:, 0])
                ** 2
            )
        gains = np.where(
            is_valid & self.is_open[:, None] & (gains > np.finfo(float).eps), gains, 0.0
        )

        for leaf_idx, node in enumerate(self.leaves):
            node.sums = total[leaf_idx, :, 0]
            if gains[leaf_idx].any():
                best_idx = gains[leaf_idx].argmax()
                feature, value, node.slot = self.splits[best_idx].tolist()
                node.gain, node.split = gains[leaf_idx, best_idx], Split(
                    feature, value, feature < self.n_numbers
                )
                node.children = tuple(
                    _Node(stats[leaf_idx, :, best_idx].copy())
                    for stats in (left, right)
                )
        self.is_open = np.array(
            [
                bool(node.children)
                for node in self.leaves
                for _ in node.children or [node]
            ]
        )
        self.leaves = [leaf for node in self.leaves for leaf in node.children or [node]]


class _ForestTree(_Tree):
    """A tree using histogram subtraction: aggregate only the smaller child and derive its sibling from the parent."""

    def __init__(self, encoding: Encoding):
        super().__init__(encoding)
        self.wanted = np.array([True])
        self.parents: list[tuple[_Node, np.ndarray]] = []

    def deepen(
        self, histograms: np.ndarray, slot_mask: np.ndarray | None = None
    ) -> None:
        """Split each leaf with positive gain, given histograms for only the leaves in the ``wanted`` mask."""
        if self.parents:
            hist_iter, leaf_hists = iter(histograms), []
            for node, parent_hist in self.parents:
                child_hist = next(hist_iter) if node.children else 0
                leaf_hists += [
                    child_hist if smaller else parent_hist - child_hist
                    for smaller in node.lighter_side
                ]
            histograms = np.stack(leaf_hists)
        self.parents = list(zip(self.leaves, histograms, strict=True))
        super().deepen(histograms, slot_mask)
        self.wanted = np.concatenate([node.lighter_side for node, _ in self.parents])


def trees_per_job(encoding: Encoding, depth: int) -> int:
    """Return the number of trees that can be trained in one batch, or 0 if a single tree is too deep or too wide."""
    return (
        MAX_CELLS // (2 ** (depth - 1) * sum(encoding.bin_counts.values()))
        if depth > 0
        else 0
    )


def grow_tree(
    packed: DataFrame, encoding: Encoding, estimator: Estimator, tasks: int
) -> Model:
    """Train a decision tree on the output of ``pack_blocks``, using the params of ``estimator``."""
    n_bins = list(encoding.bin_counts.values())
    tree = _Tree(encoding)

    def compute_histograms(structure: Split | None, block: Block) -> np.ndarray:
        return make_histogram_builder(block, n_bins)(structure, block.weights) * [
            [1],
            [block.label],
            [block.label],
        ]

    blocks = to_blocks(packed, encoding.bin_counts, tasks).persist(_CACHE)
    try:
        for _ in range(estimator.getMaxDepth()):
            tree.deepen(
                aggregate_blocks(
                    blocks, partial(compute_histograms, tree.root.shape), stages=1
                )
            )
    finally:
        blocks.unpersist()
    spark = packed.sparkSession
    model_cls = ml.DecisionTreeClassificationModel
    nodes_df = create_literal_df(
        spark, _build_node_rows(_pruned(tree.root), 0, classifies=True), _NODE_SCHEMA
    )
    return build_spark_model(
        spark, model_cls, estimator, {"numFeatures": encoding.width}, {"data": nodes_df}
    )


def grow_forest(
    packed: DataFrame, encoding: Encoding, estimator: Estimator, tasks: int
) -> Model:
    """Train a random forest on the output of ``pack_blocks``, using the params of ``estimator``.

    Each tree's bootstrap samples a row Poisson(1) times, so n duplicate rows are sampled Poisson(n) times in total.
    """
    bin_counts = encoding.bin_counts
    seed = estimator.getSeed() % 2**64
    n_trees = estimator.getNumTrees()
    n_bins = list(bin_counts.values())
    batch_size = trees_per_job(encoding, estimator.getMaxDepth())
    subset_mask = np.arange(encoding.width) < (
        math.sqrt(encoding.width) if n_trees > 1 else encoding.width
    )
    tasks = min(
        tasks,
        max(
            2 * packed.sparkSession.sparkContext.defaultParallelism,
            tasks // _MERGED_TASKS,
        ),
    )
    trees = [_ForestTree(encoding) for _ in range(n_trees)]
    rngs = dict(zip(trees, np.random.default_rng(seed).spawn(n_trees), strict=True))

    def bootstrap(tree_ids: range, block: Block) -> Block:
        samples = (
            np.random.default_rng([seed, tree_id, block.key]).poisson(block.weights)
            for tree_id in tree_ids
        )
        return block._replace(
            weights=np.stack(
                [counts.astype(np.min_scalar_type(counts.max())) for counts in samples]
            )
        )

    def compute_histograms(
        tree_specs: Sequence[tuple[Split | None, np.ndarray]], block: Block
    ) -> np.ndarray:
        return count_bootstrap_samples(block, n_bins, tree_specs) * [[1], [block.label]]

    for start in range(0, n_trees, batch_size):
        batch = trees[start : start + batch_size]
        blocks = to_blocks(packed, bin_counts, tasks).map(
            partial(bootstrap, range(start, start + len(batch)))
        )
        blocks.persist(_CACHE)
        try:
            for _ in range(estimator.getMaxDepth()):
                tree_specs = [(tree.root.shape, tree.wanted) for tree in batch]
                histograms = aggregate_blocks(
                    blocks, partial(compute_histograms, tree_specs), stages=2
                )
                for tree in batch:
                    tree_hists, histograms = np.split(histograms, [tree.wanted.sum()])
                    slot_mask = rngs[tree].permuted(
                        np.tile(subset_mask, (len(tree.leaves), 1)), axis=1
                    )
                    # For 0/1 labels, the sum of squares equals the sum.
                    tree.deepen(tree_hists[:, [0, 1, 1]], slot_mask)
        finally:
            blocks.unpersist()
    model_cls = ml.RandomForestClassificationModel
    roots = [_pruned(tree.root) for tree in trees]
    return _build_ensemble_model(
        packed.sparkSession, model_cls, estimator, encoding, roots, [1.0] * n_trees
    )


def grow_boosted(
    packed: DataFrame, encoding: Encoding, estimator: Estimator, tasks: int
) -> Model:
    """Train gradient-boosted trees on the output of ``pack_blocks``, using the params of ``estimator``.

    The first tree fits the labels mapped to -1 and 1. Each later tree fits the negative gradient of the log loss.
    """
    bin_counts = encoding.bin_counts
    n_bins = list(bin_counts.values())
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)

    def compute_histograms(
        structure: Split | None, with_squares: bool, block: Block
    ) -> np.ndarray:
        sign = 2.0 * block.label - 1
        targets = (
            sign
            if block.margins is None
            else 4 * sign / (1 + np.exp(2 * sign * block.margins))
        )
        squares = [block.weights * targets**2] if with_squares else []
        return make_histogram_builder(block, n_bins)(
            structure, block.weights, block.weights * targets, *squares
        )

    def update_margins(
        structure: Split | None, leaf_values: np.ndarray, block: Block
    ) -> Block:
        deltas = leaf_values.take(get_leaf_indices(block.bins, structure))
        return block._replace(
            margins=deltas if block.margins is None else block.margins + deltas
        )

    blocks = to_blocks(packed, bin_counts, tasks)
    cached_rdds = []
    roots = []
    try:
        for iteration, weight in enumerate(weights, 1):
            cached_rdds.append(blocks.persist(_CACHE))
            if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = _Tree(encoding)
            for levels_left in reversed(range(estimator.getMaxDepth())):
                tree.deepen(
                    aggregate_blocks(
                        blocks,
                        partial(compute_histograms, tree.root.shape, not levels_left),
                        stages=1,
                    )
                )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            roots.append(tree.root)
            leaf_values = weight * np.array([leaf.mean for leaf in tree.leaves])
            blocks = blocks.map(partial(update_margins, tree.root.shape, leaf_values))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _build_ensemble_model(
        packed.sparkSession,
        ml.GBTClassificationModel,
        estimator,
        encoding,
        roots,
        weights,
    )


def _pruned(node: _Node) -> _Node:
    """Prune the tree in place, collapsing splits whose two leaves predict the same class."""
    node.children = tuple(map(_pruned, node.children))
    if (
        not any(child.children for child in node.children)
        and len({child.mean > 0.5 for child in node.children}) == 1
    ):
        node.children = ()
    return node


def _build_node_rows(node: _Node, node_id: int, classifies: bool) -> list[tuple]:
    """Build the ``nodeData`` rows for a subtree, assigning IDs in pre-order starting at ``node_id``."""
    (weight, target_sum), sum_squares, scale = (
        node.sums[:2].tolist(),
        node.squares,
        2 if classifies else 1,
    )
    impurity = scale * (sum_squares / (weight or 1.0) - node.mean**2)
    prediction = float(node.mean > 0.5) if classifies else node.mean
    impurity_stats = (
        [weight - target_sum, target_sum]
        if classifies
        else [weight, target_sum, sum_squares]
    )
    fields = node_id, prediction, impurity, impurity_stats, round(weight)
    if not node.children:
        return [(*fields, -1.0, -1, -1, (-1, [], -1))]
    left = _build_node_rows(node.children[0], node_id + 1, classifies)
    right = _build_node_rows(node.children[1], node_id + 1 + len(left), classifies)
    threshold = BINNED_OFFSET + (node.split.value if node.split.ordered else 0) + 0.5
    return [
        (
            *fields,
            scale * node.gain,
            left[0][0],
            right[0][0],
            (node.slot, [threshold], -1),
        ),
        *left,
        *right,
    ]


def _build_ensemble_model(
    spark: SparkSession,
    kind: type[Model],
    estimator: Estimator,
    encoding: Encoding,
    roots: Sequence[_Node],
    weights: Sequence[float],
) -> Model:
    is_forest = kind is ml.RandomForestClassificationModel
    tree_type = (
        "classification.DecisionTreeClassification"
        if is_forest
        else "regression.DecisionTreeRegression"
    )
    header = {
        "class": f"org.apache.spark.ml.{tree_type}Model",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    tree_rows = [
        (
            tree_id,
            json.dumps(
                header
                | {"uid": f"tree_{tree_id}", "paramMap": {}, "defaultParamMap": {}}
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, root in enumerate(roots)
        for row in _build_node_rows(root, 0, is_forest)
    ]
    tables = {
        "treesMetadata": create_literal_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": create_literal_df(
            spark, node_rows, f"treeID int, nodeData struct<{_NODE_SCHEMA}>"
        ),
    }
    return build_spark_model(
        spark,
        kind,
        estimator,
        {"numFeatures": encoding.width, "numTrees": len(roots)},
        tables,
    )


def build_spark_model(
    spark: SparkSession,
    kind: type[Model],
    estimator: Estimator,
    sizes: dict[str, int],
    tables: dict[str, DataFrame],
) -> Model:
    """Write a model in MLlib's saved format and load it back, the only way to give PySpark nodes and weights."""
    model_path = new_shared_path(spark, "model")
    metadata = {
        "class": f"org.apache.spark.ml.classification.{kind.__name__}",
        "numClasses": 2,
        **sizes,
    }
    DefaultParamsWriter.saveMetadata(estimator, model_path, spark, metadata)
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{model_path}/{name}")
    return kind.load(model_path)
