"""Exact Shapley values for tree ensembles, treating the one-hot slots of each categorical column as one feature.

Uses the value function of path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): when a feature is excluded, the row
follows both branches of a split, weighted by training cover. For a single leaf this function is a product over the
features, whose Shapley values are polynomial integrals (Owen, 1972) that low-order Gaussian quadrature gives exactly.
They depend only on which features fail the split conditions on the leaf's path, so each leaf is a small lookup table.
Tables are summed per subtree first, so a row needs a few lookups per tree rather than one per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.concurrency import get_compute_partition_count, map_concurrently
from loanlab.frames import union_all
from loanlab.functions.literals import array_literal
from loanlab.operators.features import BINNED_OFFSET, PREPARED, Encoding
from loanlab.operators.training import TREE_MODELS, TrainedModels
from loanlab.operators.trees import TreeNode, extract_trees

_LOG_ODDS = "log_odds"
_PROBABILITY = "probability"

# A subtree's leaves share a lookup table of up to 2 ** _TABLE_BITS entries, rebuilt every _ROWS_PER_TABLE rows.
_TABLE_BITS = 10
_ROWS_PER_TABLE = 120_000


def compute_shapley_values(trained: TrainedModels, loans_df: DataFrame) -> DataFrame:
    """Return the ``contribution`` of each ``feature`` to the ``output``, per tree ``model`` and ``loan_id``.

    ``base`` is the mean training output, and ``base`` plus a loan's contributions equals ``output``. ``unit`` is
    the scale on which the model's trees are additive: log-odds for boosting, otherwise probability.
    """
    return (
        _explain_rows(trained, loans_df, ["loan_id"])
        .select("*", F.posexplode("parts").alias("place", "contribution"))
        .withColumn(
            "feature",
            F.get(array_literal(trained.encoding.features, "string"), "place"),
        )
        .select("model", "loan_id", "feature", "contribution", "base", "output", "unit")
    )


def importance(trained: TrainedModels, loans_df: DataFrame) -> DataFrame:
    """Rank each tree model's features by mean absolute contribution, and report the min and max contributions."""
    rank_window = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")

    def summarize_feature(index: int, feature: str) -> Column:
        contribution = F.col("parts")[index]
        min_max = F.min(contribution).alias("lowest"), F.max(contribution).alias(
            "highest"
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.avg(F.abs(contribution)).alias("importance"),
            *min_max,
        )

    summaries = F.array(
        *(
            summarize_feature(*indexed_feature)
            for indexed_feature in enumerate(trained.encoding.features)
        )
    )
    return (
        _explain_rows(trained, loans_df, ["loan_id"])
        .groupBy("model", "unit")
        .agg(summaries.alias("summaries"))
        .select("model", "unit", F.inline("summaries"))
        .withColumn("rank", F.row_number().over(rank_window))
        .select("model", "rank", "feature", "importance", "lowest", "highest", "unit")
    )


def get_rejection_reasons(
    trained: TrainedModels, rows: DataFrame, keep_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``score`` and the ``top_n`` most negative contributions, ranked, for each row a tree model rejects."""

    def explain_rejections(name: str) -> DataFrame:
        single_model = TrainedModels({name: trained.fits[name]})
        scored_df = single_model.score(
            rows, list(dict.fromkeys([*keep_cols, *trained.encoding.inputs]))
        )
        return _explain_rows(
            single_model,
            scored_df.filter(F.col("prediction") == 0),
            [*keep_cols, "score"],
        )

    sorted_contributions = F.sort_array(F.arrays_zip("parts", "names"))
    return (
        union_all(
            explain_rejections(name) for name in trained.fits if name in TREE_MODELS
        )
        .withColumn("names", array_literal(trained.encoding.features, "string"))
        .select(
            "model",
            *keep_cols,
            "score",
            F.posexplode(F.slice(sorted_contributions, 1, top_n)).alias(
                "place", "reason"
            ),
        )
        .filter(F.col("reason.parts") < 0)
        .select(
            "model",
            *keep_cols,
            "score",
            (F.col("place") + 1).alias("rank"),
            F.col("reason.names").alias("feature"),
            F.col("reason.parts").alias("contribution"),
        )
    )


def _explain_rows(
    trained: TrainedModels, rows: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``unit``, ``base``, ``output`` and ``parts`` (contributions in feature order) per tree model and row.

    ``keep_cols`` are the columns that identify a row.
    """
    spark = rows.sparkSession
    features = trained.encoding.features
    feature_array = F.array(
        *(F.col(PREPARED + feature).cast("double") for feature in features)
    )
    model_names = [name for name in trained.fits if name in TREE_MODELS]
    (encoder,) = {trained.fits[name].encoder for name in model_names}

    def build_explanation(name: str) -> Column:
        trees = extract_trees(spark, trained.fits[name].classifier)
        base_value = sum(
            leaf.output * leaf.cover / root.cover
            for root in trees
            if root.cover
            for leaf in root.leaves()
        )
        return F.struct(
            F.lit(name).alias("model"),
            F.lit(_LOG_ODDS if name == "boosted_trees" else _PROBABILITY).alias("unit"),
            F.lit(float(base_value)).alias("base"),
            _build_explainer_udf(trees, encoder.encoding)(feature_array).alias("parts"),
        )

    explanations = F.array(*map_concurrently(spark, build_explanation, model_names))
    output = sum(
        (F.col("parts")[index] for index in range(len(features))), F.col("base")
    )
    prepared_df = encoder.prepare(
        rows.repartition(get_compute_partition_count(spark), *keep_cols)
    )
    return prepared_df.select(*keep_cols, F.inline(explanations)).withColumn(
        "output", output
    )


def _build_explainer_udf(
    trees: Sequence[TreeNode], encoding: Encoding
) -> Callable[[Column], Column]:
    """Build an Arrow UDF mapping prepared features to contributions. It is self-contained: workers need only NumPy."""
    feature_slots = list(encoding.places.values())
    n_features = len(encoding.features)
    n_numeric = len(encoding.numbers)
    bin_type = np.min_scalar_type(max(encoding.bin_counts.values()))
    mask_type = np.uint16 if n_features <= 16 else np.intp

    def serialize_node(node: TreeNode) -> tuple:
        """Convert a node to (cover, output, distinct splits in its subtree with its own first, children).

        A split is a (feature, value) pair. Rows go right if a numeric bin exceeds the value or a category index
        equals it.
        """
        if not node.children:
            return node.cover, node.output, [], []
        feature = next(
            index for index, slots in enumerate(feature_slots) if node.slot in slots
        )
        split_value = (
            math.floor(node.threshold - BINNED_OFFSET)
            if feature < n_numeric
            else feature_slots[feature].index(node.slot)
        )
        left, right = map(serialize_node, node.children)
        return (
            node.cover,
            node.output,
            list(dict.fromkeys([(feature, split_value), *left[2], *right[2]])),
            [left, right],
        )

    forest = [serialize_node(root) for root in trees if root.children]
    gauss_points, gauss_weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)

    def build_leaf_table(cover_fractions: np.ndarray) -> np.ndarray:
        """Return the Shapley values of a leaf with output 1, indexed by path feature and feature mismatch bitmask."""
        mismatch_bits = (
            np.arange(2 ** len(cover_fractions))
            >> np.arange(len(cover_fractions))[:, None]
            & 1
        )
        gains = 1 - mismatch_bits - cover_fractions[:, None]
        factors = (
            cover_fractions[:, None] + (gauss_points[:, None, None] + 1) / 2 * gains
        )
        return gains * np.tensordot(
            gauss_weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
        )

    def traverse(
        node: tuple,
        cover_fractions: dict[int, float],
        mismatch_masks: np.ndarray,
        evaluate_split: Callable,
        max_bits: int,
    ) -> Iterator:
        """Yield the leaves, or the topmost nodes whose table index fits in ``max_bits``, with their path state.

        ``cover_fractions`` maps each feature on the path to the fraction of training rows that pass its splits.
        ``mismatch_masks`` flags, per row, the features that fail a split on the path.
        """
        cover, _, splits, children = node
        if not children or len(cover_fractions) + len(splits) <= max_bits:
            yield node, cover_fractions, mismatch_masks
            return
        feature, split_value = splits[0]
        bit = mask_type(1 << [*cover_fractions, feature].index(feature))
        goes_right = evaluate_split((feature, split_value)) * bit
        for child, child_mismatches in zip(
            children, (goes_right, goes_right ^ bit), strict=True
        ):
            child_fractions = cover_fractions | {
                feature: cover_fractions.get(feature, 1.0) * child[0] / cover
            }
            yield from traverse(
                child,
                child_fractions,
                mismatch_masks | child_mismatches,
                evaluate_split,
                max_bits,
            )

    def build_subtree_table(
        node: tuple, cover_fractions: dict[int, float]
    ) -> dict[int, np.ndarray]:
        """Sum a subtree's leaf tables per feature, indexed by ancestor mismatches (high bits) and split outcomes."""
        splits, table = node[2], {}
        table_indices = np.arange(2 ** (len(cover_fractions) + len(splits)))
        split_outcomes = {
            split: table_indices >> bit & 1 for bit, split in enumerate(splits)
        }
        for leaf, path_fractions, mismatch_masks in traverse(
            node, cover_fractions, table_indices >> len(splits), split_outcomes.get, 0
        ):
            for feature, values in zip(
                path_fractions,
                leaf[1] * build_leaf_table(np.array([*path_fractions.values()])),
                strict=True,
            ):
                table[feature] = table.get(feature, 0.0) + values.take(mismatch_masks)
        return table

    def explain_batch(rows: pa.Array) -> pa.Array:
        columns = (
            rows.flatten()
            .to_numpy()
            .reshape(len(rows), n_features)
            .T.astype(bin_type, order="C")
        )
        contributions = np.zeros(columns.shape)

        def evaluate_split(split: tuple[int, int]) -> np.ndarray:
            feature, split_value = split
            return (
                columns[feature] > split_value
                if feature < n_numeric
                else columns[feature] == split_value
            )

        for root in forest:
            for node, cover_fractions, mismatch_masks in traverse(
                root, {}, np.zeros(len(rows), mask_type), evaluate_split, _TABLE_BITS
            ):
                table_indices = mismatch_masks << len(node[2])
                for bit, split in enumerate(node[2]):
                    table_indices |= evaluate_split(split) * mask_type(1 << bit)
                table_indices = table_indices.astype(np.intp)
                for feature, values in build_subtree_table(
                    node, cover_fractions
                ).items():
                    contributions[feature] += values.take(table_indices)
        return pa.ListArray.from_arrays(
            np.arange(0, contributions.size + 1, n_features, dtype=np.int32),
            contributions.T.ravel(),
        )

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_TABLE:
                yield explain_batch(pa.concat_arrays(buffer))
                buffer = []
        if buffer:
            yield explain_batch(pa.concat_arrays(buffer))

    return F.arrow_udf(explain, "array<double>")
