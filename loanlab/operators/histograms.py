"""Pack weighted, binned rows into compact blocks and aggregate per-leaf histograms across the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanlab.frames import to_column_matrix
from loanlab.functions.digits import pack_bit_groups, unpack_bit_groups
from loanlab.workspace import ship_library

# Maximum number of bin combinations for features that share a joint histogram.
_JOINT_BINS = 256


class Block(NamedTuple):
    """The rows of one partition that share a ``label``.

    ``bins`` has shape (n_features, n_rows). ``margins`` holds each row's raw prediction from the boosted trees so far.
    """

    key: int
    label: int
    bins: np.ndarray
    weights: np.ndarray
    margins: np.ndarray | None = None


class Split(NamedTuple):
    """A split and its subtrees. Rows go right if ``bin > value`` when ``ordered``, or if ``bin == value`` otherwise.

    A child of None is a leaf.
    """

    feature: int
    value: int
    ordered: bool
    left: Split | None = None
    right: Split | None = None


def pack_blocks(df: DataFrame, bin_counts: dict[str, int]) -> DataFrame:
    """Pack the output of ``partition_weighted_rows`` into one row per block. ``label`` must be 0 or 1."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (matrices := [to_column_matrix(batch["row"]) for batch in batches]):
            return
        labels, keys, weights, *packed_bins = np.concatenate(matrices, axis=1)
        bins = np.stack(list(unpack_bit_groups(packed_bins, bin_counts).values()))
        for label in np.unique(labels):
            mask = labels == label
            payload = {
                "bins": bins.compress(mask, axis=1).tobytes(),
                "weights": weights[mask].astype(float).tobytes(),
            }
            header = {
                "key": int(keys[mask][0]),
                "label": int(label),
                "size": int(mask.sum()),
            }
            yield pa.RecordBatch.from_pylist([header | payload])

    ship_library(df.sparkSession)
    row = F.array(
        *(df[name].cast("long") for name in ("label", "place", "weight")),
        *pack_bit_groups(bin_counts),
    ).alias("row")
    return df.select(row).mapInArrow(
        pack_partition,
        "key bigint, label bigint, size bigint, bins binary, weights binary",
    )


def to_blocks(
    packed_df: DataFrame, bin_counts: dict[str, int], max_partitions: int
) -> RDD[Block]:
    """Deserialize the output of :func:`pack_blocks` into an RDD with at most ``max_partitions`` partitions."""
    bin_dtype = np.min_scalar_type(max(bin_counts.values()))

    def unpack_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(bin_counts), -1)
        return Block(row.key % 2**64, row.label, bins, np.frombuffer(row.weights))

    return packed_df.coalesce(max_partitions).rdd.map(unpack_block)


def count_leaves(tree: Split | None) -> int:
    """Return the number of leaves in the tree."""
    return 1 if tree is None else count_leaves(tree.left) + count_leaves(tree.right)


def get_leaf_indices(bins: np.ndarray, tree: Split | None) -> np.ndarray:
    """Return each row's leaf index, numbered left to right. ``bins`` has shape (n_features, n_rows)."""
    leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(count_leaves(tree)))
    stack = [(tree, np.ones(len(leaf_indices), bool))]
    while stack:
        split, node_mask = stack.pop()
        if split is not None:
            feature_bins = bins[split.feature]
            right_mask = node_mask & (
                feature_bins > split.value
                if split.ordered
                else feature_bins == split.value
            )
            leaf_indices += right_mask.view(np.uint8) * leaf_indices.dtype.type(
                count_leaves(split.left)
            )
            stack += [(split.left, node_mask ^ right_mask), (split.right, right_mask)]
    return leaf_indices.astype(np.intp)


def make_histogram_builder(
    block: Block, n_bins: Sequence[int]
) -> Callable[..., np.ndarray]:
    """Return a function that takes a tree and per-row measures for the block and sums them by leaf, measure and bin.

    The bins of all features are concatenated along the last axis.
    """
    stride, joint_bins = _compute_joint_bins(block.bins, n_bins)

    def build_histograms(tree: Split | None, *measures: np.ndarray) -> np.ndarray:
        n_leaves = count_leaves(tree)
        offsets = get_leaf_indices(block.bins, tree) * stride
        joint_hists = []
        for bins in joint_bins:
            cells = offsets + bins
            hists = [
                np.bincount(cells, measure, n_leaves * stride).reshape(n_leaves, -1)
                for measure in measures
            ]
            joint_hists.append(np.stack(hists, axis=1))
        return _marginalize_histograms(joint_hists, n_bins)

    return build_histograms


def count_bootstrap_samples(
    block: Block,
    n_bins: Sequence[int],
    tree_specs: Sequence[tuple[Split | None, np.ndarray]],
) -> np.ndarray:
    """Count bootstrap samples by leaf and bin, for a block whose ``weights`` have shape (n_trees, n_rows).

    Each tree is paired with a mask selecting the leaves to count. The leaves of all trees are concatenated.
    """
    stride, joint_bins = _compute_joint_bins(block.bins, n_bins)
    bounds = list(
        accumulate(
            (int(leaf_mask.sum()) * stride for _, leaf_mask in tree_specs), initial=0
        )
    )
    joint_hists = np.empty((len(joint_bins), bounds[-1]))
    for (tree, leaf_mask), weights, (start, end) in zip(
        tree_specs, block.weights, pairwise(bounds), strict=True
    ):
        if tree is None and leaf_mask.all():
            cells, weights = joint_bins, weights.astype(float)
        else:
            leaf_indices = get_leaf_indices(block.bins, tree)
            row_idx = np.flatnonzero(leaf_mask.take(leaf_indices) & (weights > 0))
            offsets = ((np.cumsum(leaf_mask) - 1) * stride).take(
                leaf_indices.take(row_idx)
            )
            cells = (offsets + bins.take(row_idx) for bins in joint_bins)
            weights = weights.take(row_idx).astype(float)
        for hist, group_cells in zip(joint_hists, cells, strict=True):
            hist[start:end] = np.bincount(group_cells, weights, end - start)
    return _marginalize_histograms(
        [hist.reshape(-1, 1, stride) for hist in joint_hists], n_bins
    )


def aggregate_blocks(
    blocks: RDD[Block], map_func: Callable[[Block], np.ndarray], stages: int
) -> np.ndarray:
    """Sum the results of ``map_func`` over all blocks. With ``stages=2``, only a few partial sums reach the driver."""
    return blocks.map(map_func).treeReduce(np.add, stages)


def _compute_joint_bins(
    bins: np.ndarray, n_bins: Sequence[int]
) -> tuple[int, list[np.ndarray]]:
    """Return the largest joint bin count of any feature group, and each row's joint bin index per group."""
    groups = _group_features(n_bins)
    max_joint_bins = max(
        math.prod(n_bins[feature] for feature in group) for group in groups
    )
    joint_bins = []
    for first, *rest in groups:
        joint_idx = bins[first].astype(np.min_scalar_type(max_joint_bins))
        for feature in rest:
            joint_idx = joint_idx * n_bins[feature] + bins[feature]
        joint_bins.append(joint_idx)
    return max_joint_bins, joint_bins


def _marginalize_histograms(
    joint_hists: Sequence[np.ndarray], n_bins: Sequence[int]
) -> np.ndarray:
    """Marginalize each group's joint histogram into per-feature histograms indexed by leaf, measure and bin."""
    marginals = {}
    for group, hist in zip(_group_features(n_bins), joint_hists, strict=True):
        shape = [n_bins[feature] for feature in group]
        hist = hist[:, :, : math.prod(shape)].reshape(*hist.shape[:2], *shape)
        for axis, feature in enumerate(group, 2):
            marginals[feature] = np.einsum(hist, range(hist.ndim), [0, 1, axis])
    return np.concatenate(
        [marginals[feature] for feature in range(len(n_bins))], axis=2
    )


def _group_features(n_bins: Sequence[int]) -> list[list[int]]:
    """Group features so that each group's joint histogram can be built in a single pass over the rows."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(n_bins)), key=n_bins.__getitem__, reverse=True):
        for group in groups:
            # Count constant features as two bins: each still takes an axis, and NumPy limits array dimensions.
            if (
                math.prod(max(n_bins[member], 2) for member in [*group, feature])
                <= _JOINT_BINS
            ):
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups
