"""Tests that histogram subtraction (counting only each split's smaller child) matches counting every leaf."""

from __future__ import annotations

import numpy as np
import pytest

from loanlab.operators import ensembles
from loanlab.operators.features import Encoding, FeatureSlot
from loanlab.operators.histograms import (
    Block,
    count_bootstrap_samples,
    make_histogram_builder,
)


@pytest.mark.parametrize("n_rows", [1, 6, 3000])
def test_histogram_subtraction_builds_same_trees_from_at_most_half_the_samples(n_rows):
    slots = [
        FeatureSlot("amount"),
        FeatureSlot("history"),
        FeatureSlot("area", "a"),
        FeatureSlot("area", "b"),
    ]
    encoding = Encoding(
        n_rows,
        {},
        {"area": None},
        slots,
        {},
        edges={"amount": range(31), "history": [0.5]},
    )
    bin_counts = list(encoding.bin_counts.values())
    rng = np.random.default_rng(1)
    blocks = [
        Block(
            0,
            label,
            rng.integers(bin_counts, size=(n_rows, 3)).T.astype(np.uint8),
            rng.poisson(1, (5, n_rows)),
        )
        for label in (0, 1)
    ]
    forest_trees, reference_trees = (
        [tree_cls(encoding) for _ in range(5)]
        for tree_cls in (ensembles._ForestTree, ensembles._Tree)
    )

    def get_label_moments(block: Block) -> list[list[int]]:
        return [[1], [block.label], [block.label]]

    for depth in range(5):
        requests = [(tree.root.shape, tree.wanted) for tree in forest_trees]
        histograms = sum(
            count_bootstrap_samples(block, bin_counts, requests)
            * get_label_moments(block)
            for block in blocks
        )
        assert histograms[:, 0, : bin_counts[0]].sum() <= sum(
            block.weights.sum() for block in blocks
        ) / (2 if depth else 1)
        for i, (tree, reference_tree) in enumerate(
            zip(forest_trees, reference_trees, strict=True)
        ):
            tree_histograms, histograms = np.split(histograms, [tree.wanted.sum()])
            tree.deepen(tree_histograms)
            shape = reference_tree.root.shape
            reference_tree.deepen(
                sum(
                    make_histogram_builder(block, bin_counts)(shape, block.weights[i])
                    * get_label_moments(block)
                    for block in blocks
                )
            )
            assert ensembles._build_node_rows(
                tree.root, 0, True
            ) == ensembles._build_node_rows(reference_tree.root, 0, True)
