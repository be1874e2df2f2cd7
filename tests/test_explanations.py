"""Tests that model explanations are consistent with the fitted models."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from loanlab.operators import permutation, shapley, trees
from loanlab.operators.training import TREE_MODELS, train
from loanlab.plans import explanation
from loanlab.plans.encoding import model_ready_features
from loanlab.plans.modelling import train_on_history
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, FEED, read_table
from tests.support import FAST_SETTINGS, append_parquet_file, pairwise_auc


@pytest.fixture(scope="module")
def fitted_rows(spark, data_dir) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Return feature slot statistics by name, plus the scaled vectors and labels of the labelled training rows."""
    store = Results(spark)
    model_ready_features(spark, data_dir, output_dir=store.folder)
    slots = store.read("slots").orderBy("slot").toPandas().set_index("feature")
    train_pdf = store.read("train_features").dropna().toPandas()
    return (
        slots,
        pd.DataFrame(train_pdf.features.tolist(), columns=slots.index),
        train_pdf.label.to_numpy(),
    )


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def mean_log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def get_scores_by_loan(predictions_pdf: pd.DataFrame) -> pd.Series:
    return predictions_pdf.groupby("loan_id").score.first()


def test_tree_rules_reproduce_node_counts_on_training_data(
    spark, data_dir, saved, predictions, fitted_rows
):
    slots, vectors, labels = fitted_rows
    unscaled = (vectors * slots["std"]).round(9)
    nodes = (
        explanation.decision_tree_rules(spark, data_dir, settings=saved)
        .orderBy("node_id")
        .collect()
    )

    node_masks = {1: np.ones(len(labels), dtype=bool)}
    for node in nodes:
        mask = node_masks.pop(node.node_id)
        assert (node.n_rows, node.n_approved) == (mask.sum(), labels[mask].sum())
        assert node.prediction == (labels[mask].mean() > 0.5)
        if node.feature:
            left_mask = (unscaled[node.feature] <= node.threshold).to_numpy()
            node_masks |= {
                2 * node.node_id: mask & left_mask,
                2 * node.node_id + 1: mask & ~left_mask,
            }
    assert not node_masks
    assert nodes[0].feature == "credit_history"
    leaf_approval_rates = {
        node.n_approved / node.n_rows for node in nodes if node.feature is None
    }
    assert set(predictions["decision_tree"].score) <= leaf_approval_rates


def test_importances_are_ranked_and_use_feature_names(
    spark, data_dir, saved, fitted_rows
):
    slots, _, _ = fitted_rows
    importances = (
        explanation.tree_feature_importance(spark, data_dir, settings=saved)
        .toPandas()
        .sort_values("rank")
    )

    assert set(importances.model) == {"decision_tree", "random_forest", "boosted_trees"}
    for _, top_features in importances.groupby("model"):
        assert list(top_features["rank"]) == list(range(1, 16))
        assert top_features.feature.is_unique and set(top_features.feature) <= set(
            slots.index
        )
        assert (
            top_features.importance.is_monotonic_decreasing
            and 0.95 < top_features.importance.sum() < 1 + 1e-9
        )
        assert {"credit_history", "income_loan_ratio"} <= set(top_features.feature[:3])


def test_importances_equal_mean_normalized_gain_across_trees(spark, data_dir, saved):
    trained, _ = train_on_history(spark, data_dir, saved, *TREE_MODELS)
    feature_names = [slot.name for slot in trained.encoding.slots]
    importances = explanation.tree_feature_importance(
        spark, data_dir, settings=saved
    ).toPandas()

    def compute_normalized_gains(root: trees.TreeNode) -> np.ndarray:
        """Return each feature slot's fraction of the tree's total split gain.

        With two classes, Gini gain and variance reduction are both proportional to the between-child variance.
        """
        gains = np.zeros(len(feature_names))
        for node in root.splits():
            gains[node.slot] += sum(
                child.cover * (child.output - node.output) ** 2
                for child in node.children
            )
        return gains / gains.sum()

    for model, top_features in importances.groupby("model"):
        non_leaf_roots = [
            root
            for root in trees.extract_trees(spark, trained.fits[model].classifier)
            if root.children
        ]
        expected = pd.Series(
            np.mean(
                [compute_normalized_gains(root) for root in non_leaf_roots], axis=0
            ),
            feature_names,
        )
        np.testing.assert_allclose(
            top_features.importance, expected[top_features.feature], atol=1e-9
        )


def test_logistic_loss_matches_newtons_method(spark, data_dir, saved, fitted_rows):
    slots, vectors, labels = fitted_rows
    weights = (
        explanation.logistic_coefficients(spark, data_dir, settings=saved)
        .orderBy("slot")
        .toPandas()
    )
    design = np.column_stack([np.ones(len(labels)), vectors])

    newton_weights = np.zeros(design.shape[1])
    for _ in range(12):
        probabilities = sigmoid(design @ newton_weights)
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        newton_weights += np.linalg.lstsq(
            hessian, design.T @ (labels - probabilities), rcond=1e-12
        )[0]

    assert list(weights.feature) == ["intercept", *slots.index]
    np.testing.assert_allclose(
        weights.train_loss, mean_log_loss(labels, sigmoid(design @ weights.weight))
    )
    assert weights.train_loss[0] == pytest.approx(
        mean_log_loss(labels, sigmoid(design @ newton_weights)), abs=0.002
    )


@pytest.mark.parametrize("first_approved", [0, 20, 40])
def test_coefficients_are_finite_with_low_loss_on_separable_data(
    spark, tmp_path, first_approved
):
    rows = [
        {
            "loan_id": i,
            "loan_amount_term": 300 + i,
            "loan_status": "Y" if i >= first_approved else "N",
        }
        for i in range(40)
    ]
    weights = explanation.logistic_coefficients(
        spark, append_parquet_file(tmp_path, APPLICATIONS, rows)
    ).toPandas()
    assert np.isfinite(weights.weight).all() and (weights.train_loss < 0.002).all()


def test_linear_contributions_sum_to_prediction(spark, data_dir, saved, predictions):
    contributions = explanation.linear_contributions(
        spark, data_dir, settings=saved
    ).toPandas()
    by_loan = contributions.groupby("loan_id")

    assert set(by_loan.feature.nunique()) == set(by_loan.size()) == {11}
    assert contributions.base.nunique() == 1
    np.testing.assert_allclose(
        by_loan.base.first() + by_loan.contribution.sum(),
        by_loan.log_odds.first(),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        sigmoid(by_loan.log_odds.first()),
        get_scores_by_loan(predictions["logistic_regression"]),
    )
    assert contributions.groupby("feature").contribution.mean().abs().max() < 0.05


def test_loss_curve_ends_at_full_model_loss(
    spark, data_dir, saved, predictions, fitted_rows
):
    curve = (
        explanation.boosting_rounds_curve(spark, data_dir, settings=saved)
        .orderBy("rounds")
        .collect()
    )
    labelled_pdf = predictions["boosted_trees"].dropna()
    first, last = curve[0], curve[-1]

    assert [point.rounds for point in curve] == list(range(1, 21))
    assert (last.n_train, last.n_test) == (len(fitted_rows[2]), len(labelled_pdf))
    assert last.test_loss == pytest.approx(
        mean_log_loss(labelled_pdf.label, labelled_pdf.score)
    )
    assert 0.35 < last.train_loss < min(
        first.train_loss, 0.5
    ) and 0.35 < last.test_loss < min(first.test_loss, 0.5)
    assert [point for point in curve if point.is_best] == [
        min(curve, key=lambda point: point.test_loss)
    ]


def test_shapley_values_sum_to_prediction(spark, data_dir, saved, predictions):
    shapley_values = explanation.tree_shapley_values(
        spark, data_dir, settings=saved
    ).toPandas()
    for model, to_probability in (
        ("random_forest", np.asarray),
        ("boosted_trees", sigmoid),
    ):
        by_loan = shapley_values[shapley_values.model == model].groupby("loan_id")
        assert set(by_loan.size()) == {11}
        np.testing.assert_allclose(
            by_loan.base.first() + by_loan.contribution.sum(),
            by_loan.output.first(),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            to_probability(by_loan.output.first()),
            get_scores_by_loan(predictions[model]),
        )

    importances = (
        explanation.shapley_importance(spark, data_dir, settings=saved)
        .orderBy("model", "feature")
        .toPandas()
    )
    expected = (
        shapley_values.contribution.abs()
        .groupby([shapley_values.model, shapley_values.feature])
        .mean()
    )
    np.testing.assert_allclose(importances.importance, expected)
    assert list(importances["rank"]) == list(
        expected.groupby("model").rank(ascending=False)
    )


@pytest.mark.parametrize("model", ["random_forest", "boosted_trees"])
def test_shapley_values_match_mean_over_all_permutations(spark, small_dir, model):
    numeric = ("credit_history", "income_loan_ratio", "loan_amount")
    categorical = ("property_area", "dependents")
    features = numeric + categorical
    settings = replace(
        FAST_SETTINGS,
        models=(model,),
        tree_depth=5,
        number_features=numeric,
        category_features=categorical,
    )
    applications_df = read_table(spark, small_dir, APPLICATIONS)
    trained = train(applications_df, settings)
    encoder, classifier = trained.fits[model]
    slots = encoder.encoding.slots
    roots = trees.extract_trees(spark, classifier)
    loans_df = applications_df.distinct().orderBy("loan_id").limit(12)

    def compute_expectation(
        node: trees.TreeNode, vector: list[float], coalition: frozenset
    ) -> float:
        if not node.children:
            return node.output
        if slots[node.slot].feature in coalition:
            return compute_expectation(
                node.children[vector[node.slot] > node.threshold], vector, coalition
            )
        return sum(
            child.cover / node.cover * compute_expectation(child, vector, coalition)
            for child in node.children
        )

    expected = Counter()
    coalitions = [
        frozenset(subset)
        for size in range(6)
        for subset in itertools.combinations(features, size)
    ]
    for loan in encoder.encode(loans_df).collect():
        payoffs = {
            coalition: sum(
                compute_expectation(root, loan.features, coalition) for root in roots
            )
            for coalition in coalitions
        }
        for order in itertools.permutations(features):
            for i, feature in enumerate(order):
                marginal_contribution = (
                    payoffs[frozenset(order[: i + 1])] - payoffs[frozenset(order[:i])]
                )
                expected[
                    loan.loan_id, feature
                ] += marginal_contribution / math.factorial(len(features))

    actual = {
        (row.loan_id, row.feature): row.contribution
        for row in shapley.compute_shapley_values(trained, loans_df).collect()
    }
    assert actual == pytest.approx(dict(expected), abs=1e-12)


def test_reports_top_reasons_for_every_predicted_rejection(spark, data_dir, saved):
    reasons = (
        explanation.rejection_reasons(spark, data_dir, settings=saved)
        .orderBy("event_id", "rank")
        .toPandas()
    )

    trained, _ = train_on_history(spark, data_dir, saved, "boosted_trees")
    events_df = (
        read_table(spark, data_dir, FEED)
        .distinct()
        .drop("loan_id")
        .withColumnRenamed("event_id", "loan_id")
    )
    rejected_scores = get_scores_by_loan(
        trained.score(events_df, ["loan_id"]).where("prediction = 0").toPandas()
    )
    negative_values = (
        shapley.compute_shapley_values(trained, events_df)
        .where("contribution < 0")
        .toPandas()
    )
    candidate_reasons = negative_values[
        negative_values.loan_id.isin(rejected_scores.index)
    ].sort_values(["loan_id", "contribution", "feature"])

    assert list(reasons.feature) == list(
        candidate_reasons.groupby("loan_id").head(3).feature
    )
    assert list(reasons["rank"]) == list(reasons.groupby("event_id").cumcount() + 1)
    np.testing.assert_allclose(
        reasons.groupby("event_id").score.first(), rejected_scores
    )


def test_permutation_importance_identifies_predictive_columns(
    spark, data_dir, saved, predictions
):
    importances = explanation.permutation_importance(
        spark, data_dir, settings=saved
    ).collect()
    by_column = {row.column_name: row for row in importances}
    labelled_pdf = predictions["boosted_trees"].dropna()

    assert len(by_column) == 11
    for result in by_column.values():
        assert (result.n_test, result.base_auc) == pytest.approx(
            (len(labelled_pdf), pairwise_auc(labelled_pdf.label, labelled_pdf.score))
        )
    assert (
        by_column["credit_history"].importance > 0.05
        and by_column["loan_amount"].importance > 0.05
    )
    assert abs(by_column["gender"].importance) < 0.01


def test_donor_rows_form_global_permutation(spark):
    paired_df = permutation.with_donors(spark.range(20_000, numPartitions=8), seed=42)
    pairs = paired_df.selectExpr("id", "donor.id AS donor").toPandas()
    assert sorted(pairs.id) == sorted(pairs.donor) == list(range(20_000))
    assert abs(pairs.id.corr(pairs.donor)) < 0.03


def test_permutation_importance_is_independent_of_partitioning(spark, small_dir, saved):
    trained, test_df = train_on_history(spark, small_dir, saved, "boosted_trees")
    result_1, result_4, result_8 = (
        permutation.importance(trained, test_df.repartition(n), seed=42).collect()
        for n in (1, 4, 8)
    )
    assert sorted(result_1) == sorted(result_4) == sorted(result_8)
