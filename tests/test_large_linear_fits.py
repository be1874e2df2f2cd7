"""Linear models fitted on packed rows of a large table match MLlib's coefficients."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import classification as ml
from pyspark.sql import DataFrame

from loanlab.operators import margins, metrics, roc, runs, training
from loanlab.operators.training import TrainedModels, train
from loanlab.settings import Settings
from loanlab.sources.results import Results

LINEAR_SETTINGS = Settings(
    models=("logistic_regression", "linear_svm"),
    number_features=("loan_amount", "loan_amount_term", "credit_history"),
    category_features=("property_area",),
    svm_iterations=20,
)
FEW_ITERATIONS_SETTINGS = replace(
    LINEAR_SETTINGS, logistic_iterations=3, svm_iterations=3
)


@pytest.fixture
def loans(spark) -> DataFrame:
    # Synthetic applications. Duplicates of one application make up 10% of the rows, and the loan term is constant.
    applications_df = (
        spark.range(90_000)
        .selectExpr("greatest(id, 9000) AS loan_id")
        .selectExpr(
            "loan_id",
            "pmod(hash(loan_id, 1), 50000) / 1000 AS loan_amount",
            "360D AS loan_amount_term",
            "double(pmod(hash(loan_id, 2), 5) > 0) AS credit_history",
            "array('Rural', 'Urban', 'Semiurban', '', NULL)[pmod(hash(loan_id, 3), 5)] AS property_area",
        )
    )
    approval_pct = (
        "55 - loan_amount + 25 * credit_history + if(property_area <=> 'Urban', 18, 0)"
    )
    return applications_df.selectExpr(
        "*",
        f"if(pmod(hash(loan_id, 4), 100) < {approval_pct}, 'Y', 'N') AS loan_status",
    )


@pytest.fixture
def train_as_large(monkeypatch):
    def fail_on_mllib_fit(*_):
        raise AssertionError("MLlib was given the rows of a large table")

    def train_packed(df: DataFrame, settings: Settings) -> TrainedModels:
        monkeypatch.setattr(training, "MLLIB_LINEAR_ROWS", 0)
        for estimator in (ml.LogisticRegression, ml.LinearSVC):
            monkeypatch.setattr(estimator, "_fit", fail_on_mllib_fit)
        return train(df, settings)

    return train_packed


def weights(trained: TrainedModels) -> np.ndarray:
    return np.array(
        [[*model.coefficients, model.intercept] for _, model in trained.fits.values()]
    )


@pytest.mark.parametrize(
    "settings",
    [
        LINEAR_SETTINGS,
        replace(
            FEW_ITERATIONS_SETTINGS,
            number_features=("loan_amount",),
            category_features=(),
        ),
    ],
    ids=["mixed features", "no shared feature"],
)
def test_packed_fits_match_mllib_weights(loans, train_as_large, settings):
    expected = weights(train(loans, settings))
    np.testing.assert_allclose(
        weights(train_as_large(loans, settings)), expected, atol=1e-8
    )


def test_packed_fits_match_mllib_roc_curves_on_low_cardinality_features(
    loans, train_as_large
):
    def get_roc_points(trained: TrainedModels) -> np.ndarray:
        curves = roc.compute_curve(trained.cases(loans), ["model"]).toPandas()
        return curves.sort_values(["model", "tp", "fp"])[
            ["threshold", "tp", "fp"]
        ].to_numpy()

    settings = replace(FEW_ITERATIONS_SETTINGS, number_features=("credit_history",))
    expected = get_roc_points(train(loans, settings))
    np.testing.assert_allclose(
        get_roc_points(train_as_large(loans, settings)), expected, atol=1e-8
    )


def test_packed_fits_are_unchanged_by_save_load_and_repartitioning(
    spark, loans, train_as_large, tmp_path
):
    trained = train_as_large(loans, FEW_ITERATIONS_SETTINGS)
    store = Results(spark, str(tmp_path))
    for name in FEW_ITERATIONS_SETTINGS.models:
        store.save_model(name, trained.pipeline(name))
    loaded = TrainedModels.from_pipelines(
        *map(store.load_model, FEW_ITERATIONS_SETTINGS.models)
    )
    repartitioned = training.TrainingSet(
        loans.repartition(3), trained.fits["linear_svm"].encoder
    )
    refitted = TrainedModels(
        {
            name: repartitioned.fit(name, FEW_ITERATIONS_SETTINGS)
            for name in FEW_ITERATIONS_SETTINGS.models
        }
    )
    np.testing.assert_array_equal(weights(loaded), weights(trained))
    np.testing.assert_array_equal(weights(refitted), weights(trained))


@pytest.mark.parametrize(("status", "cell"), [("Y", "tp"), ("N", "tn")])
def test_packed_fits_on_single_class_predict_that_class(
    loans, train_as_large, status, cell
):
    df = loans.drop("loan_status").selectExpr("*", f"'{status}' AS loan_status")
    counts_df = metrics.compute_confusion_counts(
        train_as_large(df, FEW_ITERATIONS_SETTINGS).cases(df), ["model"]
    )
    assert [row[cell] for row in counts_df.collect()] == [loans.count()] * len(
        FEW_ITERATIONS_SETTINGS.models
    )


def test_hinge_active_set_matches_full_loss_and_gradient(
    loans, train_as_large, monkeypatch
):
    monkeypatch.setattr(margins, "_LEAST_TASK_ROWS", 22_500)
    encoder, model = train_as_large(
        loans, replace(FEW_ITERATIONS_SETTINGS, models=("linear_svm",))
    ).fits["linear_svm"]
    coefficients = np.array([*model.coefficients, model.intercept])
    encoding = encoder.encoding
    packed_df = training.TrainingSet(loans, encoder).rows.repartition(4)
    anchors = set()
    with margins.cached(packed_df, encoding) as cached_rows, closing(
        margins._HingeLossAggregator(cached_rows.blocks, encoding)
    ) as aggregator:
        blocks = cached_rows.blocks.collect()
        for offset in [*np.arange(12) * 0.001, 0.5, 0.0105]:
            expected = sum(
                runs.compute_loss_and_gradient(
                    runs.hinge_loss, coefficients + offset, block
                )
                for block in blocks
            )
            np.testing.assert_allclose(
                aggregator(coefficients + offset), expected, rtol=1e-12, atol=1e-8
            )
            anchors.add(None if aggregator.anchor is None else aggregator.anchor[0])
        assert (
            0
            < sum(
                active_block.weights.sum()
                for _, active_block in aggregator.held[-1].collect()
            )
            < encoding.n_rows / 3
        )
    assert len(anchors) > 2


def test_active_set_includes_all_rows_that_can_cross_hinge():
    # Each row has a numeric value, and each run has a common, rare or unknown category.
    values = np.linspace(-4, 9, 600)
    means = np.array([2.0, 1.5, 0.1])
    anchor = np.array([0.5, -0.2, 0.1, 0.3])
    run_arrays = (
        np.array([200, 200, 200]),
        np.array([[1, 2, 0]]),
        np.array([[2.0, 9.0, 0.0]]),
    )
    values = values.reshape(-1, 3).T.ravel()
    block = runs.RunLengthBlock(
        1, *run_arrays, [0], values[None], np.ones(600, np.uint8)
    )
    vectors = np.column_stack(
        [values, np.repeat([[2.0, 0], [0, 9.0], [0, 0]], 200, axis=0), np.ones(600)]
    )
    can_cross = np.abs(vectors @ anchor - 1) <= 0.1 * np.linalg.norm(
        vectors - [*means, 0], axis=1
    )

    _, active_block = runs.divide_at_hinge(anchor, 0.1, means, 1, block)
    assert set(values[can_cross]) <= set(active_block.row_values[0]) < set(values)

    distant_anchor = anchor - [0, 0, 0, 50]
    hinge_split = runs.divide_at_hinge(distant_anchor, 0.1, means, 1, block)
    assert len(hinge_split[1].weights) == 0
    expected = runs.compute_loss_and_gradient(
        runs.hinge_loss, distant_anchor + 0.01, block
    )
    np.testing.assert_allclose(
        runs.hinge_sums_near(distant_anchor, distant_anchor + 0.01, hinge_split),
        expected,
        rtol=1e-12,
    )


def test_both_linear_models_share_one_cache_and_release_it(
    spark, loans, train_as_large, monkeypatch
):
    original_cached = margins.cached
    cache_calls = []
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        margins,
        "cached",
        lambda *args: cache_calls.append(args) or original_cached(*args),
    )
    assert list(train_as_large(loans, LINEAR_SETTINGS).fits) == list(
        LINEAR_SETTINGS.models
    )
    assert len(cache_calls) == 1
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids
