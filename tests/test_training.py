"""Tests for training the classifiers and evaluating them on held-out applications."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loanlab.errors import TrainingError
from loanlab.functions.loans import is_labelled, label
from loanlab.operators import shapley, training
from loanlab.operators.training import FittedModel, TrainedModels, classifier, train
from loanlab.plans import explanation, modelling
from loanlab.plans.full_run import full_training_run
from loanlab.plans.serving import score_new_applications
from loanlab.plans.splitting import read_split, with_folds
from loanlab.settings import MODEL_NAMES, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table
from tests.support import (
    FAST_SETTINGS,
    assert_same_rows,
    get_split_bucket,
    filter_decided,
    append_parquet_file,
    pairwise_auc,
    read_train_test_rows,
    weighted_f1,
)

MIN_AUC = dict.fromkeys(MODEL_NAMES, 0.80) | {"decision_tree": 0.72, "linear_svm": 0.76}


@pytest.mark.parametrize("model", MODEL_NAMES)
def test_model_scores_all_test_rows_and_meets_metric_thresholds(
    spark, data_dir, saved, predictions, model
):
    scored_pdf = getattr(modelling, f"{model}_predictions")(
        spark, data_dir, settings=saved
    ).toPandas()
    labelled_pdf = scored_pdf.dropna()

    assert sorted(scored_pdf.loan_id) == sorted(
        row["loan_id"] for row in read_train_test_rows(data_dir)[1]
    )
    assert sorted(scored_pdf.score) == sorted(predictions[model].score)
    assert (
        scored_pdf.prediction
        == (scored_pdf.score > (0 if model == "linear_svm" else 0.5))
    ).all()
    assert model == "linear_svm" or scored_pdf.score.between(0, 1).all()
    assert pairwise_auc(labelled_pdf.label, labelled_pdf.score) >= MIN_AUC[model]
    assert (labelled_pdf.label == labelled_pdf.prediction).mean() >= 0.72


def test_model_metrics_are_consistent_with_predictions(
    spark, data_dir, saved, predictions, tmp_path
):
    metrics = modelling.trained_model_metrics(
        spark, data_dir, output_dir=str(tmp_path), settings=saved
    ).collect()
    split_sizes = tuple(
        len(filter_decided(split_rows)) for split_rows in read_train_test_rows(data_dir)
    )

    assert sorted(row.model for row in metrics) == sorted(MODEL_NAMES)
    for row in metrics:
        labelled_pdf = predictions[row.model].dropna()
        assert (row.n_train, row.n_test) == split_sizes
        assert (
            row.accuracy
            == row.recall
            == round((labelled_pdf.label == labelled_pdf.prediction).mean(), 4)
        )
        assert (row.f1, row.roc_auc) == (
            round(weighted_f1(labelled_pdf), 4),
            round(pairwise_auc(labelled_pdf.label, labelled_pdf.score), 4),
        )
    assert [row.f1 for row in metrics if row.is_best] == [
        max(row.f1 for row in metrics)
    ]
    assert Results(spark, str(tmp_path)).read("comparison").count() == 20


def test_confusion_matrices_match_prediction_counts(
    spark, data_dir, saved, predictions
):
    cells = modelling.trained_confusion_matrices(
        spark, data_dir, settings=saved
    ).collect()
    assert len(cells) == 20
    for cell in cells:
        label_predictions = predictions[cell.model].prediction[
            predictions[cell.model].label == cell.label
        ]
        assert (cell.n, cell.n_label) == (
            (label_predictions == cell.prediction).sum(),
            len(label_predictions),
        )


def test_area_under_roc_curve_matches_pairwise_auc(spark, data_dir, saved, predictions):
    curves_pdf = (
        modelling.trained_roc_curves(spark, data_dir, settings=saved)
        .toPandas()
        .sort_values(["fp", "tp"])
    )
    for model in MODEL_NAMES:
        curve_pdf = curves_pdf[curves_pdf.model == model]
        labelled_pdf = predictions[model].dropna()
        assert len(curve_pdf) == labelled_pdf.score.nunique() + 1
        assert np.trapezoid(curve_pdf.tpr, curve_pdf.fpr) == pytest.approx(
            pairwise_auc(labelled_pdf.label, labelled_pdf.score)
        )


def test_training_is_independent_of_test_rows_and_file_layout(
    spark, small_dir, tmp_path
):
    train_rows, test_rows = read_train_test_rows(small_dir)
    outlier_values = {"loan_amount": 1e7, "gender": "Other", "loan_status": "Y"}
    outlier_rows = [
        outlier_values | {"loan_id": loan_id}
        for loan_id in range(-3000, 0)
        if get_split_bucket(loan_id) >= 800
    ]
    rows = [
        *train_rows,
        *(row | {"loan_status": "N"} for row in test_rows),
        *outlier_rows,
    ]
    for part in range(3):
        append_parquet_file(tmp_path, APPLICATIONS, reversed(rows[part::3]))

    def train_and_score(input_dir: str) -> list:
        scored_df = modelling.train_and_score_all_models(
            spark, input_dir, settings=FAST_SETTINGS
        )
        return (
            scored_df.where("loan_id >= 0")
            .select("model", "loan_id", "score")
            .collect()
        )

    assert_same_rows(train_and_score(str(tmp_path)), train_and_score(small_dir))


def fit_and_score_counted_and_uncounted(
    spark, data_dir: str, model: str, settings: Settings
) -> list[pd.Series]:
    """Return scores from a fit on deduplicated, count-weighted rows and from an unweighted MLlib fit on all rows."""
    labelled_df = read_table(spark, data_dir, APPLICATIONS).where(is_labelled())
    duplicated_df = labelled_df.withColumn(
        "copy", F.explode(F.expr("sequence(0, pmod(loan_id, 3))"))
    )
    weighted = train(duplicated_df, replace(settings, models=(model,)))
    encoder = weighted.fits[model].encoder
    features_df = encoder.transform(duplicated_df).withColumns(
        {"label": label(), "weight": F.lit(1)}
    )
    unweighted = TrainedModels(
        {model: FittedModel(encoder, classifier(model, settings).fit(features_df))}
    )
    return [
        trained_models.score(labelled_df, ["loan_id"])
        .orderBy("loan_id")
        .toPandas()
        .score
        for trained_models in (weighted, unweighted)
    ]


@pytest.mark.parametrize("model", ["decision_tree", "boosted_trees"])
def test_count_weighted_trees_match_unweighted_fit(spark, small_dir, model):
    np.testing.assert_allclose(
        *fit_and_score_counted_and_uncounted(spark, small_dir, model, FAST_SETTINGS),
        rtol=1e-9,
    )


def test_count_weighted_logistic_regression_matches_unweighted_fit(spark, small_dir):
    # Allow a looser tolerance: the optimizer takes a different path to the same optimum and stops near it.
    scores = fit_and_score_counted_and_uncounted(
        spark, small_dir, "logistic_regression", Settings()
    )
    np.testing.assert_allclose(*scores, atol=1e-4)


def make_single_feature_settings(model: str, numeric_feature: str) -> Settings:
    return Settings(
        models=(model,), number_features=(numeric_feature,), category_features=()
    )


def test_random_forest_recovers_approval_rates_from_few_distinct_rows(spark):
    status_expr = "if((id % 2 = 1) = (id % 20 >= 2), 'Y', 'N') AS loan_status"
    train_df = spark.range(40_000).selectExpr(
        "id AS loan_id", "double(id % 2) AS credit_history", status_expr
    )
    trained_models = train(
        train_df, make_single_feature_settings("random_forest", "credit_history")
    )
    scores = (
        trained_models.score(train_df.where("loan_id < 2"), ["loan_id"])
        .orderBy("loan_id")
        .toPandas()
        .score
    )
    np.testing.assert_allclose(scores, [0.1, 0.9], atol=0.01)


def test_random_forest_matches_unweighted_fit_with_skewed_loan_ids(spark):
    loan_ids_df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS loan_id")
    train_df = loan_ids_df.selectExpr(
        "*",
        "double(loan_id % 4) AS loan_amount",
        "if(loan_id % 7 < 3, 'Y', 'N') AS loan_status",
    )
    settings = Settings(number_features=("loan_amount",), category_features=())
    weighted_set = training.build_tree_training_set(train_df, settings)
    features_df = weighted_set.encoder.transform(train_df).withColumns(
        {"label": label(), "weight": F.lit(1)}
    )
    unweighted_model = FittedModel(
        weighted_set.encoder, classifier("random_forest", settings).fit(features_df)
    )

    def compute_scores(fitted_model: FittedModel) -> pd.Series:
        scored_df = TrainedModels({"random_forest": fitted_model}).score(
            train_df.select("loan_amount").distinct(), ["loan_amount"]
        )
        return scored_df.orderBy("loan_amount").toPandas().score

    np.testing.assert_allclose(
        compute_scores(weighted_set.fit("random_forest", settings)),
        compute_scores(unweighted_model),
        atol=0.01,
    )
    partition_weights = (
        weighted_set.rows.groupBy(F.spark_partition_id()).sum("weight").collect()
    )
    assert max(weight for _, weight in partition_weights) < 15_000


def test_shapley_values_sum_to_score_with_empty_bootstrap_samples(spark):
    train_df = spark.sql(
        "VALUES (0L, 0D, 'N'), (1L, 1D, 'Y') AS loans(loan_id, loan_amount, loan_status)"
    )
    trained_models = train(
        train_df, make_single_feature_settings("random_forest", "loan_amount")
    )
    outputs_df = shapley.compute_shapley_values(trained_models, train_df).select(
        "loan_id", "output"
    )
    assert_same_rows(
        outputs_df.collect(),
        trained_models.score(train_df, ["loan_id"])
        .select("loan_id", "score")
        .collect(),
    )


def test_decision_tree_splits_amounts_with_small_relative_difference(spark):
    amounts_df = spark.range(2000).selectExpr("double(10000 + id % 20) AS loan_amount")
    train_df = amounts_df.withColumn(
        "loan_status", F.expr("if(loan_amount >= 10010, 'Y', 'N')")
    )
    trained_models = train(
        train_df, make_single_feature_settings("decision_tree", "loan_amount")
    )
    assert trained_models.cases(train_df).where("label != prediction").isEmpty()


def test_linear_model_scores_match_mllib(spark, awkward_dir):
    applications_df = read_table(spark, awkward_dir, APPLICATIONS)
    score_columns = {
        "logistic_regression": "probability",
        "linear_svm": "rawPrediction",
    }
    trained_models = train(
        applications_df, replace(FAST_SETTINGS, models=tuple(score_columns))
    )
    expected = [
        (model, row.loan_id, float(row[score_column][1]), int(row.prediction))
        for model, score_column in score_columns.items()
        for row in trained_models.pipeline(model).transform(applications_df).collect()
    ]
    assert_same_rows(
        trained_models.score(applications_df, ["loan_id"]).collect(), expected
    )


def test_scoring_succeeds_in_session_with_observed_metrics(spark, small_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert modelling.random_forest_predictions(
        session, small_dir, settings=FAST_SETTINGS
    ).collect()


def test_decision_tree_finds_split_despite_heavily_duplicated_rows(spark):
    feature_exprs = [
        f"double(floor(id / {30**exponent}) % 30) AS {name}"
        for exponent, name in enumerate("abc")
    ]
    train_df = spark.range(27_000).selectExpr(
        *feature_exprs,
        "double(id % 7 > 0) AS credit_history",
        "if(id % 7 > 0, 'Y', 'N') AS loan_status",
        "explode(sequence(1, if(id % 700 = 1, 10000, 1)))",
    )
    settings = Settings(
        number_features=("a", "b", "c", "credit_history"),
        category_features=(),
        tree_depth=1,
    )
    weighted_set = training.build_tree_training_set(train_df, settings)
    for seed in range(8):
        tree = weighted_set.fit(
            "decision_tree", replace(settings, seed=seed)
        ).classifier
        assert tree.featureImportances.toArray().tolist() == [0, 0, 0, 1]


def test_edge_case_rows_get_finite_scores(spark, awkward_dir):
    scored_rows = modelling.train_and_score_all_models(
        spark, awkward_dir, settings=FAST_SETTINGS
    ).collect()
    assert len(scored_rows) == len(MODEL_NAMES) * len(
        read_train_test_rows(awkward_dir)[1]
    )
    assert all(math.isfinite(row.score) for row in scored_rows)


@pytest.mark.parametrize(("status", "answer"), [("Y", 1), ("N", 0)])
def test_models_trained_on_single_class_predict_that_class(
    spark, awkward_dir, status, answer
):
    train_df = read_table(spark, awkward_dir, APPLICATIONS).withColumn(
        "loan_status", F.lit(status)
    )
    predictions_df = (
        train(train_df, FAST_SETTINGS)
        .score(train_df, [])
        .select("model", "prediction")
        .distinct()
    )
    assert sorted(predictions_df.collect()) == [
        (model, answer) for model in sorted(MODEL_NAMES)
    ]


def test_training_requires_labelled_rows(spark, tmp_path):
    data_dir = append_parquet_file(
        tmp_path, APPLICATIONS, [{"loan_id": 1, "loan_status": "Withdrawn"}]
    )
    with pytest.raises(TrainingError, match="no decided applications"):
        modelling.trained_model_metrics(spark, data_dir)


@pytest.fixture
def break_model(monkeypatch):
    def patch_classifier(failing_model: str) -> None:
        def build_classifier(name: str, settings: Settings):
            return (
                LinearSVC(labelCol="absent")
                if name == failing_model
                else classifier(name, settings)
            )

        monkeypatch.setattr(training, "classifier", build_classifier)

    return patch_classifier


@pytest.mark.parametrize(
    "job",
    [
        modelling.trained_confusion_matrices,
        modelling.trained_model_metrics,
        modelling.trained_roc_curves,
        modelling.cross_validated_metrics,
        score_new_applications,
        explanation.tree_feature_importance,
        explanation.tree_shapley_values,
    ],
)
def test_job_without_failure_reporting_raises_on_failed_fit(
    spark, awkward_dir, break_model, job
):
    break_model("random_forest")
    with pytest.raises(TrainingError, match="random_forest"):
        job(
            spark,
            awkward_dir,
            settings=replace(
                FAST_SETTINGS, models=("decision_tree", "random_forest"), tree_depth=1
            ),
        )


def test_full_run_reports_failed_fit_and_completes(
    spark, small_dir, tmp_path, break_model
):
    break_model("random_forest")
    settings = replace(FAST_SETTINGS, models=("decision_tree", "random_forest"))
    (metrics,) = full_training_run(
        spark, small_dir, output_dir=str(tmp_path), settings=settings
    ).collect()
    (failure,) = Results(spark, str(tmp_path)).read("failed_models").collect()
    assert (metrics.model, failure.model) == settings.models


def test_failed_model_is_reported_and_remaining_models_complete(
    spark, small_dir, tmp_path, break_model, caplog
):
    break_model("linear_svm")
    settings = replace(FAST_SETTINGS, models=("linear_svm", "decision_tree"))
    scored_df = modelling.train_and_score_all_models(
        spark, small_dir, output_dir=str(tmp_path), settings=settings
    )

    assert scored_df.select("model").distinct().collect() == [("decision_tree",)]
    (failure,) = Results(spark, str(tmp_path)).read("failed_models").collect()
    assert failure.model == "linear_svm" and "absent" in failure.error
    assert "linear_svm failed to fit" in caplog.text
    with pytest.raises(TrainingError, match="linear_svm"):
        modelling.linear_svm_predictions(spark, small_dir)


def test_cross_validation_matches_manually_fitted_fold(spark, small_dir):
    settings = replace(FAST_SETTINGS, models=("logistic_regression", "decision_tree"))
    metrics_pdf = modelling.cross_validated_metrics(
        spark, small_dir, settings=settings
    ).toPandas()

    fold_sizes = np.bincount(
        [
            get_split_bucket(row["loan_id"]) % 3
            for row in filter_decided(read_train_test_rows(small_dir)[0])
        ]
    )
    assert len(metrics_pdf) == 6
    assert (metrics_pdf.n_held == fold_sizes[metrics_pdf.fold]).all() and (
        metrics_pdf.n_fit + metrics_pdf.n_held == fold_sizes.sum()
    ).all()
    np.testing.assert_allclose(
        metrics_pdf.mean_f1, metrics_pdf.groupby("model").f1.transform("mean")
    )
    np.testing.assert_allclose(
        metrics_pdf.std_f1, metrics_pdf.groupby("model").f1.transform("std")
    )

    folds_df = with_folds(read_split(spark, small_dir, settings)[0], settings)
    validation_pdf = (
        train(folds_df.where("fold <> 1"), settings)
        .cases(folds_df.where("fold = 1"))
        .toPandas()
    )
    for row in metrics_pdf[metrics_pdf.fold == 1].itertuples():
        labelled_pdf = validation_pdf[validation_pdf.model == row.model]
        assert (row.f1, row.roc_auc) == pytest.approx(
            (
                weighted_f1(labelled_pdf),
                pairwise_auc(labelled_pdf.label, labelled_pdf.score),
            )
        )


def test_grid_search_matches_independently_fitted_models(spark, small_dir):
    settings = replace(
        FAST_SETTINGS,
        models=("boosted_trees",),
        folds=2,
        grid_rounds=(2, 5),
        grid_depths=(1, 3),
    )
    grid = (
        modelling.grid_search(spark, small_dir, settings=settings)
        .orderBy("rounds", "max_depth")
        .collect()
    )
    train_df, test_df = read_split(spark, small_dir, settings)
    fold0_df, fold1_df = (
        with_folds(train_df, settings).where(F.col("fold") == fold) for fold in range(2)
    )

    def compute_f1(point, fit_df, eval_df) -> float:
        trained_models = train(
            fit_df,
            replace(settings, boosting_rounds=point.rounds, tree_depth=point.max_depth),
        )
        return weighted_f1(trained_models.cases(eval_df).toPandas())

    assert [(point.rounds, point.max_depth) for point in grid] == [
        (2, 1),
        (2, 3),
        (5, 1),
        (5, 3),
    ]
    assert grid[1].cv_f1 == pytest.approx(
        (
            compute_f1(grid[1], fold0_df, fold1_df)
            + compute_f1(grid[1], fold1_df, fold0_df)
        )
        / 2
    )
    best_point = max(grid, key=lambda point: round(point.cv_f1, 4))
    assert [point for point in grid if point.is_best or point.test_f1 is not None] == [
        best_point
    ]
    assert best_point.test_f1 == pytest.approx(
        compute_f1(best_point, train_df, test_df)
    )
