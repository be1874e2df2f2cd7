"""On large tables, tree models use deduplicated, weighted rows and match MLlib's results on the original rows."""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import classification as ml
from pyspark.sql import DataFrame

from loanlab.operators import ensembles, metrics, roc, shapley, training, trees, tuning
from loanlab.operators.copies import partition_weighted_rows
from loanlab.operators.training import TREE_MODELS, TrainedModels, train
from loanlab.settings import Settings
from loanlab.sources.results import Results
from tests.support import assert_same_rows

SMALL_TREE_SETTINGS = Settings(
    models=TREE_MODELS,
    number_features=("loan_amount", "credit_history"),
    category_features=("property_area",),
    boosting_rounds=3,
    tree_depth=3,
)
RANDOM_FOREST_SETTINGS = replace(SMALL_TREE_SETTINGS, models=("random_forest",))


@pytest.fixture
def loans(spark) -> DataFrame:
    # Synthetic applications whose approval probability depends on all three features.
    applications_df = spark.range(20_000).selectExpr(
        "id AS loan_id",
        "double(pmod(hash(id, 1), 50)) AS loan_amount",
        "double(pmod(hash(id, 2), 5) > 0) AS credit_history",
        "array('Rural', 'Urban', 'Semiurban', 'Island', NULL)[pmod(hash(id, 3), 5)] AS property_area",
    )
    approval_pct = (
        "55 - loan_amount + 25 * credit_history + if(property_area <=> 'Urban', 18, 0)"
    )
    return applications_df.selectExpr(
        "*",
        f"if(pmod(hash(loan_id, 4), 100) < {approval_pct}, 'Y', 'N') AS loan_status",
    )


@pytest.fixture
def treat_as_large(monkeypatch):
    def fail_on_mllib_fit(*_):
        raise AssertionError("MLlib was given the rows of a large table")

    def force_large_table_path() -> None:
        monkeypatch.setattr(training, "MLLIB_TREE_ROWS", 0)
        for estimator in (
            ml.DecisionTreeClassifier,
            ml.RandomForestClassifier,
            ml.GBTClassifier,
        ):
            monkeypatch.setattr(estimator, "_fit", fail_on_mllib_fit)

    return force_large_table_path


def scores(df: DataFrame, settings: Settings) -> np.ndarray:
    return (
        train(df, settings)
        .score(df, ["loan_id"])
        .orderBy("model", "loan_id")
        .toPandas()
        .score.to_numpy()
    )


@pytest.mark.parametrize("model", ["decision_tree", "boosted_trees"])
def test_large_table_trees_match_mllib_node_by_node(
    spark, loans, treat_as_large, monkeypatch, model
):
    training_set = training.build_tree_training_set(loans, SMALL_TREE_SETTINGS)
    expected = training_set.fit(model, SMALL_TREE_SETTINGS).classifier
    treat_as_large()
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_CHECKPOINT", 2)
    actual = training_set.fit(model, SMALL_TREE_SETTINGS).classifier

    assert_same_rows(
        trees.extract_trees(spark, actual), trees.extract_trees(spark, expected)
    )
    np.testing.assert_allclose(
        trees.compute_feature_importances(actual),
        trees.compute_feature_importances(expected),
        rtol=1e-9,
    )


def test_large_table_forest_matches_mllib_within_sampling_error(loans, treat_as_large):
    settings = replace(RANDOM_FOREST_SETTINGS, forest_trees=400)
    expected = scores(loans, settings)
    treat_as_large()
    np.testing.assert_allclose(scores(loans, settings), expected, atol=0.03)


def test_weighted_rows_are_bootstrapped_like_individual_rows(spark, treat_as_large):
    treat_as_large()
    df = spark.range(10_000).selectExpr("1D AS loan_amount", "'Y' AS loan_status")
    settings = replace(
        RANDOM_FOREST_SETTINGS,
        number_features=("loan_amount",),
        category_features=(),
        forest_trees=400,
        tree_depth=1,
    )
    sample_sizes = [
        root.cover
        for root in trees.extract_trees(
            spark, train(df, settings).fits["random_forest"].classifier
        )
    ]
    assert (np.mean(sample_sizes), np.std(sample_sizes)) == pytest.approx(
        (10_000, 100), abs=15
    )


def test_cases_scores_distinct_rows_once_and_preserves_duplicates(loans, monkeypatch):
    trained = train(loans, replace(SMALL_TREE_SETTINGS, models=("decision_tree",)))
    scored_counts = []
    labelled_df = loans.selectExpr("*", "int(loan_status = 'Y') AS label")
    expected = trained.score(labelled_df, ["label"]).collect()
    model = trained.fits["decision_tree"].classifier
    original_transform = model.transform
    monkeypatch.setattr(
        model,
        "transform",
        lambda df: scored_counts.append(df.count()) or original_transform(df),
    )

    assert sorted(trained.cases(loans).collect()) == sorted(expected)
    assert scored_counts[0] <= 32 * 2 * 5 * 2


def test_grouping_by_packed_key_gives_same_weighted_rows(spark):
    df = spark.range(30_000).selectExpr(
        "double(id % 2) AS label", "int(id % 7) AS a", "double(id % 3) AS b"
    )
    assert (
        partition_weighted_rows(df, 4, {"label": 2, "a": 7, "b": 3}).collect()
        == partition_weighted_rows(df, 4).collect()
    )


def test_folds_run_sequentially_when_cache_limit_is_exceeded(loans, monkeypatch):
    original_fit = ml.LinearSVC._fit
    active_fits = []
    concurrency_levels = []

    def spy_fit(estimator, df):
        active_fits.append(estimator)
        time.sleep(1)
        concurrency_levels.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(ml.LinearSVC, "_fit", spy_fit)
    monkeypatch.setattr(training, "CACHED_ROWS_PER_CORE", 1)
    settings = replace(
        SMALL_TREE_SETTINGS, models=("linear_svm",), svm_iterations=1, folds=2
    )
    assert (
        tuning.cross_validate(
            loans.selectExpr("*", "loan_id % 2 AS fold"), settings
        ).count()
        == 2
    )
    assert concurrency_levels == [1, 1]


def test_large_table_models_score_the_same_after_save_and_load(
    spark, loans, treat_as_large, tmp_path
):
    treat_as_large()
    trained = train(loans, replace(SMALL_TREE_SETTINGS, forest_trees=5))
    store = Results(spark, str(tmp_path))
    for name in TREE_MODELS:
        store.save_model(name, trained.pipeline(name))
    loaded = TrainedModels.from_pipelines(*map(store.load_model, TREE_MODELS))
    df = loans.where("loan_id < 200")
    assert sorted(loaded.score(df, ["loan_id"]).collect()) == sorted(
        trained.score(df, ["loan_id"]).collect()
    )


def test_large_table_forest_shapley_values_are_additive_with_empty_bootstrap_samples(
    loans, treat_as_large
):
    treat_as_large()
    df = (
        loans.where("loan_id < 3")
        .drop("loan_status")
        .selectExpr("*", "if(loan_id = 0, 'Y', 'N') AS loan_status")
    )
    trained = train(df, RANDOM_FOREST_SETTINGS)
    outputs_df = (
        shapley.compute_shapley_values(trained, df)
        .select("loan_id", "output")
        .distinct()
    )
    assert_same_rows(
        outputs_df.collect(),
        trained.score(df, ["loan_id"]).select("loan_id", "score").collect(),
    )


def test_grid_search_scores_each_distinct_validation_row_once(loans, monkeypatch):
    original_transform = ml.GBTClassificationModel._transform
    scored_counts = []

    def spy_transform(model, df):
        scored_counts.append(df.count())
        return original_transform(model, df)

    monkeypatch.setattr(ml.GBTClassificationModel, "_transform", spy_transform)
    settings = replace(
        SMALL_TREE_SETTINGS, folds=2, grid_rounds=(1, 2), grid_depths=(1,)
    )
    assert (
        tuning.search_boosting_grid(
            loans.selectExpr("*", "loan_id % 2 AS fold"), settings
        ).count()
        == 2
    )
    assert len(scored_counts) == 2 and max(scored_counts) <= 32 * 2 * 5 * 2


def test_large_table_forest_is_independent_of_partitioning_and_tree_batch_size(
    loans, treat_as_large, monkeypatch
):
    treat_as_large()
    settings = replace(RANDOM_FOREST_SETTINGS, forest_trees=5)
    expected = scores(loans, settings)
    monkeypatch.setattr(ensembles, "MAX_CELLS", 500)
    np.testing.assert_array_equal(scores(loans.repartition(3), settings), expected)


def test_large_table_tree_roc_curve_counts_every_case(loans, treat_as_large):
    treat_as_large()
    curve_df = roc.compute_curve(
        train(loans, replace(SMALL_TREE_SETTINGS, models=("decision_tree",))).cases(
            loans
        ),
        ["model"],
    )
    approved_count = loans.where("loan_status = 'Y'").count()
    assert curve_df.selectExpr("max(tp)", "max(fp)").first() == (
        approved_count,
        loans.count() - approved_count,
    )


@pytest.mark.parametrize(("status", "cell"), [("Y", "tp"), ("N", "tn")])
def test_large_table_models_trained_on_single_class_predict_that_class(
    loans, treat_as_large, status, cell
):
    treat_as_large()
    df = loans.drop("loan_status").selectExpr("*", f"'{status}' AS loan_status")
    counts_df = metrics.compute_confusion_counts(
        train(df, replace(SMALL_TREE_SETTINGS, forest_trees=2, tree_depth=1)).cases(df),
        ["model"],
    )
    assert [row[cell] for row in counts_df.collect()] == [loans.count()] * len(
        TREE_MODELS
    )


def test_large_table_boosted_trees_match_mllib_shapley_importance(
    loans, treat_as_large
):
    settings = replace(
        SMALL_TREE_SETTINGS, models=("boosted_trees",), boosting_rounds=2
    )
    expected = shapley.importance(train(loans, settings), loans).collect()
    treat_as_large()
    assert_same_rows(
        shapley.importance(train(loans, settings), loans).collect(), expected
    )


def test_batch_scoring_matches_mllib_row_by_row_scoring(
    loans, treat_as_large, monkeypatch
):
    trained = train(
        loans.where("loan_amount % 10 < 8 AND property_area != 'Island'"),
        replace(SMALL_TREE_SETTINGS, forest_trees=9),
    )
    expected = trained.score(loans, ["loan_id"]).collect()
    treat_as_large()
    for _, model in trained.fits.values():
        monkeypatch.setattr(
            model, "transform", lambda _: pytest.fail("rows were scored one by one")
        )
    assert_same_rows(trained.score(loans, ["loan_id"]).collect(), expected)


def test_forest_batch_scoring_ignores_trees_with_empty_bootstrap_samples(
    loans, treat_as_large, monkeypatch
):
    df = (
        loans.where("loan_id < 3")
        .drop("loan_status")
        .selectExpr("*", "if(loan_id = 0, 'Y', 'N') AS loan_status")
    )
    trained = train(df, RANDOM_FOREST_SETTINGS)
    expected = trained.score(loans, ["loan_id"]).collect()
    treat_as_large()
    monkeypatch.setattr(
        ml.RandomForestClassificationModel,
        "_transform",
        lambda *_: pytest.fail("scored one by one"),
    )
    assert sorted(trained.score(loans, ["loan_id"]).collect()) == sorted(expected)


def test_rows_are_packed_once_for_all_tree_models(
    spark, loans, treat_as_large, monkeypatch
):
    treat_as_large()
    original_map_in_arrow = type(loans).mapInArrow
    pack_calls = []
    monkeypatch.setattr(
        type(loans),
        "mapInArrow",
        lambda *args: pack_calls.append(args) or original_map_in_arrow(*args),
    )
    trained = train(loans, replace(SMALL_TREE_SETTINGS, forest_trees=2, tree_depth=1))
    assert trees.get_top_importances(spark, trained, 1).count() == len(TREE_MODELS)
    assert len(pack_calls) == 1


@pytest.mark.parametrize("depth", [3, 7])
def test_shared_lookup_tables_match_per_leaf_shapley_values(loans, monkeypatch, depth):
    trained = train(
        loans, replace(RANDOM_FOREST_SETTINGS, forest_trees=3, tree_depth=depth)
    )
    df = loans.where("loan_id < 1000")
    shared_table_values = shapley.compute_shapley_values(trained, df).collect()
    monkeypatch.setattr(shapley, "_TABLE_BITS", 0)
    monkeypatch.setattr(shapley, "_ROWS_PER_TABLE", 1)
    assert_same_rows(
        shared_table_values, shapley.compute_shapley_values(trained, df).collect()
    )


def test_shapley_importance_aggregates_values_without_exploding(loans, capsys):
    trained = train(loans, replace(RANDOM_FOREST_SETTINGS, forest_trees=3))
    contributions_by_feature = (
        shapley.compute_shapley_values(trained, loans)
        .toPandas()
        .groupby("feature")
        .contribution
    )
    importance_df = shapley.importance(trained, loans)
    expected = [
        (feature, values.abs().mean(), values.min(), values.max())
        for feature, values in contributions_by_feature
    ]
    assert_same_rows(
        importance_df.select("feature", "importance", "lowest", "highest").collect(),
        expected,
    )
    importance_df.explain()
    assert "posexplode" not in capsys.readouterr().out


def test_large_table_confusion_counts_match_mllib_without_checkpointing_individual_rows(
    loans, treat_as_large, monkeypatch
):
    def collect_confusion_counts() -> list:
        trained = train(
            loans,
            replace(
                SMALL_TREE_SETTINGS,
                models=("decision_tree", "boosted_trees"),
                boosting_rounds=2,
            ),
        )
        return sorted(
            metrics.compute_confusion_counts(trained.cases(loans), ["model"]).collect()
        )

    expected = collect_confusion_counts()
    original_materialize = training.materialize
    materialized_columns = []
    treat_as_large()
    monkeypatch.setattr(
        training,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    assert collect_confusion_counts() == expected
    assert ["bins" in columns for columns in materialized_columns] == [True]
