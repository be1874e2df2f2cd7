"""Tests that high-cardinality categories are joined rather than inlined, yielding the same features and models."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from loanlab.operators import categories, features
from loanlab.operators.training import TrainedModels, train
from loanlab.plans import explanation
from loanlab.plans.encoding import feature_slot_statistics
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table
from loanlab.streaming.scoring import stream_predictions
from tests.support import FAST_SETTINGS, assert_same_rows, append_parquet_file

VALUES = 150_000


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    rows = (
        {"loan_id": n, "education": f"{n:06d}", "loan_status": "YN"[n % 2]}
        for n in range(VALUES)
    )
    return append_parquet_file(tmp_path_factory.mktemp("wide"), APPLICATIONS, rows)


@pytest.fixture
def small_collects_only(spark, monkeypatch) -> None:
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) < 1000
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_with_size_check)


@pytest.mark.usefixtures("small_collects_only")
def test_each_category_value_gets_a_feature_slot(spark, wide_dir):
    slots_df = feature_slot_statistics(spark, wide_dir)
    assert slots_df.select("slot").distinct().count() == slots_df.count() == 5 + VALUES
    expected_last_row = (
        4 + VALUES,
        "education=149999",
        1 / VALUES,
        math.sqrt(1 / VALUES),
    )
    assert_same_rows(
        slots_df.where(slots_df.slot == expected_last_row[0]).collect(),
        [expected_last_row],
    )


@pytest.mark.usefixtures("small_collects_only")
def test_saved_regression_retains_all_categories_with_sparse_vectors(
    spark, wide_dir, tmp_path
):
    applications_df = read_table(spark, wide_dir, APPLICATIONS)
    store = Results(spark, str(tmp_path))
    settings = replace(
        FAST_SETTINGS, models=("logistic_regression",), logistic_iterations=2
    )
    store.save_model(
        "model", train(applications_df, settings).pipeline("logistic_regression")
    )
    pipeline = store.load_model("model")

    assert (
        TrainedModels.from_pipelines(pipeline)
        .cases(applications_df)
        .where("label = prediction")
        .count()
        == VALUES
    )
    vector = pipeline.stages[0].transform(applications_df).first().features
    assert isinstance(vector, SparseVector) and (vector.size, len(vector.indices)) == (
        5 + VALUES,
        6,
    )


@pytest.mark.parametrize(
    "job",
    [
        explanation.tree_shapley_values,
        explanation.decision_tree_rules,
        stream_predictions,
    ],
)
def test_trees_are_unchanged_with_joined_categories(
    spark, awkward_dir, monkeypatch, job
):
    inlined_result = job(spark, awkward_dir, settings=FAST_SETTINGS).collect()
    monkeypatch.setattr(categories, "INLINE_VALUES", 3)
    assert_same_rows(
        job(spark, awkward_dir, settings=FAST_SETTINGS).collect(), inlined_result
    )


def test_regression_is_unchanged_with_joined_categories_and_sparse_vectors(
    spark, small_dir, monkeypatch
):
    def compute_contributions() -> np.ndarray:
        contributions_df = explanation.linear_contributions(
            spark, small_dir, settings=FAST_SETTINGS
        )
        return contributions_df.orderBy("loan_id", "feature").toPandas().contribution

    dense_contributions = compute_contributions()
    monkeypatch.setattr(categories, "INLINE_VALUES", 3)
    monkeypatch.setattr(features, "DENSE_SLOTS", 0)
    np.testing.assert_allclose(compute_contributions(), dense_contributions, atol=1e-6)
