"""Tests for imputation, train/test splitting and feature encoding."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from loanlab.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanlab.errors import MissingColumnsError
from loanlab.frames import create_literal_df
from loanlab.functions.loans import income_features
from loanlab.functions.splits import is_train, line_bucket, loan_bucket
from loanlab.operators.binning import compute_bin_edges, bucketize
from loanlab.operators.features import FeaturePreparation, validate_features
from loanlab.operators.imputation import fill_missing
from loanlab.plans.cleaning import clean_applications
from loanlab.plans.encoding import model_ready_features, prepare_feature_table
from loanlab.plans.splitting import read_split, train_test_split
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    get_split_bucket,
    append_parquet_file,
    read_train_test_rows,
)


def test_mean_imputation_does_not_truncate_in_integer_column(spark):
    df = create_literal_df(spark, [(1,), (None,), (1,), (0,)], "credit_history int")
    assert_same_rows(
        fill_missing(df, means=["credit_history"]).collect(),
        [(1.0,), (2 / 3,), (1.0,), (0.0,)],
    )


def test_mode_imputation_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    df = create_literal_df(
        spark,
        [("x", "b", None), (None, "a", None), (None,) * 3],
        "p string, q string, r string",
    )
    imputed_df = fill_missing(df, modes=["p", "q", "r"])
    assert_same_rows(
        imputed_df.collect(), [("x", "b", None), ("x", "a", None), ("x", "a", None)]
    )


def test_cleaning_respects_settings_and_skips_missing_columns(spark, tmp_path):
    rows = [
        {"loan_id": 1, "applicant_income": 10, "coapplicant_income": 1},
        {"loan_id": 2, "coapplicant_income": 2},
    ]
    data_dir = append_parquet_file(
        tmp_path, APPLICATIONS, rows, without=["row_no", "loan_amount", "gender"]
    )
    settings = Settings(
        dropped_columns=("row_no", "branch_id"),
        mean_filled=("applicant_income", "loan_amount"),
    )
    cleaned_df = clean_applications(spark, data_dir, settings=settings)
    assert not {"branch_id", "loan_amount", "income_loan_ratio"} & set(
        cleaned_df.columns
    )
    assert_same_rows(
        cleaned_df.select("loan_id", "combined_income").collect(),
        [(1, 11.0), (2, 12.0)],
    )


def test_loan_buckets_are_exact_across_bigint_range(spark):
    loan_ids = [0, 1, -1, 2147483646, 2147483647, 10**15, 2**63 - 1, -(2**63)]
    buckets_df = create_literal_df(spark, zip(loan_ids), "loan_id bigint").select(
        "loan_id", loan_bucket()
    )
    assert dict(buckets_df.collect()) == {
        loan_id: get_split_bucket(loan_id) for loan_id in loan_ids
    }


def test_line_split_depends_on_seed_but_not_directory_or_partitioning(spark):
    def get_train_line_numbers(
        seed: int, directory: str = "/inbox", num_partitions: int = 1
    ) -> set:
        lines_df = spark.range(5000, numPartitions=num_partitions).selectExpr(
            "id AS line_no", f"'{directory}/a.csv' AS file_id"
        )
        return {
            line.line_no
            for line in lines_df.where(is_train(line_bucket(seed), 0.8)).collect()
        }

    assert (
        get_train_line_numbers(42)
        == get_train_line_numbers(42, "/archive", 7)
        != get_train_line_numbers(43)
    )
    assert len(get_train_line_numbers(42)) == pytest.approx(
        4000, abs=2 * math.sqrt(5000)
    )


def test_train_and_test_splits_are_written_with_all_columns(spark, small_dir, tmp_path):
    train_test_split(spark, small_dir, output_dir=str(tmp_path))
    for name, expected in zip(
        ("train", "test"), read_train_test_rows(small_dir), strict=True
    ):
        split_df = Results(spark, str(tmp_path)).read(name)
        assert split_df.columns == [*SCHEMAS[APPLICATIONS], "split", "label"]
        assert split_df.count() == len(expected)


def test_feature_vectors_match_standard_mllib_pipeline(spark, small_dir):
    # MLlib's encoder fails on empty string values.
    applications_df = read_table(spark, small_dir, APPLICATIONS).replace("", "(empty)")
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_COLUMNS]
        for suffix in ("idx", "vec")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*DEFAULTS.number_features, *vector_cols], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="features"),
    ]
    imputed_df = fill_missing(
        applications_df, NUMERIC_COLUMNS, DEFAULTS.mode_filled
    ).withColumns(income_features())

    def compute_vectors(estimator, df) -> np.ndarray:
        encoded_df = estimator.fit(df).transform(df).orderBy("loan_id")
        return np.array(
            [row.features.toArray() for row in encoded_df.select("features").collect()]
        )

    np.testing.assert_allclose(
        compute_vectors(FeaturePreparation(), applications_df),
        compute_vectors(Pipeline(stages=stages), imputed_df),
    )


def test_saved_preparation_model_reproduces_written_vectors(
    spark, awkward_dir, tmp_path
):
    model_ready_features(spark, awkward_dir, output_dir=str(tmp_path))
    store = Results(spark, str(tmp_path))
    _, test_df = read_split(spark, awkward_dir, DEFAULTS)
    recomputed_rows = store.load_model("preparation").transform(test_df).collect()
    written_rows = store.read("test_features").select("loan_id", "features").collect()
    assert_same_rows(
        written_rows,
        [(row.loan_id, row.features.toArray().tolist()) for row in recomputed_rows],
    )
    assert store.read("slots").count() == len(written_rows[0].features)


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    data_dir = append_parquet_file(
        tmp_path,
        APPLICATIONS,
        [{"loan_id": 1}],
        without=["coapplicant_income", "education"],
    )
    with pytest.raises(MissingColumnsError, match="coapplicant_income, education"):
        prepare_feature_table(spark, data_dir)


def test_single_row_gives_zero_vector(spark, tmp_path):
    data_dir = append_parquet_file(
        tmp_path, APPLICATIONS, [{"loan_id": 1, "gender": "Male", "loan_amount": 0.1}]
    )
    assert prepare_feature_table(spark, data_dir).collect() == [(1, None, [0.0] * 6)]


@pytest.mark.parametrize("flaw", [None, math.nan, math.inf, -math.inf])
def test_null_or_non_finite_feature_fails_validation(spark, flaw):
    vectors_df = create_literal_df(
        spark, [([1.0, flaw, 2.0],)], "features array<double>"
    )
    with pytest.raises(PySparkException, match="non-finite"):
        vectors_df.select(validate_features()).collect()


def test_bins_are_equal_frequency_and_separate_low_cardinality_values(spark):
    df = spark.range(8000).selectExpr(
        "exp(id / 1000) AS income", "double(id % 3) AS code", "5D AS constant"
    )
    edges = compute_bin_edges(df, df.columns, 8)
    binned = bucketize(df, edges).toPandas()
    assert (edges["code"], edges["constant"]) == ([0.5, 1.5], [])
    np.testing.assert_allclose(
        binned.income.value_counts().sort_index(), [1000] * 8, atol=10
    )
    assert compute_bin_edges(df.repartition(5), df.columns, 8) == edges


def test_bins_separate_closely_spaced_values(spark):
    df = spark.range(8000).selectExpr(
        "double(10000 + id % 8) AS few", "if(id = 0, 1e9, 1 + id * 1e-12) AS many"
    )
    edges = compute_bin_edges(df, df.columns, 8)
    assert edges["few"] == [10000.5 + step for step in range(7)]
    np.testing.assert_allclose(
        bucketize(df, edges).toPandas().many.value_counts(), [1000] * 8, atol=10
    )
