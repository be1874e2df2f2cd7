"""Train/test split and cross-validation fold jobs, plus the split helpers used by the modelling jobs.

The split depends only on ``loan_id``, so duplicate rows share a split and new data never reassigns an existing loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df, union_all
from loanlab.functions.loans import is_approved, is_labelled, label
from loanlab.functions.splits import is_train, loan_bucket, split_name
from loanlab.operators.exploration import with_share
from loanlab.operators.features import get_numeric_inputs
from loanlab.operators.imputation import compute_out_of_fold_imputation_stats
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each application a split and label. Writes ``train`` and ``test`` with all columns."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    split_df = applications.withColumns(
        {"split": split_name(loan_bucket(), settings.train_ratio), "label": label()}
    )
    train, test = split_by_loan(split_df, settings)
    outputs = Results(spark, output_dir).write_all({"train": train, "test": test})
    return union_all(outputs.values()).select("loan_id", "split", "label")


def split_sizes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the row count and class balance of the training and test sets."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    counts = applications.groupBy(
        split_name(loan_bucket(), settings.train_ratio).alias("split")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(is_labelled()).alias("n_labelled"),
        F.count_if(is_approved()).alias("n_approved"),
    )
    split_counts = (
        create_literal_df(spark, [("train",), ("test",)], "split string")
        .join(counts, "split", "left")
        .fillna(0)
    )
    return with_share(split_counts, applications).withColumn(
        "approval_rate", F.try_divide("n_approved", "n_labelled")
    )


def fold_imputation_statistics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cross-validation fold's imputation values from the labelled rows of the other folds."""
    train, _ = read_split(spark, data_dir, settings)
    labelled_train = with_folds(train.filter(is_labelled()), settings)
    imputation_stats = compute_out_of_fold_imputation_stats(
        labelled_train,
        get_numeric_inputs(settings),
        settings.mode_filled,
        settings.folds,
    )
    return imputation_stats.drop("n_missing")


def read_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Read the historical applications and return the training and test sets."""
    return split_by_loan(read_table(spark, data_dir, APPLICATIONS), settings)


def split_by_loan(
    applications: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split any DataFrame with a ``loan_id`` column into training and test sets."""
    is_train_row = is_train(loan_bucket(), settings.train_ratio)
    return applications.filter(is_train_row), applications.filter(~is_train_row)


def with_folds(train: DataFrame, settings: Settings) -> DataFrame:
    """Add a ``fold`` column that assigns each training row to a cross-validation fold."""
    return train.withColumn("fold", loan_bucket() % settings.folds)
