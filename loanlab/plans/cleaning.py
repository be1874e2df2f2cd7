"""Jobs that impute missing values in historical applications and derive the income features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import DERIVED_FROM
from loanlab.functions.loans import income_features
from loanlab.operators.exploration import with_finite_numbers
from loanlab.operators.imputation import fill_missing, compute_imputation_stats
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table


def imputation_statistics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the mean or mode used to impute each column, and the number of missing values."""
    stats_df = compute_imputation_stats(
        read_table(spark, data_dir, APPLICATIONS),
        settings.mean_filled,
        settings.mode_filled,
    )
    strategy = F.when(
        F.col("column_name").isin(*settings.mean_filled), "mean"
    ).otherwise("mode")
    return stats_df.select(
        "column_name",
        strategy.alias("strategy"),
        "mean_value",
        "mode_value",
        "n_missing",
    )


def impute_numeric_means(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing loan amounts, terms and credit histories with the column mean."""
    numeric_df = read_table(spark, data_dir, APPLICATIONS).select(
        "loan_id", *settings.mean_filled
    )
    return fill_missing(numeric_df, means=settings.mean_filled)


def impute_category_modes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing categorical applicant attributes with the column mode."""
    categorical_df = read_table(spark, data_dir, APPLICATIONS).select(
        "loan_id", *settings.mode_filled
    )
    return fill_missing(categorical_df, modes=settings.mode_filled)


def derive_income_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined income and the income-to-loan ratio from the raw applications, without imputation."""
    return (
        read_table(spark, data_dir, APPLICATIONS)
        .withColumns(income_features())
        .select("loan_id", *DERIVED_FROM)
    )


def clean_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop the identifiers, impute missing values and add the income features. Writes ``cleaned_applications``.

    Configured columns that are missing from the table are skipped, along with any features derived from them.
    """
    applications_df = with_finite_numbers(
        read_table(spark, data_dir, APPLICATIONS).drop(*settings.dropped_columns)
    )
    available_columns = set(applications_df.columns)
    derived_features = {
        name: expr
        for name, expr in income_features().items()
        if available_columns.issuperset(DERIVED_FROM[name])
    }
    cleaned_df = fill_missing(
        applications_df, settings.mean_filled, settings.mode_filled
    ).withColumns(derived_features)
    return Results(spark, output_dir).write("cleaned_applications", cleaned_df)
