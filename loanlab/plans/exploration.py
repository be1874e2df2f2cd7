"""Exploratory data analysis jobs for historical loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import CATEGORICAL_COLUMNS
from loanlab.functions.loans import combined_income
from loanlab.functions.reshaping import unpivot_columns
from loanlab.operators import exploration, quantiles
from loanlab.operators.categories import value_counts
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table

PREVIEW_ROWS = 5


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each column in the applications table."""
    return exploration.profile(read_table(spark, data_dir, APPLICATIONS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five applications, ordered by ``loan_id`` to keep the preview deterministic."""
    preview = (
        read_table(spark, data_dir, APPLICATIONS)
        .drop("row_no")
        .orderBy("loan_id")
        .limit(PREVIEW_ROWS)
    )
    return exploration.with_finite_numbers(preview)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, which also exposes inconsistent spellings."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    return exploration.with_share(
        value_counts(applications, CATEGORICAL_COLUMNS), applications
    )


def loan_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance: the count and share of applications per loan status."""
    return exploration.status_distribution(read_table(spark, data_dir, APPLICATIONS))


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of combined income per loan status."""
    return exploration.income_boxes(read_table(spark, data_dir, APPLICATIONS))


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose combined income is outside the IQR fences for their loan status."""
    return quantiles.outliers(
        _read_combined_incomes(spark, data_dir), ["loan_status"], "combined_income"
    )


def income_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate income quartiles per loan status in one pass, with a rank error of at most 0.025%."""
    quartiles = quantiles.compute_approx_quartiles(
        _read_combined_incomes(spark, data_dir), ["loan_status"], "combined_income"
    )
    return quartiles.withColumnsRenamed(
        {"lowest": "min_income", "highest": "max_income"}
    )


def approval_rate_by_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate by credit history, with the half-width of its 95% confidence interval."""
    return exploration.approval_by_credit_history(
        read_table(spark, data_dir, APPLICATIONS)
    )


def approval_rate_bootstrap(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approval rate by credit history, with its 95% bootstrap confidence interval."""
    rates = exploration.with_bootstrap_interval(
        approval_rate_by_credit_history(spark, data_dir), settings.seed
    )
    return rates.select("credit_history", "n", "rate", "ci_low", "ci_high")


def approval_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate and 95% confidence interval half-width for each value of each categorical column."""
    rates = exploration.approval_by_category(
        read_table(spark, data_dir, APPLICATIONS), CATEGORICAL_COLUMNS
    )
    return rates.drop("n_approved")


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval rates and incomes by branch, to show where similar applications get different outcomes."""
    return exploration.summarize_branches(read_table(spark, data_dir, APPLICATIONS))


def exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``status_chart``, ``income_chart`` and ``credit_chart``, and return their statistics in long format."""
    charts = Results(spark, output_dir).write_all(
        exploration.chart_tables(read_table(spark, data_dir, APPLICATIONS))
    )

    def unpivot_chart(chart: str, group_col: str, *stat_cols: str) -> DataFrame:
        return charts[f"{chart}_chart"].select(
            F.lit(chart).alias("chart"),
            group_col,
            unpivot_columns(stat_cols, "statistic"),
        )

    return (
        unpivot_chart("status", "loan_status", "n")
        .unionByName(
            unpivot_chart(
                "income",
                "loan_status",
                "q1",
                "median",
                "q3",
                "lo_whisker",
                "hi_whisker",
                "outliers",
            )
        )
        .unionByName(
            unpivot_chart("credit", "credit_history", "n", "rate"),
            allowMissingColumns=True,
        )
        .select("chart", "loan_status", "credit_history", "statistic", "value")
    )


def _read_combined_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_table(spark, data_dir, APPLICATIONS)
    return applications.select(
        "loan_id", "loan_status", combined_income().alias("combined_income")
    )
