"""Column profiling and exploratory chart aggregations for raw loan applications."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.functions.loans import combined_income, is_approved
from loanlab.functions.numbers import finite, finite_columns
from loanlab.operators.categories import sum_by_value
from loanlab.operators.joins import shuffle_join
from loanlab.operators.quantiles import compute_box_plot_stats, compute_quartiles

_Z_95 = 1.96


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        finite_columns(
            name for name, dtype in df.dtypes if dtype in ("double", "float")
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and missing value count, using a single scan."""
    non_null_counts = F.array(*(F.count(name) for name in df.columns))
    counts_df = with_finite_numbers(df).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("present")
    )
    col_idx = F.col("place")
    return counts_df.select(
        "n_rows", F.posexplode("present").alias("place", "n_present")
    ).select(
        F.get(F.lit(df.columns), col_idx).alias("column_name"),
        (col_idx + 1).alias("column_no"),
        F.get(F.lit([dtype for _, dtype in df.dtypes]), col_idx).alias("data_type"),
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        (F.col("n_present") == 0).alias("all_missing"),
    )


def with_share(
    counts_df: DataFrame, population_df: DataFrame, count_col: str = "n"
) -> DataFrame:
    """Add a ``share`` column: ``count_col`` divided by the row count of ``population_df``."""
    return counts_df.withColumn(
        "share", F.try_divide(count_col, population_df.agg(F.count("*")).scalar())
    )


def status_distribution(applications_df: DataFrame) -> DataFrame:
    """Return the count ``n`` and ``share`` of each raw ``loan_status`` value, including null."""
    return with_share(
        applications_df.groupBy("loan_status").agg(F.count("*").alias("n")),
        applications_df,
    )


def approval_by_credit_history(applications_df: DataFrame) -> DataFrame:
    """Compute the approval rate by ``credit_history``. Missing values form their own group and are not mean-imputed."""
    group_cols = ["credit_history"]
    return _with_approval_rate(
        _count_approvals(
            applications_df.withColumns(finite_columns(group_cols)), group_cols
        )
    )


def approval_by_category(
    applications_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the approval rate by ``column_name`` and ``value``."""
    return _with_approval_rate(
        sum_by_value(_count_approvals(applications_df, columns), columns)
    )


def with_bootstrap_interval(
    rates_df: DataFrame, seed: int, n_resamples: int = 1000
) -> DataFrame:
    """Add ``ci_low`` and ``ci_high``, the 95% percentile bootstrap interval of ``n_approved / n``.

    Sampling ``n`` of a group's 0/1 outcomes with replacement is equivalent to one binomial draw, so resamples are
    generated from the two counts without rescanning the applications.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_ci(sizes: pd.Series, approvals: pd.Series) -> pd.Series:
        def compute_ci(n: int, approved: int) -> np.ndarray:
            samples = np.random.default_rng([seed % 2**64, n, approved]).binomial(
                n, approved / n, n_resamples
            )
            return np.quantile(samples, [0.025, 0.975], method="nearest") / n

        return pd.Series(
            [
                compute_ci(n, approved)
                for n, approved in zip(sizes, approvals, strict=True)
            ],
            dtype=object,
        )

    bounds = bootstrap_ci("n", "n_approved")
    return rates_df.withColumns({"ci_low": bounds[0], "ci_high": bounds[1]})


def income_boxes(applications_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of combined income for each ``loan_status``."""
    income_df = applications_df.select(
        "loan_status", combined_income().alias("combined_income")
    )
    return compute_box_plot_stats(income_df, ["loan_status"], "combined_income")


def chart_tables(applications_df: DataFrame) -> dict[str, DataFrame]:
    """Return the DataFrames for the three exploratory charts, keyed by table name."""
    return {
        "status_chart": status_distribution(applications_df),
        "income_chart": income_boxes(applications_df),
        "credit_chart": approval_by_credit_history(applications_df),
    }


def summarize_branches(applications_df: DataFrame) -> DataFrame:
    """Compute the application count, overall and good-credit approval rates, and income quartiles by ``branch_id``."""
    approved = is_approved().cast("double")
    rates_df = applications_df.groupBy("branch_id").agg(
        F.count("*").alias("n"),
        F.avg(approved).alias("rate"),
        F.avg(F.when(finite("credit_history") == 1, approved)).alias(
            "good_credit_rate"
        ),
    )
    income_df = applications_df.select("branch_id", combined_income().alias("income"))
    quartiles_df = compute_quartiles(income_df, ["branch_id"], "income").drop("n")
    return shuffle_join(rates_df, quartiles_df, ["branch_id"], "left", match_nulls=True)


def _count_approvals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(is_approved()).alias("n_approved")
    )


def _with_approval_rate(counts_df: DataFrame) -> DataFrame:
    """Add ``rate`` and the ``half_width`` of its 95% normal confidence interval (null for single-row groups)."""
    rate = F.col("n_approved") / F.col("n")
    standard_error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("n") - 1))
    return counts_df.withColumns({"rate": rate, "half_width": _Z_95 * standard_error})
