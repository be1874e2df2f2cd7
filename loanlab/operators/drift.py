"""Measure feature drift between new applicants and the models' training population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanlab.frames import union_all
from loanlab.functions.numbers import finite
from loanlab.operators.categories import sum_by_value

# Numeric columns use fixed log-scale bins, each about 28% above the last, so results are comparable across days.
BINS_PER_LOG_UNIT = 4

# Lower bound on a bin's share, since a bin that is empty in one dataset would make the PSI infinite.
MIN_BIN_SHARE = 0.0001

# Conventional PSI thresholds in credit scoring.
MODERATE_PSI_THRESHOLD = 0.1
LARGE_PSI_THRESHOLD = 0.25


def compute_psi(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the population stability index of ``new_df`` against ``history_df`` for each form column.

    The result includes ``psi`` and its severity, ``shift``. Each categorical value gets its own bin, and each column's
    missing values form one more.
    """
    binned_df = union_all(
        df.select(
            *CATEGORICAL_COLUMNS,
            *(
                F.floor(F.asinh(finite(name)) * BINS_PER_LOG_UNIT).alias(name)
                for name in NUMERIC_COLUMNS
            ),
            F.lit(is_new).alias("is_new"),
        )
        for df, is_new in ((history_df, False), (new_df, True))
    )
    count_aggs = (
        F.count_if(~F.col("is_new")).alias("n_history"),
        F.count_if("is_new").alias("n_new"),
    )
    bin_counts_df = union_all(
        sum_by_value(binned_df.groupBy(*columns).agg(*count_aggs), columns)
        for columns in (CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    )
    history_share, new_share = (
        F.greatest(
            F.try_divide(count_col, df.agg(F.count("*")).scalar()), F.lit(MIN_BIN_SHARE)
        )
        for count_col, df in (("n_history", history_df), ("n_new", new_df))
    )
    both_non_empty = (F.sum("n_history") > 0) & (F.sum("n_new") > 0)
    psi = F.col("psi")
    severity = (
        F.when(psi < MODERATE_PSI_THRESHOLD, "none")
        .when(psi < LARGE_PSI_THRESHOLD, "moderate")
        .when(psi >= LARGE_PSI_THRESHOLD, "large")
    )
    return (
        bin_counts_df.withColumn(
            "term", (new_share - history_share) * F.log(new_share / history_share)
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_history").alias("n_history"),
            F.sum("n_new").alias("n_new"),
            F.when(both_non_empty, F.sum("term")).alias("psi"),
        )
        .withColumn("shift", severity)
    )
