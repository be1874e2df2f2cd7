"""Exact quartiles and box plot statistics per group, without collecting a group's values in a single task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer. This module instead
computes value counts, sorts them by value across the cluster, and derives the quartiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.operators.joins import lookup_join
from loanlab.operators.ordering import with_sort_position, with_running_totals
from loanlab.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# At this accuracy, the sketch's rank error is at most 0.025% of the rows.
SKETCH_ACCURACY = 4000


def compute_quartiles(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n`` and the linearly interpolated ``q1``, ``median`` and ``q3`` of each group with a non-null value."""
    return _interpolate_quartiles(
        _compute_sorted_value_counts(df, by, value_col), by, value_col
    )


def compute_box_plot_stats(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return :func:`compute_quartiles` plus the whiskers (min and max within the IQR fences) and the outlier count."""
    counts = _compute_sorted_value_counts(df, by, value_col)
    quartiles = materialize(_interpolate_quartiles(counts, by, value_col))
    in_bounds = F.col(value_col).between(*_outlier_bounds())
    return (
        lookup_join(counts, quartiles, by, match_nulls=True)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(in_bounds, F.col(value_col))).alias("lo_whisker"),
            F.max(F.when(in_bounds, F.col(value_col))).alias("hi_whisker"),
            F.sum(F.when(in_bounds, 0).otherwise(F.col("copies"))).alias("outliers"),
        )
    )


def outliers(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows outside their group's IQR fences, with their ``side`` and the ``fence`` they exceed."""
    lower_bound, upper_bound = _outlier_bounds()
    is_low = F.col(value_col) < lower_bound
    return (
        lookup_join(
            df,
            materialize(compute_quartiles(df, by, value_col).select(*by, "q1", "q3")),
            by,
            match_nulls=True,
        )
        .filter(is_low | (F.col(value_col) > upper_bound))
        .select(
            *df.columns,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, lower_bound).otherwise(upper_bound).alias("fence"),
        )
    )


def compute_approx_quartiles(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute approximate quartiles and exact ``n``, ``lowest`` and ``highest`` in a single pass, without sorting."""
    sketch = F.percentile_approx(value_col, list(QUARTILES.values()), SKETCH_ACCURACY)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min(value_col).alias("lowest"),
            sketch.alias("_q"),
            F.max(value_col).alias("highest"),
        )
        .select(
            *by,
            "n",
            "lowest",
            *(F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)),
            "highest",
        )
    )


def _compute_sorted_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("copies"))
    )
    return materialize(with_sort_position(counts, *by, value_col))


def _interpolate_quartiles(
    sorted_counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    def quantile(probability: float) -> Column:
        position = f"(n - 1) * {probability}D"
        lower, upper = (
            f"min(`{value_col}`) FILTER (WHERE copies_upto > {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")

    return (
        with_running_totals(sorted_counts, by, ["copies"])
        .withColumnRenamed("copies_total", "n")
        .groupBy(*by, "n")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )


def _outlier_bounds() -> tuple[Column, Column]:
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - fence_offset, F.col("q3") + fence_offset
