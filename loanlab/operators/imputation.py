"""Mean and mode imputation of missing values.

Fill values are derived from *column stats*, computed in one scan for any number of columns. The stats have one row per
numeric column and one per value of each categorical column: ``column_name``, ``value``, ``n_values``, ``n_missing``,
plus ``total``, ``lowest`` and ``highest`` for numeric columns. Stats of disjoint sets of rows are mergeable, so folds
and micro-batches can be combined without rescanning the data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.functions.numbers import finite_columns

log = logging.getLogger(__name__)

COLUMN_STATS_SCHEMA = "column_name string, value string, n_values bigint, n_missing bigint, total double, lowest double, highest double"


def compute_column_stats(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the column stats of ``df``, grouped by the ``by`` columns."""
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`) AS `_{agg_func}_{name}`")
        for name in numeric_cols
        for agg_func in ("count", "sum", "min", "max")
    ]
    entries = [
        f"('{name}', NULL, `_count_{name}`, _rows - `_count_{name}`, `_sum_{name}`, `_min_{name}`, `_max_{name}`)"
        for name in numeric_cols
    ] + [
        f"('{name}', `{name}`, nvl2(`{name}`, _rows, 0), nvl2(`{name}`, 0, _rows), NULL, NULL, NULL)"
        for name in categorical_cols
    ]
    typed_entries = F.array(
        *(
            F.expr(f"CAST({entry} AS struct<{COLUMN_STATS_SCHEMA}>)")
            for entry in entries
        )
    )
    # Category combinations have low cardinality, so grouping by all of them first leaves few rows to unpivot.
    grouped = df.withColumns(finite_columns(numeric_cols)).groupBy(
        *by, *categorical_cols
    )
    return merge_column_stats(
        grouped.agg(F.count("*").alias("_rows"), *agg_exprs).select(
            *by, F.inline(typed_entries)
        ),
        by,
    )


def merge_column_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge a union of partial column stats into overall stats for each group."""
    return stats.groupBy(*by, "column_name", "value").agg(
        *(F.sum(name).alias(name) for name in ("n_values", "n_missing", "total")),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def with_empty_entries(
    stats: DataFrame, columns: Sequence[str], n_folds: int | None = None
) -> DataFrame:
    """Append a zero-count row per column (and fold), so that each is reported even when the input is empty."""
    empty_stats = create_literal_df(
        stats.sparkSession,
        [(name, None, 0, 0, None, None, None) for name in columns],
        COLUMN_STATS_SCHEMA,
    )
    if n_folds is not None:
        empty_stats = empty_stats.withColumn(
            "fold", F.explode(F.lit(list(range(n_folds))))
        )
    return stats.unionByName(empty_stats)


def mean_from_stats() -> Column:
    """Return a numeric column's mean from its stats, clamped to its range so that a constant column's mean is exact."""
    return F.greatest("lowest", F.least("highest", F.try_divide("total", "n_values")))


def fill_values(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_values``, ``n_missing``, and ``mean_value`` or ``mode_value`` for each column.

    The mode ignores nulls, and ties are broken by the lowest value in code point order.
    """
    mode_sort_key = F.when(
        F.col("value").isNotNull(), F.struct(-F.col("n_values"), "value")
    )
    return stats.groupBy(*by, "column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_missing").alias("n_missing"),
        F.max(mean_from_stats()).alias("mean_value"),
        F.min(mode_sort_key)["value"].alias("mode_value"),
    )


def compute_imputation_stats(
    df: DataFrame, means: Sequence[str], modes: Sequence[str]
) -> DataFrame:
    """Compute :func:`fill_values` for ``df``, with exactly one row per listed column."""
    return fill_values(
        with_empty_entries(compute_column_stats(df, means, modes), [*means, *modes])
    )


def compute_out_of_fold_imputation_stats(
    df: DataFrame, means: Sequence[str], modes: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute :func:`fill_values` for each ``fold`` from the rows of all other folds, in a single scan."""
    other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))
    out_of_fold_stats = compute_column_stats(df, means, modes, by=["fold"]).withColumn(
        "fold", F.explode(other_folds)
    )
    return fill_values(
        merge_column_stats(
            with_empty_entries(out_of_fold_stats, [*means, *modes], n_folds), ["fold"]
        ),
        ["fold"],
    )


def fill_missing(
    df: DataFrame, means: Sequence[str] = (), modes: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with each column's mean or mode. Columns that are absent or have no values are not filled.

    Numeric columns are cast to double first, so a mean is never truncated to an integer.
    """
    means, modes = (
        [name for name in names if name in df.columns] for names in (means, modes)
    )
    if not means and not modes:
        return df
    cleaned_cols = finite_columns(means) | {
        name: F.col(name).cast("string") for name in modes
    }
    imputed_cols = {}
    for stats in compute_imputation_stats(df, means, modes).collect():
        fill_value = (
            stats.mean_value if stats.column_name in means else stats.mode_value
        )
        log.info(
            "%s: filling %d gaps with %r",
            stats.column_name,
            stats.n_missing,
            fill_value,
        )
        imputed_cols[stats.column_name] = F.coalesce(
            cleaned_cols[stats.column_name], F.lit(fill_value)
        )
    return df.withColumns(imputed_cols)
