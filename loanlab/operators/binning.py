"""Approximate equal-frequency binning of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df

# The initial histogram uses buckets with a relative width of 0.4% (0.004 absolute near zero). All finite doubles
# span fewer than 364,000 buckets, and incomes span a few thousand.
_BUCKETS_PER_LOG_UNIT = 256
_SUB_BUCKETS_PER_BUCKET = 1024


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return fewer than ``num_bins`` ascending edges per column, each between two of its values, which must be finite.

    Edges come from a histogram, which unlike a quantile sketch does not depend on row order. Buckets are subdivided
    until none with multiple distinct values exceeds half a bin's rows, however tightly the values are clustered. A
    column with at most ``num_bins`` distinct values gets an edge between each adjacent pair.
    """
    if not columns:
        return {}
    x = F.col("x")
    low = F.col("low")
    high = F.col("high")
    values_df = df.select(F.posexplode(F.array(*columns)).alias("column", "x"))
    histogram = _collect_histogram(
        values_df, F.floor(F.asinh(x) * _BUCKETS_PER_LOG_UNIT)
    )
    while oversized := {
        bucket
        for buckets in _group_buckets_by_column(histogram, columns)
        for bucket in _find_oversized_buckets(buckets, num_bins)
    }:
        # Small enough to broadcast: at most 2 * num_bins oversized buckets per column.
        ranges_df = create_literal_df(
            df.sparkSession, oversized, "column int, n bigint, low double, high double"
        )
        in_range_df = values_df.join(F.broadcast(ranges_df), "column").filter(
            x.between(low, high)
        )
        histogram = histogram - oversized | _collect_histogram(
            in_range_df,
            low,
            F.floor((x - low) / (high - low) * _SUB_BUCKETS_PER_BUCKET),
        )
    return {
        name: _edges_from_histogram(buckets, num_bins)
        for name, buckets in zip(
            columns, _group_buckets_by_column(histogram, columns), strict=True
        )
    }


def bucketize(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``edges`` with its bin index. Bin k holds the values up to and including edge k."""
    df = df.withColumns(
        {name: F.lit(0.0) for name, col_edges in edges.items() if not col_edges}
    )
    bin_cols = [name for name, col_edges in edges.items() if col_edges]
    if not bin_cols:
        return df
    input_cols = [f"{name}_unbinned" for name in bin_cols]
    splits = [
        [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges[name]), math.inf]
        for name in bin_cols
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=input_cols, outputCols=bin_cols
    )
    return bucketizer.transform(
        df.withColumnsRenamed(dict(zip(bin_cols, input_cols, strict=True)))
    ).drop(*input_cols)


def _collect_histogram(values_df: DataFrame, *bucket_keys: Column) -> set[Row]:
    aggs = (
        F.count("*").alias("n"),
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
    )
    return set(
        values_df.groupBy("column", *bucket_keys)
        .agg(*aggs)
        .select("column", "n", "lowest", "highest")
        .collect()
    )


def _group_buckets_by_column(
    histogram: set[Row], columns: Sequence[str]
) -> list[list[Row]]:
    sorted_buckets = sorted(histogram, key=lambda bucket: bucket.lowest)
    return [
        [bucket for bucket in sorted_buckets if bucket.column == col_idx]
        for col_idx in range(len(columns))
    ]


def _find_oversized_buckets(buckets: Sequence[Row], num_bins: int) -> list[Row]:
    max_count = (
        sum(bucket.n for bucket in buckets) / (2 * num_bins)
        if len(buckets) > num_bins
        else 0
    )
    return [
        bucket
        for bucket in buckets
        if bucket.n > max_count and bucket.lowest < bucket.highest
    ]


def _edges_from_histogram(buckets: Sequence[Row], num_bins: int) -> list[float]:
    split_indices = range(len(buckets) - 1)
    if len(buckets) > num_bins:
        cum_counts = np.cumsum([bucket.n for bucket in buckets])
        split_indices = sorted(
            {
                int(np.abs(cum_counts[:-1] - cum_counts[-1] * k / num_bins).argmin())
                for k in range(1, num_bins)
            }
        )
    return [buckets[i].highest / 2 + buckets[i + 1].lowest / 2 for i in split_indices]
