"""Running totals and row numbers over groups of any size.

A window partitioned by group sorts each whole group in a single task. This module instead sorts the rows across the
cluster and splits them into blocks. Windows run within each block, and the offset from preceding blocks is joined in
from a much smaller table of block totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.operators.joins import shuffle_join
from loanlab.workspace import materialize

BLOCK_BITS = 16
POSITION = "_position"


def with_sort_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort ``rows`` by ``order`` and add a monotonically increasing ``POSITION``, which may have gaps.

    The gaps can differ between evaluations, so materialize the result before using it twice in one query plan.
    Rows that tie on ``order`` go to the same partition, so pre-aggregate them or add a tie-breaker.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(POSITION, F.monotonically_increasing_id())


def with_group_sort_position(
    rows: DataFrame, by: Sequence[str], order: Column | str
) -> DataFrame:
    """Like :func:`with_sort_position` on ``by`` and ``order``, but groups within a partition are interleaved.

    Spark's sort is only fast when the first sort key distinguishes rows, which the key of a large group does not.
    """
    sorted_df = rows.repartitionByRange(*by, order).sortWithinPartitions(order, *by)
    return sorted_df.withColumn(POSITION, F.monotonically_increasing_id())


def block() -> Column:
    """Return the block ID of a :func:`with_sort_position` row. A block has up to ``2 ** BLOCK_BITS`` adjacent rows."""
    return F.shiftright(POSITION, BLOCK_BITS)


def with_running_totals(
    sorted_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add each count column's inclusive running total ``<count>_upto`` and overall total ``<count>_total`` per group.

    ``sorted_df`` must be the materialized output of either :func:`with_sort_position`, with ``by`` as the leading sort
    columns, or :func:`with_group_sort_position`.
    """
    # A single struct join key also matches null groups, and lets the join reuse the window's shuffle.
    rows = sorted_df.withColumn("_cell", F.struct(block().alias("_block"), *by))
    block_window = (
        Window.partitionBy("_cell")
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in by)).orderBy(
        "_cell._block"
    )
    cumulative_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    block_sums = rows.groupBy("_cell").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = block_sums.select(
        "_cell",
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"_{name}_before")
            for name in count_cols
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in count_cols),
    )
    block_running_totals = rows.withColumns(
        {f"{name}_upto": F.sum(name).over(block_window) for name in count_cols}
    )
    return (
        shuffle_join(block_running_totals, offsets, ["_cell"])
        .withColumns(
            {
                f"{name}_upto": F.col(f"{name}_upto") + F.col(f"_{name}_before")
                for name in count_cols
            }
        )
        .drop("_cell", POSITION, *(f"_{name}_before" for name in count_cols))
    )


def with_row_index(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``row_index`` within each group, sorted by ``order``."""
    sorted_df = materialize(with_sort_position(rows, *by, *order)).withColumn(
        "_one", F.lit(1)
    )
    return with_running_totals(sorted_df, by, ["_one"]).select(
        *rows.columns,
        (F.col("_one_upto") - 1).alias("row_index"),
        F.col("_one_total").alias("group_size"),
    )
