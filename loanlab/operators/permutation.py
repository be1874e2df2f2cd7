"""Permutation importance: the drop in a model's ROC AUC when one column's values are randomly permuted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.concurrency import get_compute_partition_count
from loanlab.functions.loans import is_labelled
from loanlab.operators import roc
from loanlab.operators.copies import partition_weighted_rows, explode_weighted_rows
from loanlab.operators.training import TrainedModels
from loanlab.workspace import materialize

_UNSHUFFLED = ""
_ROWS_PER_RING = 1000
_ROWS_PER_PARTITION = 1_000_000


def importance(models: TrainedModels, applications: DataFrame, seed: int) -> DataFrame:
    """Compute the baseline AUC, permuted AUC and their difference on labelled rows, per model and input column.

    A single random permutation of the whole table pairs every row with a donor row. Each variant of a row takes one
    column from its donor, and all variants are scored and evaluated in a single query plan.
    """
    columns = models.encoding.inputs
    paired = with_donors(
        applications.filter(is_labelled()).select(*columns, "loan_status"), seed
    )
    permuted_col = F.col("column_name")
    variants = paired.withColumn(
        "column_name", F.explode(F.lit([_UNSHUFFLED, *columns]))
    ).withColumns(
        {
            name: F.when(permuted_col == name, F.col("donor")[name]).otherwise(
                F.col(name)
            )
            for name in columns
        }
    )
    auc_scores = materialize(
        roc.area(models.cases(variants, ["column_name"]), ["model", "column_name"])
    )
    baseline = auc_scores.filter(permuted_col == _UNSHUFFLED).select(
        "model", F.col("roc_auc").alias("base_auc")
    )
    return (
        auc_scores.filter(permuted_col != _UNSHUFFLED)
        .join(baseline, "model")
        .select(
            "model",
            "column_name",
            (F.col("n_approved") + F.col("n_rejected")).alias("n_test"),
            "base_auc",
            F.col("roc_auc").alias("shuffled_auc"),
            (F.col("base_auc") - F.col("roc_auc")).alias("importance"),
        )
    )


def with_donors(df: DataFrame, seed: int) -> DataFrame:
    """Add a ``donor`` struct holding another random row, using every row as a donor exactly once.

    Rows are hashed into small buckets (rings), and each row's donor is the next row in its bucket, wrapping around.
    Every row is equally likely to be the donor, and duplicates are bucketed independently. The hash depends on the
    seed, the row's content and its index among its duplicates, so partitioning and cluster size do not affect it.
    """
    n_rows = df.count()
    exploded = explode_weighted_rows(
        materialize(partition_weighted_rows(df, 1 + n_rows // _ROWS_PER_PARTITION))
    )
    row_hash = F.xxhash64(F.lit(seed), "place", "copy")
    bucket_window = Window.partitionBy("_ring").orderBy("_draw")
    return (
        exploded.select(
            *df.columns,
            row_hash.alias("_draw"),
            F.pmod(row_hash, 1 + n_rows // _ROWS_PER_RING).alias("_ring"),
        )
        .repartition(get_compute_partition_count(df.sparkSession), "_ring")
        .withColumn("donor", F.struct(*df.columns))
        .withColumn(
            "donor",
            F.coalesce(
                F.lead("donor").over(bucket_window),
                F.first("donor").over(bucket_window),
            ),
        )
        .drop("_ring", "_draw")
    )
