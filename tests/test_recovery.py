"""Results can be recomputed after executors lose all shuffle outputs and cached blocks."""

from __future__ import annotations

import pytest

from loanlab.plans import evaluation, explanation, exploration
from tests.support import (
    FAST_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    get_job_sql,
)


def drop_shuffle_outputs_and_cached_blocks(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [evaluation.roc_curves, evaluation.metrics_by_branch, exploration.income_box_stats],
)
def test_sorted_counts_are_unchanged_after_executor_loss(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    result_df.collect()
    drop_shuffle_outputs_and_cached_blocks(spark)
    assert_matches_sql(result_df, get_job_sql(job), awkward_dir)


def test_permutation_importance_is_unchanged_after_executor_loss(spark, awkward_dir):
    result_df = explanation.permutation_importance(
        spark, awkward_dir, settings=FAST_SETTINGS
    )
    expected = result_df.collect()
    drop_shuffle_outputs_and_cached_blocks(spark)
    assert_same_rows(result_df.collect(), expected)
