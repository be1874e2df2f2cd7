"""Score binning limits partition sizes without changing any metric."""

from __future__ import annotations

import math
import random
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.operators import metrics
from loanlab.operators.score_bands import ScoreBins
from tests.support import pairwise_auc

CASE = "branch_id bigint, label int, prediction int, score double"
MAX_FLOAT = sys.float_info.max


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "frequent", [(-0.0, 0.0), (-MAX_FLOAT, MAX_FLOAT), (0.5, math.nextafter(0.5, 1))]
)
def test_binning_preserves_metrics_with_ties_extremes_and_nulls(spark, frequent):
    rng = random.Random(1)
    scores = [
        *frequent * 150,
        *(rng.uniform(-1, 1) for _ in range(240)),
        5e-324,
        -5e-324,
    ]
    rows = [
        (rng.choice([1, 1, 2, None]), rng.randrange(2), rng.choice([0, 1, None]), score)
        for score in scores
    ]
    rows += [*rows[-20:], (3, 1, 1, 0.25), (1, None, 1, 0.25), (4, None, 0, 0.25)]
    predictions_df = create_literal_df(spark, rows, CASE).repartition(4)
    bins = ScoreBins.of(predictions_df)
    assert max(bins.parts) > 1

    actual = metrics.evaluate(predictions_df, ["branch_id"], bins).collect()

    assert Counter(actual) == Counter(
        metrics.evaluate(predictions_df, ["branch_id"]).collect()
    )
    auc_by_branch = {row.branch_id: row.roc_auc for row in actual}
    _, labels, _, scores = zip(*(row for row in rows if row[0] is None), strict=True)
    assert auc_by_branch[None] == pytest.approx(
        pairwise_auc(labels, [sorted(scores).index(score) for score in scores])
    )
    assert auc_by_branch[3] is None


@pytest.mark.parametrize("by", [[], ["branch_id"]])
def test_binning_preserves_metrics_on_empty_input(spark, by):
    empty_df = create_literal_df(spark, [], CASE)
    bins = ScoreBins([0.5, MAX_FLOAT], [1, 1])
    assert (
        metrics.evaluate(empty_df, by, bins).collect()
        == metrics.evaluate(empty_df, by).collect()
    )


@pytest.mark.parametrize("scores", [[], [None, math.nan, math.inf], [0.1, 0.2] * 10])
def test_missing_or_mostly_tied_scores_are_not_binned(spark, scores):
    assert (
        ScoreBins.of(
            create_literal_df(spark, [(score,) for score in scores], "score double")
        )
        is None
    )


@pytest.mark.usefixtures("as_if_huge")
def test_group_with_skewed_scores_is_ranked_across_multiple_partitions(spark):
    score_expr = "if(id % 2 = 0, 600D, 600 + (id - 20000) / 1e9) AS score"
    predictions_df = spark.range(40_000, numPartitions=8).selectExpr(
        score_expr, "int(id % 3 = 0) AS label"
    )
    partition_counts_df = (
        ScoreBins.of(predictions_df)
        .coarsen(predictions_df, [])
        .groupBy(F.spark_partition_id())
        .agg(F.count("_lead").alias("n"))
    )
    assert max(row.n for row in partition_counts_df.collect()) < 40_000 / 2
