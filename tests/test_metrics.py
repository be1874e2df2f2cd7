"""Tests for metric calculations and the reports built on them."""

from __future__ import annotations

import logging

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.operators import drift, metrics, roc
from loanlab.plans import evaluation_sql, exploration_sql
from loanlab.plans.evaluation import evaluation_report
from loanlab.plans.exploration import exploration_report
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, read_table
from tests.support import assert_matches_sql, assert_same_rows

CASE = "label int, prediction int, score double"


def test_metrics_match_mllib_evaluators(spark):
    predictions_df = (
        spark.range(3000)
        .select(F.round(F.rand(1), 2).alias("score"))
        .selectExpr(
            "score",
            "double(rand(2) < sqrt(score)) AS label",
            "double(score > 0.4) AS prediction",
        )
    )
    actual = metrics.evaluate(predictions_df, []).first()
    mllib_names = {
        "accuracy": "accuracy",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1": "f1",
    }
    for metric, mllib_name in mllib_names.items():
        assert actual[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
                predictions_df
            )
        )
    exact_auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    )
    assert actual.roc_auc == pytest.approx(exact_auc_evaluator.evaluate(predictions_df))


def test_confusion_matrix_distinguishes_label_from_prediction(spark):
    cell_counts = {(0, 0): 7, (0, 1): 5, (1, 0): 2, (1, 1): 3}
    predictions_df = create_literal_df(
        spark, [(*cell, 0.0) for cell, n in cell_counts.items() for _ in range(n)], CASE
    )
    confusion_df = metrics.unpivot_confusion_counts(
        metrics.compute_confusion_counts(predictions_df, []), []
    )
    assert_same_rows(
        confusion_df.collect(),
        [(0, 0, 7, 12), (0, 1, 5, 12), (1, 0, 2, 5), (1, 1, 3, 5)],
    )


def test_tied_scores_give_one_roc_threshold_and_auc_of_half(spark):
    predictions_df = create_literal_df(
        spark, [(1, 1, 0.3), (1, 1, 0.3), (0, 1, 0.3)], CASE
    )
    assert roc.area(predictions_df, []).first().roc_auc == 0.5
    assert_same_rows(
        roc.compute_curve(predictions_df, []).collect(),
        [(None, 0, 0, 0.0, 0.0), (0.3, 2, 1, 1.0, 1.0)],
    )


def test_only_auc_is_null_for_single_class(spark):
    metrics_df = metrics.evaluate(
        create_literal_df(spark, [(1, 1, 0.9), (1, 0, 0.1)], CASE), []
    )
    assert_same_rows(
        metrics_df.select(*metrics.ALL_METRICS).collect(),
        [(0.5, 1.0, 0.5, 2 / 3, None)],
    )


def test_mark_best_rounds_f1_and_breaks_ties_by_order(spark):
    rows = [(0, None), (1, 0.79), (2, 0.80001), (3, 0.80004)]
    marked_df = metrics.mark_best(
        create_literal_df(spark, rows, "listed int, f1 double"), ["listed"]
    )
    assert [row.listed for row in marked_df.collect() if row.is_best] == [2]


def test_evaluation_report_writes_tables_and_logs_best_scorer(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "loanlab"):
        report_rows = evaluation_report(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).collect()
    store = Results(spark, str(tmp_path))

    (best,) = (scorer for scorer in report_rows if scorer.is_best)
    assert f"best scorer: {best.scorer_name} with F1 {best.f1:.4f}" in caplog.text
    assert store.read("metrics").filter("is_best").first().f1 == round(best.f1, 4)
    assert (
        store.read("confusion_matrices").count()
        == store.read("comparison").count()
        == 4 * len(report_rows)
    )
    assert_matches_sql(store.read("roc_curves"), evaluation_sql.ROC_CURVES, awkward_dir)


def test_rerunning_exploration_report_replaces_charts(
    spark, small_dir, awkward_dir, tmp_path
):
    for input_dir in (small_dir, awkward_dir):
        exploration_report(spark, input_dir, output_dir=str(tmp_path))
    chart_queries = {
        "status_chart": exploration_sql.LOAN_STATUS_DISTRIBUTION,
        "income_chart": exploration_sql.INCOME_BOX_STATS,
        "credit_chart": exploration_sql.APPROVAL_RATE_BY_CREDIT_HISTORY,
    }
    for name, sql in chart_queries.items():
        assert_matches_sql(Results(spark, str(tmp_path)).read(name), sql, awkward_dir)


def test_drift_is_detected_only_in_shifted_column(spark, small_dir):
    history_df = read_table(spark, small_dir, APPLICATIONS)
    psi_rows = drift.compute_psi(
        history_df, history_df.withColumn("loan_amount", F.col("loan_amount") * 2)
    ).collect()
    assert {row.column_name: row.shift for row in psi_rows if row.psi} == {
        "loan_amount": "large"
    }
