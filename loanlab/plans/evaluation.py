"""Jobs that evaluate external scoring services and the fixed scorecard against the lender's actual decisions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import CATEGORICAL_COLUMNS
from loanlab.functions.loans import is_labelled, label, scorecard
from loanlab.operators import metrics, roc
from loanlab.operators.score_bands import ScoreBins
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, SCORERS, SCORES, read_table

log = logging.getLogger(__name__)

_SCORER = ["scorer_id"]


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix; a scorer with no labelled scores gets zero counts."""
    scorers_df, labelled_df = _read_scorers_and_scores(spark, data_dir)
    confusion_df = metrics.fill_missing_groups(
        scorers_df, metrics.compute_confusion_counts(labelled_df, _SCORER), _SCORER
    )
    return metrics.unpivot_confusion_counts(confusion_df, _SCORER).drop("n_label")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorer's precision, recall and F1 separately for approvals and rejections."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return metrics.compute_per_class_metrics(
        metrics.compute_confusion_counts(labelled_df, _SCORER), _SCORER
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorer's accuracy, precision, recall and F1 in long format for a bar chart."""
    scorers_df, labelled_df = _read_scorers_and_scores(spark, data_dir)
    metrics_df = metrics.with_class_metrics(
        metrics.compute_confusion_counts(labelled_df, _SCORER)
    ).join(scorers_df, _SCORER)
    return metrics.comparison(metrics_df, scorers_df.columns).select(
        "scorer_id", "metric", "scorer_name", "value"
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with a point for every distinct score."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return roc.compute_curve(labelled_df, _SCORER)


def roc_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scorer's ROC curve to 1001 points, accurate to within 0.001 on either axis."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return roc.compute_approx_curve(labelled_df, _SCORER)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve."""
    scorers_df, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return metrics.fill_missing_groups(
        scorers_df.select(_SCORER), roc.area(labelled_df, _SCORER), _SCORER
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's area under the ROC curve to within 0.0015, without sorting the scores."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return roc.compute_approx_auc(labelled_df, _SCORER)


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approval threshold that maximises each scorer's weighted F1."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir)
    return metrics.find_best_thresholds(labelled_df, _SCORER)


def metrics_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's accuracy and ROC AUC per branch to identify where it underperforms."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir, ["branch_id"])
    group_columns = [*_SCORER, "branch_id"]
    # Derive the bins from the raw scores; using labelled_df would run its join twice.
    scores_df, _, _ = _read_evaluation_tables(spark, data_dir)
    return metrics.evaluate(labelled_df, group_columns, ScoreBins.of(scores_df)).select(
        *group_columns, "n", "accuracy", "roc_auc"
    )


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's approval and error rates across groups of applicants."""
    _, labelled_df = _read_scorers_and_scores(spark, data_dir, CATEGORICAL_COLUMNS)
    return metrics.compute_rates_by_value(labelled_df, CATEGORICAL_COLUMNS, _SCORER)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of scorers that output probabilities, using ten score bins."""
    scores_df, scorers_df, applications_df = _read_evaluation_tables(spark, data_dir)
    labelled_df = metrics.build_labelled_scores(
        scores_df,
        scorers_df.filter(F.col("score_kind") == "probability"),
        applications_df,
    )
    return metrics.compute_calibration(labelled_df, _SCORER)


def evaluation_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all scorers and flag the best by F1.

    Writes ``metrics`` (rounded, unlike the returned table), ``confusion_matrices``, ``roc_curves`` and ``comparison``.
    """
    scorers_df, labelled_df = _read_scorers_and_scores(spark, data_dir)
    metrics_df, curves_df = metrics.evaluate_with_curves(labelled_df, _SCORER)
    metrics_df = metrics.mark_best(metrics_df.join(scorers_df, _SCORER), _SCORER)
    tables = metrics.build_report_tables(
        metrics_df, curves_df, "scorer_id", ["scorer_name", "n"]
    )
    report_df = Results(spark, output_dir).write_all(tables)["metrics"]
    if best_scorer := report_df.filter("is_best").first():
        log.info(
            "best scorer: %s with F1 %.4f", best_scorer.scorer_name, best_scorer.f1
        )
    return metrics_df.select(report_df.columns)


def scorecard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed-weight scorecard on all decided applications, as the mark for trained models to beat."""
    return metrics.evaluate(_read_scorecard_predictions(spark, data_dir), []).select(
        *metrics.CONFUSION_CELLS, *metrics.ALL_METRICS
    )


def scorecard_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's full ROC curve to assess alternatives to its one-point approval threshold."""
    return roc.compute_curve(_read_scorecard_predictions(spark, data_dir), [])


def _read_scorecard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, APPLICATIONS)
        .filter(is_labelled())
        .withColumns({"label": label(), **scorecard()})
    )


def _read_evaluation_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in (SCORES, SCORERS, APPLICATIONS)
    ]


def _read_scorers_and_scores(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the scorers' IDs and names, and their labelled scores."""
    scores_df, scorers_df, applications_df = _read_evaluation_tables(spark, data_dir)
    return scorers_df.select("scorer_id", "scorer_name"), metrics.build_labelled_scores(
        scores_df, scorers_df, applications_df, attributes
    )
