"""Classification metrics for predictions: rows with ``label``, ``score`` and ``prediction``, where 1 means approved.

Every function evaluates any number of groups, such as models, scorers or branches, in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.functions.loans import is_labelled, label
from loanlab.functions.numbers import is_finite
from loanlab.functions.reshaping import unpivot_columns
from loanlab.operators import roc
from loanlab.operators.categories import sum_by_value
from loanlab.operators.codebook import Codebook
from loanlab.operators.joins import lookup_join, skew_safe_join
from loanlab.operators.score_bands import ScoreBins
from loanlab.workspace import materialize

# Maps each confusion matrix cell to its (true label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_METRICS = ("accuracy", "precision", "recall", "f1")
ALL_METRICS = (*CLASS_METRICS, "roc_auc")
REPORT_DECIMAL_PLACES = 4
CALIBRATION_BINS = 10


def build_labelled_scores(
    scores: DataFrame,
    scorers: DataFrame,
    applications: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return a prediction for each finite score from a known scorer on a labelled loan, with the loan's ``attributes``.

    Duplicate scores are kept. Applications are deduplicated so that the join does not fan out.
    """
    outcomes = applications.filter(is_labelled()).select(
        "loan_id", label().alias("label"), *attributes
    )
    valid_scores = lookup_join(
        scores.filter(is_finite("score")),
        scorers.select("scorer_id", "cutoff"),
        ["scorer_id"],
    )
    # Predict before the join so the cutoff is pruned from the shuffle, along with the score if the caller ignores it.
    predictions = valid_scores.withColumn(
        "prediction", (F.col("score") > F.col("cutoff")).cast("int")
    )
    return _with_outcomes(predictions, outcomes).select(
        "scorer_id", *attributes, "label", "score", "prediction"
    )


def compute_confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` for each group."""
    return predictions.groupBy(*by).agg(
        *(
            F.count_if(condition).alias(cell)
            for cell, condition in _confusion_cell_conditions().items()
        )
    )


def evaluate(
    predictions: DataFrame, by: Sequence[str], score_bins: ScoreBins | None = None
) -> DataFrame:
    """Compute the confusion counts, ``n`` and all five metrics for each group in a single pass.

    Passing ``score_bins`` saves shuffles without changing the result.
    """
    return with_class_metrics(
        roc.area(
            predictions, by, also_count=_confusion_cell_conditions(), bands=score_bins
        )
    )


def evaluate_with_curves(
    predictions: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute the :func:`evaluate` metrics and each group's ROC curve in the same pass."""
    counts, curves = roc.compute_auc_and_curve(
        predictions, by, also_count=_confusion_cell_conditions()
    )
    return with_class_metrics(counts), curves


def fill_missing_groups(
    groups: DataFrame, metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join ``metrics`` onto ``groups``. Groups without predictions get zero counts and null metrics."""
    count_cols = [
        name
        for name in ("n", "n_approved", "n_rejected", *CONFUSION_CELLS)
        if name in metrics.columns
    ]
    return groups.join(metrics, list(by), "left").fillna(0, count_cols)


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy``, and support-weighted ``precision``, ``recall`` and ``f1``.

    Undefined per-class metrics count as 0. Weighted recall equals accuracy by definition.
    """
    n = "(tn + fp + fn + tp)"
    accuracy = F.expr(f"try_divide(tn + tp, {n})")
    weighted_precision_sum = "(tp + fn) * (tp / greatest(tp + fp, 1)) + (tn + fp) * (tn / greatest(tn + fn, 1))"
    return counts.withColumns(
        {
            "n": F.expr(n),
            "accuracy": accuracy,
            "precision": F.expr(f"try_divide({weighted_precision_sum}, {n})"),
            "recall": accuracy,
            "f1": _weighted_f1(),
        }
    )


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot to four rows per group: ``n`` per ``label`` and ``prediction``, and the label's support ``n_label``."""
    stack_sql = """stack(4,
        0, 0, tn, tn + fp,
        0, 1, fp, tn + fp,
        1, 0, fn, fn + tp,
        1, 1, tp, fn + tp
    ) AS (label, prediction, n, n_label)"""
    return counts.select(*by, F.expr(stack_sql))


def compute_per_class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for the rejected and approved classes, as two rows per group."""
    stack_sql = """stack(2,
        0, tn + fp, tn + fn, tn,
        1, tp + fn, tp + fp, tp
    ) AS (label, support, n_predicted, n_correct)"""
    return counts.select(*by, F.expr(stack_sql)).selectExpr(
        "*",
        "n_correct / greatest(n_predicted, 1) AS precision",
        "n_correct / greatest(support, 1) AS recall",
        "2 * n_correct / greatest(support + n_predicted, 1) AS f1",
    )


def compute_rates_by_value(
    predictions: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute accuracy, approval rate and true and false positive rates per group, ``column_name`` and ``value``."""
    return with_class_metrics(
        sum_by_value(
            compute_confusion_counts(predictions, [*by, *columns]), columns, by
        )
    ).select(
        *by,
        "column_name",
        "value",
        "n",
        "accuracy",
        _approval_rate(),
        F.expr("try_divide(tp, tp + fn) AS tpr"),
        F.expr("try_divide(fp, fp + tn) AS fpr"),
    )


def find_best_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the inclusive approval ``threshold`` that maximizes ``f1`` per group. Ties go to the highest threshold."""
    best = F.max(
        F.struct(_weighted_f1().alias("f1"), "threshold", *CONFUSION_CELLS)
    ).alias("best")
    counts = (
        roc.compute_threshold_counts(predictions, by)
        .groupBy(*by)
        .agg(best)
        .select(*by, "best.*")
    )
    return with_class_metrics(counts).select(
        *by, "threshold", "f1", "accuracy", _approval_rate()
    )


def compute_calibration(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean score, observed approval rate and Brier score per group and probability bin (``band``).

    Bin k starts at ``k / CALIBRATION_BINS``. Scores outside [0, 1] are assigned to the nearest bin.
    """
    clamped_bin = F.greatest(
        F.lit(0),
        F.least(F.col("score") * CALIBRATION_BINS, F.lit(CALIBRATION_BINS - 1)),
    )
    return predictions.groupBy(*by, clamped_bin.cast("int").alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("approved_share"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"),
    )


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round the metrics to the number of decimal places used for reporting and comparison."""
    metric_cols = (name for name in ALL_METRICS if name in metrics.columns)
    return metrics.withColumns(
        {name: F.round(name, REPORT_DECIMAL_PLACES) for name in metric_cols}
    )


def comparison(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the rounded class metrics into ``metric`` and ``value`` columns."""
    return round_metrics(metrics).select(*by, unpivot_columns(CLASS_METRICS, "metric"))


def mark_best(
    metrics: DataFrame, tie_breakers: Sequence[str], metric: str = "f1"
) -> DataFrame:
    """Materialize ``metrics`` and flag the highest rounded metric as ``is_best``. Lowest ``tie_breakers`` win ties."""
    metrics = materialize(metrics)
    sort_key = F.struct(
        -F.coalesce(F.round(metric, REPORT_DECIMAL_PLACES), F.lit(-1.0)), *tie_breakers
    )
    return metrics.withColumn(
        "is_best", sort_key.eqNullSafe(metrics.agg(F.min(sort_key)).scalar())
    )


def build_report_tables(
    metrics: DataFrame, curves: DataFrame, key: str, extra_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the evaluation tables, keyed by name. The metrics table also includes ``extra_cols`` from ``metrics``."""
    return {
        "metrics": round_metrics(metrics).select(
            key, *extra_cols, *ALL_METRICS, "is_best"
        ),
        "confusion_matrices": unpivot_confusion_counts(metrics, [key]),
        "roc_curves": curves,
        "comparison": comparison(metrics, [key]),
    }


def _with_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each score to its loan's outcome. Strings would dominate the shuffle, so they are dictionary-encoded."""

    def join_to_scores(loans: DataFrame) -> DataFrame:
        return skew_safe_join(scores, loans.dropDuplicates(["loan_id"]), ["loan_id"])

    string_cols = [
        name for name, dtype in outcomes.drop("loan_id").dtypes if dtype == "string"
    ]
    if not string_cols:
        return join_to_scores(outcomes)
    codebook = Codebook.of(outcomes, ["label", *string_cols])
    return codebook.decode(join_to_scores(codebook.encode(outcomes)))


def _confusion_cell_conditions() -> dict[str, Column]:
    return {
        cell: F.expr(f"label = {actual} AND prediction = {predicted}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def _approval_rate() -> Column:
    return F.expr("(tp + fp) / n AS approval_rate")


def _weighted_f1() -> Column:
    """Return weighted F1 as a single fraction, so that floating-point rounding does not make equal values differ."""
    approved_divisor, rejected_divisor = (
        f"greatest(2D * {correct} + fp + fn, 1)" for correct in ("tp", "tn")
    )
    numerator = f"2D * tp * (tp + fn) * {rejected_divisor} + 2D * tn * (tn + fp) * {approved_divisor}"
    return F.expr(
        f"try_divide(({numerator}) / ({approved_divisor} * {rejected_divisor}), tn + fp + fn + tp)"
    )
