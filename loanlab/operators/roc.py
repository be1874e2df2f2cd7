"""ROC curves and ROC AUC for rows with a ``label`` (1 approved, 0 rejected) and a finite ``score``.

The exact methods pre-aggregate equal scores before the shuffle and then sort the counts globally. When ties are rare,
the AUC can aggregate by score bin instead. The approximate methods need one aggregation and no global sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.literals import array_literal
from loanlab.operators.ordering import (
    POSITION,
    block,
    with_group_sort_position,
    with_running_totals,
)
from loanlab.operators.quantiles import SKETCH_ACCURACY
from loanlab.operators.score_bands import ScoreBins
from loanlab.workspace import materialize

# Number of evenly spaced quantiles used to approximate each label's score distribution. The CDF error is at most
# 1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY = 0.00075, regardless of score range or ties.
SKETCH_POINTS = 1000


def compute_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve: one point per distinct score (``threshold``), plus the origin (null threshold).

    ``tp`` and ``fp`` count the approved and rejected rows that score at or above the threshold.
    """
    return _compute_curve_points(compute_threshold_counts(df, by), by)


def compute_threshold_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return confusion counts per group and distinct score, predicting approval at or above that ``threshold``."""
    return _accumulate_threshold_counts(materialize(_rank_scores(df, by, {})), by)


def area(
    df: DataFrame,
    by: Sequence[str],
    also_count: Mapping[str, Column] | None = None,
    bands: ScoreBins | None = None,
) -> DataFrame:
    """Return ``n_approved``, ``n_rejected`` and the exact ``roc_auc`` (null unless both labels occur) per group.

    The AUC is the fraction of (approved, rejected) pairs where the approved row scores higher; ties count as half.
    ``also_count`` maps output names to extra conditions to count in the same pass. Passing ``bands`` gives the same
    result, but shuffles the input once, after which only one row per group and bin is processed.
    """
    if bands is None:
        return _compute_ranked_auc(_rank_scores(df, by, also_count or {}), by)
    return _compute_ranked_auc(
        _rank_scores(
            bands.coarsen(df, by), by, also_count or {}, F.sum("_lead").alias("_lead")
        ),
        by,
    )


def compute_auc_and_curve(
    df: DataFrame, by: Sequence[str], also_count: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`area` and :func:`compute_curve` using a single scan and a single sort."""
    ranked_df = materialize(_rank_scores(df, by, also_count))
    return _compute_ranked_auc(ranked_df, by), _compute_curve_points(
        _accumulate_threshold_counts(ranked_df.drop(*also_count), by), by
    )


def compute_approx_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate :func:`area` to within 0.0015. The label counts are exact."""
    quantiles_df = _build_score_sketches(df, by).select(
        *by, "label", "n", F.posexplode("points").alias("place", "score")
    )
    exact_counts = (
        F.sum(
            F.when(
                (F.col("place") == 0) & (F.col("label") == label), F.col("n")
            ).otherwise(0)
        ).alias(name)
        for name, label in (("all_approved", 1), ("all_rejected", 0))
    )
    scores_df = (
        quantiles_df.groupBy(*by, "score")
        .agg(*_label_counts(), *exact_counts)
        .withColumn("_wins", _tied_pair_credit())
    )
    return _with_auc(
        _merge_score_ranges(scores_df, by, "score", highest_first=F.desc)
    ).select(
        *by,
        F.col("all_approved").alias("n_approved"),
        F.col("all_rejected").alias("n_rejected"),
        "roc_auc",
    )


def compute_approx_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``tpr`` at ``SKETCH_POINTS + 1`` evenly spaced ``fpr`` values for each group that has both labels.

    Approving only scores above the k-th highest rejected quantile makes at most k of those quantiles false positives.
    """
    padded_quantiles = F.when(
        F.col("label") == 0, F.array_append("points", -math.inf)
    ).otherwise(F.col("points"))
    quantiles_df = _build_score_sketches(df, by).select(
        *by, "label", F.posexplode(padded_quantiles).alias("point_no", "score")
    )
    score_window = Window.partitionBy(*by).orderBy(F.desc("score"), "label")
    approved_above = F.sum("label").over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_approved = F.max("label").over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        quantiles_df.withColumns(
            {"tpr": approved_above / SKETCH_POINTS, "has_approved": has_approved}
        )
        .filter((F.col("label") == 0) & (F.col("has_approved") == 1))
        .select(
            *by, "point_no", (F.col("point_no") / SKETCH_POINTS).alias("fpr"), "tpr"
        )
    )


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS n_approved"),
        F.expr("count_if(label = 0) AS n_rejected"),
    ]


def _rank_scores(
    df: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate counts and ``extra_aggs`` per group and distinct score, ranked by descending score."""
    condition_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return with_group_sort_position(
        df.groupBy(*by, "score").agg(*_label_counts(), *condition_counts, *extra_aggs),
        by,
        F.desc("score"),
    )


def _accumulate_threshold_counts(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        with_running_totals(ranked_df, by, ["n_approved", "n_rejected"])
        .withColumnsRenamed(
            {"score": "threshold", "n_approved_upto": "tp", "n_rejected_upto": "fp"}
        )
        .selectExpr("*", "n_approved_total - tp AS fn", "n_rejected_total - fp AS tn")
    )


def _compute_curve_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    point = "struct(threshold, tp, fp)"
    origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    is_max_threshold = "tp + fp = n_approved + n_rejected"
    points = F.expr(
        f"inline(if({is_max_threshold}, array({origin}, {point}), array({point})))"
    )
    return (
        counts_df.select(*by, points, "n_approved_total", "n_rejected_total")
        .withColumns(
            {
                "tpr": F.try_divide("tp", "n_approved_total"),
                "fpr": F.try_divide("fp", "n_rejected_total"),
            }
        )
        .drop("n_approved_total", "n_rejected_total")
    )


def _compute_ranked_auc(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC from ranked counts. Pairs within a row count as ties, corrected by ``_lead`` for score bins."""
    pair_credit = (
        _tied_pair_credit() + F.col("_lead") / 2
        if "_lead" in ranked_df.columns
        else _tied_pair_credit()
    )
    scores_df = (
        ranked_df.drop("score")
        .withColumns({"_block": block(), "_wins": pair_credit})
        .drop("_lead")
    )
    blocks_df = _merge_score_ranges(scores_df, ["_block", *by], POSITION)
    return _with_auc(_merge_score_ranges(blocks_df, by, "_block"))


def _tied_pair_credit() -> Column:
    return F.expr("n_approved / 2 * n_rejected")


def _merge_score_ranges(
    ranges_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    highest_first: Callable[[str], Column] = F.asc,
) -> DataFrame:
    """Sum score ranges per group, adding cross-range pairs to ``_wins`` where the approved row ranks higher."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(highest_first(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    approved_above = F.sum("n_approved").over(running_window) - F.col("n_approved")
    measure_cols = [name for name in ranges_df.columns if name not in (*by, order_col)]
    return (
        ranges_df.withColumn(
            "_wins",
            F.col("_wins") + F.col("n_rejected").cast("double") * approved_above,
        )
        .groupBy(*by)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_cols))
    )


def _with_auc(totals_df: DataFrame) -> DataFrame:
    n_pairs = F.col("n_approved").cast("double") * F.col("n_rejected")
    return totals_df.withColumn("roc_auc", F.try_divide("_wins", n_pairs)).drop("_wins")


def _build_score_sketches(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and approximate score quantiles (``points``, descending) per group and label."""
    midpoints = array_literal(
        ((i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)), "double"
    )
    quantiles = F.sort_array(
        F.percentile_approx("score", midpoints, SKETCH_ACCURACY), asc=False
    )
    return df.groupBy(*by, "label").agg(
        F.count("*").alias("n"), quantiles.alias("points")
    )
