"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.evaluation`."""

from loanlab.columns import CATEGORICAL_COLUMNS
from loanlab.plans.shared_sql import LABEL, union_per_column, with_scorecard

_CASES_CTE = f"""cases AS (
    SELECT *, {LABEL} AS label, (score > cutoff)::INT AS prediction
    FROM external_scores
    JOIN scorers USING (scorer_id)
    JOIN (SELECT DISTINCT * FROM loan_applications) USING (loan_id)
    WHERE isfinite(score) AND label IS NOT NULL)"""

_CLASS_METRICS_CTE = """classes AS (
    SELECT scorer_id, class,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS n_predicted,
        count(*) FILTER (label = class AND prediction = class) AS n_correct,
        if(n_predicted > 0, n_correct / n_predicted, 0) AS "precision",
        if(support > 0, n_correct / support, 0) AS recall,
        if(support + n_predicted > 0, 2 * n_correct / (support + n_predicted), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS class FROM cases) GROUP BY 1, 2),
weighted AS (
    SELECT scorer_id, sum(support)::BIGINT AS n, sum(n_correct) / n AS accuracy,
        sum(support * classes.precision) / n AS "precision", sum(support * classes.recall) / n AS recall,
        sum(support * classes.f1) / n AS f1
    FROM classes GROUP BY 1)"""

_ROC_POINTS_CTE = """points AS (
    SELECT DISTINCT scorer_id, score AS threshold,
        (sum(label) OVER from_top)::BIGINT AS tp, (sum(1 - label) OVER from_top)::BIGINT AS fp,
        sum(label) OVER scorer AS approved, sum(1 - label) OVER scorer AS rejected
    FROM cases WINDOW scorer AS (PARTITION BY scorer_id), from_top AS (PARTITION BY scorer_id ORDER BY score DESC))"""

# ROC AUC via the Mann-Whitney U statistic, computed over the rows of _build_mid_rank_subquery.
_AUC = "(sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"
_ACCURACY = "avg((label = prediction)::INT) AS accuracy"


def _build_mid_rank_subquery(partition_by: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2
        AS mid_rank
    FROM cases)"""


CONFUSION_MATRICES = f"""
WITH {_CASES_CTE}
SELECT scorer_id, label, prediction, count(score) AS n
FROM (SELECT scorer_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM scorers)
LEFT JOIN cases USING (scorer_id, label, prediction)
GROUP BY ALL
"""

PER_CLASS_METRICS = f"WITH {_CASES_CTE}, {_CLASS_METRICS_CTE} SELECT * RENAME (class AS label) FROM classes"

MODEL_COMPARISON = f"""
WITH {_CASES_CTE}, {_CLASS_METRICS_CTE}
SELECT scorer_id, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric, scorer_name,
    round(unnest([accuracy, "precision", recall, f1]), 4) AS value
FROM weighted JOIN scorers USING (scorer_id)
"""

_ROC_CURVES_SELECT = """
SELECT scorer_id, threshold, tp, fp, tp / nullif(approved, 0) AS tpr, fp / nullif(rejected, 0) AS fpr
FROM (FROM points UNION SELECT scorer_id, NULL, 0, 0, approved, rejected FROM points)
"""

ROC_CURVES = f"WITH {_CASES_CTE}, {_ROC_POINTS_CTE} {_ROC_CURVES_SELECT}"

ROC_AUC = f"""
WITH {_CASES_CTE}
SELECT scorer_id, count(*) FILTER (label = 1) AS n_approved, count(*) FILTER (label = 0) AS n_rejected,
    {_AUC} AS roc_auc
FROM scorers LEFT JOIN {_build_mid_rank_subquery("scorer_id")} USING (scorer_id) GROUP BY 1
"""

BEST_CUTOFF = f"""
WITH {_CASES_CTE}, {_ROC_POINTS_CTE}
SELECT scorer_id, threshold,
    (if(tp > 0, approved * 2 * tp / (approved + tp + fp), 0)
        + if(tn > 0, rejected * 2 * tn / (rejected + tn + approved - tp), 0)) / n AS f1,
    (tp + tn) / n AS accuracy, (tp + fp) / n AS approval_rate
FROM (SELECT *, rejected - fp AS tn, approved + rejected AS n FROM points)
QUALIFY row_number() OVER (PARTITION BY scorer_id ORDER BY round(f1, 14) DESC, threshold DESC) = 1
"""

METRICS_BY_BRANCH = f"""
WITH {_CASES_CTE}
SELECT scorer_id, branch_id, count(*) AS n, {_ACCURACY}, {_AUC} AS roc_auc
FROM {_build_mid_rank_subquery("scorer_id, branch_id")} GROUP BY 1, 2
"""

METRICS_BY_CATEGORY = f"""
WITH {_CASES_CTE}
SELECT scorer_id, column_name, value, count(*) AS n, {_ACCURACY}, avg(prediction) AS approval_rate,
    avg(prediction) FILTER (label = 1) AS tpr, avg(prediction) FILTER (label = 0) AS fpr
FROM {union_per_column("SELECT scorer_id, '{0}' AS column_name, {0} AS value, label, prediction FROM cases", CATEGORICAL_COLUMNS)}
GROUP BY 1, 2, 3
"""

SCORE_CALIBRATION = f"""
WITH {_CASES_CTE}
SELECT scorer_id, greatest(0, least(floor(score * 10), 9))::INT AS band, count(*) AS n, avg(score) AS mean_score,
    avg(label) AS approved_share, avg((score - label) * (score - label)) AS brier
FROM cases WHERE score_kind = 'probability' GROUP BY 1, 2
"""

EVALUATION_REPORT = f"""
WITH {_CASES_CTE}, {_CLASS_METRICS_CTE}
SELECT scorer_id, scorer_name, n, accuracy, "precision", recall, f1, roc_auc,
    row_number() OVER (ORDER BY round(f1, 4) DESC, scorer_id) = 1 AS is_best
FROM weighted
JOIN scorers USING (scorer_id)
JOIN (SELECT scorer_id, {_AUC} AS roc_auc FROM {_build_mid_rank_subquery("scorer_id")} GROUP BY 1) USING (scorer_id)
"""

_SCORECARD_CASES_CTE = f"""cases AS (
    SELECT 0 AS scorer_id, score, prediction, {LABEL} AS label
    FROM {with_scorecard("loan_applications")} WHERE label IS NOT NULL)"""

SCORECARD_METRICS = f"""
WITH {_SCORECARD_CASES_CTE}, {_CLASS_METRICS_CTE}
SELECT count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    max(accuracy) AS accuracy, max("precision") AS "precision", max(recall) AS recall, max(f1) AS f1,
    {_AUC} AS roc_auc
FROM {_build_mid_rank_subquery("scorer_id")} JOIN weighted USING (scorer_id)
"""

SCORECARD_ROC_CURVE = f"WITH {_SCORECARD_CASES_CTE}, {_ROC_POINTS_CTE} SELECT * EXCLUDE (scorer_id) FROM ({_ROC_CURVES_SELECT})"
