"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.serving` that do not use a model."""

from loanlab.columns import FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.plans.shared_sql import (
    APPLICATIONS_CTE,
    format_per_column,
    nullify_non_finite,
    union_per_column,
)

LATEST_MESSAGES = f"""(
    FROM {nullify_non_finite("application_feed")}
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1)"""

DECIDED_APPLICATIONS = f"""(
    SELECT loan_id, branch_id, {format_per_column("{0}", FORM_COLUMNS)}, loan_status
    FROM {LATEST_MESSAGES} JOIN (
        FROM loan_decisions
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY decided_at DESC NULLS LAST, decision_id DESC) = 1
    ) USING (loan_id)
    WHERE loan_status IN ('Y', 'N'))"""

MERGE_DECIDED_INTO_HISTORY = f"""
WITH {APPLICATIONS_CTE}, decided AS {DECIDED_APPLICATIONS}
SELECT *, if(loan_id IN (SELECT loan_id FROM applications), 'updated', 'inserted') AS merge_action FROM decided
UNION ALL
SELECT DISTINCT * EXCLUDE (row_no), 'kept' FROM applications ANTI JOIN decided USING (loan_id)
"""

APPLICATION_DRIFT = f"""
WITH {APPLICATIONS_CTE},
forms AS (
    SELECT * REPLACE ({format_per_column("floor(asinh({0}) * 4)::BIGINT AS {0}", NUMERIC_COLUMNS)})
    FROM (
        SELECT {format_per_column("{0}", FORM_COLUMNS)}, false AS is_new FROM applications
        UNION ALL
        SELECT {format_per_column("{0}", FORM_COLUMNS)}, true FROM {nullify_non_finite("(SELECT DISTINCT * FROM application_feed)")})),
bands AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM {union_per_column("SELECT '{0}' AS column_name, {0}::VARCHAR AS band, is_new FROM forms", FORM_COLUMNS)}
    GROUP BY column_name, band),
shares AS (
    SELECT *, greatest(old_rows / sum(old_rows) OVER field, 1e-4) AS old_share,
        greatest(new_rows / sum(new_rows) OVER field, 1e-4) AS new_share
    FROM bands WINDOW field AS (PARTITION BY column_name))
SELECT column_name, sum(old_rows)::BIGINT AS n_history, sum(new_rows)::BIGINT AS n_new,
    CASE WHEN n_history > 0 AND n_new > 0 THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS psi,
    CASE WHEN psi >= 0.25 THEN 'large' WHEN psi >= 0.1 THEN 'moderate' WHEN psi >= 0 THEN 'none' END AS shift
FROM shares GROUP BY 1
"""
