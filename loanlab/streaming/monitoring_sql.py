"""DuckDB SQL equivalents of the final tables produced by :mod:`loanlab.streaming.monitoring`."""

from loanlab.plans.serving_sql import DECIDED_APPLICATIONS
from loanlab.plans.shared_sql import (
    LABEL,
    fill_values,
    nullify_non_finite,
    with_scorecard,
)
from loanlab.settings import DEFAULTS

STREAM_DAILY_APPROVALS = f"""
SELECT submitted_at::DATE AS submitted_on, count(*) AS n, sum(prediction)::BIGINT AS n_approved,
    avg(prediction) AS approval_rate, count(*) FILTER (received_at::DATE > submitted_at::DATE) AS n_late
FROM {with_scorecard("(SELECT DISTINCT * FROM application_feed)")}
WHERE submitted_at IS NOT NULL GROUP BY 1
"""

STREAM_IMPUTATION_STATISTICS = f"""
WITH feed AS {nullify_non_finite("application_feed")}
SELECT * FROM {fill_values("feed", DEFAULTS.mean_filled, DEFAULTS.mode_filled)}
"""

STREAM_LIVE_CONFUSION = f"""
SELECT label, prediction, count(loan_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, prediction)
LEFT JOIN (SELECT *, {LABEL} AS label FROM {with_scorecard(DECIDED_APPLICATIONS)}) USING (label, prediction)
GROUP BY 1, 2
"""
