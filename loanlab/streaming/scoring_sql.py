"""DuckDB SQL equivalents of the final tables produced by :mod:`loanlab.streaming.scoring`."""

from loanlab.plans.serving_sql import LATEST_MESSAGES
from loanlab.plans.shared_sql import with_scorecard

STREAM_SCORECARD = f"SELECT DISTINCT event_id, loan_id, score, prediction FROM {with_scorecard('application_feed')}"

STREAM_CURRENT_PREDICTIONS = f"""
SELECT loan_id, event_id, n_versions, score, prediction
FROM {with_scorecard(LATEST_MESSAGES)}
JOIN (SELECT loan_id, count(DISTINCT event_id) AS n_versions FROM application_feed GROUP BY 1) USING (loan_id)
"""
