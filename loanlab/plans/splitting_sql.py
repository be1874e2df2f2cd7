"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.splitting`, using the default settings."""

from loanlab.columns import NUMERIC_COLUMNS
from loanlab.plans.shared_sql import APPLICATIONS_CTE, BUCKET, LABEL, SPLIT, fill_values
from loanlab.settings import DEFAULTS

TRAIN_TEST_SPLIT = (
    f"SELECT loan_id, {SPLIT} AS split, {LABEL} AS label FROM loan_applications"
)

SPLIT_SIZES = f"""
SELECT split, count(loan_id) AS n, count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_approved,
    count(loan_id) / (SELECT nullif(count(*), 0) FROM loan_applications) AS share, avg(label) AS approval_rate
FROM (VALUES ('train'), ('test')) sides(split) LEFT JOIN ({TRAIN_TEST_SPLIT}) USING (split)
GROUP BY 1
"""

FOLD_IMPUTATION_STATISTICS = f"""
WITH {APPLICATIONS_CTE},
train AS (SELECT *, {BUCKET} % 3 AS own_fold FROM applications WHERE {BUCKET} < 800 AND {LABEL} IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT {fold} AS fold, * EXCLUDE (n_missing) FROM "
    + fill_values(
        f"(FROM train WHERE own_fold <> {fold})", NUMERIC_COLUMNS, DEFAULTS.mode_filled
    )
    for fold in range(3)
)
