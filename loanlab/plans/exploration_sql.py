"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.exploration`."""

from loanlab.columns import CATEGORICAL_COLUMNS, FORM_COLUMNS
from loanlab.plans.shared_sql import APPLICATIONS_CTE, APPROVED, union_per_column

_COLUMNS = ["loan_id", "row_no", "branch_id", *FORM_COLUMNS, "loan_status"]
_CATEGORY_VALUES = union_per_column(
    "SELECT '{0}' AS column_name, {0} AS value, loan_status FROM loan_applications",
    CATEGORICAL_COLUMNS,
)
_SHARE = "count(*) / (SELECT count(*) FROM loan_applications) AS share"
_APPROVAL_RATE_WITH_CI = f"avg({APPROVED}) AS rate, 1.96 * stddev_samp({APPROVED}) / sqrt(count(*)) AS half_width"
_QUARTILES = """quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.5) AS median,
    quantile_cont(income, 0.75) AS q3"""
_INCOME_BOUNDS_CTES = f"""{APPLICATIONS_CTE},
incomes AS (
    SELECT loan_id, loan_status, applicant_income + coapplicant_income AS income
    FROM applications WHERE income IS NOT NULL),
boxes AS (SELECT loan_status AS status, {_QUARTILES} FROM incomes GROUP BY 1),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM incomes JOIN boxes ON loan_status IS NOT DISTINCT FROM status)"""
_COLUMN_PROFILE = """
    SELECT '{0}' AS column_name, replace(lower(typeof(min({0}))), 'varchar', 'string') AS data_type,
        count(*) AS n_rows, count(*) - count({0}) AS n_missing
    FROM applications"""

TABLE_PROFILE = f"""
WITH {APPLICATIONS_CTE}
SELECT column_name, list_position({_COLUMNS}, column_name) AS column_no, data_type, n_rows, n_missing,
    n_missing = n_rows AS all_missing
FROM {union_per_column(_COLUMN_PROFILE, _COLUMNS)}
"""

PREVIEW_ROWS = f"WITH {APPLICATIONS_CTE} SELECT * EXCLUDE (row_no) FROM applications ORDER BY loan_id LIMIT 5"

CATEGORY_FREQUENCY = f"SELECT column_name, value, count(*) AS n, {_SHARE} FROM {_CATEGORY_VALUES} GROUP BY 1, 2"

LOAN_STATUS_DISTRIBUTION = (
    f"SELECT loan_status, count(*) AS n, {_SHARE} FROM loan_applications GROUP BY 1"
)

INCOME_BOX_STATS = f"""
WITH {_INCOME_BOUNDS_CTES}
SELECT loan_status, count(*) AS n, q1, median, q3,
    min(income) FILTER (income BETWEEN low AND high) AS lo_whisker,
    max(income) FILTER (income BETWEEN low AND high) AS hi_whisker,
    count(*) FILTER (income NOT BETWEEN low AND high) AS outliers
FROM fenced GROUP BY ALL
"""

INCOME_OUTLIERS = f"""
WITH {_INCOME_BOUNDS_CTES}
SELECT loan_id, loan_status, income AS combined_income, if(income < low, 'low', 'high') AS side,
    if(income < low, low, high) AS fence
FROM fenced WHERE income NOT BETWEEN low AND high
"""

APPROVAL_RATE_BY_CREDIT_HISTORY = f"""
WITH {APPLICATIONS_CTE}
SELECT credit_history, count(*) AS n, sum({APPROVED})::BIGINT AS n_approved, {_APPROVAL_RATE_WITH_CI} FROM applications GROUP BY 1
"""

APPROVAL_RATE_BY_CATEGORY = f"SELECT column_name, value, count(*) AS n, {_APPROVAL_RATE_WITH_CI} FROM {_CATEGORY_VALUES} GROUP BY 1, 2"

BRANCH_SUMMARY = f"""
WITH {APPLICATIONS_CTE}
SELECT branch_id, count(*) AS n, avg({APPROVED}) AS rate,
    avg({APPROVED}) FILTER (credit_history = 1) AS good_credit_rate, {_QUARTILES}
FROM (SELECT *, applicant_income + coapplicant_income AS income FROM applications) GROUP BY 1
"""

EXPLORATION_REPORT = f"""
SELECT 'status' AS chart, loan_status, NULL::DOUBLE AS credit_history, 'n' AS statistic, n::DOUBLE AS value
FROM ({LOAN_STATUS_DISTRIBUTION})
UNION ALL
SELECT 'credit', NULL, credit_history, unnest(['n', 'rate']), unnest([n, rate])
FROM ({APPROVAL_RATE_BY_CREDIT_HISTORY})
UNION ALL
SELECT 'income', loan_status, NULL, unnest(['q1', 'median', 'q3', 'lo_whisker', 'hi_whisker', 'outliers']),
    unnest([q1, median, q3, lo_whisker, hi_whisker, outliers])
FROM ({INCOME_BOX_STATS})
"""
