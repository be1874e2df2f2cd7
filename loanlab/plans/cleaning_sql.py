"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.cleaning`, using the default settings."""

from loanlab.plans.shared_sql import (
    APPLICATIONS_CTE,
    INCOME_FEATURES,
    format_per_column,
    fill_values,
    mode,
)
from loanlab.settings import DEFAULTS

_MEAN_IMPUTED_COLUMNS = format_per_column(
    "coalesce({0}, (SELECT avg({0}) FROM applications)) AS {0}", DEFAULTS.mean_filled
)
_MODE_IMPUTED_COLUMNS = format_per_column(
    "coalesce({0}, " + mode("applications") + ") AS {0}", DEFAULTS.mode_filled
)

IMPUTATION_STATISTICS = f"""
WITH {APPLICATIONS_CTE}
SELECT column_name, CASE WHEN column_name IN {DEFAULTS.mean_filled} THEN 'mean' ELSE 'mode' END AS strategy,
    mean_value, mode_value, n_missing
FROM {fill_values("applications", DEFAULTS.mean_filled, DEFAULTS.mode_filled)}
"""

IMPUTE_NUMERIC_MEANS = (
    f"WITH {APPLICATIONS_CTE} SELECT loan_id, {_MEAN_IMPUTED_COLUMNS} FROM applications"
)

IMPUTE_CATEGORY_MODES = (
    f"WITH {APPLICATIONS_CTE} SELECT loan_id, {_MODE_IMPUTED_COLUMNS} FROM applications"
)

DERIVE_INCOME_FEATURES = (
    f"WITH {APPLICATIONS_CTE} SELECT loan_id, {INCOME_FEATURES} FROM applications"
)

CLEAN_APPLICATIONS = f"""
WITH {APPLICATIONS_CTE}
SELECT *, {INCOME_FEATURES}
FROM (SELECT * EXCLUDE (loan_id, row_no) REPLACE ({_MEAN_IMPUTED_COLUMNS}, {_MODE_IMPUTED_COLUMNS}) FROM applications)
"""
