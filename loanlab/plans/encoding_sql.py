"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.encoding`, using the default settings."""

from loanlab.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanlab.plans.shared_sql import (
    APPLICATIONS_CTE,
    BUCKET,
    INCOME_FEATURES,
    LABEL,
    SPLIT,
    format_per_column,
    nullify_non_finite,
    mode,
    union_per_column,
)
from loanlab.settings import DEFAULTS

_DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM application_feed)"
_ONE_HOT_TEMPLATE = "[({0} IS NOT DISTINCT FROM known)::DOUBLE FOR known IN {0}_values]"


def _build_vocabulary_subquery(table: str) -> str:
    """Build a one-row subquery with a ``<column>_values`` list per categorical column, most frequent value first."""
    values_template = f"""(
        SELECT coalesce(list(known ORDER BY n DESC, known), [])
        FROM (SELECT {{0}} AS known, count(*) AS n FROM {table} WHERE {{0}} IS NOT NULL GROUP BY 1)) AS {{0}}_values"""
    return f"(SELECT {format_per_column(values_template, CATEGORICAL_COLUMNS)})"


def _build_vector_ctes(fit_source: str, transform_source: str) -> str:
    """Build the CTEs ``slots`` (statistics of ``fit_source``) and ``vectors`` (encoded ``transform_source`` rows)."""
    mean_imputed_columns = format_per_column(
        "coalesce({0}, (SELECT favg({0}) FROM fitted), 0) AS {0}", NUMERIC_COLUMNS
    )
    mode_imputed_columns = format_per_column(
        "coalesce({0}, " + mode("fitted") + ") AS {0}", DEFAULTS.mode_filled
    )

    def build_features_subquery(table: str) -> str:
        return f"""(
            SELECT *, flatten([[{format_per_column("{0}", DEFAULTS.number_features)}], {format_per_column(_ONE_HOT_TEMPLATE, CATEGORICAL_COLUMNS)}])
                AS raw_features
            FROM (SELECT *, {INCOME_FEATURES} FROM (SELECT * REPLACE ({mean_imputed_columns}, {mode_imputed_columns}) FROM {table})), vocabulary)"""

    return f"""{APPLICATIONS_CTE},
    fitted AS (FROM {fit_source}),
    vocabulary AS {_build_vocabulary_subquery("fitted")},
    slots AS (
        SELECT place, avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), 0) AS std
        FROM (
            SELECT generate_subscripts(raw_features, 1) AS place, unnest(raw_features) AS x FROM {build_features_subquery("fitted")})
        GROUP BY 1),
    vectors AS (
        SELECT *, [if(stds[i] > 0, raw_features[i] / stds[i], 0) FOR i IN range(1, len(raw_features) + 1)] AS features
        FROM {build_features_subquery(transform_source)}, (SELECT list(std ORDER BY place) AS stds FROM slots))"""


CATEGORY_INDEX = f"""
SELECT column_name, value,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT AS idx,
    (count(*) OVER (PARTITION BY column_name))::INT AS unknown_idx
FROM {union_per_column("SELECT '{0}' AS column_name, {0} AS value FROM loan_applications", [*CATEGORICAL_COLUMNS, "loan_status"])}
WHERE value IS NOT NULL GROUP BY 1, 2
"""

ONE_HOT_ENCODE = f"""
SELECT loan_id, {format_per_column(_ONE_HOT_TEMPLATE + " AS {0}_vec", CATEGORICAL_COLUMNS)}
FROM loan_applications, {_build_vocabulary_subquery("loan_applications")}
"""

_SCALE_TEMPLATE = "if(min({0}) OVER () < max({0}) OVER (), {0} / stddev_samp({0}) OVER (), 0 * abs({0})) AS {0}"
SCALE_NUMERIC_FEATURES = f"""
WITH {APPLICATIONS_CTE}
SELECT loan_id, {format_per_column(_SCALE_TEMPLATE, DEFAULTS.number_features)} FROM (SELECT *, {INCOME_FEATURES} FROM applications)
"""

ASSEMBLE_FEATURES = f"WITH {_build_vector_ctes('applications', 'applications')} SELECT loan_id, raw_features FROM vectors"

_VALUE_NAMES = format_per_column(
    "['{0}=' || known FOR known IN {0}_values]", CATEGORICAL_COLUMNS
)
FEATURE_SLOT_STATISTICS = f"""
WITH {_build_vector_ctes("applications", "applications")},
named AS (SELECT flatten([{list(DEFAULTS.number_features)}, {_VALUE_NAMES}]) AS names FROM vocabulary)
SELECT (place - 1)::INT AS slot, feature, coalesce(mean, 0) AS mean, coalesce(std, 0) AS std
FROM (SELECT generate_subscripts(names, 1) AS place, unnest(names) AS feature FROM named) LEFT JOIN slots USING (place)
"""

PREPARE_FEATURE_TABLE = f"""
WITH {_build_vector_ctes("applications", "applications")}
SELECT loan_id, {LABEL} AS label, features FROM vectors
"""

MODEL_READY_FEATURES = f"""
WITH {_build_vector_ctes(f"applications WHERE {BUCKET} < 800 AND {LABEL} IS NOT NULL", "applications")}
SELECT loan_id, {SPLIT} AS split, {LABEL} AS label, features FROM vectors
"""

_INDEX_TEMPLATE = (
    "coalesce(list_position({0}_values, {0}) - 1, len({0}_values))::INT AS {0}_idx"
)
INDEX_NEW_APPLICATIONS = f"""
SELECT event_id, {format_per_column(_INDEX_TEMPLATE, CATEGORICAL_COLUMNS)} FROM {_DISTINCT_MESSAGES}, {_build_vocabulary_subquery("loan_applications")}
"""

ENCODE_NEW_APPLICATIONS = f"""
WITH {_build_vector_ctes("applications", nullify_non_finite(_DISTINCT_MESSAGES))}
SELECT event_id, loan_id, features FROM vectors
"""

_UNSEEN_CATEGORIES_TEMPLATE = """
    SELECT '{0}' AS column_name, {0} AS value, event_id, loan_id
    FROM application_feed ANTI JOIN loan_applications USING ({0}) WHERE {0} IS NOT NULL"""
UNSEEN_CATEGORY_REPORT = f"""
SELECT column_name, value, count(DISTINCT event_id) AS n_messages, count(DISTINCT loan_id) AS n_loans,
    count(DISTINCT event_id) / (SELECT count(DISTINCT event_id) FROM application_feed) AS share
FROM {union_per_column(_UNSEEN_CATEGORIES_TEMPLATE, CATEGORICAL_COLUMNS)} GROUP BY 1, 2
"""
