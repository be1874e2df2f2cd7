"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

from loanlab.columns import NUMERIC_COLUMNS

LABEL = "CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END"
APPROVED = "CASE WHEN loan_status = 'Y' THEN 1 ELSE 0 END"
BUCKET = "(((48271 * loan_id::HUGEINT + 7) * 16807 % 2147483647 + 2147483647) % 2147483647 % 1000)::INT"
SPLIT = f"CASE WHEN {BUCKET} < 800 THEN 'train' ELSE 'test' END"

INCOME_FEATURES = """applicant_income + coapplicant_income AS combined_income,
    CASE WHEN loan_amount > 0 THEN (applicant_income + coapplicant_income) / loan_amount ELSE 0 END
        AS income_loan_ratio"""


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Build a ``UNION ALL`` subquery from ``template``, formatted once per column."""
    return f"({format_per_column(template, columns, ' UNION ALL ')})"


def nullify_non_finite(table: str) -> str:
    """Build a subquery that replaces NaN and infinite values in the numeric form columns with null."""
    return f"(SELECT * REPLACE ({format_per_column('CASE WHEN isfinite({0}) THEN {0} END AS {0}', NUMERIC_COLUMNS)}) FROM {table})"


def mode(table: str, column: str = "{0}") -> str:
    """Build a scalar subquery for a column's most frequent non-null value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def fill_values(table: str, mean_cols: Iterable[str], mode_cols: Iterable[str]) -> str:
    """Build a subquery with each column's non-null count, null count and imputation value."""
    counts_sql = "SELECT '{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_missing"
    means_sql = union_per_column(
        f"{counts_sql}, avg({{0}}) AS mean_value, NULL::VARCHAR AS mode_value FROM {table}",
        mean_cols,
    )
    modes_sql = union_per_column(
        f"{counts_sql}, NULL::DOUBLE, {mode(table)} FROM {table}", mode_cols
    )
    return f"({means_sql} UNION ALL {modes_sql})"


def with_scorecard(table: str) -> str:
    """Build a subquery that adds the scorecard's ``score`` and ``prediction`` to a table of applications."""
    return f"""(
    SELECT *,
        round(2 * coalesce(credit_history, 0) - coalesce(loan_amount, 0) / 250
            + CASE WHEN property_area = 'Semiurban' THEN 0.5 ELSE 0 END, 6) AS score,
        (score >= 1)::INT AS prediction
    FROM {nullify_non_finite(table)})"""


APPLICATIONS_CTE = f"applications AS {nullify_non_finite('loan_applications')}"
