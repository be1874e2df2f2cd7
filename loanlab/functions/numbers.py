"""Numeric column expressions, including handling of null, NaN and infinite values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark orders NaN above infinity, so a single comparison excludes both.
_IS_FINITE = "abs({}) < double('infinity')"


def is_finite(column_name: str) -> Column:
    """Check whether the column value is finite."""
    return F.expr(_IS_FINITE.format(f"`{column_name}`"))


def finite(column_name: str, fill_value: float | None = None) -> Column:
    """Cast the column to double, replacing null, NaN and infinite values with ``fill_value``."""
    return F.expr(finite_sql(f"`{column_name}`", fill_value))


def finite_sql(expression: str, fill_value: float | None = None) -> str:
    """Return the SQL equivalent of :func:`finite` for ``expression``, for use inside a larger expression."""
    value_sql = f"double({expression})"
    fallback_sql = "NULL" if fill_value is None else f"double('{float(fill_value)!r}')"
    return f"if({_IS_FINITE.format(value_sql)}, {value_sql}, {fallback_sql})"


def finite_columns(column_names: Iterable[str]) -> dict[str, Column]:
    """Apply :func:`finite` to each column and return a mapping for ``withColumns``."""
    return {name: finite(name) for name in column_names}


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute the log loss (natural logarithm) for a 0/1 label from log-odds, avoiding overflow."""
    wrong_class_log_odds = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(wrong_class_log_odds, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(log_odds))
    )
