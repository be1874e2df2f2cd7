"""Column expressions for reshaping from wide to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_columns(
    columns: Sequence[str], variable_column: str, value_type: str = "double"
) -> Column:
    """Unpivot to one row per column, with its name in ``variable_column`` and its ``value`` cast to ``value_type``."""
    stack_args = ", ".join(
        f"'{column}', CAST(`{column}` AS {value_type})" for column in columns
    )
    return F.expr(f"stack({len(columns)}, {stack_args}) AS ({variable_column}, value)")
