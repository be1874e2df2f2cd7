"""Helpers for embedding fitted values as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, which may be large, nested or empty.

    ``lit`` would send each element to the JVM separately. The JSON is parsed once, during plan optimization.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
