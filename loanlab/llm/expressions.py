"""Helpers for building array expressions that run in near-linear time in the text length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A plain alias does not guarantee this: Spark may inline it into a lambda, which then evaluates it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive scan (a cumulative sum by default) of an array of non-negative numbers.

    Uses the Hillis-Steele algorithm, which doubles the stride at each step.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        return let(
            F.pow(F.lit(2), step).cast("int"),
            lambda stride: F.transform(
                acc, lambda x, i: combine(x, F.ifnull(F.get(acc, i - stride), F.lit(0)))
            ),
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1),
            array,
            apply_scan_step,
        ),
    )
