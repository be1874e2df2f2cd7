"""Deterministic train/test splits and folds based on each row's key.

Unlike ``randomSplit``, these need no shuffle or sort, and a row's assignment is stable across changes in
partitioning, row order and table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1000

# Modulus and the two multipliers of the Park-Miller "minimal standard" generator.
_MODULUS = 2147483647
_FIRST_MULTIPLIER = 48271
_SECOND_MULTIPLIER = 16807


def loan_bucket() -> Column:
    """Hash ``loan_id`` to a bucket from 0 to 999. Reproducible in any SQL engine and exact for every 64-bit id."""
    partial_hash = (
        F.pmod(F.col("loan_id").cast("long"), F.lit(_MODULUS)) * _FIRST_MULTIPLIER + 7
    ) % _MODULUS
    return (partial_hash * _SECOND_MULTIPLIER % _MODULUS % BUCKETS).cast("int")


def line_bucket(seed: int) -> Column:
    """Hash ``file_id`` and ``line_no`` to a bucket from 0 to 999. Each seed gives a different assignment.

    Only the file's base name is hashed, so a copy of the exports in another directory gets the same split.
    """
    file_name = F.substring_index(F.col("file_id").cast("string"), "/", -1)
    return F.pmod(F.xxhash64(F.lit(seed), file_name, "line_no"), F.lit(BUCKETS)).cast(
        "int"
    )


def is_train(bucket: Column, train_ratio: float) -> Column:
    """Check whether the bucket belongs to the training split."""
    return bucket < round(train_ratio * BUCKETS)


def split_name(bucket: Column, train_ratio: float) -> Column:
    """Return the bucket's split name: ``train`` or ``test``."""
    return F.when(is_train(bucket, train_ratio), "train").otherwise("test")
