"""Helpers for creating, validating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlab.errors import MissingColumnsError

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = str(2**31 - 1)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, failing fast if any of ``required_columns`` is missing."""
    if missing := [
        name for name in dict.fromkeys(required_columns) if name not in df.columns
    ]:
        raise MissingColumnsError(missing)
    return df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters. Arrow keeps Python workers out of the plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def to_column_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length numeric arrays to a matrix of shape (array length, row count).

    Spark transfers one array column to Python several times faster than the equivalent scalar columns.
    """
    return arrays.flatten().to_numpy().reshape(len(arrays), -1).T


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Size Arrow batches by row count only for this thread's jobs, which is safe for narrow numeric rows.

    With a byte limit, Spark measures the batch after every row, which costs more than writing a narrow row.
    Other threads keep the limit, as does a session that sets one explicitly.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES)
    sc.setLocalProperty(_BATCH_BYTES, _UNLIMITED)
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES, previous_limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
