"""Shared operator helpers for keying documents, joining results back and processing text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlab.frames import require_columns
from loanlab.operators.joins import lookup_join
from loanlab.workspace import ship_library

# Ids may be null or duplicated, so documents use a composite key of the id and a hash of the text.
KEY = ("doc_id", "fingerprint")
KEY_SCHEMA = "doc_id long, fingerprint long"

SLICE_BYTES = 8 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and a non-null ``text`` for every row."""
    return require_columns(docs, ["doc_id", "text"]).select(
        F.col("doc_id").cast("long"),
        _fingerprint().alias("fingerprint"),
        text_or_empty().alias("text"),
    )


def document_sort_key(*tiebreakers: Column | str) -> Column:
    """Return a struct that sorts by ``KEY`` and then ``tiebreakers``, in ascending order with null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY, *tiebreakers)


def make_temp_column_name(*existing_names: str) -> str:
    """Return a temporary column name that cannot collide with ``existing_names``."""
    return "_" * (1 + max(map(len, existing_names)))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join materialized ``findings`` (one row per ``KEY``) to ``docs``, overwriting same-named non-key columns."""
    value_cols = [name for name in findings.columns if name not in KEY]
    key = make_temp_column_name(*docs.columns, *value_cols)
    keyed_df = docs.withColumn(
        key, F.concat_ws(":", F.col("doc_id").cast("long"), _fingerprint())
    ).drop(*value_cols)
    return lookup_join(
        keyed_df,
        findings.select(F.concat_ws(":", *KEY).alias(key), *value_cols),
        [key],
        how,
    ).drop(key)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``SLICE_BYTES`` of ``text``. Individual rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, lengths = np.unique(
            (sizes.cumsum() - sizes) // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)
            # Otherwise Arrow's memory pool retains its peak allocation on top of NumPy's peak usage.
            pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame, compute_columns: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame by applying ``compute_columns`` to each slice of ``df`` (see :func:`iter_text_slices`)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_text_slices(batches):
            yield pa.record_batch(
                list(compute_columns(batch_slice)), schema=arrow_schema
            )

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _fingerprint() -> Column:
    return F.xxhash64(text_or_empty())
