"""Deduplicate rows into weighted rows, salting hot rows to spread them across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlab.functions.digits import (
    pack_bits,
    pack_bit_groups,
    unpack_bits,
    unpack_bit_groups,
    fits_in_bigint,
)
from loanlab.workspace import ship_library

# Column holding several other columns bit-packed into one integer.
KEY = "_key"

_COPIES_PER_PART = 256
_PARTS_PER_PARTITION = 8
# Number of rows a task buffers for each round of map-side aggregation.
_ROWS_AT_A_TIME = 250_000

_PLACES = 2**63
# Multiplying by an odd constant spreads keys over the hash space and is invertible.
_SCATTER = 0x4F1BBCDCBFA53E0B
_UNSCATTER = pow(_SCATTER, -1, _PLACES)


def partition_weighted_rows(
    rows: DataFrame, num_partitions: int, cardinalities: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the distinct rows with their count as ``weight``, partitioned and sorted by the hash column ``place``.

    A hot row is split into several salted rows whose weights sum to its count. Partitioning and order depend only on
    the row values, not on the input layout, and stay the same when a lost partition is recomputed.

    If every column holds integers in ``[0, cardinality)``, passing ``cardinalities`` makes the aggregation cheaper.
    """
    if cardinalities is None or not fits_in_bigint(cardinalities):
        return _dealt(
            rows.groupBy(*rows.columns).count(),
            rows.columns,
            rows.columns,
            num_partitions,
        )
    cardinalities = {name: cardinalities[name] for name in rows.columns}
    return partition_key_counts(
        rows.groupBy(pack_bits(cardinalities).alias(KEY)).count(),
        num_partitions,
        cardinalities,
        dict(rows.dtypes),
    )


def partition_key_counts(
    counts_df: DataFrame,
    num_partitions: int,
    cardinalities: Mapping[str, int],
    dtypes: Mapping[str, str],
) -> DataFrame:
    """Like :func:`partition_weighted_rows`, but start from a ``count`` per ``KEY``.

    ``cardinalities`` and ``dtypes`` describe the columns packed into the key.
    """
    columns = unpack_bits(KEY, cardinalities, dtypes)
    return _dealt(
        counts_df.select("*", *columns), list(cardinalities), [KEY], num_partitions
    ).select(*columns, "weight", "place")


def map_weighted_partitions(
    rows: DataFrame,
    num_partitions: int,
    map_fn: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    cardinalities: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply ``map_fn`` to each partition of the distinct rows. Columns must be finite doubles or ``smallint``s.

    Rows and weights match :func:`partition_weighted_rows`, and partitioning and order likewise depend only on the row
    values. With few duplicates this is much cheaper: rows are shuffled once instead of twice, and in serialized blocks
    instead of individually. Columns listed in ``cardinalities`` are bit-packed for the shuffle.

    A ``KEY`` column is not treated as part of the row. Its values are counted separately in the same scan and shuffle;
    use :func:`split_rows_and_key_counts` to separate the two outputs.
    """
    cardinalities, has_keys = cardinalities or {}, KEY in rows.columns
    dtypes = {
        name: {"double": np.float64, "smallint": np.int16}[dtype]
        for name, dtype in rows.drop(KEY).dtypes
    }
    unpacked_cols = [name for name in dtypes if name not in cardinalities]
    value_cols = [
        col.cast("double")
        for col in (*map(F.col, unpacked_cols), *pack_bit_groups(cardinalities))
    ]
    row_dtype = _record_dtype(len(value_cols))
    key_dtype = _record_dtype(0)
    output_schema = StructType.fromDDL(
        f"{schema}, _keys array<bigint>, _counts array<bigint>" if has_keys else schema
    )
    arrow_schema = to_arrow_schema(output_schema)

    def combine_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            records = _records(batch["place"].to_numpy(), row_dtype)
            records["row"] = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            keys = _records(
                _modular_multiply(batch[KEY].to_numpy(), _SCATTER) if has_keys else [],
                key_dtype,
            )
            yield _serialize_partitions(
                {
                    "rows": _merge_duplicate_records(records),
                    "keys": _merge_duplicate_records(keys),
                },
                num_partitions,
            )

    def to_table(records: np.ndarray) -> pa.Table:
        arrays = records["row"].T
        columns = dict(zip(unpacked_cols, arrays, strict=False)) | unpack_bit_groups(
            arrays[len(unpacked_cols) :], cardinalities
        )
        typed_cols = {
            name: columns[name].astype(dtype) for name, dtype in dtypes.items()
        }
        return pa.table(typed_cols | {"weight": records["weight"].copy()})

    def merge_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shuffled_batches = list(batches)
        if len(
            records := _merge_duplicate_records(
                _deserialize_records(shuffled_batches, "rows", row_dtype)
            )
        ):
            yield from (
                _add_missing_fields(batch, arrow_schema)
                for batch in map_fn(
                    to_table(_split_hot_records(records, num_partitions))
                )
            )
        if len(
            keys := _merge_duplicate_records(
                _deserialize_records(shuffled_batches, "keys", key_dtype)
            )
        ):
            key_counts = {
                "_keys": [_modular_multiply(keys["place"], _UNSCATTER)],
                "_counts": [keys["weight"].copy()],
            }
            yield _add_missing_fields(pa.record_batch(key_counts), arrow_schema)

    ship_library(rows.sparkSession)
    row_hash = F.shiftrightunsigned(F.xxhash64(*dtypes), 1)
    hashed_df = rows.select(
        F.array(*value_cols).alias("row"),
        row_hash.alias("place"),
        *([KEY] if has_keys else []),
    )
    serialized_df = hashed_df.mapInArrow(
        combine_and_serialize, "target int, rows binary, keys binary"
    )
    return serialized_df.repartitionById(num_partitions, "target").mapInArrow(
        merge_and_apply, output_schema
    )


def split_rows_and_key_counts(mapped_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized :func:`map_weighted_partitions` result into mapped rows and the ``count`` per ``KEY``."""
    counts_df = mapped_df.select(
        F.inline(F.arrays_zip("_keys", "_counts")).alias(KEY, "count")
    )
    return mapped_df.where(F.isnull("_keys")).drop("_keys", "_counts"), counts_df


def explode_weighted_rows(weighted_df: DataFrame) -> DataFrame:
    """Explode each row from :func:`partition_weighted_rows` into rows of ``weight`` 1, numbered from 1 in ``copy``."""
    return weighted_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "weight"))
    ).withColumn("weight", F.lit(1))


def _dealt(
    counts_df: DataFrame,
    columns: Sequence[str],
    output_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Salt rows by ``count`` and partition by a hash of the salt and ``columns``, shuffling only ``output_cols``."""
    count = F.col("count")
    num_splits = F.col("_parts")
    salt = F.col("_part")
    return (
        counts_df.withColumn(
            "_parts",
            F.least(
                F.ceil(count / _COPIES_PER_PART),
                F.lit(_PARTS_PER_PARTITION * num_partitions),
            ),
        )
        .withColumn("_part", F.explode(F.sequence(F.lit(0), num_splits - 1)))
        .select(
            *output_cols,
            F.expr("(`count` + _part) div _parts").alias("weight"),
            # xxhash64 skips nulls, so include a null indicator for each column.
            F.xxhash64(salt, *columns, *map(F.isnull, columns)).alias("place"),
        )
        .repartition(num_partitions, "place")
        .sortWithinPartitions("place")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_AT_A_TIME:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, num_rows = [], 0
    if num_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _record_dtype(num_cols: int) -> np.dtype:
    """Return a structured dtype for weighted rows, so sorting moves each row once and slices are contiguous bytes."""
    return np.dtype(
        [("place", np.int64), ("weight", np.int64), ("row", np.float64, (num_cols,))]
    )


def _records(hashes: Sequence[int], kind: np.dtype) -> np.ndarray:
    records = np.empty(len(hashes), kind)
    records["place"], records["weight"] = hashes, 1
    return records


def _modular_multiply(values: np.ndarray, factor: int) -> np.ndarray:
    return ((values.view(np.uint64) * factor) & (_PLACES - 1)).view(np.int64)


def _merge_duplicate_records(records: np.ndarray) -> np.ndarray:
    """Sort records by hash (``place``) and merge duplicates, summing their weights."""
    if not len(records):
        return records
    hashes = records["place"].copy()
    order = np.argsort(hashes)
    is_new = np.diff(hashes.take(order), prepend=-1) != 0
    tie_idx = np.flatnonzero(~is_new)
    is_new[tie_idx] = (
        records.take(order[tie_idx])["row"] != records.take(order[tie_idx - 1])["row"]
    ).any(axis=1)
    group_starts = np.flatnonzero(is_new)
    distinct = records.take(order.take(group_starts))
    distinct["weight"] = np.add.reduceat(records["weight"].take(order), group_starts)
    return distinct


def _serialize_partitions(
    sorted_records: Mapping[str, np.ndarray], num_partitions: int
) -> pa.RecordBatch:
    """Serialize hash-sorted records into one row per non-empty ``target`` partition, with a binary column per array."""
    lower_bounds = np.array(
        [target * -(-_PLACES // num_partitions) for target in range(num_partitions)]
    )
    columns = {"target": np.arange(num_partitions, dtype=np.int32)}
    has_records = np.zeros(num_partitions, bool)
    for name, records in sorted_records.items():
        offsets = np.append(
            np.searchsorted(records["place"], lower_bounds), len(records)
        )
        buffers = [
            None,
            pa.py_buffer(offsets * records.itemsize),
            pa.py_buffer(records.view(np.uint8)),
        ]
        columns[name] = pa.Array.from_buffers(
            pa.large_binary(), num_partitions, buffers
        ).cast(pa.binary())
        has_records |= np.diff(offsets) > 0
    batch = pa.record_batch(columns)
    return batch if has_records.all() else batch.filter(has_records)


def _deserialize_records(
    batches: Sequence[pa.RecordBatch], column: str, kind: np.dtype
) -> np.ndarray:
    return np.frombuffer(
        b"".join(block.as_buffer() for batch in batches for block in batch[column]),
        kind,
    )


def _add_missing_fields(
    batch: pa.RecordBatch, arrow_schema: pa.Schema
) -> pa.RecordBatch:
    """Add a null column for each field of ``arrow_schema`` that is missing from the batch."""
    null_cols = {field.name: pa.nulls(len(batch), field.type) for field in arrow_schema}
    return pa.record_batch(
        null_cols | dict(zip(batch.schema.names, batch.columns, strict=True))
    )


def _split_hot_records(records: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split high-weight records using the same rule as :func:`partition_weighted_rows`."""
    counts = records["weight"].copy()
    num_splits = np.minimum(
        -(-counts // _COPIES_PER_PART), _PARTS_PER_PARTITION * num_partitions
    )
    if num_splits.max() == 1:
        return records
    row_idx = np.repeat(np.arange(len(records)), num_splits)
    split_idx = np.arange(len(row_idx)) - (np.cumsum(num_splits) - num_splits)[row_idx]
    split_records = records.take(row_idx)
    split_records["weight"] = (counts[row_idx] + split_idx) // num_splits[row_idx]
    return split_records
