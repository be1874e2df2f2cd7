"""Join strategies that broadcast based on measured size and handle skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

BROADCAST_BYTES = 32 * 2**20

# Minimum row count for a hot key. A key outside the top MAX_HOT_KEYS holds at most 1 / MAX_HOT_KEYS of the rows,
# and adaptive query execution handles the remaining skew.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1000
_PROBE_FRACTION = 0.002


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether the data is small enough to broadcast."""
    row_size_sql = " + ".join(["8L", *map(_field_size_sql, rows.schema)])
    return (rows.selectExpr(f"sum({row_size_sql})").first()[0] or 0) <= BROADCAST_BYTES


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` hashes of keys with too many rows for a single task.

    Frequencies are estimated from a sample. The estimate only affects a row's join strategy, never the join result.
    """
    sampled = rows.select(F.xxhash64(*keys).alias("fingerprint")).sample(
        fraction=_PROBE_FRACTION, seed=0
    )
    hot_keys = (
        sampled.groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * _PROBE_FRACTION)
    )
    return [
        row.fingerprint
        for row in hot_keys.orderBy(F.desc("count"), "fingerprint").take(MAX_HOT_KEYS)
    ]


def shuffle_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have no hot keys.

    Without the hint, Spark relies on size estimates from the compressed input and may broadcast even the larger side.
    """
    return _join_lookup(rows, other.hint("merge"), keys, how, match_nulls)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a usually small lookup table with one row per key, broadcasting it if it fits and shuffling otherwise.

    ``lookup`` is read more than once, so materialize it if it is expensive to compute.
    """
    if can_broadcast(lookup):
        return _join_lookup(rows, F.broadcast(lookup), keys, how, match_nulls)
    return skew_safe_join(rows, lookup, keys, how, match_nulls)


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup table of any size with one row per key.

    Rows with a hot key avoid the shuffle through a broadcast join with at most ``MAX_HOT_KEYS`` lookup rows. All other
    rows use a shuffle join, as does streaming input, whose key frequencies cannot be measured in advance.
    """
    hot_key_hashes = [] if rows.isStreaming else find_hot_key_hashes(rows, keys)
    if not hot_key_hashes:
        return shuffle_join(rows, lookup, keys, how, match_nulls)
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    ).isin(hot_key_hashes)
    broadcast_joined = _join_lookup(
        rows.filter(is_hot), F.broadcast(lookup.filter(is_hot)), keys, how, match_nulls
    )
    return broadcast_joined.unionByName(
        shuffle_join(rows.filter(~is_hot), lookup, keys, how, match_nulls)
    )


def _join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return rows.join(lookup, list(keys), how)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Scale the JSON size by 4: a number takes eight bytes in a row and at least two as JSON.
        return f"coalesce(octet_length(to_json(`{field.name}`)), 0) * 4L + 16"
    if isinstance(field.dataType, StringType):
        return f"coalesce(octet_length(`{field.name}`), 0) + 16"
    return "8"
