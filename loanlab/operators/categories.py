"""Count, index and look up the values of categorical columns.

Values are compared exactly: case, whitespace and accents matter, and the empty string is a valid value. Indexes are
assigned by descending frequency, with ties broken in ascending code point order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlab.functions.literals import array_literal
from loanlab.functions.reshaping import unpivot_columns
from loanlab.operators.joins import lookup_join
from loanlab.operators.ordering import with_row_index
from loanlab.workspace import materialize, materialize_to_parquet

# Up to this cardinality, indexes and one-hot vectors are inlined as literals in the query plan. Above it a column is
# *high-cardinality*: its values stay in a lookup table and are resolved with a join.
INLINE_VALUES = 256
# Up to this cardinality, a CASE WHEN chain is no more code than an array search, and the JVM compiles it sooner.
_COMPARED_VALUES = 8


class CategoryDictionary(NamedTuple):
    """Value-to-index mappings for a set of categorical columns.

    ``sizes`` holds each column's cardinality, and ``listed`` holds the values of low-cardinality columns in index
    order. Entries of high-cardinality columns are stored in ``table`` with their ``idx``; all other entries are
    collected to the driver in ``fetched``.
    """

    sizes: dict[str, int]
    listed: dict[str, list[str]]
    fetched: list[Row]
    table: DataFrame | None

    @classmethod
    def of(
        cls, entries_df: DataFrame, columns: Sequence[str], count_col: str
    ) -> CategoryDictionary:
        """Build from one row per ``column_name`` and ``value``, ranked by ``count_col``. Nulls are not indexed."""
        limit, high_card_sizes, table = INLINE_VALUES + 1, {}, None
        fetched = entries_df.take(limit)
        if len(fetched) == limit:
            entries_df = materialize(entries_df)
            sizes_df = entries_df.groupBy("column_name").agg(
                F.count("value").alias("size")
            )
            high_card_sizes = dict(
                sizes_df.filter(F.col("size") > INLINE_VALUES).collect()
            )
            in_table = (
                F.col("column_name").isin(list(high_card_sizes))
                & F.col("value").isNotNull()
            )
            fetched = entries_df.filter(~in_table).collect()
            table = (
                materialize_to_parquet(
                    _index_by_frequency(entries_df.filter(in_table), count_col).drop(
                        "unknown_idx"
                    )
                )
                if high_card_sizes
                else None
            )
        ranked = sorted(
            (row for row in fetched if row.value is not None),
            key=lambda row: (-row[count_col], row.value),
        )
        low_card_cols = (name for name in columns if name not in high_card_sizes)
        inline_values = {
            name: [row.value for row in ranked if row.column_name == name]
            for name in low_card_cols
        }
        return cls(
            {
                name: high_card_sizes.get(name) or len(inline_values[name])
                for name in columns
            },
            inline_values,
            fetched,
            table,
        )

    def index(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_idx`` with each value's index. Null and unseen values get the next unused index."""
        for name, size in self.sizes.items():
            if name in self.listed:
                rows = rows.withColumn(
                    f"{name}_idx", category_index(name, self.listed[name])
                )
            else:
                rows = join_category_lookup(
                    rows, name, self.table, {f"{name}_idx": (F.col("idx"), size)}
                )
        return rows


def explode_column_values(columns: Sequence[str]) -> Column:
    """Return a generator expression that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    return unpivot_columns(columns, "column_name", "string")


def sum_by_value(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts per combination of ``columns`` into counts per ``column_name`` and ``value``.

    Pre-aggregating by combination avoids exploding every input row once per column.
    """
    measures = [name for name in counts_df.columns if name not in (*columns, *by)]
    return (
        counts_df.select(*by, explode_column_values(columns), *measures)
        .groupBy(*by, "column_name", "value")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``value``, including nulls."""
    return sum_by_value(rows.groupBy(*columns).agg(F.count("*").alias("n")), columns)


def build_category_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``idx`` per ``column_name`` and non-null ``value``, plus ``unknown_idx``, the column's next unused index."""
    return _index_by_frequency(_count_non_null_values(rows, columns), "n").drop("n")


def fit_dictionary(rows: DataFrame, columns: Sequence[str]) -> CategoryDictionary:
    """Build a :class:`CategoryDictionary` from the non-null values of ``columns`` in ``rows``."""
    return CategoryDictionary.of(_count_non_null_values(rows, columns), columns, "n")


def join_category_lookup(
    rows: DataFrame,
    column: str,
    table: DataFrame,
    outputs: Mapping[str, tuple[Column, float]],
    if_null: str | None = None,
) -> DataFrame:
    """Left join a high-cardinality column to its lookup table.

    ``outputs`` maps each new column to its expression and its default for unseen values. Nulls are looked up as
    ``if_null`` if given, and are otherwise treated as unseen.
    """
    output_cols = (expression.alias(name) for name, (expression, _) in outputs.items())
    lookup_df = table.filter(F.col("column_name") == column).select(
        F.col("value").alias("_value"), *output_cols
    )
    keyed_df = rows.withColumn(
        "_value", F.coalesce(F.col(column).cast("string"), F.lit(if_null))
    )
    joined_df = lookup_join(keyed_df, lookup_df, ["_value"], "left").drop("_value")
    return joined_df.fillna({name: default for name, (_, default) in outputs.items()})


def find_unseen_values(
    messages: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_messages`` and ``n_loans`` for each non-null value in ``messages`` that is not in ``history``."""
    known_df = materialize(_count_non_null_values(history, columns).drop("n"))
    values_df = messages.select(
        "event_id", "loan_id", explode_column_values(columns)
    ).filter(F.col("value").isNotNull())
    return (
        lookup_join(values_df, known_df, ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value")
        .agg(
            F.count_distinct("event_id").alias("n_messages"),
            F.count_distinct("loan_id").alias("n_loans"),
        )
    )


def category_index(
    column: str, values: Sequence[str], if_null: str | None = None
) -> Column:
    """Return the index of the column's value in ``values``, or ``len(values)`` if it is not found.

    Nulls are looked up as ``if_null`` if given, and are otherwise treated as unseen.
    """
    string_col = F.expr(f"string(`{column}`)")
    null_index = [*values, None].index(if_null)
    if len(values) <= _COMPARED_VALUES:
        index = F.when(string_col.isNull(), null_index)
        for i, value in enumerate(values):
            index = index.when(string_col == value, i)
        return index.otherwise(len(values))
    position = F.array_position(array_literal(values, "string"), string_col)
    # array_position is 1-based and returns 0 for "not found", which pmod wraps around to len(values).
    index = F.pmod(position - 1, len(values) + 1).cast("int")
    return F.coalesce(index, F.lit(null_index))


def one_hot(
    index: Column,
    size: int,
    hot_value: Column | Sequence[float] | float = 1.0,
    unset: float = 0.0,
) -> Column:
    """Return an array of length ``size`` with ``hot_value`` at ``index``, if in range, and ``unset`` elsewhere.

    ``hot_value`` can be a constant, a column, or a sequence with one value per position.
    """
    if isinstance(hot_value, Sequence) or (
        isinstance(hot_value, float) and size <= INLINE_VALUES
    ):
        hot_values = (
            hot_value if isinstance(hot_value, Sequence) else [hot_value] * size
        )
        # Selecting a precomputed vector keeps the generated code small enough for the JVM to compile.
        vectors = (
            [value if i == hot_idx else unset for i, value in enumerate(hot_values)]
            for hot_idx in range(size + 1)
        )
        return F.get(array_literal(vectors, "array<double>"), index)
    prefix = F.array_repeat(F.lit(unset), index)
    suffix = F.array_repeat(F.lit(unset), size - 1 - index)
    return F.concat(
        prefix, F.array_repeat(F.lit(hot_value), (index < size).cast("int")), suffix
    )


def _count_non_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(rows, columns).filter(F.col("value").isNotNull())


def _index_by_frequency(counts_df: DataFrame, count_col: str) -> DataFrame:
    return with_row_index(
        counts_df, ["column_name"], [F.desc(count_col), "value"]
    ).select(
        *counts_df.columns,
        F.col("row_index").cast("int").alias("idx"),
        F.col("group_size").cast("int").alias("unknown_idx"),
    )
