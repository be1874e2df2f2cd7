"""Dictionary encoding of repetitive strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.workspace import materialize

# Together these limits cap a codebook at about 1 MB of text, regardless of table size.
MAX_ENTRIES = 4096
MAX_ENTRY_BYTES = 256


class Codebook(NamedTuple):
    """Integer codes for the most frequent value combinations of string or integer ``columns``.

    Other combinations pass through unencoded, so :meth:`decode` restores every row's original values.
    """

    columns: Sequence[str]
    entries: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> Codebook:
        """Build a codebook from ``rows``. Entries are materialized so that encoding and decoding use the same codes."""
        entry_bytes = sum(F.ifnull(F.octet_length(name), F.lit(0)) for name in columns)
        counts_df = (
            rows.groupBy(*columns).count().filter(entry_bytes <= MAX_ENTRY_BYTES)
        )
        top_df = counts_df.orderBy(F.desc("count")).limit(MAX_ENTRIES)
        entries_df = top_df.select(
            F.struct(*columns).alias("_entry"),
            F.monotonically_increasing_id().alias("_code"),
        )
        return cls(columns, F.broadcast(materialize(entries_df)))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the columns with a ``_code``, or with a ``_spelled`` struct of raw values if no entry matches."""
        values = F.struct(*self.columns)
        other_cols = (name for name in rows.columns if name not in self.columns)
        joined_df = rows.join(self.entries, values == F.col("_entry"), "left")
        return joined_df.select(
            *other_cols, F.when(F.isnull("_code"), values).alias("_spelled"), "_code"
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the columns replaced by :meth:`encode`."""
        values = F.coalesce("_entry", "_spelled")
        decoded_df = rows.join(self.entries, "_code", "left").withColumns(
            {name: values[name] for name in self.columns}
        )
        return decoded_df.drop("_code", "_entry", "_spelled")
