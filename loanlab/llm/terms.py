"""Corpus-wide vocabulary tables and per-document sums of term values.

The vocabulary grows with the corpus and cannot be broadcast, and a shuffle join on it would be skewed by hot keys
such as "the". A bounded set of the most frequent terms (the head) is therefore broadcast and looked up map-side. Only
the frequencies of the remaining long-tail terms are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.documents import map_slices
from loanlab.operators.joins import shuffle_join, skew_safe_join
from loanlab.workspace import materialize_to_parquet

# Together these cap the broadcast head at 16 MiB of text. They affect only a term's join strategy, not the result.
HEAD_TERMS = 2**19
HEAD_TERM_BYTES = 32


@dataclass(frozen=True)
class EncodedTerms:
    """Dictionary-encoded terms for a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.ListArray) -> EncodedTerms:
        """Dictionary-encode an array holding one list of strings per text."""
        encoded = term_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            term_lists.offsets.to_numpy(),
        )

    def substitute(
        self, offsets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each term ``t`` with ``values[offsets[t]:offsets[t + 1]]`` and return the values and text offsets."""
        replaced = pa.ListArray.from_arrays(offsets, values).take(self.codes)
        return replaced.flatten().to_numpy(), replaced.offsets.to_numpy()[self.offsets]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term code and frequency of each term in each text, sorted by text index."""
        text_idx = np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int64), np.diff(self.offsets)
        )
        pairs, counts = np.unique(text_idx << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_terms(
    texts: DataFrame, split: Callable[[pa.Array], EncodedTerms]
) -> DataFrame:
    """Tokenize the ``text`` column with ``split`` and count the ``occurrences`` of each distinct ``term``."""

    def count_batch_terms(batch: pa.RecordBatch) -> Sequence:
        terms = split(batch["text"])
        return terms.distinct, np.bincount(terms.codes, minlength=len(terms.distinct))

    partial_counts = map_slices(
        texts.select("text"), count_batch_terms, "term string, occurrences long"
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def sum_term_values(
    texts: DataFrame,
    vocabulary: DataFrame,
    values: Sequence[str],
    extract_terms: Callable[[pa.RecordBatch], tuple[EncodedTerms, Sequence]],
    schema: str,
) -> DataFrame:
    """Sum each of the ``values`` columns of ``vocabulary`` over the terms in each row of ``texts``.

    ``vocabulary`` is a materialized result of :func:`count_terms` with those columns added; unknown terms contribute 0.
    ``extract_terms`` returns a batch's terms and the columns, matching ``schema``, to output alongside the sums.
    """
    head = texts.sparkSession.sparkContext.broadcast(
        _select_top_terms(vocabulary).select("term", *values).toArrow()
    )

    def sum_head_values(batch: pa.RecordBatch) -> Sequence:
        terms, columns = extract_terms(batch)
        text_idx, codes, freqs = terms.frequencies()
        head_idx = (
            pc.index_in(terms.distinct, value_set=head.value["term"])
            .fill_null(-1)
            .to_numpy()[codes]
        )
        in_head, in_tail = head_idx >= 0, head_idx < 0
        sums = [
            np.bincount(
                text_idx[in_head],
                freqs[in_head] * head.value[name].to_numpy()[head_idx[in_head]],
                len(batch),
            )
            for name in values
        ]
        tail = pa.StructArray.from_arrays(
            [terms.distinct.take(codes[in_tail]), freqs[in_tail]], ["term", "frequency"]
        )
        return (
            *columns,
            *sums,
            pa.ListArray.from_arrays(
                text_idx[in_tail].searchsorted(np.arange(len(batch) + 1)), tail
            ),
        )

    fields = [
        schema,
        *(f"{name} double" for name in values),
        "rest array<struct<term: string, frequency: long>>",
    ]
    head_sums = materialize_to_parquet(
        map_slices(texts, sum_head_values, ", ".join(fields)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    tail_sums = (
        skew_safe_join(head_sums.select("row", F.inline("rest")), vocabulary, ["term"])
        .groupBy("row")
        .agg(
            *(
                F.sum(F.col("frequency") * F.col(name)).alias(f"rest_{name}")
                for name in values
            )
        )
    )
    return shuffle_join(head_sums, tail_sums, ["row"], "left").select(
        *head_sums.drop("row", "rest", *values).columns,
        *(
            (F.col(name) + F.ifnull(f"rest_{name}", F.lit(0))).alias(name)
            for name in values
        ),
    )


def _select_top_terms(vocabulary: DataFrame) -> DataFrame:
    """Select at most ``HEAD_TERMS`` of the most frequent short terms, using a histogram to avoid a global sort."""
    short_terms = vocabulary.filter(F.octet_length("term") <= HEAD_TERM_BYTES)
    freq_bucket = F.floor(8 * F.log2("occurrences"))
    histogram = sorted(short_terms.groupBy(freq_bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            row[0]
            for row, total in zip(histogram, running_totals, strict=True)
            if total > HEAD_TERMS
        ),
        -1,
    )
    return short_terms.filter(freq_bucket > cutoff)
