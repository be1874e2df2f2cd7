"""Test best-two-fit bin packing against a reference implementation, and the document-to-sequence round trip."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlab.frames import create_literal_df
from loanlab.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    bin_ids, offsets = best_two_fit(np.array(lengths), capacity)
    bins = [[] for _ in range(bin_ids.max() + 1)]
    for bin_id, offset, length in sorted(zip(bin_ids, offsets, lengths, strict=True)):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    return bins


def pack_bins_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = list(lengths), []
    while remaining:
        current_bin = []
        for length in sorted(remaining, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(sorted(remaining, reverse=True), 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if candidate_pairs and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for length in max(candidate_pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(6, 13), min_size=1, max_size=60))
def test_histogram_packing_matches_sequential_packing(lengths):
    assert pack_into_bins(lengths, 30) == pack_bins_sequentially(lengths, 30)


def test_packing_round_trip_preserves_token_ids(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    capacity = 64
    rows = [
        *make_edge_case_rows(),
        (100, "a " * 63),
        (101, "a " * 64),
        *((n, generate_text(n, n)) for n in range(60)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]

    pieces_df = split_into_pieces(
        documents(spark, rows, clashing=True), tokenizer_file, capacity
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))),
        capacity,
        shard_pieces=1000,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    total_tokens = sum(len(ids) for *_, ids in expected)
    assert_same_rows(actual, expected)
    assert packed_df.columns == [
        *pieces_df.columns,
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert (
        max(map(len, sequences.values())) == capacity
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= total_tokens / capacity + 6


@pytest.mark.usefixtures("as_if_huge")
def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    # Skewed input: a third of the pieces have the same length, and rows are sorted by length.
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "greatest(id div 4, 500) AS length"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), shard_pieces=2000).collect())
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len({row.sequence_id for row in single_partition_rows})
        < 1.02 * sum(row.length for row in single_partition_rows) / 2048
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 2048"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(documents(spark, []), tokenizer_file))
        ).collect()
        == []
    )
