"""Tests that token IDs and counts match the tokenizers library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlab.llm import terms
from loanlab.llm.token_counts import count_tokens
from loanlab.llm.tokenizer import PieceTokenizer
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "word",
    *"  \n\t\x0b\x1c\x85\xa0.,!1ÉßÿΣİ́",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    tokenizer = PieceTokenizer(str(tokenizer_dir / name))
    reference = Tokenizer.from_file(str(tokenizer_dir / name))

    def assert_ids_match(texts: list[str]) -> None:
        ids, offsets = tokenizer.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match(
        [
            f"{char} a{char}b, {char}. a{char} a!{char}"
            for char in map(chr, range(0x600))
        ]
    )
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
    ).map("".join)
    settings(deadline=None, database=None, max_examples=300)(
        given(st.lists(text_strategy, min_size=1, max_size=4))(assert_ids_match)
    )()


@pytest.mark.parametrize(
    "head_terms", [2**19, 5, 0], ids=["all broadcast", "mostly joined", "all joined"]
)
def test_token_counts_match_reference_on_edge_cases(
    spark, tokenizer_file, monkeypatch, head_terms
):
    monkeypatch.setattr(terms, "HEAD_TERMS", head_terms)
    reference = Tokenizer.from_file(tokenizer_file)
    rows = [
        *make_edge_case_rows(),
        (1, "".join(EDGE_CASE_FRAGMENTS)),
        (2, "the " * 999 + "x" * 999),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows, clashing=True), tokenizer_file).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []
