"""Test fuzzy matching against a reference edit distance, and detection of benchmark items injected into a corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlab.frames import create_literal_df
from loanlab.llm import decontamination
from loanlab.llm.decontamination import drop_contaminated, find_leaks
from loanlab.llm.edit_matching import FuzzyMatcher, find_best_match_end
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def compute_edit_distances_by_end(pattern: str, text: str) -> np.ndarray:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text`` ending at each offset."""
    characters = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=100))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = compute_edit_distances_by_end(pattern, text)
    assert find_best_match_end(pattern, text) == (distances.min(), distances.argmin())


@pytest.mark.parametrize("error_percent", [0, 1, 10, 25])
def test_fuzzy_matcher_has_no_false_negatives_or_positives(error_percent):
    rng = random.Random(error_percent)

    def generate_noise(size: int) -> str:
        return "".join(rng.choices("abcá😀", k=size))

    def apply_random_edits(item: str) -> str:
        for _ in range(len(item) * error_percent // 90 + rng.randint(0, 2)):
            position = rng.randrange(len(item) + 1)
            item = (
                item[:position]
                + generate_noise(rng.randint(0, 1))
                + item[position + rng.randint(0, 1) :]
            )
        return item

    items = [generate_noise(size) for size in (3, 19, 20, 63, 64, 65, 130, 260)]
    texts = [
        "",
        *(
            generate_noise(rng.choice([0, 30]))
            + apply_random_edits(item)
            + generate_noise(rng.choice([0, 30]))
            for item in items * 15
        ),
    ]
    min_distances = {
        (t, i): compute_edit_distances_by_end(item, text).min()
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        key: distance
        for key, distance in min_distances.items()
        if 100 * distance <= error_percent * len(items[key[1]])
    }
    actual = {
        (match.text, match.item): match.distance
        for match in FuzzyMatcher(items, error_percent).search(texts)
    }
    assert actual == expected and len(expected) > 40


@pytest.mark.parametrize(
    "block_chars", [10**6, 300], ids=["one block", "several blocks"]
)
def test_finds_injected_items_at_correct_offsets(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    # Deliberately altered copies: one differs in case and whitespace, the other by three characters.
    reformatted, corrupted = (
        first.upper().replace(" ", " \n"),
        f"{second[:40]}###{second[43:]}",
    )
    items = [
        (1, first),
        (1, first),
        (None, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    contaminated_rows = [
        (1, f"İ😀  {reformatted} end"),
        (2, corrupted),
        (2, corrupted),
        (None, f"{generate_text(0)} {second}"),
    ]
    contaminated_rows.insert(0, (-4, "One"))
    clean_rows = [
        *(row for row in make_edge_case_rows() if row not in contaminated_rows),
        (3, first[: len(first) * 3 // 4]),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows, clashing=True)
    benchmark_df = create_literal_df(spark, items, ITEM_SCHEMA)

    expected = [
        (-4, True, [(5, 0, 0, 3)]),
        (1, True, [(item_id, 0, 4, 4 + len(reformatted)) for item_id in (None, 1)]),
        *[(2, True, [(2, 3, 0, len(corrupted))])] * 2,
        (
            None,
            True,
            [(2, 0, len(generate_text(0)) + 1, len(contaminated_rows[-1][1]))],
        ),
        *((doc_id, False, []) for doc_id, _ in clean_rows),
    ]
    assert_same_rows(
        find_leaks(docs_df, benchmark_df)
        .select("doc_id", "contaminated", "leaks")
        .collect(),
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).collect(),
        documents(spark, clean_rows, clashing=True).collect(),
    )


def test_short_items_require_exact_whole_word_match(spark):
    items = [(1, "Who wrote Emma?"), (2, "cat"), (3, "首都"), (4, " ")]
    cases = {
        "Quiz: WHO  wrote\nEmma?Austen": [(1, 0, 6, 22)],
        "Who wrote Elma?": [],
        "bobcat cats cat\u0301": [],
        "bobcat (cat) cat": [(2, 0, 8, 11)],
        "cat": [(2, 0, 0, 3)],
        "法国的首都是": [(3, 0, 3, 5)],
    }
    leaks_df = find_leaks(
        documents(spark, enumerate(cases)), create_literal_df(spark, items, ITEM_SCHEMA)
    )
    assert {row.text: row.leaks for row in leaks_df.collect()} == cases


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []),
            create_literal_df(spark, [(1, generate_text(1))], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, [(1, "a")]), create_literal_df(spark, [], ITEM_SCHEMA)
    ).collect() == [(1, "a")]
