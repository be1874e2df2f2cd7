"""Tests for content-defined chunking and word-level substring deduplication."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import numpy as np
import pytest

from loanlab.llm.chunking import GEAR, find_chunk_boundaries, compute_gear_hashes
from loanlab.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def brute_force_removed_spans(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return each row's ID with the count and spans of words in previously seen ``window_size``-word windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        words, removed = list(re.finditer(r"\S+", text or "", re.ASCII)), set()
        for i in range(len(words) - window_size + 1):
            window = text[words[i].start() : words[i + window_size - 1].end()]
            if window in seen:
                removed.update(range(i, i + window_size))
            seen.add(window)
        starts = [words[i].start() for i in sorted(removed) if i - 1 not in removed]
        ends = [words[i].end() for i in sorted(removed) if i + 1 not in removed]
        results[doc_id, text] = doc_id, len(removed), starts, ends
    return [results[row] for row in rows]


def assert_equals_brute_force(
    spark, rows: list[tuple], window_size: int = 50, radius: int = 4
) -> None:
    result_df = remove_repeated_passages(documents(spark, rows), window_size, radius)
    spans_df = result_df.select(
        "doc_id", "n_removed_words", "removed.start", "removed.end"
    )
    assert_same_rows(spans_df.collect(), brute_force_removed_spans(rows, window_size))


def test_vectorized_gear_hash_matches_rolling_hash():
    data = generate_text(0).encode()
    expected = list(
        accumulate(
            (int(GEAR[byte]) for byte in data),
            lambda acc, gear: (2 * acc + gear) % 2**16,
        )
    )
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    before, inserted, after = (
        f"{generate_text(seed, size)} ".encode()
        for seed, size in enumerate((500, 3, 500))
    )
    shifted = {
        pos + len(inserted) * (pos > len(before))
        for pos in find_chunk_boundaries(before + after, 4).tolist()
    }
    changed = shifted ^ set(
        find_chunk_boundaries(before + inserted + after, 4).tolist()
    )
    assert len(shifted) > 90 and all(abs(pos - len(before)) < 100 for pos in changed)


@pytest.mark.usefixtures("as_if_huge")
def test_removes_only_duplicates_of_at_least_fifty_words_at_any_offset(spark):
    passages = [
        generate_text(("passage", n), (49, 50, 51, 200)[n % 4]) for n in range(60)
    ]
    rows, expected = [], []
    for doc_id, passage in enumerate([*passages, *passages, *[passages[1]] * 60]):
        before = generate_text(("before", doc_id), 1 + doc_id % 17)
        after = generate_text(("after", doc_id), 1 + doc_id % 13)
        rows.append((doc_id, f"{before} {passage} {after}"))
        n_words = len(passage.split())
        start = len(before) + 1
        if doc_id < len(passages) or n_words < 50:
            expected.append((*rows[-1], 0, 0, []))
        else:
            removed = [(start, start + len(passage), passages.index(passage))]
            expected.append(
                (doc_id, f"{before}  {after}", n_words, len(passage), removed)
            )
    assert_same_rows(
        remove_repeated_passages(documents(spark, reversed(rows))).collect(), expected
    )


def test_handles_duplicate_documents_and_edge_cases(spark):
    text = generate_text("copied")
    repeated_text = generate_text("refrain")
    rows = [
        (1, text),
        (2, text),
        (None, text),
        (3, f"{repeated_text} and {repeated_text}"),
        *make_edge_case_rows(),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows, clashing=True))
        .select("doc_id", "text")
        .collect()
    )
    unchanged_rows = [
        (doc_id, edge_case_text or "")
        for doc_id, edge_case_text in make_edge_case_rows()
    ]
    assert_same_rows(
        actual,
        [(1, text), (2, ""), (None, ""), (3, f"{repeated_text} and "), *unchanged_rows],
    )


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_equals_brute_force(spark, [tuple(row) for row in docs_df.collect()])


@pytest.mark.parametrize(("size", "radius"), [(50, 4), (20, 1), (5, 4)])
def test_matches_brute_force_on_periodic_text_and_overlapping_excerpts(
    spark, size, radius
):
    rng = random.Random(size)
    word_lists = [
        generate_text(period, period).split() * (300 // period)
        for period in (1, 2, 3, 4, 7, 300)
    ]
    word_lists.append(rng.choices("ab", k=300))

    def sample_excerpt() -> str:
        return " ".join(
            rng.choice(word_lists)[rng.randrange(150) :][: rng.randint(1, 140)]
        )

    rows = [
        (
            n,
            rng.choice([" ", "\n", " \t"]).join(
                sample_excerpt() for _ in range(1 + n % 4)
            ),
        )
        for n in range(200)
    ]
    assert_equals_brute_force(spark, rows, size, radius)


def test_removed_spans_are_exact_for_long_words(spark):
    def make_long_words(seed: object, count: int) -> str:
        return " ".join(
            "漢字" * 10 + word for word in generate_text(seed, count).split()
        )

    rows = [
        (
            n,
            f"{make_long_words(-n - 1, 9)} {make_long_words(n % 40, 55)} {make_long_words(n + 100, 9)}",
        )
        for n in range(80)
    ]
    assert_equals_brute_force(spark, rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
