"""Test base quality counts against a Python reference, and the likelihood ratio against its formula and held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from loanlab.frames import create_literal_df
from loanlab.llm.quality import QualitySettings, fit_quality_model, filter_labelled_good
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_base_counts_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#c ", "\n", " \n", "\r"], k=n))
        for n in range(150)
    ]
    half_repeated = [
        f"{generate_text(1, 15)} {generate_text(2, num_unique)} {generate_text(1, 15)}"
        for num_unique in (29, 30)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *random_texts,
                *half_repeated,
                generate_text(3, 49),
                generate_text(3, 50),
                "a b " * 100_000,
            ]
        ),
    ]
    docs_df = documents(spark, rows, clashing=True)
    model = fit_quality_model(docs_df, documents(spark, []))
    expected = [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows]

    assert_same_rows(
        model.assess(docs_df).select("doc_id", *COUNT_COLUMNS).collect(), expected
    )
    passing_rows = [
        row
        for row in docs_df.collect()
        if not compute_expected_counts(row.text or "")[-1]
    ]
    assert_same_rows(model.keep(docs_df).collect(), passing_rows)


def test_score_is_mean_ngram_log_ratio(spark):
    raw_df = documents(spark, [(1, "one two"), (2, "one six")])
    trusted_df = documents(spark, [(1, "one two")])
    model = fit_quality_model(raw_df, trusted_df, QualitySettings(prior_count=1))
    # Expected trusted counts are half the raw counts, so "one" and "ne" contribute zero. The last word counts twice.
    expected = [
        (2 * math.log(2 / 1.5) + 2 * math.log(3 / 2)) / 6,
        (2 * math.log(1 / 1.5) + 2 * math.log(1 / 2)) / 6,
    ]
    actual = model.assess(raw_df).orderBy("doc_id").collect()
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-5)


def test_keeps_held_out_prose_and_drops_corrupted_text(spark):
    rng = random.Random(0)
    vocabulary = generate_text("vocabulary", 2000).split()
    # Simulate low-quality documents by deliberately corrupting synthetic prose.
    corruption_fns = {
        0: " | ".join,
        1: lambda words: "!! ".join(words).upper(),
        2: "$$$ ".join,
    }
    weights = [1 / rank for rank in range(1, 2001)]
    rows = [
        (
            n,
            corruption_fns.get(n % 30, " ".join)(
                rng.choices(vocabulary, weights, k=120)
            ),
        )
        for n in range(600)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_literal_df(
        spark, [(n, int(n % 30 > 2)) for n in range(200)], "doc_id long, quality int"
    )

    filtered_df = fit_quality_model(
        docs_df, filter_labelled_good(docs_df, labels_df)
    ).keep(docs_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600) if n % 30 > 2
    ]


def test_duplicates_in_either_input_do_not_affect_model(spark):
    rng = random.Random(0)
    vocabulary = generate_text("vocabulary", 300).split()
    rows = [(n, " ".join(rng.choices(vocabulary, k=120))) for n in range(200)]
    raw_df = documents(spark, [*rows, *((n, rows[-1][1]) for n in range(200, 1200))])
    model = fit_quality_model(raw_df, documents(spark, rows[:100] + rows[:1] * 5))
    assert model.keep(raw_df).count() == 1200
    assert model == fit_quality_model(
        documents(spark, rows), documents(spark, rows[:100])
    )


def test_trusted_set_excludes_documents_with_conflicting_or_missing_labels(spark):
    labels = [(1, 1), (1, 1), (1, None), (2, 1), (2, 0), (3, None), (None, 1)]
    docs_df = documents(spark, [(doc_id, "") for doc_id in (1, 2, 3, 4, None)])
    assert filter_labelled_good(
        docs_df, create_literal_df(spark, labels, "doc_id long, quality int")
    ).collect() == [(1, "")]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert fit_quality_model(empty_df, empty_df).assess(empty_df).collect() == []
