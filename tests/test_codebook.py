"""Tests that strings dictionary-encoded for a shuffle decode to their original values."""

from __future__ import annotations

import pytest

from loanlab.frames import create_literal_df
from loanlab.operators import codebook
from loanlab.operators.codebook import Codebook
from loanlab.operators.metrics import build_labelled_scores
from loanlab.plans.evaluation import metrics_by_category
from tests.support import assert_matches_sql, assert_same_rows, get_job_sql

# The unusual category values are synthetic test data.
COMMON = ("Male", None)
TOO_LONG = ("é" * codebook.MAX_ENTRY_BYTES, "")
CATEGORY_PAIRS = (
    [COMMON] * 3
    + [TOO_LONG] * 4
    + [(None, "Male"), (None, None), ("", None), ("Male ", None), ("Ma", "le")]
)


@pytest.mark.parametrize(
    ("entries", "numbered"),
    [(0, set()), (1, {COMMON}), (100, set(CATEGORY_PAIRS) - {TOO_LONG})],
)
def test_encodes_only_most_frequent_short_values_and_round_trips_all(
    spark, monkeypatch, entries, numbered
):
    monkeypatch.setattr(codebook, "MAX_ENTRIES", entries)
    df = create_literal_df(
        spark,
        [(i, *pair) for i, pair in enumerate(CATEGORY_PAIRS)],
        "id int, a string, b string",
    )
    fitted_codebook = Codebook.of(df, ["a", "b"])
    encoded_df = fitted_codebook.encode(df)

    assert fitted_codebook.entries.count() == len(numbered)
    assert {
        CATEGORY_PAIRS[row.id]
        for row in encoded_df.filter("_spelled IS NULL").collect()
    } == numbered
    assert_same_rows(fitted_codebook.decode(encoded_df).collect(), df.collect())


@pytest.mark.usefixtures("as_if_huge")
def test_category_metrics_include_values_missing_from_codebook(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(codebook, "MAX_ENTRIES", 5)
    assert_matches_sql(
        metrics_by_category(spark, awkward_dir),
        get_job_sql(metrics_by_category),
        awkward_dir,
    )


def test_labelled_scores_keep_null_categories_and_duplicate_scores_but_drop_null_ids(
    spark,
):
    loans = [
        (1, None, "Y"),
        (1, None, "Y"),
        (2, "", "N"),
        (3, "Male", None),
        (None, "Male", "Y"),
    ]
    scores = [
        (1, 1, 0.9),
        (1, 1, 0.9),
        (2, 1, 0.5),
        (2, 2, 0.5),
        (2, None, 0.5),
        (3, 1, 0.9),
        (None, 1, 0.9),
    ]
    labelled_df = build_labelled_scores(
        create_literal_df(
            spark, scores, "loan_id bigint, scorer_id bigint, score double"
        ),
        create_literal_df(
            spark, [(1, 0.5), (2, None)], "scorer_id bigint, cutoff double"
        ),
        create_literal_df(
            spark, loans, "loan_id bigint, gender string, loan_status string"
        ),
        ["gender"],
    )
    assert_same_rows(
        labelled_df.collect(),
        [(1, None, 1, 0.9, 1)] * 2 + [(1, "", 0, 0.5, 0), (2, "", 0, 0.5, None)],
    )
