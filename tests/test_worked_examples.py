"""Tests that compare job output on small datasets with manually calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from loanlab.plans import encoding, evaluation, exploration, splitting
from loanlab.settings import Settings
from loanlab.sources.tables import APPLICATIONS, DECISIONS, FEED, SCORERS, SCORES
from loanlab.streaming import monitoring, scoring
from tests.support import assert_same_rows, get_split_bucket, append_parquet_file

ONE_FILE_PER_BATCH_SETTINGS = Settings(files_per_batch=1)


def make_row_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_january_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day, 12)


def test_branch_summary(spark, tmp_path):
    rows = make_row_dicts(
        "branch_id applicant_income coapplicant_income credit_history loan_status",
        (1, 10, 0, 1, "Y"),
        (1, 15, 5, 1, "N"),
        (1, 40, 0, 0, "Y"),
        (1, 70, 10, 1, "y"),
        (1, math.nan, 0, None, None),
        (None, 5, None, 0, "Y"),
    )
    summary_df = exploration.branch_summary(
        spark, append_parquet_file(tmp_path, APPLICATIONS, rows)
    )
    assert_same_rows(
        summary_df.collect(),
        [(1, 5, 0.4, 1 / 3, 17.5, 30.0, 50.0), (None, 1, 1.0, None, None, None, None)],
    )


def test_income_outliers(spark, tmp_path):
    # The quartiles are 10 and 20, so the IQR fences are -5 and 35. An income equal to a fence is not an outlier.
    incomes = [-6, -5, 10, 12, 15, 18, 20, 35, 36]
    columns = "loan_id applicant_income coapplicant_income loan_status"
    rows = make_row_dicts(
        columns,
        *((loan_id, income, 0, "Y") for loan_id, income in enumerate(incomes)),
        (9, 1000, 0, "N"),
    )
    outliers_df = exploration.income_outliers(
        spark, append_parquet_file(tmp_path, APPLICATIONS, rows)
    )
    assert_same_rows(
        outliers_df.collect(),
        [(0, "Y", -6.0, "low", -5.0), (8, "Y", 36.0, "high", 35.0)],
    )


def test_fold_imputation_statistics(spark, tmp_path):
    fold_loan_ids = [
        next(
            n
            for n in range(99)
            if get_split_bucket(n) < 800 and get_split_bucket(n) % 3 == fold
        )
        for fold in range(3)
    ]
    held_out_loan_id = next(n for n in range(99) if get_split_bucket(n) >= 800)
    rows = make_row_dicts(
        "loan_id loan_amount gender loan_status",
        (fold_loan_ids[0], 10, "Male", "Y"),
        (fold_loan_ids[0], 10, "Male", "Y"),
        (fold_loan_ids[1], 40, "Female", "N"),
        (fold_loan_ids[2], math.inf, "Other", "Y"),
        (held_out_loan_id, 999, "Another", "Y"),
    )
    stats = splitting.fold_imputation_statistics(
        spark, append_parquet_file(tmp_path, APPLICATIONS, rows)
    ).collect()
    means = [
        (0, "loan_amount", 1, 40.0, None),
        (1, "loan_amount", 2, 10.0, None),
        (2, "loan_amount", 3, 20.0, None),
    ]
    modes = [
        (0, "gender", 2, None, "Female"),
        (1, "gender", 3, None, "Male"),
        (2, "gender", 3, None, "Male"),
    ]
    assert len(stats) == 27
    assert_same_rows([row for row in stats if row.n_values], means + modes)


def test_unseen_category_report(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        APPLICATIONS,
        make_row_dicts("gender property_area", ("Male", "Urban")),
    )
    events = [
        (1, 7, "male", "Urban"),
        (1, 7, "male", "Urban"),
        (2, 7, "male", ""),
        (3, 8, None, "Male"),
    ]
    data_dir = append_parquet_file(
        tmp_path, FEED, make_row_dicts("event_id loan_id gender property_area", *events)
    )
    expected = [
        ("gender", "male", 2, 1, 2 / 3),
        *(("property_area", value, 1, 1, 1 / 3) for value in ("", "Male")),
    ]
    assert_same_rows(
        encoding.unseen_category_report(spark, data_dir).collect(), expected
    )


@pytest.fixture
def scored_dir(tmp_path) -> str:
    """Write five scored loans labelled Y Y N Y N in descending score order, with the first three above the cutoff."""
    loans = [
        (1, 1, "Male", "Y"),
        (2, 2, None, "Y"),
        (3, 1, "Male", "N"),
        (4, 1, "Male", "Y"),
        (5, 1, "Female", "N"),
    ]
    columns = "loan_id branch_id gender loan_status"
    append_parquet_file(
        tmp_path,
        APPLICATIONS,
        make_row_dicts(columns, *loans, loans[0], (6, 1, "Male", "Withdrawn")),
    )
    scores = [
        (1, 0.95),
        (2, 0.91),
        (3, 0.75),
        (4, 0.5),
        (5, 0.25),
        (5, math.nan),
        (6, 0.99),
        (404, 0.99),
    ]
    append_parquet_file(
        tmp_path,
        SCORES,
        make_row_dicts("loan_id score scorer_id", *((*score, 1) for score in scores)),
    )
    return append_parquet_file(
        tmp_path,
        SCORERS,
        make_row_dicts("scorer_id score_kind cutoff", (1, "probability", 0.5)),
    )


def test_best_cutoff(spark, scored_dir):
    # At cutoff 0.91 both classes have an F1 of 0.8. At 0.5 they have 6/7 and 2/3, for a weighted F1 of 0.781.
    assert_same_rows(
        evaluation.best_cutoff(spark, scored_dir).collect(), [(1, 0.91, 0.8, 0.8, 0.4)]
    )


def test_metrics_by_branch(spark, scored_dir):
    expected = [(1, 1, 4, 0.5, 0.75), (1, 2, 1, 1.0, None)]
    assert_same_rows(
        evaluation.metrics_by_branch(spark, scored_dir).collect(), expected
    )


def test_metrics_by_category(spark, scored_dir):
    actual_df = evaluation.metrics_by_category(spark, scored_dir).filter(
        "column_name IN ('gender', 'married')"
    )
    expected = [
        (1, "gender", "Male", 3, 1 / 3, 2 / 3, 0.5, 1.0),
        (1, "gender", "Female", 1, 1.0, 0.0, None, 0.0),
        (1, "gender", None, 1, 1.0, 1.0, 1.0, None),
        (1, "married", None, 5, 0.6, 0.6, 2 / 3, 0.5),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_score_calibration(spark, scored_dir):
    expected = [
        (1, 2, 1, 0.25, 0.0, 0.0625),
        (1, 5, 1, 0.5, 1.0, 0.25),
        (1, 7, 1, 0.75, 0.0, 0.5625),
        (1, 9, 2, 0.93, 1.0, 0.0053),
    ]
    assert_same_rows(
        evaluation.score_calibration(spark, scored_dir).collect(), expected
    )


@pytest.fixture
def feed_dir(tmp_path) -> str:
    """Write two feed files and two decision files.

    The second feed file has a duplicate event, a late-arriving older version of loan 7,
    and a version of loan 8 with a null `submitted_at`.
    """
    columns = "event_id loan_id submitted_at received_at credit_history loan_amount property_area gender"
    update_event = (
        2,
        7,
        make_january_timestamp(2),
        make_january_timestamp(2),
        1,
        300,
        "Urban",
        "Male",
    )
    append_parquet_file(
        tmp_path,
        FEED,
        make_row_dicts(
            columns,
            update_event,
            (
                3,
                8,
                make_january_timestamp(2),
                make_january_timestamp(2),
                1,
                375,
                "Semiurban",
                "Female",
            ),
        ),
    )
    late_events = (
        1,
        7,
        make_january_timestamp(1),
        make_january_timestamp(9),
        1,
        125,
        "Urban",
        "Female",
    ), (4, 8, None, make_january_timestamp(9), None, math.nan, "", None)
    append_parquet_file(
        tmp_path, FEED, make_row_dicts(columns, update_event, *late_events)
    )
    columns = "decision_id loan_id decided_at loan_status"
    append_parquet_file(
        tmp_path,
        DECISIONS,
        make_row_dicts(
            columns,
            (1, 7, make_january_timestamp(3), "Y"),
            (2, 8, make_january_timestamp(3), "Y"),
            (3, 9, None, "Y"),
        ),
    )
    return append_parquet_file(
        tmp_path,
        DECISIONS,
        make_row_dicts(
            columns, (4, 8, make_january_timestamp(3), "N"), (5, 7, None, "N")
        ),
    )


def test_stream_scorecard(spark, feed_dir):
    actual_df = scoring.stream_scorecard(
        spark, feed_dir, settings=ONE_FILE_PER_BATCH_SETTINGS
    )
    assert_same_rows(
        actual_df.collect(),
        [(1, 7, 1.5, 1), (2, 7, 0.8, 0), (3, 8, 1.0, 1), (4, 8, 0.0, 0)],
    )


def test_stream_current_predictions(spark, feed_dir):
    actual_df = scoring.stream_current_predictions(
        spark, feed_dir, settings=ONE_FILE_PER_BATCH_SETTINGS
    )
    assert_same_rows(actual_df.collect(), [(7, 2, 2, 0.8, 0), (8, 3, 2, 1.0, 1)])


def test_stream_daily_approvals(spark, feed_dir):
    actual_df = monitoring.stream_daily_approvals(
        spark, feed_dir, settings=ONE_FILE_PER_BATCH_SETTINGS
    )
    assert_same_rows(
        actual_df.collect(),
        [(date(2025, 1, 1), 1, 1, 1.0, 1), (date(2025, 1, 2), 2, 1, 0.5, 0)],
    )


def test_stream_imputation_statistics(spark, feed_dir):
    actual_df = monitoring.stream_imputation_statistics(
        spark, feed_dir, settings=ONE_FILE_PER_BATCH_SETTINGS
    )
    populated_stats = [
        ("loan_amount", 4, 1, 275.0, None),
        ("credit_history", 4, 1, 1.0, None),
        ("gender", 4, 1, None, "Female"),
    ]
    all_null_stats = [
        (name, 0, 5, None, None)
        for name in ("loan_amount_term", "married", "dependents", "self_employed")
    ]
    assert_same_rows(actual_df.collect(), populated_stats + all_null_stats)


def test_stream_live_confusion(spark, feed_dir):
    actual_df = monitoring.stream_live_confusion(
        spark, feed_dir, settings=ONE_FILE_PER_BATCH_SETTINGS
    )
    assert_same_rows(actual_df.collect(), [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)])
