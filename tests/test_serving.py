"""Tests for scoring new applications with saved models and retraining on their decisions."""

from __future__ import annotations

from dataclasses import replace

import pandas as pd
import pytest

from loanlab.errors import MissingColumnsError, MixedModelsError
from loanlab.operators import history
from loanlab.plans import serving, serving_sql
from loanlab.plans.modelling import save_trained_models, train_on_history
from loanlab.sources.tables import APPLICATIONS, DECISIONS, FEED, read_table
from tests.support import (
    FAST_SETTINGS,
    assert_same_rows,
    get_split_bucket,
    filter_decided,
    append_parquet_file,
    pairwise_auc,
    run_sql,
    read_table_rows,
    read_train_test_rows,
)


def test_new_application_scores_predict_decisions(spark, data_dir, saved):
    scored_pdf = serving.score_new_applications(
        spark, data_dir, settings=saved
    ).toPandas()
    labelled_pdf = scored_pdf.merge(
        pd.DataFrame(filter_decided(read_table_rows(data_dir, DECISIONS))), on="loan_id"
    )

    assert sorted(scored_pdf.event_id) == sorted(
        {event["event_id"] for event in read_table_rows(data_dir, FEED)}
    )
    assert scored_pdf.model.nunique() == 1 and scored_pdf.score.notna().all()
    assert pairwise_auc(labelled_pdf.loan_status == "Y", labelled_pdf.score) >= 0.72


@pytest.mark.parametrize("model", ["linear_svm", "random_forest"])
def test_saved_model_matches_fitted_model_without_history_table(
    spark, awkward_dir, tmp_path, model
):
    settings = replace(FAST_SETTINGS, models=(model,))
    output_dir = str(tmp_path / "output")
    serving.score_new_applications(
        spark, awkward_dir, output_dir=output_dir, settings=settings
    )
    feed_only_dir = append_parquet_file(
        tmp_path / "input", FEED, read_table_rows(awkward_dir, FEED)
    )

    scored_df = serving.score_with_saved_model(
        spark, feed_only_dir, output_dir=output_dir
    )

    trained_models, _ = train_on_history(spark, awkward_dir, settings)
    expected_df = trained_models.score(
        read_table(spark, feed_only_dir, FEED).distinct(), ["event_id", "loan_id"]
    )
    assert_same_rows(
        scored_df.collect(), expected_df.select(scored_df.columns).collect()
    )


def test_rejects_saved_models_from_different_runs(
    spark, small_dir, awkward_dir, tmp_path
):
    source_dirs = {"logistic_regression": small_dir, "decision_tree": awkward_dir}
    for model, source_dir in source_dirs.items():
        save_trained_models(
            spark,
            source_dir,
            output_dir=str(tmp_path),
            settings=replace(FAST_SETTINGS, models=(model,)),
        )
    with pytest.raises(MixedModelsError):
        train_on_history(
            spark,
            small_dir,
            replace(FAST_SETTINGS, saved_models=str(tmp_path)),
            *source_dirs,
        )


def test_missing_feed_column_raises_before_training(spark, tmp_path):
    data_dir = append_parquet_file(
        tmp_path, FEED, [{"event_id": 1, "loan_id": 1}], without=["credit_history"]
    )
    with pytest.raises(MissingColumnsError, match="credit_history"):
        serving.score_new_applications(spark, data_dir)


def test_repeated_merge_changes_only_newly_decided_loans(spark, awkward_dir, tmp_path):
    data_dir = str(tmp_path / "input")
    output_dir = str(tmp_path / "output")
    for table in (APPLICATIONS, FEED, DECISIONS):
        append_parquet_file(data_dir, table, read_table_rows(awkward_dir, table))

    def run_merge() -> dict:
        merged_rows = (
            serving.merge_decided_into_history(spark, data_dir, output_dir=output_dir)
            .drop("merge_action")
            .collect()
        )
        assert len(merged_rows) == len({row.loan_id for row in merged_rows})
        return {row.loan_id: row for row in merged_rows}

    before = run_merge()
    assert run_merge() == before

    append_parquet_file(
        data_dir, FEED, [{"event_id": 9000, "loan_id": 9000, "gender": "Female"}]
    )
    append_parquet_file(
        data_dir,
        DECISIONS,
        [{"decision_id": 9000, "loan_id": 9000, "loan_status": "N"}],
    )
    after = run_merge()
    inserted_row = after.pop(9000)
    assert (inserted_row.gender, inserted_row.loan_status) == ("Female", "N")
    assert after == before


def test_upsert_into_stored_matches_upsert(spark, awkward_dir):
    history_df, feed_df, decisions_df = (
        read_table(spark, awkward_dir, table)
        for table in (APPLICATIONS, FEED, DECISIONS)
    )
    input_dfs = history.deduplicate_loans(history_df), history.get_decided_applications(
        feed_df, decisions_df
    )
    assert_same_rows(
        history.upsert_into_stored(*input_dfs).collect(),
        history.upsert(*input_dfs).collect(),
    )


def test_both_model_versions_are_evaluated_on_merged_test_set(spark, data_dir, saved):
    versions_df = serving.retrain_with_new_decisions(spark, data_dir, settings=saved)
    current, retrained = versions_df.orderBy("version").collect()
    merged_rows = filter_decided(
        run_sql(serving_sql.MERGE_DECIDED_INTO_HISTORY, data_dir).to_pylist()
    )
    n_test = sum(get_split_bucket(row["loan_id"]) >= 800 for row in merged_rows)

    assert (current.n_train, retrained.n_train) == (
        len(filter_decided(read_train_test_rows(data_dir)[0])),
        len(merged_rows) - n_test,
    )
    assert current.n_test == retrained.n_test == n_test
    assert min(current.roc_auc, retrained.roc_auc) >= 0.80
    assert retrained.is_best == (retrained.f1 > current.f1) != current.is_best
