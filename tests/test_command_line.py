"""Tests for settings, the CLI and end-to-end training runs."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from loanlab.cli import main
from loanlab.jobs import get_all_jobs
from loanlab.plans import exploration_sql, intake_sql
from loanlab.plans.full_run import full_training_run
from loanlab.settings import MODEL_NAMES, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import CSV_LINES
from tests.support import assert_matches_sql, filter_decided, run_sql, read_table_rows


def test_full_training_run_compares_five_models_on_csv_exports(
    spark, data_dir, tmp_path
):
    metrics = (
        full_training_run(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .set_index("model")
    )
    n_rows = len(
        filter_decided(run_sql(intake_sql.CSV_LOAD_APPLICATIONS, data_dir).to_pylist())
    )

    assert set(metrics.n_rows) == {n_rows}
    assert list(metrics.n_test.unique()) == [
        pytest.approx(n_rows / 5, abs=2 * math.sqrt(n_rows))
    ]
    assert metrics.roc_auc.min() >= 0.70 and metrics.roc_auc.max() >= 0.78
    assert list(metrics.index[metrics.is_best]) == [
        metrics.f1[list(MODEL_NAMES)].idxmax()
    ]

    store = Results(spark, str(tmp_path))
    expected_counts = {
        "metrics": 5,
        "confusion_matrices": 20,
        "comparison": 20,
        "feature_importance": 45,
        "failed_models": 0,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    for name in (
        "profile",
        "preview",
        "status_chart",
        "income_chart",
        "credit_chart",
        "roc_curves",
        "best_model",
    ):
        assert store.has(name)


def test_cli_trains_on_csv_files_with_settings_file_and_overrides(
    spark, small_dir, tmp_path, caplog
):
    for file_id, lines in (
        pd.DataFrame(read_table_rows(small_dir, CSV_LINES))
        .sort_values("line_no")
        .groupby("file_id")
    ):
        (tmp_path / f"{file_id}.csv").write_text(
            "\n".join(lines.line_text), encoding="utf-8"
        )
    (tmp_path / "partial.csv").write_text("ApplicantIncome,Loan_Status\n1,Y\n")
    (tmp_path / "settings.json").write_text(
        json.dumps({"models": ["decision_tree"], "train_ratio": 0.9})
    )
    output_dir = str(tmp_path / "_output")
    options = [
        "--settings",
        str(tmp_path / "settings.json"),
        "--train-ratio",
        "0.5",
        "--category-features",
        "gender",
    ]

    assert main(["run", "full_training_run", str(tmp_path), output_dir, *options]) == 0

    (metrics,) = Results(spark, output_dir).read("metrics").collect()
    assert metrics.model == "decision_tree"
    assert metrics.n_rows == len(
        filter_decided(run_sql(intake_sql.CSV_LOAD_APPLICATIONS, small_dir).to_pylist())
    )
    assert metrics.n_test / metrics.n_rows == pytest.approx(0.5, abs=0.1)
    for message in (
        "partial.csv lacks LoanAmount",
        "loan_amount: double",
        "first rows",
        "best model: decision_tree",
    ):
        assert message in caplog.text
    assert main(["run", "score_with_saved_model", small_dir, output_dir]) == 0


def test_output_table_defaults_to_job_name(spark, small_dir, tmp_path, capsys):
    assert main(["run", "loan_status_distribution", small_dir, str(tmp_path)]) == 0
    run_stdout = capsys.readouterr().out
    assert main(["show", str(tmp_path), "loan_status_distribution"]) == 0
    assert capsys.readouterr().out == run_stdout
    written_df = Results(spark, str(tmp_path)).read("loan_status_distribution")
    assert_matches_sql(written_df, exploration_sql.LOAN_STATUS_DISTRIBUTION, small_dir)


@pytest.mark.usefixtures("spark")
def test_invalid_input_fails_with_error_message(tmp_path, capsys):
    (tmp_path / "partial.csv").write_text("ApplicantIncome,LoanAmount\n1,2\n")
    for source, message in (
        ("partial.csv", "partial.csv lacks Loan_Status"),
        ("absent.csv", "does not exist"),
    ):
        assert (
            main(
                [
                    "run",
                    "full_training_run",
                    str(tmp_path / source),
                    str(tmp_path / "output"),
                ]
            )
            == 1
        )
        assert message in capsys.readouterr().err


def test_list_command_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ({"train_ratio": 1}, "train_ratio"),
        ({"folds": 1}, "folds"),
        ({"models": ["oracle"]}, "models"),
        ({"grid_depths": []}, "grid_depths"),
        (
            {"number_features": ["loan_amount", "loan_id"]},
            "cannot be model inputs: loan_id",
        ),
        ({"trees": 3}, "unknown settings: trees"),
    ],
)
def test_rejects_invalid_settings(tmp_path, overrides, complaint):
    (tmp_path / "settings.json").write_text(json.dumps(overrides))
    with pytest.raises(ValueError, match=complaint):
        Settings.from_json(tmp_path / "settings.json")
