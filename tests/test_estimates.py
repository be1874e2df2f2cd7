"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loanlab.operators import roc
from loanlab.plans import evaluation, evaluation_sql, exploration, exploration_sql
from tests.support import pairwise_auc, run_sql, read_table_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error(spark, folder):
    applications = pd.DataFrame(read_table_rows(folder, "loan_applications")).fillna(
        {"loan_status": "none"}
    )
    applications["income"] = (
        applications.applicant_income + applications.coapplicant_income
    )
    incomes_by_status = dict(
        list(
            applications[np.isfinite(applications.income)].groupby("loan_status").income
        )
    )

    groups = exploration.income_quartiles_approx(spark, folder).fillna("none").collect()

    assert {group.loan_status for group in groups} == set(incomes_by_status)
    for group in groups:
        incomes = incomes_by_status[group.loan_status]
        assert (group.n, group.min_income, group.max_income) == (
            len(incomes),
            incomes.min(),
            incomes.max(),
        )
        for quantile, estimate in (
            (0.25, group.q1),
            (0.5, group.median),
            (0.75, group.q3),
        ):
            assert (incomes < estimate).sum() <= (quantile + 0.00025) * group.n + 1
            assert (incomes <= estimate).sum() >= (quantile - 0.00025) * group.n - 1


def test_bootstrap_interval_matches_row_resampling(spark, folder):
    exact = run_sql(exploration_sql.APPROVAL_RATE_BY_CREDIT_HISTORY, folder).to_pylist()
    groups = exploration.approval_rate_bootstrap(spark, folder).collect()

    assert {group[:3] for group in groups} == {
        (row["credit_history"], row["n"], row["rate"]) for row in exact
    }
    assert set(groups) == set(
        exploration.approval_rate_bootstrap(spark, folder).collect()
    )
    rng = np.random.default_rng(0)
    for group in groups:
        outcomes = np.arange(group.n) < round(group.rate * group.n)
        rates = [rng.choice(outcomes, group.n).mean() for _ in range(3000)]
        bounds = np.quantile(rates, [0.005, 0.06, 0.94, 0.995])
        assert (
            bounds[0] <= group.ci_low <= bounds[1]
            and bounds[2] <= group.ci_high <= bounds[3]
        )


def test_approx_auc_is_close_to_exact_auc(spark, folder):
    exact_by_scorer = {
        row["scorer_id"]: row
        for row in run_sql(evaluation_sql.ROC_AUC, folder).to_pylist()
    }
    approx_rows = evaluation.roc_auc_approx(spark, folder).collect()

    assert len(approx_rows) == sum(
        row["n_approved"] + row["n_rejected"] > 0 for row in exact_by_scorer.values()
    )
    for approx_row in approx_rows:
        assert approx_row.asDict() == pytest.approx(
            exact_by_scorer[approx_row.scorer_id], abs=0.0015
        )


def test_approx_auc_handles_class_imbalance_extreme_scores_and_ties(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.005).astype(int)
    scores = np.where(rng.random(60_000) < 0.4, 1.0, np.exp(40 * rng.normal(labels, 1)))
    labelled_df = spark.createDataFrame(
        pd.DataFrame({"scorer": 1, "label": labels, "score": scores})
    )
    (approx_row,) = roc.compute_approx_auc(labelled_df, ["scorer"]).collect()
    assert approx_row.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.0015)


def test_roc_chart_points_approximate_exact_curve(spark, folder):
    curves = (
        run_sql(evaluation_sql.ROC_CURVES, folder)
        .to_pandas()
        .dropna(subset=["tpr", "fpr"])
    )
    charts = (
        evaluation.roc_chart_points(spark, folder).toPandas().sort_values("point_no")
    )

    assert set(charts.scorer_id) == set(curves.scorer_id)
    for scorer_id, chart in charts.groupby("scorer_id"):
        curve = curves[curves.scorer_id == scorer_id].sort_values(["fpr", "tpr"])
        lower_bound, upper_bound = (
            np.append(0, curve.tpr)[
                np.searchsorted(curve.fpr, chart.fpr + shift, side="right")
            ]
            + shift
            for shift in (-0.001, 0.001)
        )
        assert list(chart.point_no) == list(range(1001))
        assert chart.tpr.is_monotonic_increasing and chart.tpr.iloc[-1] == 1
        assert ((lower_bound <= chart.tpr) & (chart.tpr <= upper_bound)).all()
