"""Model serving jobs: scoring new applications, monitoring drift and retraining on new loan decisions."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import FORM_COLUMNS
from loanlab.concurrency import run_concurrently
from loanlab.frames import create_literal_df, require_columns, union_all
from loanlab.functions.loans import is_labelled
from loanlab.operators import drift, history, metrics
from loanlab.operators.features import get_input_columns
from loanlab.operators.training import TrainedModels, train
from loanlab.plans.modelling import compare_models, fit_or_load, train_on_history
from loanlab.plans.splitting import split_by_loan
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import (
    APPLICATIONS,
    DECISIONS,
    FEED,
    read_messages,
    read_table,
)
from loanlab.workspace import materialize

log = logging.getLogger(__name__)

BEST_MODEL = "best_model"


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the models, save the best with its preprocessing as ``best_model``, and reload it to score the feed.

    Writes ``new_predictions``.
    """
    require_columns(
        read_table(spark, data_dir, FEED),
        ["event_id", "loan_id", *get_input_columns(settings)],
    )
    trained, test = train_on_history(spark, data_dir, settings)
    store = Results(spark, output_dir)
    save_best(store, trained, compare_models(trained, test))
    return score_with_saved_model(spark, data_dir, output_dir=store.folder)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Score each feed message with the ``best_model`` saved in ``output_dir``; no historical data is needed.

    Writes ``new_predictions``.
    """
    store = Results(spark, output_dir)
    best_model = TrainedModels.from_pipelines(store.load_model(BEST_MODEL))
    messages = read_messages(spark, data_dir, ["loan_id", *best_model.encoding.inputs])
    predictions = best_model.score(messages, ["event_id", "loan_id"])
    return store.write(
        "new_predictions",
        predictions.select("event_id", "loan_id", "model", "score", "prediction"),
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each form field's drift (PSI) between historical applications and the feed, to signal when to retrain."""
    return drift.compute_psi(
        read_table(spark, data_dir, APPLICATIONS),
        read_messages(spark, data_dir, FORM_COLUMNS),
    )


def merge_decided_into_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's decided loans by ``loan_id`` into ``history``, a stored copy of the historical applications.

    The first run initializes the table and later runs merge into it. Each merge writes a new version that becomes
    visible only once complete, so rerunning it, even after a crash, yields the same applications.
    """
    store = Results(spark, output_dir)
    updates = _read_decided_applications(spark, data_dir)
    if store.has("history"):
        merged = history.upsert_into_stored(store.read("history"), updates)
    else:
        merged = history.upsert(
            history.deduplicate_loans(read_table(spark, data_dir, APPLICATIONS)),
            updates,
        )
    return store.write("history", merged)


def retrain_with_new_decisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the boosted trees with and without the newly decided loans, and compare both on the same test set.

    The retrained version is marked best only if it is strictly better.
    """
    applications = read_table(spark, data_dir, APPLICATIONS)
    merged = history.upsert(
        history.deduplicate_loans(applications),
        _read_decided_applications(spark, data_dir),
    )
    updated_train, test = split_by_loan(
        materialize(merged.filter(is_labelled()).drop("branch_id", "merge_action")),
        settings,
    )
    boosting_settings = replace(settings, models=("boosted_trees",))
    models_by_version = run_concurrently(
        spark,
        current=lambda: fit_or_load(
            split_by_loan(applications, settings)[0], boosting_settings
        ),
        retrained=lambda: train(updated_train, boosting_settings),
    )

    versions = create_literal_df(
        spark,
        [
            (version, index, model.encoding.n_rows)
            for index, (version, model) in enumerate(models_by_version.items())
        ],
        "version string, listed int, n_train bigint",
    )
    predictions = union_all(
        model.cases(test).withColumn("version", F.lit(version))
        for version, model in models_by_version.items()
    )
    version_metrics = metrics.fill_missing_groups(
        versions, metrics.evaluate(predictions, ["version"]), ["version"]
    )
    return metrics.round_metrics(metrics.mark_best(version_metrics, ["listed"])).select(
        "version",
        "n_train",
        F.col("n").alias("n_test"),
        "accuracy",
        "f1",
        "roc_auc",
        "is_best",
    )


def save_best(store: Results, trained: TrainedModels, model_metrics: DataFrame) -> None:
    """Save the model flagged ``is_best`` in ``model_metrics``, with its preprocessing, as ``best_model``."""
    best = metrics.round_metrics(model_metrics).filter("is_best").first()
    log.info("best model: %s with F1 %s", best.model, best.f1)
    store.save_model(BEST_MODEL, trained.pipeline(best.model))


def _read_decided_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_decided_applications(
        read_table(spark, data_dir, FEED), read_table(spark, data_dir, DECISIONS)
    )
