"""End-to-end pipeline: load CSV exports, train and compare classifiers, and save the best model."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.concurrency import run_concurrently
from loanlab.errors import NoInputError
from loanlab.functions.splits import is_train, line_bucket
from loanlab.operators import metrics
from loanlab.operators.exploration import chart_tables, profile
from loanlab.operators.training import train
from loanlab.operators.trees import get_top_importances
from loanlab.plans.exploration import PREVIEW_ROWS
from loanlab.plans.intake import load_exports
from loanlab.plans.modelling import failed_models, mark_best_model
from loanlab.plans.serving import save_best
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.csv_files import read_export_lines
from loanlab.sources.results import Results

log = logging.getLogger(__name__)

_LINE_KEY = ("file_id", "line_no")
_REFUSALS_IN_LOG = 20


def full_training_run(
    spark: SparkSession,
    exports: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load and profile CSV exports, train and compare the models, and return their rounded metrics.

    Exports may lack loan IDs, so the pseudorandom train/test split is keyed on file name, line number and seed.

    Writes ``applications``, ``refused_files`` and ``unreadable_lines``; ``profile``, ``preview``, ``status_chart``,
    ``income_chart`` and ``credit_chart``; ``metrics``, ``confusion_matrices``, ``roc_curves``, ``comparison``,
    ``feature_importance`` and ``failed_models``; and saves ``best_model``.
    """
    store = Results(spark, output_dir)
    applications = _load_and_log_exports(
        read_export_lines(spark, exports), store, settings
    )
    return run_concurrently(
        spark,
        charts=lambda: _explore(applications, store),
        metrics=lambda: _train_and_report(applications, store, settings),
    )["metrics"]


def _load_and_log_exports(
    lines: DataFrame, store: Results, settings: Settings
) -> DataFrame:
    """Load the exports and log the rejected files, row count and schema."""
    tables = load_exports(lines, store, settings)
    rejection_summary = "; ".join(
        f"{file.file_id} lacks {', '.join(file.missing_required)}"
        for file in tables["refused_files"].orderBy("file_id").take(_REFUSALS_IN_LOG)
    )
    if rejection_summary:
        log.warning(
            "refused files (all are listed in %s): %s",
            store.path("refused_files"),
            rejection_summary,
        )

    applications = tables["applications"]
    if (n_rows := applications.count()) == 0:
        raise NoInputError(
            f"no application could be loaded: {rejection_summary or 'the exports hold no readable line'}"
        )
    log.info("loaded %d applications\n%s", n_rows, applications.schema.treeString())
    return applications


def _explore(applications: DataFrame, store: Results) -> None:
    overview = {
        "profile": profile(applications),
        "preview": applications.orderBy(*_LINE_KEY).limit(PREVIEW_ROWS),
    }
    preview_rows = store.write_all(overview | chart_tables(applications))[
        "preview"
    ].take(PREVIEW_ROWS)
    log.info(
        "first rows\n%s",
        pd.DataFrame(preview_rows, columns=applications.columns).to_string(index=False),
    )


def _train_and_report(
    applications: DataFrame, store: Results, settings: Settings
) -> DataFrame:
    spark = applications.sparkSession
    is_train_row = is_train(line_bucket(settings.seed), settings.train_ratio)
    trained = train(applications.where(is_train_row), settings, report_failures=True)
    model_metrics, curves = metrics.evaluate_with_curves(
        trained.cases(applications.where(~is_train_row)), ["model"]
    )
    model_metrics = mark_best_model(trained, model_metrics).withColumn(
        "n_rows", F.col("n_train") + F.col("n_test")
    )

    def write_tables() -> DataFrame:
        tables = metrics.build_report_tables(
            model_metrics, curves, "model", ["n_rows", "n_test"]
        )
        tables["feature_importance"] = get_top_importances(
            spark, trained, settings.top_features
        )
        tables["failed_models"] = failed_models(spark, trained)
        return store.write_all(tables)["metrics"]

    return run_concurrently(
        spark,
        metrics=write_tables,
        model=lambda: save_best(store, trained, model_metrics),
    )["metrics"]
