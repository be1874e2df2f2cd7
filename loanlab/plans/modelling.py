"""Jobs that fit classifiers on the training set of historical applications and evaluate them on the test set."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.concurrency import map_concurrently, run_concurrently, repartition_scan
from loanlab.frames import create_literal_df
from loanlab.functions.loans import label
from loanlab.operators import metrics, roc, tuning
from loanlab.operators.training import TrainedModels, train, build_tree_training_set
from loanlab.plans.splitting import read_split, split_sizes, with_folds
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results

log = logging.getLogger(__name__)


def logistic_regression_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with logistic regression."""
    return _predict_with("logistic_regression", spark, data_dir, settings)


def decision_tree_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with a decision tree; the score is the leaf's approval rate."""
    return _predict_with("decision_tree", spark, data_dir, settings)


def random_forest_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with a random forest."""
    return _predict_with("random_forest", spark, data_dir, settings)


def linear_svm_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with a linear support vector machine; the score is the signed margin."""
    return _predict_with("linear_svm", spark, data_dir, settings)


def boosted_trees_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with gradient-boosted trees."""
    return _predict_with("boosted_trees", spark, data_dir, settings)


def train_and_score_all_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train every model on the same training set and score the test set with each.

    Writes ``predictions``, ``split_sizes``, and ``failed_models`` for models that failed to fit.
    """
    trained, test = train_on_history(spark, data_dir, settings, report_failures=True)
    outputs = Results(spark, output_dir).write_all(
        {
            "predictions": _predictions(trained, test),
            "split_sizes": split_sizes(spark, data_dir, settings=settings),
            "failed_models": failed_models(spark, trained),
        }
    )
    for row in outputs["split_sizes"].take(2):
        log.info(
            "%s side: %d rows, %d of them decided", row.split, row.n, row.n_labelled
        )
    return outputs["predictions"]


def save_trained_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train every model and save it by name, so later jobs can load it through the ``saved_models`` setting.

    Writes ``saved_models`` and ``failed_models``.
    """
    trained = train(
        read_split(spark, data_dir, settings)[0], settings, report_failures=True
    )
    store = Results(spark, output_dir)
    map_concurrently(
        spark, lambda name: store.save_model(name, trained.pipeline(name)), trained.fits
    )
    model_metadata = _build_model_metadata(spark, trained).drop("listed")
    return store.write_all(
        {"saved_models": model_metadata, "failed_models": failed_models(spark, trained)}
    )["saved_models"]


def trained_model_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the models on the test set and select the best by F1. Writes ``metrics`` and ``comparison``."""
    trained, test = train_on_history(spark, data_dir, settings)
    model_metrics = metrics.round_metrics(compare_models(trained, test))
    tables = {
        "metrics": model_metrics.select(
            "model", "n_train", "n_test", *metrics.ALL_METRICS, "is_best"
        ),
        "comparison": metrics.comparison(model_metrics, ["model"]),
    }
    return Results(spark, output_dir).write_all(tables)["metrics"]


def trained_confusion_matrices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each model's confusion matrix on the test set. Writes ``confusion_matrices``."""
    trained, test = train_on_history(spark, data_dir, settings)
    counts = metrics.compute_confusion_counts(trained.cases(test), ["model"])
    cells = metrics.unpivot_confusion_counts(
        metrics.fill_missing_groups(
            _build_model_metadata(spark, trained), counts, ["model"]
        ),
        ["model"],
    )
    return Results(spark, output_dir).write("confusion_matrices", cells)


def trained_roc_curves(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's full ROC curve on the test set."""
    trained, test = train_on_history(spark, data_dir, settings)
    return roc.compute_curve(trained.cases(test), ["model"])


def cross_validated_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate every model on the training set, to show how much its metrics vary between splits."""
    train_df, _ = read_split(spark, data_dir, settings)
    return tuning.cross_validate(with_folds(train_df, settings), settings)


def grid_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the boosted trees by cross-validation, then refit and evaluate only the best model on the test set."""
    train_df, test = read_split(spark, data_dir, settings)
    grid_results, full_training_set = run_concurrently(
        spark,
        grid=lambda: tuning.search_boosting_grid(
            with_folds(train_df, settings), settings
        ),
        all_folds=lambda: build_tree_training_set(train_df, settings),
    ).values()
    best_params = grid_results.filter("is_best").first()
    best_settings = replace(
        settings, boosting_rounds=best_params.rounds, tree_depth=best_params.max_depth
    )
    refitted = TrainedModels(
        {"boosted_trees": full_training_set.fit("boosted_trees", best_settings)}
    )
    test_f1 = (
        metrics.with_class_metrics(
            metrics.compute_confusion_counts(refitted.cases(test), [])
        )
        .select("f1")
        .scalar()
    )
    return grid_results.select(
        "rounds",
        "max_depth",
        F.lit(refitted.encoding.n_rows).cast("long").alias("n_train"),
        "cv_f1",
        "is_best",
        F.when(F.col("is_best"), test_f1).alias("test_f1"),
    )


def train_on_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *models: str,
    report_failures: bool = False,
) -> tuple[TrainedModels, DataFrame]:
    """Run :func:`fit_or_load` on the historical training set and return the models and the test set."""
    train_df, test = read_split(spark, data_dir, settings)
    return fit_or_load(
        train_df, settings, *models, report_failures=report_failures
    ), repartition_scan(test)


def fit_or_load(
    train_df: DataFrame, settings: Settings, *models: str, report_failures: bool = False
) -> TrainedModels:
    """Fit ``models`` (default: ``settings.models``), or load them from ``settings.saved_models`` if it is set."""
    spark = train_df.sparkSession
    model_names = models or settings.models
    if settings.saved_models is None:
        return train(train_df, replace(settings, models=model_names), report_failures)
    store = Results(spark, settings.saved_models)
    return TrainedModels.from_pipelines(
        *map_concurrently(spark, store.load_model, model_names)
    )


def compare_models(trained: TrainedModels, test: DataFrame) -> DataFrame:
    """Return row counts, confusion counts, metrics and ``is_best`` per model, using the labelled rows of ``test``."""
    return mark_best_model(trained, metrics.evaluate(trained.cases(test), ["model"]))


def mark_best_model(trained: TrainedModels, model_metrics: DataFrame) -> DataFrame:
    """Return every model's metrics with ``n_train``, ``n_test`` and ``is_best``; ties go to the model listed first."""
    all_model_metrics = metrics.fill_missing_groups(
        _build_model_metadata(model_metrics.sparkSession, trained),
        model_metrics,
        ["model"],
    )
    return metrics.mark_best(
        all_model_metrics.withColumnRenamed("n", "n_test"), ["listed"]
    )


def failed_models(spark: SparkSession, trained: TrainedModels) -> DataFrame:
    """Return the ``model`` and ``error`` of each failed fit."""
    return create_literal_df(
        spark, trained.failures.items(), "model string, error string"
    )


def _build_model_metadata(spark: SparkSession, trained: TrainedModels) -> DataFrame:
    rows = [
        (name, index, trained.encoding.n_rows)
        for index, name in enumerate(trained.fits)
    ]
    return create_literal_df(spark, rows, "model string, listed int, n_train bigint")


def _predict_with(
    model: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return _predictions(*train_on_history(spark, data_dir, settings, model)).drop(
        "model"
    )


def _predictions(trained: TrainedModels, test: DataFrame) -> DataFrame:
    return trained.score(test.withColumn("label", label()), ["loan_id", "label"])
