"""Cross-validation and grid search over applications with a ``fold`` column.

Feature preparation is refitted for every fold to prevent leakage from held-out rows. All folds are trained
and evaluated concurrently.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.concurrency import map_concurrently
from loanlab.frames import create_literal_df, union_all
from loanlab.operators import metrics
from loanlab.operators.training import count_binned_rows, train, build_tree_training_set
from loanlab.operators.trees import compute_staged_log_odds
from loanlab.settings import Settings
from loanlab.workspace import materialize

_FIT_SCHEMA = "model string, fold int, n_fit bigint"


def cross_validate(applications_df: DataFrame, settings: Settings) -> DataFrame:
    """Return row counts and metrics per model and fold, with the mean and standard deviation of each model's F1."""
    spark = applications_df.sparkSession
    fold_col = F.col("fold")

    def evaluate_fold(fold_id: int) -> DataFrame:
        trained_models = train(applications_df.filter(fold_col != fold_id), settings)
        fit_rows = [
            (name, fold_id, trained_models.encoding.n_rows)
            for name in trained_models.fits
        ]
        metrics_df = materialize(
            metrics.evaluate(
                trained_models.cases(applications_df.filter(fold_col == fold_id)),
                ["model"],
            )
        )
        return metrics.fill_missing_groups(
            create_literal_df(spark, fit_rows, _FIT_SCHEMA), metrics_df, ["model"]
        )

    model_window = Window.partitionBy("model")
    return union_all(
        map_concurrently(spark, evaluate_fold, range(settings.folds))
    ).select(
        "model",
        "fold",
        "n_fit",
        F.col("n").alias("n_held"),
        "accuracy",
        "f1",
        "roc_auc",
        F.avg("f1").over(model_window).alias("mean_f1"),
        F.stddev_samp("f1").over(model_window).alias("std_f1"),
    )


def search_boosting_grid(applications_df: DataFrame, settings: Settings) -> DataFrame:
    """Grid-search ``rounds`` and ``max_depth`` for the boosted trees, returning ``cv_f1`` and an ``is_best`` flag.

    Ties go to the cheaper model. For each fold and depth, only the maximum number of rounds is trained; smaller
    round counts are evaluated from that model's staged predictions.
    """
    spark = applications_df.sparkSession
    fold_col = F.col("fold")
    round_counts = sorted(set(settings.grid_rounds))
    depths = sorted(set(settings.grid_depths))

    def evaluate_fold(fold_id: int) -> DataFrame:
        training_set = build_tree_training_set(
            applications_df.filter(fold_col != fold_id), settings
        )
        validation_df = materialize(
            count_binned_rows(
                applications_df.filter(fold_col == fold_id), training_set.encoder
            )
        )

        def evaluate_depth(depth: int) -> DataFrame:
            fitted_model = training_set.fit(
                "boosted_trees",
                replace(settings, boosting_rounds=round_counts[-1], tree_depth=depth),
            )
            staged_df = compute_staged_log_odds(
                fitted_model, validation_df, round_counts
            )
            predictions_df = staged_df.withColumn(
                "prediction", (F.col("log_odds") > 0).cast("int")
            )
            return materialize(
                metrics.compute_confusion_counts(predictions_df, ["rounds"])
            ).withColumn("max_depth", F.lit(depth))

        return union_all(map_concurrently(spark, evaluate_depth, depths))

    param_columns = ["rounds", "max_depth"]
    confusion_df = union_all(
        map_concurrently(spark, evaluate_fold, range(settings.folds))
    )
    mean_f1_df = (
        metrics.with_class_metrics(confusion_df)
        .groupBy(*param_columns)
        .agg(F.avg("f1").alias("cv_f1"))
    )
    grid_df = create_literal_df(
        spark, product(round_counts, depths), "rounds int, max_depth int"
    )
    return metrics.mark_best(
        grid_df.join(mean_f1_df, param_columns, "left"), param_columns, metric="cv_f1"
    )
