"""Jobs that inspect the trained models and explain their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlab.operators import linear, permutation, shapley, trees
from loanlab.operators.features import get_input_columns
from loanlab.operators.training import TREE_MODELS, FittedModel
from loanlab.plans.modelling import fit_or_load, train_on_history
from loanlab.plans.splitting import read_split
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import read_messages

_ENSEMBLES = ("random_forest", "boosted_trees")


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each tree model's top feature slots by impurity-based importance. Writes ``feature_importance``."""
    trained_models, _ = train_on_history(spark, data_dir, settings, *TREE_MODELS)
    importances_df = trees.get_top_importances(
        spark, trained_models, settings.top_features
    )
    return Results(spark, output_dir).write("feature_importance", importances_df)


def decision_tree_rules(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the decision tree as rules in the original feature units, with training row counts for each node."""
    train_df, _ = read_split(spark, data_dir, settings)
    return trees.extract_rules(spark, _fit("decision_tree", train_df, settings))


def boosting_rounds_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report training and held-out loss after each boosting round, to help choose the number of trees."""
    train_df, test_df = read_split(spark, data_dir, settings)
    return trees.compute_loss_curve(
        _fit("boosted_trees", train_df, settings), train_df, test_df
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the logistic regression's coefficient for each named feature slot, and its training loss."""
    train_df, _ = read_split(spark, data_dir, settings)
    return linear.coefficients(
        _fit("logistic_regression", train_df, settings), train_df
    )


def linear_contributions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-feature contributions to each held-out loan's log-odds under the logistic regression."""
    train_df, test_df = read_split(spark, data_dir, settings)
    return linear.compute_feature_contributions(
        _fit("logistic_regression", train_df, settings),
        _select_distinct_loans(test_df, settings),
    )


def tree_shapley_values(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact Shapley values for each held-out loan under the random forest and the boosted trees."""
    trained_models, test_df = train_on_history(spark, data_dir, settings, *_ENSEMBLES)
    return shapley.compute_shapley_values(
        trained_models, _select_distinct_loans(test_df, settings)
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features of the random forest and the boosted trees by Shapley value magnitude on held-out loans."""
    trained_models, test_df = train_on_history(spark, data_dir, settings, *_ENSEMBLES)
    return shapley.importance(trained_models, _select_distinct_loans(test_df, settings))


def rejection_reasons(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the most negative feature contributions for each feed message that the boosted trees would reject."""
    trained_models, _ = train_on_history(spark, data_dir, settings, "boosted_trees")
    messages_df = read_messages(
        spark, data_dir, ["loan_id", *trained_models.encoding.inputs]
    )
    return shapley.get_rejection_reasons(
        trained_models, messages_df, ["event_id", "loan_id"], settings.top_reasons
    ).drop("model")


def permutation_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each input column's permutation importance for the boosted trees on held-out applications."""
    trained_models, test_df = train_on_history(
        spark, data_dir, settings, "boosted_trees"
    )
    return permutation.importance(trained_models, test_df, settings.seed).drop("model")


def _fit(model: str, train_df: DataFrame, settings: Settings) -> FittedModel:
    return fit_or_load(train_df, settings, model).fits[model]


def _select_distinct_loans(applications: DataFrame, settings: Settings) -> DataFrame:
    return applications.select("loan_id", *get_input_columns(settings)).distinct()
