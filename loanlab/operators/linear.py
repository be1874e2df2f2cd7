"""Explain the logistic regression through its coefficients and per-prediction feature contributions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.functions.literals import array_literal
from loanlab.functions.loans import is_labelled, label
from loanlab.functions.numbers import log_loss
from loanlab.operators.training import FittedModel

# Training on a single class gives an infinite intercept. At these log-odds the probability rounds to 1 as a double.
_MAX_LOG_ODDS = 40.0


def coefficients(model: FittedModel, train_df: DataFrame) -> DataFrame:
    """Return the ``weight`` of each scaled slot and the intercept (slot -1), and the mean log loss on labelled rows."""
    log_odds = sum(
        _get_weighted_terms(model).values(), F.lit(_get_finite_intercept(model))
    )
    labelled = model.encoder.prepare(train_df.filter(is_labelled())).withColumn(
        "log_odds", log_odds
    )
    loss = labelled.agg(F.avg(log_loss(label(), F.col("log_odds"))))
    spark = train_df.sparkSession
    intercept = create_literal_df(
        spark,
        [(-1, "intercept", _get_finite_intercept(model))],
        "slot int, feature string, weight double",
    )
    return intercept.union(
        _get_slot_weights(spark, model).select(intercept.columns)
    ).withColumn("train_loss", loss.scalar())


def compute_feature_contributions(model: FittedModel, loans: DataFrame) -> DataFrame:
    """Compute the contribution of each ``feature`` to the ``log_odds`` of each ``loan_id``.

    Contributions are relative to ``base``, the mean applicant's log-odds. For a linear model they are Shapley values.
    """
    mean_term = F.sum(
        F.col("weight") * F.ifnull(F.try_divide("mean", "std"), F.lit(0.0))
    )
    baselines = dict.fromkeys(model.encoder.encoding.features, 0.0)
    baselines.update(
        _get_slot_weights(loans.sparkSession, model)
        .groupBy("source")
        .agg(mean_term)
        .collect()
    )
    base_log_odds = F.lit(_get_finite_intercept(model) + sum(baselines.values()))

    contributions = (
        (term - baselines[feature]).alias(feature)
        for feature, term in _get_weighted_terms(model).items()
    )
    return (
        model.encoder.prepare(loans)
        .select("loan_id", *contributions)
        .withColumn("log_odds", sum(map(F.col, baselines), base_log_odds))
        .unpivot(["loan_id", "log_odds"], list(baselines), "feature", "contribution")
        .select(
            "loan_id",
            "feature",
            "contribution",
            base_log_odds.alias("base"),
            "log_odds",
        )
    )


def _get_finite_intercept(model: FittedModel) -> float:
    intercept = model.classifier.intercept
    return (
        math.copysign(_MAX_LOG_ODDS, intercept) if math.isinf(intercept) else intercept
    )


def _get_slot_weights(spark: SparkSession, model: FittedModel) -> DataFrame:
    weights = array_literal(model.classifier.coefficients.toArray().tolist(), "double")
    return model.encoder.slot_rows(spark).withColumn("weight", F.get(weights, "slot"))


def _get_weighted_terms(model: FittedModel) -> dict[str, Column]:
    return model.encoder.weighted_terms(model.classifier.coefficients)
