"""Jobs that encode applications as category indexes, one-hot vectors and feature vectors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import CATEGORICAL_COLUMNS
from loanlab.concurrency import run_concurrently, repartition_scan
from loanlab.frames import require_columns, union_all
from loanlab.functions.loans import income_features, is_labelled, label
from loanlab.operators import categories
from loanlab.operators.exploration import with_share
from loanlab.operators.features import (
    FeaturePreparation,
    validate_features,
    get_input_columns,
    scale_numeric_columns,
    build_slot_table,
)
from loanlab.plans.splitting import split_by_loan
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import APPLICATIONS, FEED, read_messages, read_table


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column and of the loan status by descending frequency."""
    return categories.build_category_index(
        read_table(spark, data_dir, APPLICATIONS), [*CATEGORICAL_COLUMNS, "loan_status"]
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each application's categorical columns; a missing value becomes a zero vector."""
    applications_df = read_table(spark, data_dir, APPLICATIONS)
    vocabulary = categories.fit_dictionary(applications_df, CATEGORICAL_COLUMNS)
    one_hot_columns = (
        categories.one_hot(F.col(f"{name}_idx"), size).alias(f"{name}_vec")
        for name, size in vocabulary.sizes.items()
    )
    return vocabulary.index(applications_df).select("loan_id", *one_hot_columns)


def scale_numeric_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale the numeric features to unit standard deviation without centring them; nulls are preserved."""
    applications_df = read_table(spark, data_dir, APPLICATIONS).withColumns(
        income_features()
    )
    return scale_numeric_columns(
        applications_df.select("loan_id", *settings.number_features),
        settings.number_features,
    )


def assemble_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble each application's imputed numeric and one-hot encoded features into an unscaled vector."""
    applications_df = read_table(spark, data_dir, APPLICATIONS)
    encoded_df = (
        FeaturePreparation(settings, scaled=False)
        .fit(applications_df)
        .encode(applications_df)
    )
    return encoded_df.select("loan_id", F.col("features").alias("raw_features"))


def feature_slot_statistics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each feature vector slot's name, mean and the standard deviation used to scale it."""
    return build_slot_table(
        spark,
        FeaturePreparation(settings).fit(read_table(spark, data_dir, APPLICATIONS)),
    )


def prepare_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build scaled feature vectors, fitting the encoder on all applications. Writes ``features`` and ``slots``.

    For model evaluation, use :func:`model_ready_features` instead to avoid leaking test rows into the statistics.
    """
    applications_df = _read_validated_applications(spark, data_dir, settings)
    encoder = FeaturePreparation(settings).fit(applications_df)
    features_df = encoder.encode(repartition_scan(applications_df)).select(
        "loan_id", label().alias("label"), "features"
    )
    return Results(spark, output_dir).write_all(
        {"features": features_df, "slots": build_slot_table(spark, encoder)}
    )["features"]


def model_ready_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build scaled feature vectors for the train and test splits, fitting the encoder on labelled training rows only.

    Writes ``train_features``, ``test_features`` and ``slots``, and saves the fitted encoder as ``preparation``.
    """
    train_df, test_df = split_by_loan(
        _read_validated_applications(spark, data_dir, settings), settings
    )
    encoder = FeaturePreparation(settings).fit(train_df.filter(is_labelled()))
    result_store = Results(spark, output_dir)

    def encode_split(df: DataFrame, split_name: str) -> DataFrame:
        return encoder.encode(repartition_scan(df)).select(
            "loan_id",
            F.lit(split_name).alias("split"),
            label().alias("label"),
            validate_features().alias("features"),
        )

    def write_tables() -> DataFrame:
        split_tables = {
            "train_features": encode_split(train_df, "train"),
            "test_features": encode_split(test_df, "test"),
        }
        written_tables = result_store.write_all(
            split_tables | {"slots": build_slot_table(spark, encoder)}
        )
        return union_all(written_tables[name] for name in split_tables)

    return run_concurrently(
        spark,
        features=write_tables,
        encoder=lambda: result_store.save_model(
            "preparation", PipelineModel([encoder])
        ),
    )["features"]


def index_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each feed message's categorical columns using the vocabulary fitted on historical applications."""
    messages_df = read_messages(spark, data_dir, CATEGORICAL_COLUMNS)
    indexed_df = categories.fit_dictionary(
        read_table(spark, data_dir, APPLICATIONS), CATEGORICAL_COLUMNS
    ).index(messages_df)
    return indexed_df.select(
        "event_id", *(f"{name}_idx" for name in CATEGORICAL_COLUMNS)
    )


def encode_new_applications(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode each feed message using the vector layout, imputation and scaling fitted on historical applications."""
    encoder = FeaturePreparation(settings).fit(
        read_table(spark, data_dir, APPLICATIONS)
    )
    messages_df = read_messages(spark, data_dir, ["loan_id", *encoder.encoding.inputs])
    return encoder.encode(messages_df).select("event_id", "loan_id", "features")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories in the feed that are absent from historical applications and so ignored by the models."""
    feed_df = read_table(spark, data_dir, FEED)
    unseen_df = categories.find_unseen_values(
        feed_df, read_table(spark, data_dir, APPLICATIONS), CATEGORICAL_COLUMNS
    )
    return with_share(unseen_df, feed_df.select("event_id").distinct(), "n_messages")


def _read_validated_applications(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    required_columns = ["loan_id", *get_input_columns(settings), "loan_status"]
    return require_columns(read_table(spark, data_dir, APPLICATIONS), required_columns)
