"""Streaming jobs that score applications as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators.history import MESSAGE_ORDER
from loanlab.operators.training import TrainedModels
from loanlab.plans.modelling import train_on_history
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results, Table
from loanlab.sources.tables import FEED, stream_table
from loanlab.streaming.messages import deduplicate_messages, stream_scored_feed
from loanlab.streaming.runner import append_rows, run_batches

STREAM_MODEL = "stream_model"

_CURRENT_SCHEMA = "loan_id bigint, submitted_at timestamp_ntz, event_id bigint, score double, prediction int, n_versions bigint"


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every feed record, including duplicates, with a saved model and append to ``stream_predictions``.

    The first run trains a gradient-boosted trees model and saves it as ``stream_model``; later runs reuse it.
    """
    results = Results(spark, output_dir)
    if not results.has(STREAM_MODEL):
        trained_models, _ = train_on_history(spark, data_dir, settings, "boosted_trees")
        results.save_model(STREAM_MODEL, trained_models.pipeline("boosted_trees"))
    loaded_models = TrainedModels.from_pipelines(results.load_model(STREAM_MODEL))

    feed = stream_table(spark, data_dir, FEED, settings.files_per_batch)
    scored_df = loaded_models.score(feed, ["event_id", "loan_id"]).drop("model")
    return append_rows(scored_df, results, "stream_predictions", settings)


def stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each unique message with the fixed-weight scorecard and append to ``scorecard_answers``."""
    results = Results(spark, output_dir)
    scored_df = stream_scored_feed(spark, data_dir, settings).select(
        "event_id", "loan_id", "score", "prediction"
    )
    messages = deduplicate_messages(scored_df)
    predictions_table = results.table("scorecard_answers", messages.schema)
    run_batches(messages, predictions_table.add, results, "scorecard_answers", settings)
    return predictions_table.read()


def stream_current_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the scorecard prediction for each loan's latest version into ``current_predictions`` by ``loan_id``.

    A late-arriving older version is counted in ``n_versions`` but does not replace a newer one.
    """
    results = Results(spark, output_dir)
    scored_df = stream_scored_feed(spark, data_dir, settings).select(
        "loan_id", *MESSAGE_ORDER, "score", "prediction"
    )
    versions = deduplicate_messages(scored_df).withColumn(
        "n_versions", F.lit(1).cast("long")
    )
    predictions_table = _get_current_predictions_table(results)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.add(_get_latest_versions(batch_df), batch_id)

    run_batches(versions, upsert_batch, results, "current_predictions", settings)
    return read_current_predictions(results)


def read_current_predictions(results: Results) -> DataFrame:
    """Read the :func:`stream_current_predictions` table with all upserts applied. Safe while the stream is running."""
    return (
        _get_current_predictions_table(results)
        .read()
        .select("loan_id", "event_id", "n_versions", "score", "prediction")
    )


def _get_current_predictions_table(results: Results) -> Table:
    return results.table(
        "current_predictions", _CURRENT_SCHEMA, merge=_get_latest_versions
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each loan along with its total version count."""
    latest = F.max(F.struct(*MESSAGE_ORDER, "score", "prediction")).alias("latest")
    aggregated_df = versions.groupBy("loan_id").agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return aggregated_df.select("loan_id", "latest.*", "n_versions")
