"""Streaming jobs that maintain running aggregates of the feed.

Each micro-batch adds its counts to the previous version of the aggregate, so old messages are not reprocessed
and replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df, union_all
from loanlab.operators import imputation
from loanlab.operators.metrics import CONFUSION_CELLS
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.sources.tables import DECISIONS, FEED, stream_table
from loanlab.streaming.messages import deduplicate_messages, stream_scored_feed
from loanlab.streaming.runner import run_batches
from loanlab.streaming.standings import stream_confusion_deltas

_DAILY_SCHEMA = "submitted_on date, n bigint, n_approved bigint, approval_rate double, n_late bigint"
_FILLS_SCHEMA = "column_name string, n_values bigint, n_missing bigint, mean_value double, mode_value string"
_MATRIX_SCHEMA = "label int, prediction int, n bigint"


def stream_daily_approvals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily message counts and scorecard approval rates in ``daily_approvals``.

    Each message counts once toward its submission date, however late it arrives. Undated messages are dropped.
    """
    results = Results(spark, output_dir)
    daily_table = results.table("daily_approvals", _DAILY_SCHEMA)
    submitted_on = F.col("submitted_at").cast("date")
    valid_df = stream_scored_feed(spark, data_dir, settings).filter(
        F.col("submitted_at").isNotNull()
    )
    messages = valid_df.select(
        "event_id",
        submitted_on.alias("submitted_on"),
        F.col("prediction").alias("n_approved"),
        (F.col("received_at").cast("date") > submitted_on).cast("int").alias("n_late"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = daily_table.read(before=batch_id).unionByName(
            batch_df.withColumn("n", F.lit(1)), allowMissingColumns=True
        )
        daily_totals = counts.groupBy("submitted_on").agg(
            F.sum("n").alias("n"),
            F.sum("n_approved").alias("n_approved"),
            (F.sum("n_approved") / F.sum("n")).alias("approval_rate"),
            F.sum("n_late").alias("n_late"),
        )
        daily_table.replace(daily_totals, batch_id)

    run_batches(
        deduplicate_messages(messages),
        process_batch,
        results,
        "daily_approvals",
        settings,
    )
    return daily_table.read()


def stream_imputation_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain feed means and modes in ``fill_values`` and running totals in ``fill_tally``, including duplicates."""
    results = Results(spark, output_dir)
    stats_table = results.table("fill_tally", imputation.COLUMN_STATS_SCHEMA)
    fill_values_table = results.table("fill_values", _FILLS_SCHEMA)
    columns = [*settings.mean_filled, *settings.mode_filled]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = imputation.compute_column_stats(
            batch_df, settings.mean_filled, settings.mode_filled
        )
        running_stats = stats_table.replace(
            imputation.merge_column_stats(
                batch_stats.unionByName(stats_table.read(before=batch_id))
            ),
            batch_id,
        )
        fill_values_table.replace(
            imputation.fill_values(
                imputation.with_empty_entries(running_stats, columns)
            ),
            batch_id,
        )

    feed = stream_table(spark, data_dir, FEED, settings.files_per_batch).select(
        *columns
    )
    run_batches(feed, process_batch, results, "fill_values", settings)
    return fill_values_table.read()


def stream_live_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the confusion matrix of scorecard predictions against loan decisions in ``live_confusion``.

    The state holds each loan's latest message and decision, which may arrive in either order. When an amendment or
    reversal changes a loan's prediction or label, its old cell is decremented and its new cell incremented.
    """
    results = Results(spark, output_dir)
    matrix_table = results.table("live_confusion", _MATRIX_SCHEMA)
    zero_counts = create_literal_df(
        spark, [(*cell, 0) for cell in CONFUSION_CELLS.values()], _MATRIX_SCHEMA
    )

    def process_batch(deltas: DataFrame, batch_id: int) -> None:
        counts = union_all([deltas, zero_counts, matrix_table.read(before=batch_id)])
        matrix_table.replace(
            counts.groupBy("label", "prediction").agg(F.sum("n").alias("n")), batch_id
        )

    messages = stream_scored_feed(spark, data_dir, settings)
    decisions = stream_table(spark, data_dir, DECISIONS, settings.files_per_batch)
    run_batches(
        stream_confusion_deltas(messages, decisions),
        process_batch,
        results,
        "live_confusion",
        settings,
    )
    return matrix_table.read()
