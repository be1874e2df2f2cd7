"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.loans import label
from loanlab.operators.csv_exports import CsvExports
from loanlab.operators.joins import lookup_join, shuffle_join
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.csv_files import has_line_table, number_lines, stream_export_text
from loanlab.sources.results import Results, Table
from loanlab.sources.tables import CSV_LINES, STREAM_SCHEMAS, stream_table
from loanlab.streaming.runner import run_batches
from loanlab.workspace import materialize

_COUNTS = ("n_loaded", "n_approved", "n_rejected")


def stream_csv_intake(
    spark: SparkSession,
    exports: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and load each export exactly once, appending to ``intake_applications`` and the returned ``intake_log``.

    ``exports`` is a directory that ``.csv`` files are moved into, or one containing the ``loan_csv_lines`` table. In
    that table an export may arrive in several parts and out of order: each line is loaded once, as soon as its header
    is available. An export that fails validation is logged without stopping the stream.
    """
    is_line_table = has_line_table(spark, exports)
    if is_line_table:
        raw_lines = stream_table(spark, exports, CSV_LINES, settings.files_per_batch)
        source_df = raw_lines.dropDuplicates(["file_id", "line_no"])
    else:
        source_df = stream_export_text(spark, exports, settings.files_per_batch)

    results = Results(spark, output_dir)
    applications = results.table("intake_applications")
    # Headers need no merging, but an identity merge enables compaction.
    headers = results.table(
        "intake_headers", STREAM_SCHEMAS[CSV_LINES], merge=lambda df: df
    )
    pending = results.table("intake_waiting_lines", STREAM_SCHEMAS[CSV_LINES])
    fields = [
        f"file_id {dict(source_df.dtypes)['file_id']}",
        "accepted boolean",
        *(f"{name} bigint" for name in _COUNTS),
    ]
    intake_log = results.table(
        "intake_log", ", ".join(fields), merge=_aggregate_entries_by_file
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            _with_headers_and_pending_lines(batch_df, batch_id, headers, pending)
            if is_line_table
            else number_lines(batch_df)
        )
        csv_exports = CsvExports(lines, settings.required_headers)
        counts = (
            applications.add(csv_exports.applications(), batch_id)
            .groupBy("file_id")
            .agg(F.count("*"), F.count_if(label() == 1), F.count_if(label() == 0))
            .toDF("file_id", *_COUNTS)
        )
        intake_log.add(
            shuffle_join(csv_exports.files(), counts, ["file_id"], "left").fillna(0),
            batch_id,
        )

    run_batches(source_df, process_batch, results, "intake_log", settings)
    return intake_log.read()


def read_intake_log(results: Results) -> DataFrame:
    """Read the :func:`stream_csv_intake` log with one row per export. Safe to call while the stream is running."""
    return _aggregate_entries_by_file(results.read("intake_log"))


def _with_headers_and_pending_lines(
    batch_df: DataFrame, batch_id: int, headers: Table, pending: Table
) -> DataFrame:
    """Union the batch with pending lines and their stored headers, updating ``headers`` and ``pending``."""
    lines = materialize(batch_df.unionByName(pending.read(before=batch_id)))
    file_ids = materialize(lines.select("file_id").distinct())
    prior_headers = materialize(
        lookup_join(headers.read(before=batch_id), file_ids, ["file_id"], "left_semi")
    )
    files_with_header = (
        headers.add(lines.filter("line_no = 1"), batch_id)
        .union(prior_headers)
        .select("file_id")
    )
    pending.replace(
        lookup_join(lines, files_with_header, ["file_id"], "left_anti"), batch_id
    )
    return lines.unionByName(prior_headers)


def _aggregate_entries_by_file(entries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    return entries.groupBy("file_id").agg(
        F.bool_or("accepted").alias("accepted"), *sums
    )
