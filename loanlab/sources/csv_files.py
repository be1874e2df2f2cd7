"""Read CSV exports as numbered lines, from either a line table or raw files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.operators.joins import lookup_join
from loanlab.sources import filesystem
from loanlab.sources.tables import (
    CSV_LINES,
    create_file_stream_reader,
    read_table,
    table_path,
)
from loanlab.workspace import materialize

log = logging.getLogger(__name__)

_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_MAX_SKIPPED_FILES_LOGGED = 20


def has_line_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory containing the ``loan_csv_lines`` table."""
    return filesystem.exists(spark, table_path(path, CSV_LINES))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all exports at ``path`` as rows of ``file_id``, ``line_no`` and ``line_text``.

    ``path`` is either a directory containing the ``loan_csv_lines`` table, or a raw file (any name), glob or directory.
    In a directory, only ``.csv`` files are read and the rest are logged. Raw files use their path as ``file_id``.
    """
    if has_line_table(spark, path):
        return read_table(spark, path, CSV_LINES)
    text_df = spark.read.text(path)
    if filesystem.matches_directory(spark, path):
        unfiltered_df = text_df
        text_df = spark.read.text(path, pathGlobFilter=_CSV_GLOB)
        if skipped := sorted(
            set(unfiltered_df.inputFiles()) - set(text_df.inputFiles())
        ):
            log.warning(
                "skipping %d files not named .csv: %s",
                len(skipped),
                ", ".join(skipped[:_MAX_SKIPPED_FILES_LOGGED]),
            )
    return number_lines(_with_file_metadata(text_df))


def stream_export_text(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of ``.csv`` files arriving in a directory. Use :func:`number_lines` on each micro-batch."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(
            input_dir, pathGlobFilter=_CSV_GLOB
        )
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling the lines. The input must come directly from a file scan.

    Spark reads a large file in several splits. A line's number is its position within its split plus the line counts
    of all preceding splits.
    """
    split_keys = ["file_id", "split_start"]
    lines = materialize(text_df.withColumn("serial", F.monotonically_increasing_id()))
    lines_before = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - F.col("size")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("size"))
        .select(*split_keys, (lines_before + 1 - F.col("first_serial")).alias("shift"))
    )
    return lookup_join(lines, materialize(offsets), split_keys).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
