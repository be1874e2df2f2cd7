"""Readers for the lender's input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loanlab.columns import FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.frames import require_columns

APPLICATIONS = "loan_applications"
CSV_LINES = "loan_csv_lines"
FEED = "application_feed"
DECISIONS = "loan_decisions"
SCORES = "external_scores"
SCORERS = "scorers"

FORM_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERIC_COLUMNS else 'string'}"
    for name in FORM_COLUMNS
)

STREAM_SCHEMAS = {
    FEED: "event_id bigint, loan_id bigint, branch_id bigint, submitted_at timestamp_ntz, "
    f"received_at timestamp_ntz, {FORM_SCHEMA}",
    DECISIONS: "decision_id bigint, loan_id bigint, decided_at timestamp_ntz, loan_status string",
    CSV_LINES: "file_id bigint, line_no bigint, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column causes an error instead of reading as null."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``event_id`` and ``columns`` from the feed, deduplicating redelivered messages."""
    required_columns = ["event_id", *columns]
    return (
        require_columns(read_table(spark, data_dir, FEED), required_columns)
        .select(*required_columns)
        .distinct()
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file regardless of its age.

    Moved files keep their modification time, and by default Spark ignores files over a week older than the newest.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, reading each new Parquet file once."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        STREAM_SCHEMAS[name]
    )
    # The file source requires a plain path to be a directory. A glob can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
