"""Jobs that validate and load CSV exports.

``exports`` is a directory containing the ``loan_csv_lines`` table, a ``.csv`` file, a directory of CSV files or a glob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlab.operators.csv_exports import CsvExports, check_files, infer_types
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.csv_files import read_export_lines
from loanlab.sources.results import Results


def csv_required_columns(
    spark: SparkSession, exports: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each file's column and line counts, its missing columns, and whether it passes header validation."""
    return check_files(read_export_lines(spark, exports), settings.required_headers)


def csv_inferred_schema(spark: SparkSession, exports: str) -> DataFrame:
    """Infer each file's schema from all its values, to expose schema mismatches and text in numeric columns."""
    return infer_types(read_export_lines(spark, exports))


def csv_damaged_lines(
    spark: SparkSession,
    exports: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the malformed lines to be fixed upstream, with a reason for each. Writes ``damaged_lines``."""
    csv_exports = CsvExports(
        read_export_lines(spark, exports), settings.required_headers
    )
    return Results(spark, output_dir).write(
        "damaged_lines", csv_exports.damaged_lines()
    )


def csv_load_applications(
    spark: SparkSession,
    exports: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load exports with any column layout into one typed table, matching fields by header name.

    Writes ``applications``, and records rejected input in ``refused_files`` and ``unreadable_lines``.
    """
    return load_exports(
        read_export_lines(spark, exports), Results(spark, output_dir), settings
    )["applications"]


def load_exports(
    lines: DataFrame, store: Results, settings: Settings
) -> dict[str, DataFrame]:
    """Write the three output tables of :func:`csv_load_applications` and return them keyed by name."""
    csv_exports = CsvExports(lines, settings.required_headers)
    return store.write_all(
        {
            "applications": csv_exports.applications(),
            "refused_files": csv_exports.refused_files(),
            "unreadable_lines": csv_exports.unreadable_lines(),
        }
    )
