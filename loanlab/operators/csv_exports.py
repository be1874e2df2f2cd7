"""Validate and load CSV exports given as lines: ``file_id``, ``line_no`` (1 is the header) and ``line_text``.

Each header is parsed into the positions of the known fields, which are then joined to the lines. Lines are never
grouped by file, so parallelism scales with data size even for a single very large export.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import HEADER_TO_COLUMN, FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.functions import csv_text
from loanlab.functions.numbers import finite, finite_columns
from loanlab.operators.joins import lookup_join, shuffle_join
from loanlab.workspace import materialize

LOADED_COLUMNS = tuple(HEADER_TO_COLUMN.values())


def check_files(lines_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report each file's size, missing ``required`` headers, other missing model inputs, and whether it is accepted."""
    optional_inputs = [
        header
        for header, name in HEADER_TO_COLUMN.items()
        if name in FORM_COLUMNS and header not in required
    ]
    line_counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(_is_record()).alias("n_lines")
    )
    return _with_header_names(line_counts_df, lines_df).select(
        "file_id",
        F.size("names").alias("n_columns"),
        "n_lines",
        _lacking(required).alias("missing_required"),
        _lacking(optional_inputs).alias("missing_inputs"),
        (F.size(_lacking(required)) == 0).alias("accepted"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` that fits each column of each file, and count its non-empty values."""
    text = F.col("line_text")
    inferred_df = (
        lines_df.filter(_is_record() & csv_text.is_well_quoted(text))
        .select(
            "file_id", F.posexplode(csv_text.split_fields(text)).alias("place", "value")
        )
        .filter(F.col("value") != "")
        .groupBy("file_id", "place")
        .agg(
            F.max(csv_text.infer_narrowest_type(F.col("value"))).alias("rung"),
            F.count("*").alias("n_values"),
        )
    )
    header_fields_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_id",
        F.posexplode(csv_text.parse_header(text)).alias("place", "column_name"),
    )
    return shuffle_join(
        header_fields_df, inferred_df, ["file_id", "place"], "left"
    ).select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce(
            F.get(F.lit(list(csv_text.TYPE_WIDENING_ORDER)), F.col("rung")),
            F.lit("string"),
        ).alias("data_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


class CsvExports:
    """CSV exports whose headers have been validated against the ``required`` names."""

    def __init__(self, lines_df: DataFrame, required: Sequence[str]):
        headers_df = _with_header_names(lines_df.select("file_id").distinct(), lines_df)
        layouts_df = headers_df.withColumn(
            "missing_required", _lacking(required)
        ).selectExpr(
            "file_id",
            "missing_required",
            "size(missing_required) = 0 AS accepted",
            "size(names) AS n_columns",
            *(
                f"int(array_position(names, '{header}') - 1) AS {name}_at"
                for header, name in HEADER_TO_COLUMN.items()
            ),
        )
        self._layouts = materialize(layouts_df)
        accepted_df = self._layouts.filter("accepted").drop(
            "accepted", "missing_required"
        )
        self._records = lookup_join(
            lines_df.filter(_is_record()), accepted_df, ["file_id"]
        )
        self._is_readable = csv_text.is_well_quoted(F.col("line_text"))

    def files(self) -> DataFrame:
        """Return every ``file_id`` with its ``accepted`` flag."""
        return self._layouts.select("file_id", "accepted")

    def refused_files(self) -> DataFrame:
        """Return the rejected files and their missing required headers."""
        return self._layouts.filter(~F.col("accepted")).select(
            "file_id", "missing_required"
        )

    def applications(self) -> DataFrame:
        """Return a typed row per parsable line of an accepted file. Missing, empty and invalid numeric fields are null."""
        typed_cols = (
            (
                csv_text.numeral_value
                if name in NUMERIC_COLUMNS
                else csv_text.text_value
            )(F.col(name)).alias(name)
            for name in LOADED_COLUMNS
        )
        parsed_df = _with_fields(
            self._records.filter(self._is_readable), LOADED_COLUMNS
        )
        return parsed_df.select("file_id", "line_no", *typed_cols).withColumns(
            finite_columns(NUMERIC_COLUMNS)
        )

    def unreadable_lines(self) -> DataFrame:
        """Return the lines of accepted files that :meth:`applications` skips because of malformed quoting."""
        return self._records.filter(~self._is_readable).select(
            "file_id", "line_no", "line_text"
        )

    def damaged_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, each with the first matching ``reason``."""
        bad_numbers = (
            (F.col(name) != "") & finite(f"{name}_value").isNull()
            for name in NUMERIC_COLUMNS
        )
        reason = (
            F.when(~self._is_readable, "quoting")
            .when(F.size("fields") < F.col("n_columns"), "too_few_fields")
            .when(F.size("fields") > F.col("n_columns"), "too_many_fields")
            .when(reduce(operator.or_, bad_numbers), "bad_number")
        )
        # The explode blocks predicate pushdown, which would re-split the line for every field the filter references.
        return (
            _with_fields(self._records, NUMERIC_COLUMNS)
            .withColumns(
                {
                    f"{name}_value": csv_text.numeral_value(F.col(name))
                    for name in NUMERIC_COLUMNS
                }
            )
            .select(
                "file_id",
                "line_no",
                F.explode(F.array(reason)).alias("reason"),
                "line_text",
            )
            .filter(F.col("reason").isNotNull())
        )


def _is_record() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _lacking(headers: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(headers)).cast("array<string>"), "names")


def _with_header_names(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each file's header ``names`` to ``files_df``, keeping files with no header. Only first lines are read."""
    headers_df = (
        lines_df.filter(F.col("line_no") == 1)
        .groupBy("file_id")
        .agg(F.max("line_text").alias("header"))
    )
    return shuffle_join(files_df, headers_df, ["file_id"], "left").withColumn(
        "names", csv_text.parse_header(F.col("header"))
    )


def _with_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each line into a ``fields`` array and extract ``columns`` from it. Missing fields are null."""
    split_df = records_df.withColumn(
        "fields", csv_text.split_fields(F.col("line_text"))
    )
    return split_df.withColumns(
        {name: F.get("fields", f"{name}_at") for name in columns}
    )
