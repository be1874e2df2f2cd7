"""Tests for reading CSV exports. All exports, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import itertools
import re

from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.functions import csv_text
from loanlab.plans.intake import (
    csv_damaged_lines,
    csv_inferred_schema,
    csv_load_applications,
)
from loanlab.sources.csv_files import read_export_lines
from loanlab.sources.results import Results
from tests.awkward_tables import HEADER


def parse_csv_line_strict(line: str) -> list[str] | None:
    """Parse a line with ``csv.reader``, returning None if parsing fails or the fields cannot reproduce the line."""
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None

    def build_field_pattern(field: str) -> str:
        quoted = '"' + field.replace('"', '""') + '"'
        return quoted if '"' in field or "," in field else f"(?:{quoted}|{field})"

    return (
        fields
        if re.fullmatch(",".join(map(build_field_pattern, fields)), line)
        else None
    )


def test_field_splitting_matches_python_csv_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in itertools.product('a,"', repeat=length)
    ]
    line_col = F.col("line")
    fields_col = F.when(
        csv_text.is_well_quoted(line_col),
        F.transform(csv_text.split_fields(line_col), csv_text.unescaped),
    )
    actual = dict(
        create_literal_df(spark, zip(lines), "line string")
        .select("line", fields_col)
        .collect()
    )
    assert actual == {text: parse_csv_line_strict(text) for text in lines}


def test_long_line_is_not_truncated(spark, tmp_path):
    gender = 'a,"b' * 200_000
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), ["A1", gender, 1, 2, "Y"]])
    (row,) = csv_load_applications(spark, str(tmp_path / "long.csv")).collect()
    assert (row.gender, row.loan_status) == (gender, "Y")


def test_reads_explicit_path_or_glob_regardless_of_extension(spark, tmp_path):
    (tmp_path / "loans.txt").write_text(f"{HEADER}\nA1,Male,1,2,Y\n")
    for location in ("loans.txt", "*.txt"):
        assert csv_load_applications(spark, str(tmp_path / location)).count() == 1


def test_loads_files_with_different_schemas_by_header(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfLoan_Status,LoanAmount,ApplicantIncome\r\nY,128,5000\r\n"
    )
    (tmp_path / "b.CSV").write_text(
        'Unnamed: 0,"ApplicantIncome",LoanAmount,Loan_Status\n\n0,"300",9.5,N'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nC1,Male,many,1,Y\n".encode())
    )
    (tmp_path / "d.csv").write_text("Loan_ID,LoanAmount\nD1,1\n")
    (tmp_path / "notes.txt").write_text("not an export")
    output_dir = str(tmp_path / "_output")

    loaded_df = csv_load_applications(
        spark, str(tmp_path), output_dir=output_dir
    ).orderBy("file_id")

    assert loaded_df.select(
        "line_no", "loan_ref", "applicant_income", "loan_amount", "loan_status"
    ).collect() == [
        (2, None, 5000.0, 128.0, "Y"),
        (3, None, 300.0, 9.5, "N"),
        (2, "C1", None, 1.0, "Y"),
    ]
    (rejected_file,) = Results(spark, output_dir).read("refused_files").collect()
    assert rejected_file.file_id.endswith("d.csv")
    assert rejected_file.missing_required == ["Loan_Status", "ApplicantIncome"]
    assert "notes.txt" in caplog.text


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 5001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_export_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((line.line_no, line.line_text) for line in lines) == [
        (n, str(n)) for n in range(1, 5001)
    ]


def test_malformed_lines_report_first_matching_reason(spark, awkward_dir):
    reasons = {
        line.line_text.split(",")[0]: line.reason
        for line in csv_damaged_lines(spark, awkward_dir).collect()
    }
    assert reasons == {
        **dict.fromkeys([" ", "A8"], "too_few_fields"),
        **dict.fromkeys(["A3", "A4", "A5", "A6", "A7"], "bad_number"),
        **dict.fromkeys(["A11", "A12", "A13"], "quoting"),
        "A9": "too_many_fields",
    }


def test_reports_lines_skipped_for_invalid_quoting(spark, awkward_dir, tmp_path):
    csv_load_applications(spark, awkward_dir, output_dir=str(tmp_path))
    skipped_lines = Results(spark, str(tmp_path)).read("unreadable_lines").collect()
    assert sorted(line.line_text.split(",")[0] for line in skipped_lines) == [
        "A11",
        "A12",
        "A13",
    ]


def test_schema_inference_widens_types_at_range_limits(spark, awkward_dir):
    columns = (
        csv_inferred_schema(spark, awkward_dir)
        .filter("file_id = 10")
        .orderBy("column_no")
        .collect()
    )
    assert [column.data_type for column in columns] == [
        "int",
        "bigint",
        "double",
        "double",
        "int",
        "string",
        "double",
    ]
