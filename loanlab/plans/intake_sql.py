"""DuckDB reference queries for the jobs in :mod:`loanlab.plans.intake`, using the default settings."""

from loanlab.columns import HEADER_TO_COLUMN, FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.plans.shared_sql import format_per_column
from loanlab.settings import DEFAULTS

_REQUIRED_HEADERS = list(DEFAULTS.required_headers)
_OPTIONAL_FORM_HEADERS = [
    header
    for header, name in HEADER_TO_COLUMN.items()
    if name in FORM_COLUMNS and header not in _REQUIRED_HEADERS
]
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_PARSE_NUMBER_TEMPLATE = (
    f"CASE WHEN regexp_full_match({{0}}, '{_DECIMAL_PATTERN}') AND isfinite(try_cast({{0}} AS DOUBLE)) "
    "THEN try_cast({0} AS DOUBLE) END"
)
_RAW_TEXT_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, '{header}')], '') AS {name}"
    for header, name in HEADER_TO_COLUMN.items()
)

_EXPORT_CTES = f"""lines AS (
    SELECT file_id, line_no, line_text,
        CASE WHEN text <> '' AND regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
    FROM (
        SELECT *, if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text) AS text
        FROM loan_csv_lines)),
files AS (
    SELECT file_id, coalesce(max(fields) FILTER (line_no = 1), []) AS names,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines, list_has_all(names, {_REQUIRED_HEADERS}) AS accepted
    FROM lines GROUP BY 1),
records AS (
    SELECT *, {_RAW_TEXT_COLUMNS} FROM lines JOIN files USING (file_id) WHERE accepted AND line_no > 1 AND line_text <> '')"""

CSV_REQUIRED_COLUMNS = f"""
WITH {_EXPORT_CTES}
SELECT file_id, len(names)::INT AS n_columns, n_lines,
    [header FOR header IN {_REQUIRED_HEADERS} IF NOT list_contains(names, header)] AS missing_required,
    [header FOR header IN {_OPTIONAL_FORM_HEADERS} IF NOT list_contains(names, header)] AS missing_inputs,
    accepted
FROM files
"""

CSV_INFERRED_SCHEMA = f"""
WITH {_EXPORT_CTES},
declared AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM files),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, nullif(unnest(fields), '') AS cell
    FROM lines WHERE line_no > 1),
filled AS (SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole FROM cells WHERE cell IS NOT NULL)
SELECT file_id, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(is_whole AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(cell) AS n_values
FROM declared LEFT JOIN filled USING (file_id, column_no) GROUP BY 1, 2, 3
"""

CSV_DAMAGED_LINES = f"""
WITH {_EXPORT_CTES}
SELECT file_id, line_no,
    CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN {format_per_column("({0} IS NOT NULL AND " + _PARSE_NUMBER_TEMPLATE + " IS NULL)", NUMERIC_COLUMNS, " OR ")} THEN 'bad_number'
    END AS reason,
    line_text
FROM records WHERE reason IS NOT NULL
"""

CSV_LOAD_APPLICATIONS = f"""
WITH {_EXPORT_CTES}
SELECT * REPLACE ({format_per_column(_PARSE_NUMBER_TEMPLATE + " AS {0}", NUMERIC_COLUMNS)})
FROM (SELECT file_id, line_no, {format_per_column("{0}", HEADER_TO_COLUMN.values())} FROM records WHERE fields IS NOT NULL)
"""
