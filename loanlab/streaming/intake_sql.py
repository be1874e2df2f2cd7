"""DuckDB SQL equivalent of the final log produced by :mod:`loanlab.streaming.intake`."""

from loanlab.plans.intake_sql import CSV_LOAD_APPLICATIONS, CSV_REQUIRED_COLUMNS

STREAM_CSV_INTAKE = f"""
SELECT file_id, accepted, count(line_no) AS n_loaded, count(*) FILTER (loan_status = 'Y') AS n_approved,
    count(*) FILTER (loan_status = 'N') AS n_rejected
FROM ({CSV_REQUIRED_COLUMNS}) LEFT JOIN ({CSV_LOAD_APPLICATIONS}) USING (file_id) GROUP BY 1, 2
"""
