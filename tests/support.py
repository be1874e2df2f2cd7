"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import importlib.util
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from loanlab.columns import FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.jobs import Job
from loanlab.operators import categories, joins, ordering, score_bands
from loanlab.settings import Settings

FAST_SETTINGS = Settings(
    forest_trees=4,
    boosting_rounds=3,
    tree_depth=3,
    logistic_iterations=10,
    svm_iterations=5,
)

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_FORM_FIELD_TYPES = {
    name: _NUMBER if name in NUMERIC_COLUMNS else _TEXT for name in FORM_COLUMNS
}
SCHEMAS = {
    "loan_applications": {
        "loan_id": _ID,
        "row_no": _ID,
        "branch_id": _ID,
        **_FORM_FIELD_TYPES,
        "loan_status": _TEXT,
    },
    "application_feed": {
        "event_id": _ID,
        "loan_id": _ID,
        "branch_id": _ID,
        "submitted_at": _TIME,
        "received_at": _TIME,
        **_FORM_FIELD_TYPES,
    },
    "loan_decisions": {
        "decision_id": _ID,
        "loan_id": _ID,
        "decided_at": _TIME,
        "loan_status": _TEXT,
    },
    "loan_csv_lines": {"file_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "external_scores": {"loan_id": _ID, "scorer_id": _ID, "score": _NUMBER},
    "scorers": {
        "scorer_id": _ID,
        "scorer_name": _TEXT,
        "score_kind": _TEXT,
        "cutoff": _NUMBER,
    },
}


@contextmanager
def large_table_routes(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: no broadcast, hot-key handling, many partitions and blocks."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as cleanup:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 20)
        patch.setattr(joins, "_PROBE_FRACTION", 1.0)
        patch.setattr(ordering, "BLOCK_BITS", 2)
        patch.setattr(score_bands, "MIN_BAND_SCORES", 1)
        patch.setattr(categories, "INLINE_VALUES", 0)
        for key, value in options.items():
            spark.conf.set(key, value)
            cleanup.callback(spark.conf.unset, key)
        yield


def append_parquet_file(
    data_dir: str | Path,
    table: str,
    rows: Iterable[Mapping],
    without: Iterable[str] = (),
) -> str:
    """Append one Parquet file to a table, filling missing fields with null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), pa.schema(SCHEMAS[table])
    ).drop_columns(list(without))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_split_bucket(loan_id: int) -> int:
    return (48271 * loan_id + 7) * 16807 % 2147483647 % 1000


def read_train_test_rows(data_dir: str | Path) -> tuple[list[dict], list[dict]]:
    """Read the historical applications and split them into training and test rows."""
    rows = read_table_rows(data_dir, "loan_applications")
    return tuple(
        [row for row in rows if (get_split_bucket(row["loan_id"]) < 800) == is_train]
        for is_train in (True, False)
    )


def filter_decided(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["loan_status"] in ("Y", "N")]


def get_job_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(
        result_df.collect(), [tuple(row.values()) for row in expected.to_pylist()]
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert _close(got, wanted), f"{got} != {wanted}"


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute exact ROC AUC by comparing the scores of every approved/rejected pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]))) / 2
        + 0.5
    )


def weighted_f1(predictions_pdf: pd.DataFrame) -> float:
    """Compute the support-weighted F1 score from the ``label`` and ``prediction`` columns."""
    total = 0.0
    for label in predictions_pdf.label.unique():
        actual = predictions_pdf.label == label
        predicted = predictions_pdf.prediction == label
        total += (
            actual.sum()
            * 2
            * (actual & predicted).sum()
            / (actual.sum() + predicted.sum())
        )
    return total / len(predictions_pdf)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return 1, float(f"{value:.9g}") if isinstance(value, float) else value


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
