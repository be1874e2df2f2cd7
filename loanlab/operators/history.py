"""Turning decided applications from the feed into training history.

Messages, decisions and past applications are each reduced to one row per loan before they are shuffled, so no loan
is a hot key. That leaves all three partitioned by loan, and the joins between them need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.columns import FORM_COLUMNS, NUMERIC_COLUMNS
from loanlab.functions.loans import is_labelled
from loanlab.functions.numbers import finite_columns
from loanlab.operators.joins import lookup_join, shuffle_join
from loanlab.workspace import materialize

HISTORY_COLUMNS = ("loan_id", "branch_id", *FORM_COLUMNS, "loan_status")

# Sort keys for selecting the latest message or decision. Inside a struct, a null timestamp sorts as the oldest.
MESSAGE_ORDER = ("submitted_at", "event_id")
DECISION_ORDER = ("decided_at", "decision_id")


def get_decided_applications(feed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each loan's latest message to its latest decision status, keeping only approved or rejected loans."""
    messages = _get_latest_records(feed, MESSAGE_ORDER, ["branch_id", *FORM_COLUMNS])
    outcomes = _get_latest_records(decisions, DECISION_ORDER, ["loan_status"]).filter(
        is_labelled()
    )
    return _to_history_schema(shuffle_join(messages, outcomes, ["loan_id"]))


def deduplicate_loans(applications: DataFrame) -> DataFrame:
    """Convert applications to the history schema and deduplicate them by ``loan_id``."""
    return _to_history_schema(applications).dropDuplicates(["loan_id"])


def upsert(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``history`` and record each row's ``merge_action``. Both must have one row per loan."""
    fields = F.struct(*(name for name in HISTORY_COLUMNS if name != "loan_id"))
    old = history.select("loan_id", fields.alias("old"))
    new = changes.select("loan_id", fields.alias("new"))
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    merged = shuffle_join(old, new, ["loan_id"], "full").withColumn(
        "row", F.coalesce("new", "old")
    )
    return merged.select("loan_id", "row.*", action.alias("merge_action"))


def upsert_into_stored(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Like :func:`upsert`, but avoid shuffling a file-backed history when the changed IDs can be broadcast."""
    changes = materialize(changes)
    changed_ids = changes.select("loan_id")
    unchanged = lookup_join(
        history.select(*HISTORY_COLUMNS), changed_ids, ["loan_id"], "left_anti"
    )
    matched_ids = lookup_join(
        history.select("loan_id"), changed_ids, ["loan_id"], "left_semi"
    )
    upserts = shuffle_join(
        changes,
        matched_ids.withColumn("merge_action", F.lit("updated")),
        ["loan_id"],
        "left",
    )
    return unchanged.withColumn("merge_action", F.lit("kept")).unionByName(
        upserts.fillna({"merge_action": "inserted"})
    )


def _get_latest_records(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per loan. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("latest")
    return df.groupBy("loan_id").agg(latest).select("loan_id", "latest.*")


def _to_history_schema(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS).withColumns(finite_columns(NUMERIC_COLUMNS))
