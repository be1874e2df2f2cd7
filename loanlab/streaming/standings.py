"""Track each loan's latest message and decision in keyed state and emit confusion matrix deltas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanlab.functions.loans import label
from loanlab.operators.history import DECISION_ORDER, MESSAGE_ORDER
from loanlab.workspace import ship_library

# Bucket up to 2 ** 8 consecutive loan IDs under one state key to avoid most Python UDF calls.
_LOANS_PER_KEY_BITS = 8
# Keys with more events are split across rows to keep the Arrow batches sent to Python small.
_EVENTS_PER_ROW = 16
_MESSAGE, _DECISION = 0, 1
_OLDEST, _NO_ANSWER = -(2**63), -1
# When sorted by these columns, the last row for each (loan_id, kind) is the latest event.
_EVENT_COLUMNS = ["loan_id", "kind", "time", "id", "answer"]
_DELTA_COLUMNS = pd.Index(["label", "prediction", "n"])
_CONFUSION_CELLS = np.array([(0, 0), (0, 1), (1, 0), (1, 1)])


def stream_confusion_deltas(
    scored_messages: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return a stream of ``label``, ``prediction`` and ``n``, the change in that cell's loan count.

    A micro-batch only accesses state for its own loans. Each task pre-aggregates to the latest events per loan before
    the shuffle, so a loan with many messages does not become a hot key.
    """
    ship_library(decisions.sparkSession)
    message_events = _to_events(
        scored_messages, _MESSAGE, MESSAGE_ORDER, F.col("prediction")
    )
    events = message_events.union(
        _to_events(decisions, _DECISION, DECISION_ORDER, label())
    )
    return (
        events.mapInPandas(_pack_latest_events, "key bigint, news array<bigint>")
        .groupBy("key")
        .applyInPandasWithState(
            _update_state,
            "label int, prediction int, n bigint",
            "standings binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _to_events(
    df: DataFrame, kind: int, order_by: Sequence[str], outcome: Column
) -> DataFrame:
    event_time, tie_breaker = map(F.col, order_by)
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), event_time
    )
    sort_keys = (
        F.ifnull(sort_key, F.lit(_OLDEST)) for sort_key in (epoch_micros, tie_breaker)
    )
    columns = (
        F.col("loan_id"),
        F.lit(kind),
        *sort_keys,
        F.ifnull(outcome, F.lit(_NO_ANSWER)),
    )
    return (
        df.dropna(subset="loan_id")
        .select(*(column.cast("long") for column in columns))
        .toDF(*_EVENT_COLUMNS)
    )


def _pack_latest_events(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack each loan's latest events into flat arrays, with each output row belonging to one state ``key``.

    Spark converts every column to pandas separately for each key, which costs more than the state update itself.
    """
    for batch in batches:
        latest = _get_latest_events(batch.to_numpy())
        keys = latest[:, 0] >> _LOANS_PER_KEY_BITS
        _, key_starts = np.unique(keys, return_index=True)
        chunk_starts = np.union1d(
            key_starts, np.arange(0, len(latest), _EVENTS_PER_ROW)
        )
        yield pd.DataFrame(
            {
                "key": keys[chunk_starts],
                "news": [chunk.ravel() for chunk in np.split(latest, chunk_starts)[1:]],
            }
        )


def _update_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = new_state = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, len(_EVENT_COLUMNS))
    for batch in batches:
        batch_events = np.concatenate(batch["news"].to_numpy()).reshape(
            -1, len(_EVENT_COLUMNS)
        )
        new_state = _get_latest_events(np.concatenate([new_state, batch_events]))
    state.update((new_state.tobytes(),))
    yield pd.DataFrame(
        np.column_stack(
            [
                _CONFUSION_CELLS,
                _count_confusion_cells(new_state) - _count_confusion_cells(old_state),
            ]
        ),
        columns=_DELTA_COLUMNS,
    )


def _get_latest_events(events: np.ndarray) -> np.ndarray:
    sorted_events = events[np.lexsort(events.T[::-1])]
    is_superseded = (sorted_events[:-1, :2] == sorted_events[1:, :2]).all(axis=1)
    return np.delete(sorted_events, np.flatnonzero(is_superseded), axis=0)


def _count_confusion_cells(latest_events: np.ndarray) -> np.ndarray:
    """Count the loans in each confusion matrix cell. Assumes a loan's message directly precedes its decision."""
    loan_ids = latest_events[:, 0]
    outcomes = latest_events[:, -1]
    message_indices = np.flatnonzero(
        (loan_ids[:-1] == loan_ids[1:]) & (outcomes[1:] != _NO_ANSWER)
    )
    return np.bincount(
        2 * outcomes[message_indices + 1] + outcomes[message_indices], minlength=4
    )
