"""Deduplicate conversation logs and render them as training text.

A service that logs the full history with every request stores a ten-turn conversation as ten snapshots. Every
prefix of every conversation gets a rolling hash, and a conversation is dropped if its full hash matches a proper
prefix of another. Deduplication shuffles only hashes; the text is shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.frames import require_columns
from loanlab.llm.documents import text_or_empty
from loanlab.llm.expressions import let, prefix_scan
from loanlab.operators.joins import lookup_join, shuffle_join
from loanlab.operators.ordering import (
    with_sort_position,
    with_row_index,
    with_running_totals,
)
from loanlab.workspace import materialize_to_parquet

UNKNOWN_ROLE = "unknown"
_TURN_COLUMNS = ["conv_id", "turn", "digest"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a struct of ``text`` and the ``loss_spans`` of the trained role's turns."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.opening), self._defused(turn["role"]), F.lit("\n")
            )
            body = F.concat(self._defused(turn["text"]), F.lit(self.closing))
            return F.struct(
                F.concat(header, body, F.lit("\n")).alias("whole"),
                F.length(body).alias("body_length"),
            )

        def assemble_conversation(rendered_turns: Column) -> Column:
            spans = F.transform(
                prefix_scan(
                    F.transform(rendered_turns, lambda turn: F.length(turn["whole"]))
                ),
                lambda end, i: F.struct(
                    (end - 1 - rendered_turns[i]["body_length"]).alias("start"),
                    (end - 1).alias("end"),
                ),
            )
            loss_spans = F.filter(
                spans, lambda _, i: turns[i]["role"] == self.trained_role
            )
            return F.struct(
                F.array_join(rendered_turns["whole"], "").alias("text"),
                loss_spans.alias("loss_spans"),
            )

        return let(F.transform(turns, render_turn), assemble_conversation)

    def _defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` with a space after its first character to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Render the conversations in ``log_df`` that are not a prefix of a longer conversation.

    ``log_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their ordered roles
    and texts, regardless of turn numbering. Among duplicates, the smallest id is kept.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (number of identical logged conversations), ``part``, ``text`` and
    ``loss_spans`` (code point ranges of the trained role's texts and their closing markers). ``part`` is 0 unless a
    conversation exceeds ``turns_per_row``, in which case it is split across rows to bound the row size.

    Duplicate rows count once. Distinct turns with the same number are all kept, ordered by digest, and null turn
    numbers sort last. A null text becomes empty and a null role becomes ``unknown``. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    turns_df = require_columns(log_df, ["conv_id", "turn", "role", "text"]).select(
        "conv_id",
        "turn",
        F.ifnull("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    turns_df = turns_df.withColumn("digest", F.xxhash64("role", "text"))
    indexed_turns_df = materialize_to_parquet(
        with_row_index(
            turns_df.select(*_TURN_COLUMNS).distinct(),
            ["conv_id"],
            [F.asc_nulls_last("turn"), "digest"],
        )
    )

    part = F.floor(F.col("row_index") / turns_per_row).cast("int").alias("part")
    overflow_df = indexed_turns_df.filter(F.col("row_index") >= turns_per_row).select(
        *_TURN_COLUMNS, part
    )
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", "digest", "role", "text")
    grouped_turns_df = (
        lookup_join(turns_df, overflow_df, _TURN_COLUMNS, "left", match_nulls=True)
        .groupBy(
            F.struct("conv_id", F.ifnull("part", F.lit(0)).alias("part")).alias("row")
        )
        .agg(F.sort_array(F.collect_set(sortable_turn)).alias("turns"))
    )
    last_part = F.floor((F.col("n_turns") - 1) / turns_per_row).cast("int")
    output_parts_df = _find_maximal_conversations(indexed_turns_df).withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )
    return (
        shuffle_join(
            grouped_turns_df,
            output_parts_df.withColumn("row", F.struct("conv_id", "part")),
            ["row"],
        )
        .withColumn("rendered", template.render(F.col("turns")))
        .select("conv_id", "n_turns", "n_copies", "part", "rendered.*")
    )


def _find_maximal_conversations(indexed_turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for distinct conversations that are not a prefix of another.

    Each prefix hash is the previous prefix hash plus a 128-bit hash of the last turn and its index. This running sum
    can be computed across partitions, so a long conversation does not overload a single task.
    """
    turn_hashes = [
        F.xxhash64(F.lit(name), "row_index", "digest").cast("decimal(20,0)").alias(name)
        for name in _HASH_COLUMNS
    ]
    sorted_df = materialize_to_parquet(
        with_sort_position(
            indexed_turns_df.select("conv_id", "row_index", "group_size", *turn_hashes),
            "conv_id",
            "row_index",
        )
    )
    prefixes_df = materialize_to_parquet(
        with_running_totals(sorted_df, ["conv_id"], _HASH_COLUMNS).select(
            "conv_id",
            (F.col("row_index") + 1).alias("n_turns"),
            (F.col("row_index") + 1 == F.col("group_size")).alias("is_whole"),
            *(F.col(f"{name}_upto").alias(name) for name in _HASH_COLUMNS),
        )
    )
    key_columns = ["n_turns", *_HASH_COLUMNS]
    duplicate_groups = prefixes_df.filter("is_whole").groupBy(*key_columns)
    deduplicated_df = duplicate_groups.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return shuffle_join(
        deduplicated_df,
        prefixes_df.filter("not is_whole").select(*key_columns).distinct(),
        key_columns,
        "left_anti",
    ).drop(*_HASH_COLUMNS)
