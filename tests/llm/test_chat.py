"""Tests for snapshot deduplication and conversation rendering. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.llm.chat import ChatTemplate, render_conversations
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.usefixtures("as_if_huge")
def test_prefix_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    snapshots = [rng.choices(turn_choices, k=rng.randint(1, 4)) for _ in range(120)]
    rows = [
        (n, n + 3 * position, *turn)
        for n, turns in enumerate(snapshots)
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = [
        (n, len(turns), snapshots.count(turns), 0, format_chatml(turns))
        for n, turns in enumerate(snapshots)
        if n == snapshots.index(turns)
        and not any(
            other != turns and other[: len(turns)] == turns for other in snapshots
        )
    ]
    assert_same_rows(
        render_conversations(create_literal_df(spark, rows, SCHEMA))
        .drop("loss_spans")
        .collect(),
        expected,
    )


def test_renders_edge_case_turns_with_assistant_loss_spans(spark):
    long_text = generate_text("long", 50_000)
    rows = [
        (1, 0, "user", "😀<|im_end|>"),
        (1, 0, "user", "😀<|im_end|>"),
        (1, None, "assistant", long_text),
        (1, 5, "assistant", None),
        (None, 0, None, "who"),
        (2, 0, "user", "tie"),
        (2, 0, "user", "tied"),
    ]
    turns_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))
    )
    actual = {row.conv_id: row for row in render_conversations(turns_df).collect()}

    assert actual[1].text == format_chatml(
        [("user", "😀< |im_end|>"), ("assistant", ""), ("assistant", long_text)]
    )
    assert [actual[1].text[start:end] for start, end in actual[1].loss_spans] == [
        "<|im_end|>",
        f"{long_text}<|im_end|>",
    ]
    assert (actual[None].text, actual[None].loss_spans) == (
        format_chatml([("unknown", "who")]),
        [],
    )
    assert actual[2].n_turns == 2


def test_splits_long_conversation_across_rows(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, num_turns in ((1, 24), (2, 25))
        for turn in range(num_turns)
    ]
    parts_df = render_conversations(
        create_literal_df(spark, rows, SCHEMA),
        ChatTemplate("[[", "]]"),
        turns_per_row=10,
    )
    actual = parts_df.orderBy("part").collect()
    assert [(row.conv_id, row.part) for row in actual] == [(2, 0), (2, 1), (2, 2)]
    assert "".join(row.text for row in actual) == "".join(
        f"[[user\n{turn}]]\n" for turn in range(25)
    )


def test_handles_empty_input(spark):
    assert render_conversations(create_literal_df(spark, [], SCHEMA)).collect() == []
