"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = "fingerprint row whole term node spans leaks matches kept n_words digest count value kind a.b ___".split()


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate seeded random text whose words rarely repeat within a text or across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], salt: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by newly generated words."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text(("edit", position, salt), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    docs_df = create_literal_df(spark, rows, "doc_id long, text string")
    return (
        docs_df.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs_df
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, Unicode and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "One"),
        (-5, "İstanbul ΟΔΟΣ 漢字 😀 é a b c\x1fd\x00 Straße"),
        (-6, generate_text("long", 30_000)),
        (-7, generate_text("twice")),
        (-7, generate_text("twice")),
        (-8, generate_text("one of two")),
        (-8, generate_text("two of two")),
        (None, generate_text("nameless")),
        (None, None),
    ]
