"""Pattern bootstrapping: learn context patterns from seed identifiers and use them to discover new identifiers.

A pattern is the unigram or bigram before or after an identifier. Patterns and identifiers form a bipartite graph.
Confidence propagates from the seeds to patterns whose identifiers are mostly known, then to those patterns' other
identifiers, and on to further patterns (based on Agichtein and Gravano, 2000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.frames import create_literal_df
from loanlab.llm.documents import text_or_empty
from loanlab.operators.joins import can_broadcast, lookup_join, shuffle_join
from loanlab.workspace import materialize_to_parquet

PATTERN_KEY = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that determine which patterns are trusted."""

    # Minimum number of distinct known identifiers a pattern must match; duplicate documents add no support.
    min_support: int = 3
    # Minimum fraction of a phrase's corpus occurrences adjacent to an identifier. Excludes stop words such as "the".
    min_selectivity: float = 0.1
    # Confidence is known / (known + unknown_weight * unknown + 1): unknown identifiers are only weak negative evidence.
    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    # Each iteration moves one pattern further from the seeds, which increases semantic drift.
    iterations: int = 4
    # Seed patterns, trusted from the start: a phrase preceding a candidate and the identifier kind it indicates.
    cues: tuple[tuple[str, str], ...] = (
        ("password", "secret"),
        ("token", "secret"),
        ("api key", "secret"),
    )
    cue_confidence: float = 0.9


def discover_identifiers(
    docs: DataFrame, mentions_df: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates matched by a trusted pattern and the trusted patterns, with ``kind`` and ``confidence``.

    ``mentions_df`` is a materialized table of the identifiers in ``docs``: ``value``, the ``before`` and ``after``
    context, ``kind`` (null for a candidate) and ``copies`` (the number of ``docs`` rows the mention represents).
    """
    edges_df = materialize_to_parquet(
        _build_candidate_edges(docs, mentions_df, settings)
    )
    scored_edges_df = edges_df.withColumn(
        "confidence", F.col("kind").isNotNull().cast("double")
    )
    discovered_count = 0
    for _ in range(max(1, settings.iterations)):
        trusted_patterns_df = materialize_to_parquet(
            _select_trusted_patterns(scored_edges_df, settings)
        )
        discovered_df = materialize_to_parquet(
            lookup_join(
                edges_df.filter("kind is null").drop("kind"),
                trusted_patterns_df,
                PATTERN_KEY,
            )
            .groupBy("value")
            .agg(
                F.max(F.struct("confidence", "kind"))["kind"].alias("kind"),
                (1 - F.product(1 - F.col("confidence"))).alias("confidence"),
            )
        )
        if discovered_count == (discovered_count := discovered_df.count()):
            break
        scored_edges_df = lookup_join(
            edges_df,
            discovered_df.toDF("value", "found_kind", "confidence"),
            ["value"],
            "left",
        ).select(
            *PATTERN_KEY,
            F.when(F.col("kind").isNotNull(), 1.0)
            .otherwise(F.ifnull("confidence", F.lit(0.0)))
            .alias("confidence"),
            F.ifnull("kind", "found_kind").alias("kind"),
        )
    cue_rows = [
        ("before", cue, float(settings.cue_confidence), kind)
        for cue, kind in dict(settings.cues[::-1]).items()
    ]
    cues_df = create_literal_df(
        docs.sparkSession,
        cue_rows,
        "side string, phrase string, confidence double, kind string",
    )
    return discovered_df, trusted_patterns_df.filter(
        _infer_kind_from_cues(settings).isNull()
    ).unionByName(cues_df)


def extract_context_patterns() -> Column:
    """Build an array of patterns from ``before`` and ``after``. ``phrase`` is null if there are too few words."""
    before = F.reverse(_split_words(F.col("before")))
    after = _split_words(F.col("after"))
    phrases = {
        "before": [F.get(before, 0), _make_bigram(F.get(before, 1), F.get(before, 0))],
        "after": [F.get(after, 0), _make_bigram(F.get(after, 0), F.get(after, 1))],
    }
    patterns = [
        F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
        for side in phrases
        for phrase in phrases[side]
    ]
    return F.array(*patterns)


def _select_trusted_patterns(
    scored_edges_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    weighted_support = F.sum("confidence")
    # Round so that floating-point summation order cannot push a pattern across the threshold.
    confidence = F.round(
        weighted_support
        / (
            weighted_support
            + settings.unknown_weight * (F.count("*") - weighted_support)
            + 1
        ),
        9,
    )
    meets_thresholds = (F.count("kind") >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    cue_kind = _infer_kind_from_cues(settings)
    scored_patterns_df = scored_edges_df.groupBy(*PATTERN_KEY).agg(
        F.greatest(
            F.when(meets_thresholds, confidence),
            F.when(cue_kind.isNotNull(), settings.cue_confidence),
        ).alias("confidence"),
        F.ifnull(cue_kind, F.mode("kind", deterministic=True)).alias("kind"),
    )
    return scored_patterns_df.dropna(subset="confidence")


def _build_candidate_edges(
    docs: DataFrame, mentions_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build distinct (pattern, ``value``) edges for patterns eligible to be trusted. ``kind`` is set for seeds."""
    edges_df = materialize_to_parquet(
        mentions_df.select(
            "value", "kind", "copies", F.inline(extract_context_patterns())
        )
        .dropna(subset="phrase")
        .groupBy(*PATTERN_KEY, "value")
        .agg(F.min("kind").alias("kind"), F.sum("copies").alias("hits"))
    )
    is_cue = _infer_kind_from_cues(settings).isNotNull()
    pattern_stats_df = edges_df.groupBy(*PATTERN_KEY).agg(
        F.count("*").alias("values"), F.sum("hits").alias("hits")
    )
    supported_df = materialize_to_parquet(
        pattern_stats_df.filter(is_cue | (F.col("values") >= settings.min_support))
    )
    frequencies_df = shuffle_join(
        supported_df,
        _count_phrases(docs, supported_df.select("phrase")),
        ["phrase"],
        "left",
    )
    selective_df = frequencies_df.filter(
        is_cue | (F.col("hits") >= settings.min_selectivity * F.col("count"))
    )
    return lookup_join(
        edges_df,
        materialize_to_parquet(selective_df.select(*PATTERN_KEY)),
        PATTERN_KEY,
        "left_semi",
    ).drop("hits")


def _count_phrases(docs: DataFrame, target_phrases_df: DataFrame) -> DataFrame:
    """Count corpus occurrences of each target ``phrase``, or of all phrases if there are too many to broadcast."""
    words_df = docs.select(_split_words(text_or_empty()).alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    ngrams = F.array(
        "col", _make_bigram(F.col("col"), F.get("words", F.col("pos") + 1))
    )
    phrases_df = words_df.select(F.explode(ngrams).alias("phrase"))
    if can_broadcast(target_phrases_df):
        phrases_df = phrases_df.join(
            F.broadcast(target_phrases_df), "phrase", "left_semi"
        )
    return phrases_df.groupBy("phrase").count()


def _infer_kind_from_cues(settings: BootstrapSettings) -> Column:
    kinds = [
        F.when((F.col("side") == "before") & (F.col("phrase") == cue), kind)
        for cue, kind in settings.cues
    ]
    return F.coalesce(*kinds, F.lit(None).cast("string"))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\P{L}+"), "")


def _make_bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)
