"""Detect and mask personal data (PII) using only Spark SQL.

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds.
:mod:`~loanlab.llm.bootstrapping` learns context patterns from the surrounding words and uses them to discover
identifiers that match none of those formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.llm.bootstrapping import (
    PATTERN_KEY,
    BootstrapSettings,
    discover_identifiers,
    extract_context_patterns,
)
from loanlab.llm.documents import (
    KEY,
    join_findings,
    select_keyed_texts,
    make_temp_column_name,
)
from loanlab.llm.expressions import let, prefix_scan
from loanlab.llm.identifiers import (
    CANDIDATE_FORMAT,
    SEED_FORMATS,
    IDENTIFIER_HINT_PATTERN,
    extract_mentions,
    extract_literal_values,
)
from loanlab.operators.joins import lookup_join
from loanlab.workspace import materialize_to_parquet


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add or replace the ``spans`` column with the PII detected in each document.

    Spans are sorted by position and contain ``start``, ``end`` (code points, exclusive), ``kind`` and ``is_seed``.
    Seeds of different kinds may overlap. Every occurrence of a discovered identifier is reported unless another span
    contains it, and takes the kind most often associated with its best pattern. Values in quotes or after ``=`` or
    ``:`` can have any format, even that of a common word, so they are reported when adjacent to a trusted pattern.

    Null and empty texts have no spans. All rows are returned, including those with a null or duplicate id, and
    identical texts get identical spans. Empty input returns an empty result.
    """
    return join_findings(docs, _find_spans_by_document(docs, settings)).withColumn(
        "spans", F.ifnull("spans", F.array())
    )


def mask_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, and all
    other columns are unchanged.
    """
    spans_col = make_temp_column_name(*docs.columns)
    docs_with_spans = join_findings(
        docs,
        _find_spans_by_document(docs, settings).withColumnRenamed("spans", spans_col),
    )
    masked_text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        _mask_spans(F.col("text"), F.col(spans_col))
    )
    return docs_with_spans.withColumn("text", masked_text).drop(spans_col)


def _find_spans_by_document(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    mentions = materialize_to_parquet(_find_mentions(select_keyed_texts(docs)))
    identifiers, trusted_patterns = discover_identifiers(docs, mentions, settings)
    columns = [*KEY, "start", "end", "kind"]
    seed_spans = (
        mentions.filter("kind is not null")
        .select(columns)
        .withColumn("is_seed", F.lit(True))
    )
    discovered_spans = lookup_join(
        mentions.filter("kind is null").drop("kind"),
        identifiers.select("value", "kind"),
        ["value"],
    )
    discovered_spans = discovered_spans.select(columns).unionByName(
        _find_values_by_context(select_keyed_texts(docs), trusted_patterns)
    )
    spans = _drop_nested_spans(
        seed_spans.unionByName(discovered_spans.withColumn("is_seed", F.lit(False))),
        F.col("is_seed"),
    )
    span = F.struct("start", "end", "kind", "is_seed")
    return materialize_to_parquet(
        spans.groupBy(*KEY).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Extract each document's seed mentions, plus the candidates (null ``kind``) not contained in a seed."""
    formats = {**SEED_FORMATS, None: CANDIDATE_FORMAT}
    mention_array = F.concat(
        *(extract_mentions(F.col("text"), fmt, kind) for kind, fmt in formats.items())
    )
    mentions = texts.filter(F.col("text").rlike(IDENTIFIER_HINT_PATTERN)).select(
        *KEY, F.inline(mention_array)
    )
    mentions = mentions.groupBy(*mentions.columns).agg(F.count("*").alias("copies"))
    return _drop_nested_spans(mentions, F.col("kind").isNotNull())


def _find_values_by_context(texts: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Return ``KEY``, ``start``, ``end`` and ``kind`` for quoted or assigned values adjacent to a trusted pattern."""
    values = texts.select(*KEY, F.inline_outer(extract_literal_values(F.col("text"))))
    contexts = values.select(
        *KEY, "start", "end", F.inline(extract_context_patterns())
    ).dropna(subset="phrase")
    best_kind = F.max(F.struct("confidence", "kind"))["kind"].alias("kind")
    return (
        lookup_join(contexts, trusted_patterns, PATTERN_KEY)
        .groupBy(*KEY, "start", "end")
        .agg(best_kind)
    )


def _drop_nested_spans(spans: DataFrame, is_seed: Column) -> DataFrame:
    """Deduplicate non-seed spans and drop those contained in another span. Seeds are always kept."""
    window = Window.partitionBy(*KEY).orderBy(
        "start", F.desc("end"), is_seed.desc(), "kind"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    should_keep = is_seed | (F.col("end") > F.ifnull(prev_max_end, F.lit(0)))
    return spans.withColumn("stays", should_keep).filter("stays").drop("stays")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Uses a character array because each substring call would rescan a long text from the start.
    """

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.array_repeat(start, end - start),
                    lambda offset, i: characters[offset + i],
                ),
                "",
            )

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_max_end = F.ifnull(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_max_end,
                F.concat(slice_text(prev_max_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.split(text, ""),
        lambda characters: let(
            running_max_ends, lambda max_ends: build_masked_text(characters, max_ends)
        ),
    )
