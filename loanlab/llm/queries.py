"""Jobs that run each operator on a directory of Parquet tables and return a report with a row per input row or piece.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``,
``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.concurrency import repartition_scan
from loanlab.llm.chat import render_conversations
from loanlab.llm.decontamination import find_leaks
from loanlab.llm.identifiers import SEED_FORMATS
from loanlab.llm.language_model import train_language_model
from loanlab.llm.main_text import extract_main_text
from loanlab.llm.near_duplicates import find_near_duplicates
from loanlab.llm.packing import split_into_pieces, pack_pieces
from loanlab.llm.personal_data import find_personal_data
from loanlab.llm.quality import fit_quality_model, filter_labelled_good
from loanlab.llm.shingles import MinHashConfig
from loanlab.llm.substring_dedup import remove_repeated_passages
from loanlab.llm.token_counts import count_tokens
from loanlab.sources.tables import read_table

CONTEXT_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model and a unigram baseline.

    A tenth of the ids, selected by CRC-32, is ``held_out`` from training. Rows with a null id are also excluded from
    training, and their ``held_out`` is null.
    """
    docs = _read_input(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text and report its length."""
    articles = extract_main_text(_read_input(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that is a prefix of a longer one."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 words or more, keeping the first occurrence, and report the removed spans."""
    return remove_repeated_passages(_read_input(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context length."""
    counts = count_tokens(
        _read_input(spark, data_dir, "documents"),
        _resolve_tokenizer_path(tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a training sequence and offset, with a checksum in place of its token ids."""
    pieces = checksummed_pieces(
        _read_input(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), CONTEXT_TOKENS)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces that fit the model's context length, and add the CRC-32 of each piece's token ids."""
    pieces = split_into_pieces(
        docs, _resolve_tokenizer_path(tokenizer_dir), CONTEXT_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and filter result, using documents labelled good as the trusted set."""
    docs = _read_input(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, filter_labelled_good(docs, read_table(spark, data_dir, "labels"))
    )
    return model.assess(docs).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, with the number and locations of leaked benchmark items."""
    docs = _read_input(spark, data_dir, "documents").select("doc_id", "text")
    annotated = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return annotated.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams, and flag the one to keep in each cluster."""
    return find_near_duplicates(
        _read_input(spark, data_dir, "documents"), MinHashConfig(words=2)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's well-formed identifier counts by kind, a digest of their spans, and all PII spans."""
    annotated = find_personal_data(
        _read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    seed_spans = F.filter("spans", lambda span: span["is_seed"])

    def count(kind: str) -> Column:
        return (
            F.size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(seed_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count, SEED_FORMATS),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind (``SEED_FORMATS`` first), then position."""

    def to_sort_key(span: Column) -> Column:
        rank = F.array_position(
            F.array(*map(F.lit, SEED_FORMATS), span["kind"]), span["kind"]
        )
        return F.struct(
            rank.alias("rank"),
            *(span[name].alias(name) for name in ("kind", "start", "end")),
        )

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, name))


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
