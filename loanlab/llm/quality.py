"""Quality filtering by the likelihood ratio of hashed n-grams (as in Xie et al., 2023), in pure Spark SQL.

Each word yields three n-grams: its unigram, its bigram with the next word if there is one, and its two-character
suffix. Suffixes let the model distinguish unseen tokens such as "BUY!!" or "now$$$" from prose.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.frames import require_columns
from loanlab.functions.literals import array_literal
from loanlab.llm.documents import text_or_empty, make_temp_column_name
from loanlab.llm.expressions import let
from loanlab.operators.joins import lookup_join
from loanlab.workspace import materialize_to_parquet

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_WINDOW = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters and document quality thresholds."""

    buckets: int = 10_000
    # Additive smoothing for a bucket's trusted and expected counts, which limits the influence of sparse buckets.
    prior_count: float = 10.0
    # In nats per n-gram. Text resembling the trusted set scores about 0 when it makes up most of the corpus.
    min_log_ratio: float = -0.35
    min_words: int = 50
    max_repeat_percent: int = 50


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios of trusted text to raw text, one per n-gram hash bucket."""

    log_ratios: tuple[float, ...]
    settings: QualitySettings

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add these quality columns to ``docs``, replacing any of the same name:

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
        - ``base_failed``: too few words, or too many repeated ones;
        - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``;
        - ``log_ratio``: the mean over the text's n-grams, 0 if it has none.

        Null text is treated as empty and fails. Rows are scored independently, so equal texts get equal results.
        """
        temp_col = make_temp_column_name(*require_columns(docs, ["text"]).columns)
        assessed = docs.withColumn(temp_col, self._verdict())
        fields = assessed.schema[temp_col].dataType.names
        return assessed.withColumns(
            {name: F.col(temp_col)[name] for name in fields}
        ).drop(temp_col)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`assess` marks as ``kept``, without adding columns."""
        return require_columns(docs, ["text"]).filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        text, settings = text_or_empty(), self.settings
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

        def compute_metrics(words: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.concat_ws("", words)),
                "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
                "n_dup_lines": let(
                    lines,
                    lambda non_blank: F.size(non_blank)
                    - F.size(F.array_distinct(non_blank)),
                ),
                "n_repeat_words": _count_repeated_words(words),
            }
            counts_struct = F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )
            return F.struct(
                counts_struct.alias("counts"),
                self._mean_log_ratio(words).alias("log_ratio"),
            )

        def apply_thresholds(metrics: Column) -> Column:
            counts = metrics["counts"]
            log_ratio = metrics["log_ratio"]
            is_repetitive = (
                100 * counts["n_repeat_words"]
                > settings.max_repeat_percent * counts["n_words"]
            )
            failed = (counts["n_words"] < settings.min_words) | is_repetitive
            passed = ~failed & (log_ratio >= settings.min_log_ratio)
            return (
                counts.withField("base_failed", failed)
                .withField("kept", passed)
                .withField("log_ratio", log_ratio)
            )

        return let(let(_split_words(), compute_metrics), apply_thresholds)

    def _mean_log_ratio(self, words: Column) -> Column:
        weights = array_literal(self.log_ratios, "double")

        def score_word(word: Column, pos: Column) -> Column:
            buckets = _hash_ngrams(word, F.get(words, pos + 1), len(self.log_ratios))
            return reduce(operator.add, (weights[bucket] for bucket in buckets)) / len(
                buckets
            )

        total = F.aggregate(
            F.transform(words, score_word), F.lit(0.0), lambda acc, score: acc + score
        )
        return total / F.greatest(F.size(words), F.lit(1))


def fit_quality_model(
    raw: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model from both tables' hashed n-gram counts, deduplicating ``text`` so that copies do not bias them.

    If there is no trusted text or no raw text, all log ratios are 0 and only the base rules apply.
    """

    def count_buckets(docs: DataFrame, is_trusted: bool) -> DataFrame:
        words = _deduplicate_texts(docs).select(_split_words().alias("words"))
        # With an inner explode, Spark would add a filter for empty arrays that splits every text a second time.
        exploded = words.select(
            "words", F.posexplode_outer("words").alias("place", "word")
        ).dropna(subset="word")
        buckets = _hash_ngrams(
            F.col("word"), F.get("words", F.col("place") + 1), settings.buckets
        )
        counts = (
            exploded.select(F.explode(F.array(buckets)).alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        return counts.withColumn("is_trusted", F.lit(is_trusted))

    raw_counts = [0] * settings.buckets
    trusted_counts = [0] * settings.buckets
    for bucket, count, is_trusted in (
        count_buckets(raw, False).union(count_buckets(trusted, True)).collect()
    ):
        (trusted_counts if is_trusted else raw_counts)[bucket] = count
    if not any(raw_counts):
        return QualityModel((0.0,) * settings.buckets, settings)
    scale = sum(trusted_counts) / sum(raw_counts)
    prior = settings.prior_count
    ratios = (
        (n + prior) / (scale * n_raw + prior)
        for n, n_raw in zip(trusted_counts, raw_counts, strict=True)
    )
    return QualityModel(tuple(round(math.log(ratio), 5) for ratio in ratios), settings)


def filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` labelled with ``quality`` 1 and never 0. Null labels and ids are ignored."""
    min_labels = (
        require_columns(labels, ["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return lookup_join(
        docs,
        min_labels.filter(F.col("quality") == 1).select("doc_id"),
        ["doc_id"],
        "left_semi",
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values. Only texts with a duplicate hash need a shuffle for comparison."""
    texts = (
        require_columns(docs, ["text"])
        .select(text_or_empty().alias("text"))
        .withColumn("hash", F.xxhash64("text"))
    )
    dup_hashes = materialize_to_parquet(
        texts.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unique, dups = (
        lookup_join(texts, dup_hashes, ["hash"], how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique.union(dups.distinct())


def _split_words() -> Column:
    return F.array_remove(F.split(text_or_empty(), f"[{_SPACE}]+"), "")


def _hash_ngrams(word: Column, next_word: Column, num_buckets: int) -> list[Column]:
    ngrams = [word], [word, next_word], [F.substring(word, -2, 2)]
    return [F.pmod(F.hash(*parts), num_buckets) for parts in ngrams]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting first to find duplicates and then by position.

    Sorting integers is far cheaper than sorting structs, so each window is first packed into one long, with its hash
    in the high bits and its position in the low bits. Only windows with a duplicate hash are then sorted by text.
    """

    def get_window(pos: Column) -> list[Column]:
        return [words[pos], *(words[pos + offset] for offset in range(1, _WINDOW))]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: key(x).isin(
                    *(key(F.get(ordered, i + offset)) for offset in (-1, 1))
                ),
            )

        return let(F.sort_array(entries), filter_adjacent_matches)

    def pack(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_window(pos)), _POSITION_BITS).bitwiseOR(pos)

    def unpack(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(pos)).alias("window"), pos.alias("place")
        )

    def count_covered(positions: Column) -> Column:
        new_words = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(_WINDOW)),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, count: acc + count)

    packed_windows = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (_WINDOW - 1)), pack
    )
    candidates = F.transform(
        find_duplicates(packed_windows, lambda x: F.shiftright(x, _POSITION_BITS)),
        unpack,
    )
    return let(
        F.sort_array(find_duplicates(candidates, lambda x: x["window"])["place"]),
        count_covered,
    )
