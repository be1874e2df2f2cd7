"""Score whole documents with a recurrent language model trained on the corpus.

Texts are tokenised into ASCII-lowercased words followed by an end token. The network predicts *symbols*: each
frequent word has its own symbol, and the remaining words are hashed into buckets by suffix. Within a symbol, a word's
probability is proportional to its smoothed count in the whole training corpus. This keeps the network size fixed,
while the full vocabulary is stored in a table that grows with the data.
"""

from __future__ import annotations

import copy
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.documents import select_keyed_texts, iter_text_slices
from loanlab.llm.recurrent import MAX_BATCH_SIZE, Adam, RecurrentNetwork
from loanlab.llm.terms import EncodedTerms, count_terms, sum_term_values
from loanlab.workspace import materialize_to_parquet

END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_CHARS = 3
_BLOCK = 64
_MIN_STEPS = 48


@dataclass(frozen=True)
class ModelSettings:
    """Network and training hyperparameters."""

    frequent_words: int = 2048
    ending_groups: int = 1024
    classes: int = 48
    hidden: int = 16
    # Number of time steps for truncated backpropagation.
    window: int = 32
    # Number of training data shards. The per-task networks are averaged after each shard.
    averagings: int = 3
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SymbolVocabulary:
    """Maps tokens to symbols. ``numbers`` holds the symbol ids of ``frequent``, then those of the suffix buckets."""

    frequent: list[str]
    numbers: np.ndarray
    masses: np.ndarray

    def symbols(self, tokens: EncodedTerms) -> np.ndarray:
        """Return the symbol id of each token."""
        suffixes = pc.utf8_slice_codeunits(
            tokens.distinct, -SUFFIX_CHARS
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
        )
        bucket = hashes[suffixes.indices.to_numpy()] % (
            len(self.numbers) - len(self.frequent)
        )
        frequent_idx = (
            pc.index_in(tokens.distinct, value_set=pa.array(self.frequent))
            .fill_null(-1)
            .to_numpy()
        )
        return self.numbers[
            np.where(frequent_idx >= 0, frequent_idx, len(self.frequent) + bucket)
        ][tokens.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`train_language_model`. ``counts`` has the ``occurrences`` of each training ``term``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: SymbolVocabulary
    network: RecurrentNetwork
    window: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under the smoothed unigram model and
        ``score`` under the network. Null or empty text is scored as just the end token. Rows with null or duplicate
        ids are scored normally. Other columns are ignored, and empty input produces an empty result.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.alphabet, self.network, self.window)
        )

        def score_batch(batch: pa.RecordBatch) -> tuple[EncodedTerms, Sequence]:
            vocabulary, network, window = model_bc.value
            tokens = split_tokens(batch["text"])
            symbols = vocabulary.symbols(tokens)
            log_prob_per_count = (
                network.log_probabilities(symbols, window)
                - np.log(vocabulary.masses)[symbols]
            )
            log_rate = np.add.reduceat(
                log_prob_per_count, tokens.offsets[:-1]
            ) / math.log(10)
            return tokens, (batch["doc_id"], np.diff(tokens.offsets), log_rate)

        # Values are relative to an out-of-vocabulary word, which has no match in the join and so contributes zero.
        values = {
            "n_known": F.lit(1),
            "log_gain": F.log10(1 + F.col("occurrences") / SMOOTHING),
        }
        log_counts = F.col("log_gain") + F.col("n_tokens") * math.log10(SMOOTHING)
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        texts = select_keyed_texts(docs).select("doc_id", "text")
        schema = "doc_id long, n_tokens long, log_rate double"
        return sum_term_values(
            texts, self.counts.withColumns(values), list(values), score_batch, schema
        ).select(
            "doc_id",
            "n_tokens",
            F.col("n_known").cast("long"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_rate")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on them for one epoch.

    Each task trains a replica of the network on its partition of a shard using truncated backpropagation, and the
    replicas are averaged, weighted by token count. The counts are exact, but training is stochastic, so the network
    varies slightly with the partitioning. Null text is treated as empty, rows are not deduplicated, and empty input
    produces an untrained model.
    """
    texts = select_keyed_texts(docs)
    counts = materialize_to_parquet(count_terms(texts, split_tokens))
    train_tokens, distinct_tokens = counts.agg(
        F.ifnull(F.sum("occurrences"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = _fit_vocabulary(counts, settings)
    network = RecurrentNetwork(
        vocabulary.masses, settings.hidden, settings.classes, settings.seed
    )
    for shard_idx in range(settings.averagings):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), settings.averagings) == shard_idx
        ).select("text")
        learning_rate = settings.learning_rate * (1 - shard_idx / settings.averagings)
        network.parameters = _train_and_average(
            shard, vocabulary, network, settings.window, learning_rate
        )
    return LanguageModel(
        counts, train_tokens, distinct_tokens, vocabulary, network, settings.window
    )


def split_tokens(texts: pa.Array) -> EncodedTerms:
    """Tokenise each text, appending a space so that the split ends with the empty ``END_TOKEN``."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return EncodedTerms.of(pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)))


def _fit_vocabulary(counts: DataFrame, settings: ModelSettings) -> SymbolVocabulary:
    """Assign symbol ids to the end token, then to frequent words and suffix buckets by descending smoothed count."""
    sort_cols = F.col("term") != END_TOKEN, F.desc("occurrences"), "term"
    frequent_counts = {END_TOKEN: 0} | dict(
        counts.orderBy(*sort_cols).take(settings.frequent_words)
    )
    bucket = F.crc32(F.right("term", F.lit(SUFFIX_CHARS))) % settings.ending_groups
    # Each bucket reserves smoothing mass for one out-of-vocabulary word.
    bucket_masses = np.full(settings.ending_groups, SMOOTHING)
    for bucket_idx, occurrences, num_words in (
        counts.groupBy(bucket).agg(F.sum("occurrences"), F.count("*")).collect()
    ):
        bucket_masses[bucket_idx] += occurrences + SMOOTHING * num_words
    for word, occurrences in frequent_counts.items():
        if occurrences:
            bucket_masses[
                zlib.crc32(word[-SUFFIX_CHARS:].encode()) % len(bucket_masses)
            ] -= (occurrences + SMOOTHING)
    masses = np.append(
        np.array(list(frequent_counts.values())) + SMOOTHING,
        bucket_masses.clip(SMOOTHING),
    )
    ranking = np.append(0, 1 + np.argsort(-masses[1:], kind="stable"))
    return SymbolVocabulary(
        list(frequent_counts), ranking.argsort().astype(np.int32), masses[ranking]
    )


def _train_and_average(
    texts: DataFrame,
    vocabulary: SymbolVocabulary,
    network: RecurrentNetwork,
    window: int,
    learning_rate: float,
) -> np.ndarray:
    model_bc = texts.sparkSession.sparkContext.broadcast((vocabulary, network))
    num_params = len(network.parameters)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary, local_network = copy.deepcopy(model_bc.value)
        optimizer = Adam(local_network.parameters, learning_rate)
        num_tokens = 0
        for batch in iter_text_slices(batches):
            symbols = local_vocabulary.symbols(split_tokens(batch["text"]))
            num_tokens += len(symbols)
            batch_size = min(MAX_BATCH_SIZE, 1 + len(symbols) // (window * _MIN_STEPS))
            for gradient in local_network.gradients(symbols, window, batch_size):
                optimizer.step(gradient)
        if num_tokens:
            starts = np.arange(0, num_params, _BLOCK)
            values = pa.ListArray.from_arrays(
                np.append(starts, num_params), local_network.parameters
            )
            yield pa.record_batch(
                {
                    "start": starts,
                    "tokens": np.full(len(starts), num_tokens),
                    "values": values,
                }
            )

    weighted_means = [
        F.sum(F.get("values", idx) * F.col("tokens")) / F.sum("tokens")
        for idx in range(_BLOCK)
    ]
    partition_params = texts.mapInArrow(
        train_partition, "start long, tokens long, values array<float>"
    )
    blocks = sorted(
        partition_params.groupBy("start").agg(F.array(*weighted_means)).collect()
    )
    if not blocks:
        return network.parameters
    return np.array([values for _, values in blocks], np.float32).ravel()[:num_params]
