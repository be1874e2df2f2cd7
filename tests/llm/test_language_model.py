"""Test the RNN against its mathematical definition, and the language model against token counts and held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanlab.llm import terms
from loanlab.llm.language_model import ModelSettings, split_tokens, train_language_model
from loanlab.llm.recurrent import END_SYMBOL, RecurrentNetwork
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = ModelSettings(
    frequent_words=30, ending_groups=8, classes=5, averagings=2
)


@pytest.fixture
def network() -> RecurrentNetwork:
    rnn = RecurrentNetwork(
        np.arange(9.0, 0, -1), hidden=3, classes=3, seed=0, dtype=np.float64
    )
    rnn.parameters += np.random.default_rng(1).normal(0, 0.5, rnn.parameters.shape)
    return rnn


def test_backpropagation_matches_numerical_gradient(network):
    symbols = np.array([3, 8, 1, END_SYMBOL, 5, 5, 2, 7, 4, 6, 1, END_SYMBOL])
    (gradient,) = network.gradients(symbols, window=len(symbols), lanes=1)
    initial_params = network.parameters

    def compute_loss(delta: np.ndarray) -> float:
        network.parameters = initial_params + delta
        return -network.log_probabilities(symbols, window=4).mean()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(initial_params))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-8)


def test_next_symbol_probabilities_sum_to_one(network):
    log_probs = [
        network.log_probabilities(np.array([3, 8, symbol, END_SYMBOL]), window=2)[2]
        for symbol in range(9)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 9, size), END_SYMBOL)
        for size in [0, 700, *rng.integers(0, 40, 300)]
    ]
    expected = np.concatenate(
        [network.log_probabilities(text, window=1000) for text in texts]
    )
    np.testing.assert_allclose(
        network.log_probabilities(np.concatenate(texts), window=1), expected
    )


@pytest.mark.parametrize(
    "head_terms", [2**19, 5], ids=["all broadcast", "mostly joined"]
)
def test_edge_case_scores_match_token_counts_and_network_output(
    spark, monkeypatch, head_terms
):
    monkeypatch.setattr(terms, "HEAD_TERMS", head_terms)
    train_rows = [*make_edge_case_rows(), (1, "the cat The dog the " + "x" * 100)]
    rows = [*train_rows, (2, "THE unseen Ä ä")]
    model = train_language_model(
        documents(spark, train_rows, clashing=True), SMALL_MODEL_SETTINGS
    )

    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        smoothed_counts = np.array([counts[token] + 0.1 for token in tokenize(text)])
        symbols = model.alphabet.symbols(split_tokens(pa.array([text or ""])))
        probs = (
            np.exp(model.network.log_probabilities(symbols, 32))
            * smoothed_counts
            / model.alphabet.masses[symbols]
        )
        scores = np.log10(smoothed_counts / total).sum(), np.log10(probs).sum()
        return doc_id, len(smoothed_counts), int((smoothed_counts > 1).sum()), *scores

    actual = model.score(documents(spark, rows, clashing=True)).collect()
    expected = [build_expected_row(*row) for row in rows]
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.alphabet.masses.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + SMALL_MODEL_SETTINGS.ending_groups)
    )
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    np.testing.assert_allclose(
        sorted(row[-1] for row in actual),
        sorted(row[-1] for row in expected),
        rtol=1e-5,
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    words = generate_text("cycle", 20).split() * 6
    model = train_language_model(
        documents(spark, ((n, " ".join(words[n % 19 :])) for n in range(400))),
        SMALL_MODEL_SETTINGS,
    )
    held_out = words[19:80]
    rows = enumerate(
        map(" ".join, [held_out, random.Random(0).sample(held_out, len(held_out))])
    )
    ordered, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_trains_and_scores_on_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "anything")])).collect()
    assert (row.n_tokens, row.n_known) == (2, 0) and math.isfinite(row.score)
