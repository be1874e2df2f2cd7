"""A gated recurrent unit (GRU) network (Cho et al., 2014) over integer symbol ids, with a class-factored softmax.

Texts are concatenated into one array, each terminated by ``END_SYMBOL``. The hidden state resets to zero after every
``END_SYMBOL`` and carries over between windows of time steps; gradients stop at window boundaries (truncated BPTT).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END_SYMBOL = 0
# Sequences processed in parallel. Scoring uses larger batches because, unlike training, it loses no optimizer steps.
MAX_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 1024

# Rows per softmax block, sized so that the logits fit in the CPU cache.
_SOFTMAX_ROWS = 1024
# Bounds on the contributions of the hidden state and the bias to a base-2 logit. They ensure that the exponentials
# neither overflow nor all underflow, so the softmax does not need to subtract the maximum logit.
_STATE_BITS, _BIAS_BITS = 64, 48


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each output matrix is its bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class RecurrentNetwork:
    """GRU language model with P(symbol | history) = P(class | state) * P(symbol | class, state).

    ``freqs`` holds the symbol frequencies, which must be positive. Classes are contiguous symbol ranges with equal
    sums of square-root frequency. The untrained network predicts the unigram distribution.
    """

    def __init__(
        self,
        freqs: np.ndarray,
        hidden: int,
        classes: int,
        seed: int,
        dtype: type = np.float32,
    ) -> None:
        sqrt_freqs = np.sqrt(freqs)
        bins = ((sqrt_freqs.cumsum() - sqrt_freqs) * classes / sqrt_freqs.sum()).astype(
            int
        )
        _, starts, class_of = np.unique(bins, return_index=True, return_inverse=True)
        self.hidden = hidden
        self.class_of = class_of.astype(np.int16)
        self.class_bounds = [*starts.tolist(), len(freqs)]
        self.shapes = (
            (3, len(freqs), hidden),
            (3, hidden, hidden),
            (len(starts), hidden + 1),
            (len(freqs), hidden + 1),
        )
        self.parameters = np.zeros(sum(map(np.prod, self.shapes)), dtype)

        weights = self._views(self.parameters)
        rng = np.random.default_rng(seed)
        weights.inputs[:] = rng.normal(0, 0.1, weights.inputs.shape)
        weights.recurrent[:] = rng.normal(0, 0.1, weights.recurrent.shape)
        # Initialize the update gate biases to range from short-term to long-term memory.
        weights.inputs[0] += np.linspace(-0.5, 1.5, hidden)
        class_freqs = np.add.reduceat(freqs, starts)
        weights.classes[:, -1] = np.log2(class_freqs / freqs.sum())
        weights.symbols[:, -1] = np.log2(freqs / class_freqs[class_of])

    def log_probabilities(self, symbols: np.ndarray, window: int) -> np.ndarray:
        """Return the natural log probability of each symbol, given all preceding symbols in its text."""
        weights = self._views(self.parameters)
        log_probs = np.empty(len(symbols))
        text_bounds = np.append(0, np.flatnonzero(symbols == END_SYMBOL) + 1)
        seq_bounds = np.unique(
            text_bounds[
                text_bounds.searchsorted(
                    np.linspace(0, len(symbols), _SCORING_BATCH_SIZE)
                )
            ]
        )
        state = self._zeros(len(seq_bounds) - 1, self.hidden)
        for pos, mask in _iter_batch_windows(seq_bounds, window, widen=True):
            states = self._recur(weights, symbols[pos - 1], state[: pos.shape[1]])
            indices = self._by_class(symbols[pos], mask)
            target_pos = pos.take(indices)
            log_probs[target_pos] = np.log(
                self._predict(weights, states, indices, symbols[target_pos], None)[0]
            )
            state = states[-1]
        return log_probs

    def gradients(
        self, symbols: np.ndarray, window: int, lanes: int
    ) -> Iterator[np.ndarray]:
        """Yield the gradient of the mean loss for each window, computed lazily with the current parameters."""
        weights = self._views(self.parameters)
        state = self._zeros(lanes, self.hidden)
        limits = np.append(
            np.full(self.hidden, _STATE_BITS / self.hidden), _BIAS_BITS
        ).astype(state.dtype)
        for pos, mask in _iter_batch_windows(
            np.linspace(0, len(symbols), lanes + 1).astype(int), window
        ):
            gradient = np.zeros_like(self.parameters)
            tape = []
            inputs = symbols[pos - 1]
            targets = symbols[pos]
            grads = self._views(gradient)
            indices = self._by_class(targets, mask)
            states = self._recur(weights, inputs, state[: pos.shape[1]], tape)
            _, d_states = self._predict(
                weights, states, indices, targets.take(indices), grads
            )
            inverse_indices = np.full(pos.shape, len(indices))
            inverse_indices.put(indices, np.arange(len(indices)))
            self._backpropagate(
                weights, inputs, tape, d_states.take(inverse_indices, axis=0), grads
            )
            state = states[-1]
            gradient /= window * lanes
            yield gradient
            for out_weights in (weights.classes, weights.symbols):
                np.clip(out_weights, -limits, limits, out=out_weights)

    def _recur(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return all hidden states. ``tape`` records activations for backpropagation."""
        input_proj = weights.inputs.take(inputs, axis=1)
        reset_mask = inputs == END_SYMBOL
        states = np.empty_like(input_proj[0])
        for step, needs_reset in enumerate(reset_mask.any(axis=1).tolist()):
            prev_state = state
            if needs_reset:
                prev_state = state.copy()
                prev_state[reset_mask[step]] = 0
            hidden_proj = prev_state @ weights.recurrent
            gates = hidden_proj[:2]
            gates += input_proj[:2, step]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset_term = gates[1] * hidden_proj[2]
            candidate = np.tanh(reset_term + input_proj[2, step])
            update_term = gates[0] * (prev_state - candidate)
            state = np.add(candidate, update_term, out=states[step])
            if tape is not None:
                tape.append((prev_state, gates, reset_term, candidate, update_term))
        return states

    def _backpropagate(
        self,
        weights: Weights,
        inputs: np.ndarray,
        tape: list,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_state = np.zeros_like(d_states[0])
        recurrent_t = weights.recurrent.transpose(0, 2, 1).copy()
        reset_mask = inputs == END_SYMBOL
        for step, (prev_state, gates, reset_term, candidate, update_term) in reversed(
            list(enumerate(tape))
        ):
            d_state += d_states[step]
            d_prev_state = d_state * gates[0]
            d_hidden_proj = d_input_proj[:, step]
            d_candidate = (d_state - d_prev_state) * (1 - candidate * candidate)
            np.multiply(d_state, update_term, out=d_hidden_proj[0])
            np.multiply(d_candidate, reset_term, out=d_hidden_proj[1])
            np.multiply(d_candidate, gates[1], out=d_hidden_proj[2])
            d_hidden_proj[:2] *= 2 - 2 * gates
            grads.recurrent[:] += prev_state.T @ d_hidden_proj
            d_state = d_prev_state + (d_hidden_proj @ recurrent_t).sum(axis=0)
            d_state[reset_mask[step]] = 0
            # The input projection of the candidate state bypasses the reset gate.
            d_input_proj[2, step] = d_candidate
        indices = (inputs.reshape(-1, 1) * self.hidden + np.arange(self.hidden)).ravel()
        for d_embedding, d_gate in zip(grads.inputs, d_input_proj, strict=True):
            np.add.at(d_embedding.reshape(-1), indices, d_gate.ravel())

    def _by_class(self, targets: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the flat indices of a window's non-padding positions, sorted by target class."""
        indices = np.flatnonzero(mask)
        return indices[self.class_of[targets.take(indices)].argsort(kind="stable")]

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        indices: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target probability at each of ``indices``, which must be sorted by target class.

        If ``grads`` is given, accumulate into it and also return the hidden state gradients, plus a final zero row.
        """
        classes = self.class_of[targets]
        features = np.ones((len(indices), self.hidden + 1), states.dtype)
        features[:, :-1] = states.reshape(-1, self.hidden).take(indices, axis=0)
        probs = np.ones(len(indices))
        d_states = self._zeros(len(indices) + 1 if grads else 0, self.hidden)

        def softmax(
            weight_name: str,
            low: int,
            high: int,
            start: int,
            stop: int,
            labels: np.ndarray,
        ) -> None:
            out_weights = getattr(weights, weight_name)[low:high]
            ones = np.ones(high - low, states.dtype)
            for block_start in range(start, stop, _SOFTMAX_ROWS):
                rows = slice(block_start, min(block_start + _SOFTMAX_ROWS, stop))
                scores = out_weights @ features[rows].T
                totals = ones @ np.exp2(scores, out=scores)
                label_indices = labels[rows] - low, np.arange(len(totals))
                label_probs = scores[label_indices] / totals
                probs[rows] *= label_probs
                if grads:
                    d_logits = np.multiply(scores, math.log(2) / totals, out=scores)
                    d_logits[label_indices] = (label_probs - 1) * math.log(2)
                    getattr(grads, weight_name)[low:high] += d_logits @ features[rows]
                    d_states[rows] += d_logits.T @ out_weights[:, :-1]

        softmax("classes", 0, len(weights.classes), 0, len(indices), classes)
        row_bounds = classes.searchsorted(np.arange(len(self.class_bounds))).tolist()
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds), pairwise(row_bounds), strict=True
        ):
            if high - low > 1:
                softmax("symbols", low, high, start, stop, targets)
        return probs, d_states

    def _views(self, flat: np.ndarray) -> Weights:
        parts = np.split(
            flat, np.cumsum([np.prod(shape) for shape in self.shapes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self.shapes))

    def _zeros(self, *shape: int) -> np.ndarray:
        return np.zeros(shape, self.parameters.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that clips the gradient norm to 1 and updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters
        self.learning_rate = learning_rate
        self.steps = 0
        self.total = np.zeros_like(parameters)
        self.squares = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Perform one optimization step, overwriting ``gradient`` as a scratch buffer."""
        self.steps += 1
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        # A small epsilon keeps the moments of unused symbols from decaying into subnormal floats, which are slow.
        gradient += 1e-15
        self.total *= 0.9
        self.total += gradient
        self.squares *= 0.99
        self.squares += np.square(gradient, out=gradient)
        bias_correction1 = (1 - 0.9**self.steps) / 0.1
        bias_correction2 = (1 - 0.99**self.steps) / 0.01
        update = np.sqrt(self.squares, out=gradient)
        update += 1e-6 * bias_correction2**0.5
        np.divide(self.total, update, out=update)
        update *= self.learning_rate * bias_correction2**0.5 / bias_correction1
        self.parameters -= update


def _iter_batch_windows(
    seq_bounds: np.ndarray, window: int, widen: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's positions in the symbol array, shaped (step, sequence), and a mask that is false for padding.

    Sequences are sorted longest first and dropped once exhausted. With ``widen``, windows grow as the batch shrinks.
    """
    order = np.argsort(-np.diff(seq_bounds), kind="stable")
    starts = seq_bounds[order]
    lengths = np.diff(seq_bounds)[order]
    offset = 0
    while n_active := np.count_nonzero(lengths > offset):
        steps = np.arange(
            offset,
            min(
                offset + window * (_SCORING_BATCH_SIZE // n_active if widen else 1),
                lengths[0],
            ),
        )[:, None]
        mask = steps < lengths[:n_active]
        yield np.where(mask, starts[:n_active] + steps, 0), mask
        offset += len(steps)
