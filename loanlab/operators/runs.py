"""Run-length encoded row blocks, and per-block loss and gradient computation for linear models.

This is the only code that workers run during a fit. It is kept separate from MLlib, which is slow to import.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Small enough for a block to be aggregated within the CPU cache.
_BLOCK_ROWS = 32_000


class RunLengthBlock(NamedTuple):
    """Rows from one partition with the same label (``sign``, -1 or 1), encoded as runs of ``lengths`` rows.

    ``run_slots`` and ``run_values`` have shape (shared features, runs). ``row_values`` has shape
    (``len(row_slots)``, rows).
    """

    sign: int
    lengths: np.ndarray
    run_slots: np.ndarray
    run_values: np.ndarray
    row_slots: list[int]
    row_values: np.ndarray
    weights: np.ndarray

    def cut(self) -> Iterator[RunLengthBlock]:
        """Split this block into blocks of at most ``_BLOCK_ROWS`` rows."""
        for start in range(0, len(self.weights), _BLOCK_ROWS):
            yield self.take(
                np.arange(start, min(start + _BLOCK_ROWS, len(self.weights)))
            )

    def take(self, indices: np.ndarray) -> RunLengthBlock:
        """Return the rows at ``indices``, which must be in ascending order."""
        lengths = np.diff(np.searchsorted(indices, np.cumsum(self.lengths)), prepend=0)
        nonempty_runs = np.flatnonzero(lengths)
        run_fields = (
            lengths[nonempty_runs],
            self.run_slots.take(nonempty_runs, axis=1),
            self.run_values.take(nonempty_runs, axis=1),
        )
        return RunLengthBlock(
            self.sign,
            *run_fields,
            self.row_slots,
            self.row_values.take(indices, axis=1),
            self.weights.take(indices),
        )

    def margins(self, line: np.ndarray) -> np.ndarray:
        """Return each row's label-signed margin. ``line`` holds the slot coefficients followed by the intercept."""
        signed_coefs = self.sign * line
        margins = np.repeat(
            (signed_coefs.take(self.run_slots) * self.run_values).sum(axis=0)
            + signed_coefs[-1],
            self.lengths,
        )
        margins += signed_coefs[self.row_slots] @ self.row_values
        return margins


# Maps (label-signed margins, sample weights) to (total loss, negative derivative with respect to each margin).
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def compute_loss_and_gradient(
    loss_fn: LossFunction, line: np.ndarray, runs: RunLengthBlock
) -> np.ndarray:
    """Return the block's loss followed by its gradient with respect to the coefficients and the intercept."""
    total_loss, neg_grads = loss_fn(runs.margins(line), runs.weights)
    run_neg_grads = np.add.reduceat(neg_grads, np.cumsum(runs.lengths) - runs.lengths)
    grad_sums = np.bincount(
        runs.run_slots.ravel(), (runs.run_values * run_neg_grads).ravel(), len(line)
    ).astype(float)
    grad_sums[runs.row_slots] = [values @ neg_grads for values in runs.row_values]
    grad_sums[-1] = run_neg_grads.sum()
    return np.append(total_loss, -runs.sign * grad_sums)


def divide_at_hinge(
    anchor: np.ndarray,
    reach: float,
    means: np.ndarray,
    n_numbers: int,
    runs: RunLengthBlock,
) -> tuple[np.ndarray, RunLengthBlock]:
    """Split rows by whether they can cross the hinge while the coefficients stay within ``reach`` of ``anchor``.

    Return the loss and gradient of the rows that cannot, and a block of the remaining rows. A margin's change is
    bounded by the norm of the change in centred coefficients times the norm of the centred row with a 1 appended.
    """
    unset_sq_terms = np.where(np.arange(len(means)) < n_numbers, 0.0, means**2)
    run_sq_terms = (
        (runs.run_values - means[runs.run_slots]) ** 2 - unset_sq_terms[runs.run_slots]
    ).sum(axis=0)
    row_sq_terms = ((runs.row_values - means[runs.row_slots, None]) ** 2).sum(axis=0)
    squared_norms = (
        np.repeat(1 + unset_sq_terms.sum() + run_sq_terms, runs.lengths) + row_sq_terms
    )
    is_far = (runs.margins(anchor) - 1) ** 2 > reach**2 * squared_norms
    far_loss_grad = compute_loss_and_gradient(
        hinge_loss, anchor, runs._replace(weights=runs.weights * is_far)
    )
    return far_loss_grad, runs.take(np.flatnonzero(~is_far))


def hinge_sums_near(
    anchor: np.ndarray, line: np.ndarray, divided: tuple[np.ndarray, RunLengthBlock]
) -> np.ndarray:
    """Return a full block's hinge loss and gradient from the output of :func:`divide_at_hinge`.

    ``line`` must be within that call's ``reach`` of ``anchor``.
    """
    far_loss_grad, near_block = divided
    loss_grad = far_loss_grad + compute_loss_and_gradient(hinge_loss, line, near_block)
    loss_grad[0] += far_loss_grad[1:] @ (line - anchor)
    return loss_grad


def log_loss(margins: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its negative derivative per row."""
    weights = weights.astype(float)
    losses = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0.0)
    with np.errstate(over="ignore"):
        return weights @ losses, weights / (1 + np.exp(margins))


def hinge_loss(margins: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the weighted SVM hinge loss and its negative derivative per row."""
    neg_grads = (weights * (margins < 1)).astype(float)
    return neg_grads.sum() - neg_grads @ margins, neg_grads
