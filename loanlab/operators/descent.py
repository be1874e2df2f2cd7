"""Optimize a linear model's weights from its loss and gradient using limited-memory BFGS (L-BFGS).

Line searches and stopping criteria match MLlib's estimators, because a fit that stops at a tolerance or an iteration
limit depends on the optimization path.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_STEPS_KEPT, _LOSSES_KEPT = 10, 20
# Constants for the Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9
_SHORTEST_STEP = 1e-10


class LossPoint(NamedTuple):
    """The ``loss`` and its gradient (``slope``) evaluated at ``weights``."""

    weights: np.ndarray
    loss: float
    slope: np.ndarray


Objective = Callable[[np.ndarray], LossPoint]
LineSearch = Callable[[Objective, LossPoint, np.ndarray, bool], LossPoint | None]


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def minimize(
    measure: Objective,
    initial_weights: np.ndarray,
    line_search: LineSearch,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Return the weights after at most ``max_iter`` iterations. A failed step is retried once with steepest descent."""
    current, iteration = measure(initial_weights), 0
    history = deque(maxlen=_STEPS_KEPT)
    losses = deque([math.inf], maxlen=_LOSSES_KEPT)
    while iteration < max_iter and max(losses) - current.loss > tolerance:
        if np.linalg.norm(current.slope) <= max(tolerance, 1e-8):
            break
        direction = _compute_search_direction(current.slope, history)
        candidate = (
            None
            if direction is None
            else line_search(measure, current, direction, iteration == 0)
        )
        if candidate is not None:
            history.append(
                (candidate.weights - current.weights, candidate.slope - current.slope)
            )
            losses.append(candidate.loss)
            current, iteration = candidate, iteration + 1
        elif history:
            history.clear()
        else:
            break
    return current.weights


def smooth_step(
    measure: Objective, here: LossPoint, direction: np.ndarray, is_first: bool
) -> LossPoint | None:
    """Run a strong Wolfe line search on a smooth loss: bracket the minimum, then zoom in by cubic interpolation."""
    slope = here.slope @ direction
    step_size = 1 / np.linalg.norm(direction) if is_first else 1.0
    best = _LineSearchTrial(0.0, here.loss, slope)
    bracket_end = None
    attempts_left = 10
    while attempts_left:
        candidate = measure(here.weights + step_size * direction)
        trial = _LineSearchTrial(step_size, candidate.loss, candidate.slope @ direction)
        was_unbracketed = bracket_end is None
        if (
            not trial.loss <= here.loss + _LEAST_GAIN * step_size * slope
            or trial.loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _MOST_SLOPE * abs(slope):
            return candidate
        elif (
            trial.slope * (1 if was_unbracketed else bracket_end.length - best.length)
            >= 0
        ):
            best, bracket_end = trial, best
        else:
            best = trial
        attempts_left = 10 if was_unbracketed and bracket_end else attempts_left - 1
        step_size = (
            _find_cubic_minimizer(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_size
        )
    return None


def kinked_step(
    measure: Objective, here: LossPoint, direction: np.ndarray, is_first: bool
) -> LossPoint | None:
    """Run an orthant-wise (OWL-QN) backtracking line search on a non-smooth loss.

    Each weight moves only against its gradient and is clipped at zero instead of changing sign.
    """
    direction = np.where(direction * here.slope < 0, direction, 0.0)
    slope = here.slope @ direction
    orthant = np.sign(np.where(here.weights != 0, here.weights, -here.slope))
    shrink_factor = 0.1 if is_first else 0.5
    step_size = shrink_factor * (0.5 / np.linalg.norm(here.slope) if is_first else 1.0)
    for _ in range(19):
        weights = here.weights + step_size * direction
        candidate = measure(np.where(np.sign(weights) == orthant, weights, 0.0))
        candidate_slope = candidate.slope @ direction
        if (
            candidate.loss > here.loss + _LEAST_GAIN * step_size * slope
            or candidate_slope > -_MOST_SLOPE * slope
        ):
            step_size *= shrink_factor
        elif candidate_slope < _MOST_SLOPE * slope:
            step_size *= 2.1
        else:
            break
        if not _SHORTEST_STEP <= step_size <= 1 / _SHORTEST_STEP:
            return None
    return candidate


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray | None:
    """Return the L-BFGS direction by two-loop recursion, or None if any stored update has non-positive curvature."""
    if not all(step @ grad_delta > 0 for step, grad_delta in history):
        return None
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _find_cubic_minimizer(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step size that minimizes the cubic interpolant of two trials, clamped away from the endpoints."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0.0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * min(max(fraction, 0.1), 0.9)
