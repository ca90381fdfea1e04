"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

The score of a label sequence is the sum of the *emissions* of its positive tokens, plus a *coupling* term
for each adjacent positive pair. Any binary transition matrix can be reduced to this form. Sequences are
concatenated into one array, and the ``has_previous`` mask is false at the first token of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Emissions are clipped to this magnitude, at which a probability is 0 or 1 to thirteen digits.
_MAX_EMISSION = 30.0


class Posterior(NamedTuple):
    """Per-token positive probabilities, expected number of adjacent positive pairs, and log partition function."""

    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, has_previous: np.ndarray, coupling: float
) -> Posterior:
    """Compute exact marginals. Each message is stored as the ratio of its positive to negative label values."""
    odds = np.exp(emissions.clip(-_MAX_EMISSION, _MAX_EMISSION), dtype=np.float64)
    prev_transition = np.where(has_previous, np.exp(coupling), 1.0)
    next_transition = np.roll(prev_transition, -1)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * prev_transition, odds, ones)
    backward = _solve_recurrence((odds * next_transition)[::-1], odds[::-1], ones)[::-1]

    posterior_odds = forward * backward / odds
    left, right = forward[:-1], backward[1:]
    pair_weights = left * right * prev_transition[1:]
    expected_pairs = (pair_weights / (1 + left + right + pair_weights)).sum(
        where=has_previous[1:]
    )
    return Posterior(
        posterior_odds / (1 + posterior_odds),
        float(expected_pairs),
        float(np.log1p(forward).sum()),
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a convex ``objective`` returning ``(value, gradient)``, using L-BFGS with backtracking line search."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        slope = gradient @ direction
        if slope > -1e-9 * max(abs(value), 1):
            break
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * slope:
                break
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` for all ``t``, with initial state 0.

    Two consecutive steps compose into one of the same form. Solving for every second value halves the
    problem, so the number of array operations is logarithmic in the sequence length.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
