"""Linear-chain conditional random field (CRF) with binary tags, vectorized over many sequences.

The score of a tag sequence is the sum of the ``emissions`` of tokens tagged 1 and the
``transitions`` between adjacent tags. Each sequence starts from an implicit previous tag of 0.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from earshot.llm.batches import item_start_mask

# Probabilities saturate to within rounding error at this score, so larger ones only risk overflow.
_MAX_SCORE = 40.0


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute each token's marginal probability of tag 1 with the forward-backward algorithm."""
    forward, backward = _forward_backward(_potentials(emissions, transitions, bounds))
    return _normalize(forward * backward)[1]


def log_loss(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its emission and transition gradients."""
    potentials = _potentials(emissions, transitions, bounds)
    forward, backward = _forward_backward(potentials)
    is_start = item_start_mask(bounds)
    step_weights = (
        np.where(is_start, [[1], [0]], np.roll(forward, 1, axis=1))[:, None]
        * potentials
    )
    pair_marginals = _normalize(step_weights * backward)

    prev_tags = np.roll(tags, 1) & ~is_start
    transition_counts = np.bincount(2 * prev_tags + tags, minlength=4).reshape(2, 2)
    score = (
        emissions[tags].clip(max=_MAX_SCORE).sum()
        + (transition_counts * transitions).sum()
    )
    loss = np.log(step_weights.sum(axis=(0, 1))).sum() - score
    return (
        loss,
        pair_marginals[0, 1] + pair_marginals[1, 1] - tags,
        pair_marginals.sum(axis=2) - transition_counts,
    )


def _potentials(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the potentials, indexed by previous tag, current tag and token.

    Potentials at the start of a sequence do not depend on the previous tag, so all sequences can
    be scanned together without affecting each other.
    """
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(emissions), axis=2)
    potentials[1, :, item_start_mask(bounds)] = np.exp(transitions[0])
    potentials[:, 1] *= np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    return potentials


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    backward = np.ones(potentials.shape[1:])
    backward[:, :-1] = _prefix_scan(potentials.transpose(1, 0, 2)[..., :0:-1])[:, ::-1]
    return _prefix_scan(potentials), backward


def _prefix_scan(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalized tag weights after each step.

    Adjacent matrices are multiplied pairwise and the half-length sequence is scanned recursively.
    This takes linear work and only a logarithmic number of array operations in the text length.
    """
    weights = np.empty(potentials.shape[1:])
    weights[:, :1] = potentials[..., :1].sum(axis=0)
    if potentials.shape[2] > 1:
        left = potentials[..., :-1:2]
        right = potentials[..., 1::2]
        rest = potentials[..., 2::2]
        weights[:, 1::2] = _prefix_scan(
            _normalize(left[:, :1] * right[:1] + left[:, 1:] * right[1:])
        )
        weights[:, 2::2] = weights[0, 1:-1:2] * rest[0] + weights[1, 1:-1:2] * rest[1]
    return _normalize(weights)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=tuple(range(weights.ndim - 1)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    hessian_diag: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS to minimize a convex ``objective`` that returns its value and gradient.

    ``hessian_diag`` is an estimate of the Hessian diagonal. It acts as a preconditioner so that
    rare and frequent features converge at similar rates.
    """
    value, gradient = objective(point)
    history = deque(maxlen=8)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / hessian_diag
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction <= 1e-6 * max(value, 1):
            break
        direction /= max(np.abs(direction).max() / 5, 1)
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
