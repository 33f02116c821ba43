"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

With binary labels, a sequence's score reduces to a weighted sum of the features at every position labelled 1, plus a
transition weight for every pair of equal adjacent labels. The transition weight is the last weight. Sequences are
concatenated in one array, and messages are log odds, passed along all sequences at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from feedfold.llm.arrays import lengths_to_offsets


def marginals(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position, given its entire sequence."""
    emissions = features @ weights[:-1]
    return _sigmoid(emissions + sum(_forward_backward(emissions, weights[-1], lengths)))


def loss_and_gradient(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood of the labels, and its gradient."""
    emissions = features @ weights[:-1]
    transition = weights[-1]
    forward, backward = _forward_backward(emissions, transition, lengths)
    last_idx = np.cumsum(lengths)[lengths > 0] - 1
    pair_idx = np.delete(np.arange(len(labels)), last_idx)
    left = (emissions + forward)[pair_idx]
    right = (emissions + backward)[pair_idx + 1]

    log_partition = (
        np.logaddexp(transition, left).sum()
        + np.logaddexp(0, (emissions + forward)[last_idx]).sum()
    )
    agreements = np.count_nonzero(labels[pair_idx] == labels[pair_idx + 1])
    expected_agreements = _sigmoid(
        transition + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    feature_gradient = (_sigmoid(emissions + forward + backward) - labels) @ features
    loss = log_partition - emissions @ labels - transition * agreements
    return loss, np.append(feature_gradient, expected_agreements - agreements)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float,
    steps: int,
) -> np.ndarray:
    """Fit the weights by maximum likelihood with L2 regularization."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(weights, features, labels, lengths)
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    # Features of adjacent positions are strongly correlated. Their covariance is a good initial Hessian estimate.
    hessian = np.pad(features.T @ features, (0, 1)) + l2_penalty * np.eye(
        features.shape[1] + 1
    )
    hessian[-1, -1] += len(labels)
    return _minimise_lbfgs(objective, np.linalg.inv(hessian), steps)


def _forward_backward(
    emissions: np.ndarray, transition: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages into each position, as log odds."""
    offsets = lengths_to_offsets(lengths)
    messages = (np.zeros(len(emissions)), np.zeros(len(emissions)))
    for message, positions, direction in zip(
        messages, (offsets[:-1], offsets[1:] - 1), (1, -1)
    ):
        remaining = lengths - 1
        while len(positions := positions[remaining > 0]):
            log_odds = emissions[positions] + message[positions]
            positions = positions + direction
            remaining = remaining[remaining > 0] - 1
            message[positions] = np.logaddexp(0, log_odds + transition) - np.logaddexp(
                transition, log_odds
            )
    return messages


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inv_hessian: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex function from zero by L-BFGS with backtracking, given an initial inverse Hessian estimate."""
    x = np.zeros(len(inv_hessian))
    history = deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        direction = inv_hessian @ direction
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ inv_hessian @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        if -(gradient @ direction) < 1e-6 * (1 + loss):
            break
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5
