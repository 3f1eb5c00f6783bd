"""Multinomial logistic regression on a small sample with sparse binary features."""

from collections import deque
from collections.abc import Callable

import numpy as np

# L2 regularization strength, relative to the summed log loss.
L2_PENALTY = 0.1
# The fit has converged when no gradient component (per feature and class, in units of examples) exceeds this.
TOLERANCE = 0.02
LBFGS_HISTORY_SIZE = 20


def fit_softmax(
    features: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a softmax regression and return coefficients of shape (classes, features).

    ``features`` and ``offsets`` hold the feature patterns in CSR layout; each pattern needs at least one feature.
    ``counts`` has shape (classes, patterns).
    """
    pattern_totals, lengths, features = (
        counts.sum(axis=0),
        np.diff(offsets),
        features.astype(np.int64),
    )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(features, np.repeat(values, lengths))

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.array(
            [
                np.add.reduceat(class_coefs[features], offsets[:-1])
                for class_coefs in coefficients
            ]
        )
        log_probs = logits - np.logaddexp.reduce(logits)
        gradient = (
            np.array(
                [*map(sum_by_feature, pattern_totals * np.exp(log_probs) - counts)]
            )
            + L2_PENALTY * coefficients
        )
        return (
            L2_PENALTY / 2 * (coefficients**2).sum() - (counts * log_probs).sum(),
            gradient,
        )

    # Diagonal preconditioner: the loss has higher curvature along frequent features, so they take smaller steps.
    scales = 1 / np.sqrt(sum_by_feature(pattern_totals) + 1)
    return _minimize_lbfgs(
        loss_and_gradient, np.zeros((len(counts), len(scales))), scales
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    scales: np.ndarray,
):
    """Minimize with L-BFGS (Nocedal, 1980) and backtracking line search. Converges on any strongly convex function."""
    value, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while np.abs(gradient).max() > TOLERANCE:
        step = _lbfgs_direction(gradient, history, scales)
        while (trial := objective(point + step))[0] > value + 1e-4 * (
            gradient * step
        ).sum():
            step /= 2
        if not trial[0] < value:
            raise ArithmeticError("the regression stalled before it converged")
        gradient_delta = trial[1] - gradient
        history.append((step, gradient_delta, (step * gradient_delta).sum()))
        point, (value, gradient) = point + step, trial
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append((step * direction).sum() / curvature)
        direction -= alphas[-1] * gradient_delta
    direction *= scales
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (scales * gradient_delta**2).sum()
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - (gradient_delta * direction).sum() / curvature
        ) * step
    return direction
