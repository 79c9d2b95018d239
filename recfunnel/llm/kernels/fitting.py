"""Optimization routines for fitting small models to a sample of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int,
) -> np.ndarray:
    """Minimize a convex ``objective`` with L-BFGS, starting from zero. ``objective`` returns (value, gradient)."""
    params = np.zeros(num_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(steps):
        direction = _descent_direction(gradient, history)
        if not (slope := gradient @ direction) < -1e-9:
            break
        for step_size in 0.5 ** np.arange(40):
            next_value, next_gradient = objective(params + step_size * direction)
            if next_value <= value + 1e-4 * step_size * slope:
                break
        param_delta = step_size * direction
        grad_delta = next_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params = params + param_delta
        value = next_value
        gradient = next_gradient
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 200
) -> np.ndarray:
    """Fit a logistic regression with an L2 ``penalty`` and return its weights. Add a constant feature for an intercept."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        value = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * weights @ weights
        )
        return value, (sigmoid(logits) - labels) @ features + penalty * weights

    return minimize(loss, features.shape[1], steps)
