"""Limited-memory BFGS (L-BFGS) for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, start: np.ndarray, max_iterations: int = 60
) -> np.ndarray:
    """Find an approximate minimizer of a smooth ``objective`` that returns (value, gradient)."""
    point, history = start, deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if value - new_value <= 1e-6 * max(1.0, abs(value)):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
