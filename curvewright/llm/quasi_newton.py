"""Minimise a strictly convex function in few evaluations, for objectives that run a Spark job.

Uses limited-memory BFGS (L-BFGS; Liu and Nocedal, 1989) with a backtracking line search.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 10

# Armijo condition: required fraction of the predicted decrease, and the limit on step halvings.
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKS = 30

# Maps a point to the objective's value and gradient at that point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, initial_point: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from ``initial_point`` until the relative decrease is within ``tolerance``."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_steps if gradient.any() else 0):
        step = -_newton_step(gradient, history)
        for _ in range(MAX_BACKTRACKS):
            next_value, next_gradient = objective(point + step)
            if next_value <= value + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        history.append((step, next_gradient - gradient))
        decrease = value - next_value
        point = point + step
        value = next_value
        gradient = next_gradient
        if decrease <= tolerance * abs(value):
            break
    return point


def _newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
