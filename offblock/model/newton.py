"""Newton's method for logistic regression with a unit L2 penalty and an unpenalized intercept."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000
# The fit converges when a step's predicted decrease is at most this fraction of the objective.
_TOLERANCE = 1e-9
# Relative residual tolerance for the conjugate gradient solve in each Newton step.
_STEP_TOLERANCE = 1e-9


class SparseSymmetricMatrix:
    """A sparse symmetric matrix built from the distinct entries of its upper triangle."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int
    ):
        off_diagonal = rows != columns
        self._rows = np.append(rows, columns[off_diagonal])
        self._columns = np.append(columns, rows[off_diagonal])
        self._values = np.append(values, values[off_diagonal])
        self._diagonal = np.bincount(rows[~off_diagonal], values[~off_diagonal], size)

    def diagonal(self) -> np.ndarray:
        return self._diagonal

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * vector[self._columns], len(vector)
        )


class LossDerivatives(NamedTuple):
    """The total log loss, gradient and Hessian evaluated at a weight vector."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray | SparseSymmetricMatrix


class FitResult(NamedTuple):
    """Optimizer result. The last weight is the intercept; an iteration is one pass over the data."""

    weights: np.ndarray
    iterations: int
    converged: bool


def compute_loss_terms(
    log_odds: np.ndarray, num_flights: np.ndarray, num_delayed: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total binomial log loss and each row's first and second derivatives."""
    softplus = np.logaddexp(0.0, log_odds)
    probability = np.exp(log_odds - softplus)
    loss = float(np.sum(num_flights * softplus - num_delayed * log_odds))
    return (
        loss,
        num_flights * probability - num_delayed,
        num_flights * probability * (1.0 - probability),
    )


def base_rate_weights(size: int, num_flights: float, num_delayed: float) -> np.ndarray:
    """Return intercept-only initial weights that predict the overall delay rate for every flight."""
    return np.append(
        np.zeros(size - 1), np.log(num_delayed / (num_flights - num_delayed))
    )


def minimize(
    loss_fn: Callable[[np.ndarray], LossDerivatives],
    initial_weights: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
    warm_start: np.ndarray | None = None,
) -> FitResult:
    """Minimize the loss plus an L2 penalty (half the squared weights), backtracking on overshoot.

    If given, ``warm_start`` is tried first, falling back to ``initial_weights`` on the first
    overshoot. Weights fitted on other data can be confidently wrong, in a saturated region where
    the loss has no curvature to guide the Newton step.
    """
    penalty = np.append(np.ones(len(initial_weights) - 1), 0.0)
    is_warm_start = warm_start is not None
    best_weights = warm_start if is_warm_start else initial_weights
    best_objective = np.inf
    step = np.zeros_like(initial_weights)
    descent_rate = 0.0
    for iteration in range(1, max_iterations + 1):
        weights = best_weights - step
        loss, gradient, hessian = loss_fn(weights)
        objective = loss + penalty @ weights**2 / 2
        gradient = gradient + penalty * weights
        if objective > best_objective:
            if is_warm_start:
                best_weights = initial_weights
                best_objective = np.inf
                step = np.zeros_like(initial_weights)
                is_warm_start = False
            else:
                factor = _backtracking_factor(
                    objective - best_objective, descent_rate, -gradient @ step
                )
                step = step * factor
                descent_rate = descent_rate * factor
            continue
        best_weights, best_objective = weights, objective
        step = _solve_conjugate_gradient(hessian, penalty, gradient)
        descent_rate = gradient @ step
        if descent_rate / 2 <= _TOLERANCE * objective:
            return FitResult(best_weights - step, iteration, True)
    return FitResult(best_weights, max_iterations, False)


def _backtracking_factor(
    increase: float, descent_rate: float, ascent_rate: float
) -> float:
    """Return the fraction of the step at which its endpoint tangents intersect, capped at 0.5."""
    return (
        min((ascent_rate - increase) / (ascent_rate + descent_rate), 0.5)
        if ascent_rate > increase
        else 0.5
    )


def _solve_conjugate_gradient(
    hessian: np.ndarray | SparseSymmetricMatrix, penalty: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(hessian + diag(penalty)) @ x = rhs`` by Jacobi-preconditioned conjugate gradient."""
    diagonal = hessian.diagonal() + penalty
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    # Exact arithmetic needs at most one iteration per unknown; rounding errors can add a few.
    for _ in range(10 * len(rhs)):
        if sq_norm <= _STEP_TOLERANCE**2 * initial_sq_norm:
            break
        product = hessian @ direction + penalty * direction
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution
