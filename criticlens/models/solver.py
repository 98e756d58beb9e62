"""Preconditioned L-BFGS solver for L2-regularised linear models on a distributed term matrix.

Spark ML scales every term to unit variance even when the penalty is on the raw coefficients. Rare
terms then make the problem ill-conditioned, and review texts need several hundred passes. This
solver also runs L-BFGS on gradients aggregated by Spark, but preconditions with the Hessian: its
diagonal for most terms, and a dense block for the frequent terms, which are highly correlated. It
converges in a few dozen passes.
"""

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from criticlens.kernels.losses import (
    LogLoss,
    SquaredLoss,
    hessian_sums,
    loss_and_gradient,
)
from criticlens.models.term_matrix import TermMatrix

MAX_ITERATIONS = 1000
# Stop when the total relative decrease in the objective over PATIENCE steps is at most this.
TOLERANCE = 1e-5
PATIENCE = 3
_PRECONDITIONER_TERMS = 1024
_MARGIN = 1e-4
_HISTORY_SIZE = 60
_SUFFICIENT_DECREASE = 1e-4
_EPSILON = 1e-13

_log = logging.getLogger(__name__)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute a dot product without BLAS threads, which would compete with local Spark tasks."""
    return np.einsum("...i,i", a, b)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by recursive block Cholesky factorisation.

    For 100 or more rows, `numpy.linalg.inv` uses a threaded routine that in some OpenBLAS builds
    deadlocks once the process has forked, and PySpark forks to start its JVM.
    """

    def inverse_cholesky(block: np.ndarray) -> np.ndarray:
        if len(block) <= 64:
            return np.linalg.inv(np.linalg.cholesky(block))
        mid = len(block) // 2
        upper = inverse_cholesky(block[:mid, :mid])
        off_diag = block[mid:, :mid] @ upper.T
        lower = inverse_cholesky(block[mid:, mid:] - off_diag @ off_diag.T)
        return np.block(
            [[upper, np.zeros_like(off_diag.T)], [-lower @ off_diag @ upper, lower]]
        )

    inverse_factor = inverse_cholesky(matrix)
    return inverse_factor.T @ inverse_factor


class _Iterate(NamedTuple):
    """A parameter vector (intercept, then coefficients) with its objective value and gradient."""

    parameters: np.ndarray
    objective: float
    gradient: np.ndarray


class _Preconditioner:
    """Approximate inverse Hessian of the centred terms: dense for leading terms, else diagonal."""

    def __init__(self, sums: np.ndarray, n_terms: int, block_size: int, penalty: float):
        total, term_sums, square_sums, cross_products = np.split(
            sums, 1 + n_terms * np.arange(3)
        )
        self.total = max(total.item(), _EPSILON)
        self.means = term_sums / self.total
        # Damp the step: a rare word co-occurs with its two bigrams, so their updates overlap.
        self.diagonal = (
            2 * np.maximum(square_sums - self.means * term_sums, 0) + penalty
        )
        block = np.zeros((block_size, block_size))
        upper_indices = np.triu_indices(block_size)
        block[upper_indices] = block.T[upper_indices] = cross_products
        block -= np.outer(self.means[:block_size], term_sums[:block_size])
        # Diagonal jitter stops rounding errors making the block indefinite under a tiny penalty.
        self.block = _inverse(
            block + np.diag(penalty + _MARGIN * square_sums[:block_size])
        )

    def apply(self, gradient: np.ndarray) -> np.ndarray:
        centred = gradient[1:] - self.means * gradient[0]
        step = centred / self.diagonal
        step[: len(self.block)] = _dot(self.block, centred[: len(self.block)])
        return np.r_[gradient[0] / self.total - _dot(self.means, step), step]


def fit_linear(
    matrix: TermMatrix,
    loss: SquaredLoss | LogLoss,
    penalty: float,
    initial_intercept: float,
) -> tuple[float, np.ndarray]:
    """Minimise the total loss plus `penalty` times half the squared L2 norm of the coefficients.

    Starts from `initial_intercept` and returns the fitted intercept and coefficients.
    """

    def evaluate(params: np.ndarray) -> _Iterate:
        sums = matrix.sum(
            lambda rows, y: loss_and_gradient(rows, y, loss, params), light=True
        )
        l2_gradient = np.r_[0.0, penalty * params[1:]]
        return _Iterate(
            params, sums[0] + _dot(l2_gradient, params) / 2, sums[1:] + l2_gradient
        )

    def build_preconditioner(
        params: np.ndarray, use_dense_block: bool
    ) -> _Preconditioner:
        block_size = min(_PRECONDITIONER_TERMS, matrix.width) if use_dense_block else 0
        sums = matrix.sum(
            lambda rows, y: hessian_sums(rows, y, loss, params, block_size)
        )
        return _Preconditioner(sums, matrix.width, block_size, penalty)

    state = evaluate(np.r_[initial_intercept, np.zeros(matrix.width)])
    history: deque = deque(maxlen=_HISTORY_SIZE)
    losses = deque([state.objective], maxlen=PATIENCE + 1)
    for iteration in range(MAX_ITERATIONS):
        if iteration in (0, loss.settles_after):
            precond = build_preconditioner(
                state.parameters, iteration == loss.settles_after
            )
        updated = _line_search(
            evaluate, state, _lbfgs_direction(state, history, precond)
        )
        if updated is None:
            break
        step = updated.parameters - state.parameters
        grad_diff = updated.gradient - state.gradient
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        state = updated
        losses.append(state.objective)
        if (
            len(losses) > PATIENCE
            and losses[0] - losses[-1] <= TOLERANCE * state.objective
        ):
            break
    else:
        _log.warning(
            "Training stopped at %d iterations without converging.", MAX_ITERATIONS
        )
    _log.info("Objective %.6f after %d iterations.", state.objective, iteration + 1)
    return float(state.parameters[0]), state.parameters[1:]


def _line_search(
    evaluate: Callable[[np.ndarray], _Iterate], start: _Iterate, step: np.ndarray
) -> _Iterate | None:
    """Backtrack until the Armijo condition holds. Return None if no useful decrease is possible."""
    while (slope := _dot(start.gradient, step)) < -_EPSILON * max(start.objective, 1.0):
        candidate = evaluate(start.parameters + step)
        objective_diff = candidate.objective - start.objective
        if objective_diff <= _SUFFICIENT_DECREASE * slope:
            return candidate
        step = step * np.clip(slope / (2 * (slope - objective_diff)), 0.1, 0.5)
    return None


def _lbfgs_direction(
    state: _Iterate, history: deque, precond: _Preconditioner
) -> np.ndarray:
    """Compute the search direction by preconditioned L-BFGS two-loop recursion (Nocedal, 1980)."""
    direction, alphas = -state.gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    direction = precond.apply(direction)
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / _dot(grad_diff, precond.apply(grad_diff))
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step
    return direction
