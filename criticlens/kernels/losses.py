"""Loss functions for the linear models, and their derivatives over a block of rows."""

from typing import NamedTuple

import numpy as np

from criticlens.kernels.sparse import SparseRows


class SquaredLoss(NamedTuple):
    """Half the squared error."""

    # Number of training iterations after which the Hessian is nearly constant.
    settles_after = 0

    def at(self, margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the per-row loss and its first and second derivatives w.r.t. the margin."""
        errors = margins - targets
        return errors**2 / 2, errors, np.ones_like(errors)


class LogLoss(NamedTuple):
    """Class-weighted logistic loss for binary (0/1) targets."""

    negative_weight: float = 1.0
    positive_weight: float = 1.0
    settles_after = 8

    def at(self, margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the per-row loss and its first and second derivatives w.r.t. the margin."""
        weights = np.where(targets > 0, self.positive_weight, self.negative_weight)
        probs = (1 + np.tanh(margins / 2)) / 2
        losses = np.logaddexp(0, margins) - targets * margins
        return (
            weights * losses,
            weights * (probs - targets),
            weights * probs * (1 - probs),
        )


def loss_and_gradient(
    features: SparseRows,
    targets: np.ndarray,
    loss: SquaredLoss | LogLoss,
    parameters: np.ndarray,
) -> np.ndarray:
    """Return a block's total loss followed by its gradient. Parameter 0 is the intercept."""
    losses, margin_grads, _ = loss.at(
        parameters[0] + features.dot(parameters[1:]), targets
    )
    return np.r_[
        losses.sum(), margin_grads.sum(), features.transposed_dot(margin_grads)
    ]


def hessian_sums(
    features: SparseRows,
    targets: np.ndarray,
    loss: SquaredLoss | LogLoss,
    parameters: np.ndarray,
    num_leading: int,
) -> np.ndarray:
    """Return curvature-weighted sums of 1, each feature, its square and leading feature products."""
    _, _, curvatures = loss.at(parameters[0] + features.dot(parameters[1:]), targets)
    products = (
        features.leading(num_leading).scaled(np.sqrt(curvatures)).upper_products()
    )
    sums = [
        features.transposed_dot(curvatures),
        features.squared().transposed_dot(curvatures),
    ]
    return np.hstack([curvatures.sum(), *sums, products])
