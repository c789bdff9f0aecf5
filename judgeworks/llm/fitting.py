"""Optimisation of smooth convex loss functions for the small linear models."""

from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise_bfgs(
    loss_fn: LossFunction, n_params: int, max_iter: int = 300, tolerance: float = 1e-9
) -> np.ndarray:
    """Minimise ``loss_fn``, which returns the loss and its gradient, with BFGS starting from zero.

    Stops once the relative decrease in the loss is at most ``tolerance``.
    """
    params = np.zeros(n_params)
    identity = np.eye(n_params)
    inverse_hessian = identity
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        for _ in range(60):
            new_loss, new_gradient = loss_fn(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss) or step @ grad_diff <= 0:
            break
        projection = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_diff)
    return params


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights.

    The objective is the summed logistic loss plus ``penalty / 2`` times the squared weight norm.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        softplus = np.logaddexp(0, logits)
        loss = (softplus - targets * logits).sum() + penalty / 2 * weights @ weights
        return (
            loss,
            features.T @ (np.exp(logits - softplus) - targets) + penalty * weights,
        )

    return minimise_bfgs(loss_and_gradient, features.shape[1])
