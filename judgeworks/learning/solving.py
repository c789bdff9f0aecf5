"""A matrix-free linear solver that requires only matrix-vector products."""

from collections.abc import Callable

import numpy as np


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float = 1e-13,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x``, given a symmetric positive definite matrix.

    ``diagonal`` is the Jacobi preconditioner and need only approximate the matrix diagonal.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > tolerance**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
