"""Linear solvers that compute regression weights from the Hessian of the loss."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Relative damping added to each level's diagonal entry to handle perfectly collinear levels.
_LEVEL_DAMPING = 1e-10
# Conjugate gradient stops once the squared residual falls to this fraction of its initial value.
_RELATIVE_RESIDUAL_TOLERANCE = 1e-16
_MIN_CURVATURE = 1e-30

LinearOperator = Callable[[np.ndarray], np.ndarray]


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(
        1.0, values, out=np.zeros_like(values), where=values > _MIN_CURVATURE
    )


def make_symmetric_solver(matrix: np.ndarray) -> LinearOperator:
    """Build a solver for a positive semi-definite system; undetermined directions are set to 0."""
    scale = np.sqrt(_safe_reciprocal(np.diag(matrix)))
    inverse = np.linalg.pinv(matrix * np.outer(scale, scale), 1e-13, hermitian=True)
    return lambda rhs: scale * (inverse @ (scale * rhs))


def _solve_conjugate_gradient(
    matvec: LinearOperator, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Run Jacobi-preconditioned CG. Exact arithmetic needs at most n steps; allow 10n for rounding."""
    preconditioner = _safe_reciprocal(diagonal)
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner * rhs
    initial_sq_norm = sq_norm = residual @ direction
    for _ in range(10 * len(rhs)):
        product = matvec(direction)
        if (
            sq_norm <= _RELATIVE_RESIDUAL_TOLERANCE * initial_sq_norm
            or direction @ product <= 0
        ):
            break
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (preconditioner * residual), sq_norm
        direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
    return solution


@dataclass(frozen=True)
class StructuredHessian:
    """A Hessian over an intercept, a few numeric features and any number of categorical levels.

    `rows` holds the full rows at the `dense` indices, intercept first. Entries between levels are
    sparse and exist only for levels that co-occur: `amounts` holds the values at coordinates
    (`first`, `second`), mirrored by symmetry. A level's diagonal entry equals its entry in the
    intercept row.
    """

    dense: Sequence[int]
    rows: np.ndarray
    first: np.ndarray
    second: np.ndarray
    amounts: np.ndarray

    def solve(self, rhs: np.ndarray, ridge: np.ndarray) -> np.ndarray:
        """Solve with `ridge` added to the diagonal, using the Schur complement of the dense block."""
        solve_dense = make_symmetric_solver(
            self.rows[:, self.dense] + np.diag(ridge[self.dense])
        )
        coupling = self.rows.copy()
        diagonal = self.rows[0] * (1 + _LEVEL_DAMPING) + ridge
        coupling[:, self.dense] = diagonal[self.dense] = 0.0

        def schur_matvec(vector: np.ndarray) -> np.ndarray:
            sparse_product = np.bincount(
                self.first, self.amounts * vector[self.second], len(vector)
            )
            transpose_product = np.bincount(
                self.second, self.amounts * vector[self.first], len(vector)
            )
            return (
                diagonal * vector
                + sparse_product
                + transpose_product
                - solve_dense(coupling @ vector) @ coupling
            )

        reduced_rhs = rhs - solve_dense(rhs[self.dense]) @ coupling
        solution = _solve_conjugate_gradient(schur_matvec, diagonal, reduced_rhs)
        solution[self.dense] = solve_dense(rhs[self.dense] - coupling @ solution)
        return solution
