"""Regularised logistic regression using Newton's method, fitting multiple models in shared passes over the data.

Each pass is a single Spark aggregation of every model's loss, gradient and Hessian (see `derivatives`). Convergence
takes about six passes, regardless of the number of features. Newton steps are solved with conjugate gradients, which
only needs Hessian-vector products and no extra pass over the rows. With every category encoded, some directions are
constrained only by the penalty. In that case MLlib's L-BFGS needs hundreds of passes per model, and some scores are
still inaccurate in the sixth decimal place.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from boomerang.errors import ModelError
from boomerang.models.derivatives import Derivatives, sum_derivatives

MAX_PASSES = 100

# Number of highest-curvature columns whose Hessian block is collected and used as the preconditioner.
HEAD_COLUMNS = 256

# Convergence is quadratic, so the error remaining after a step of this size is roughly its square.
CONVERGENCE_TOLERANCE = 1e-5

# Relative increase in loss tolerated as floating-point rounding error.
LOSS_TOLERANCE = 1e-11

# Conjugate gradients stop at a relative residual tolerance within these bounds, or when all updates are negligible.
STEP_RESIDUAL_BOUNDS = (1e-6, 1e-2)
NEGLIGIBLE_STEP = 1e-12
MAX_STEP_ITERATIONS = 1000

# Takes and returns a matrix with one column vector per model.
LinearMap = Callable[[np.ndarray], np.ndarray]


@dataclass
class FitState:
    """Optimiser state for one model, trained on the rows up to `window` and the design columns in `columns`."""

    window: int
    columns: np.ndarray
    penalties: np.ndarray
    weights: np.ndarray
    last_step: float = np.inf
    _best_loss: float = np.inf
    _best_weights: np.ndarray | None = field(default=None, repr=False)

    def accepts(self, loss: float) -> bool:
        """Save the weights and return True if their penalised loss is the best so far; otherwise halve the step."""
        loss += self.penalties @ self.weights**2 / 2
        if loss <= self._best_loss * (1 + LOSS_TOLERANCE):
            self._best_loss, self._best_weights = loss, self.weights
            return True
        if self._best_weights is None:
            raise ModelError(
                "The training rows hold missing or infinite feature values."
            )
        self.weights = (self.weights + self._best_weights) / 2
        return False

    def advance(self, step: np.ndarray) -> None:
        """Apply a Newton step to the weights. `step` has an entry for every design column."""
        self.weights = self.weights - step[self.columns]
        self.last_step = np.abs(step).max()


def converge(design_df: DataFrame, width: int, fits: Sequence[FitState]) -> None:
    """Run all `fits` to convergence on a design matrix of `width` columns, in the format `sum_derivatives` expects."""
    head = np.arange(width)[:HEAD_COLUMNS]
    for _ in range(MAX_PASSES):
        active_fits = [fit for fit in fits if not fit.last_step < CONVERGENCE_TOLERANCE]
        if not active_fits:
            return
        weights, penalties, is_free = np.zeros((3, width, len(active_fits)))
        for index, fit in enumerate(active_fits):
            weights[fit.columns, index], penalties[fit.columns, index] = (
                fit.weights,
                fit.penalties,
            )

        derivatives = sum_derivatives(
            design_df, weights, np.array([fit.window for fit in active_fits]), head
        )
        for index, fit in enumerate(active_fits):
            is_free[fit.columns, index] = fit.accepts(derivatives.losses[index])
        # Far from the optimum, an inexact step works as well as an exact one and needs fewer Hessian-vector products.
        rtol = np.clip(
            [fit.last_step**2 / 100 for fit in active_fits], *STEP_RESIDUAL_BOUNDS
        )
        steps = _compute_newton_steps(derivatives, weights, penalties, is_free, rtol)
        for index in np.flatnonzero(is_free.any(axis=0)):
            active_fits[index].advance(steps[:, index])
        head = np.sort(
            np.argsort(-derivatives.diagonals.sum(axis=1), kind="stable")[:HEAD_COLUMNS]
        )
    raise ModelError(f"The logistic fit did not converge in {MAX_PASSES} passes.")


def conjugate_gradients(
    matvec: LinearMap,
    precondition: LinearMap,
    rhs: np.ndarray,
    rtol: np.ndarray | float = STEP_RESIDUAL_BOUNDS[0],
) -> np.ndarray:
    """Solve a positive definite system per column of `rhs` to relative tolerance `rtol`, batching `matvec` calls."""
    solutions = np.zeros_like(rhs)
    residuals = rhs.copy()
    directions = preconditioned = precondition(rhs)
    norms = initial_norms = (residuals * directions).sum(axis=0)
    for _ in range(MAX_STEP_ITERATIONS):
        is_active = (norms > rtol**2 * initial_norms) & (
            np.abs(preconditioned).max(axis=0) > NEGLIGIBLE_STEP
        )
        if not is_active.any():
            break
        products = matvec(directions)
        step_sizes = (
            is_active
            * norms
            / np.where(is_active, (directions * products).sum(axis=0), 1)
        )
        solutions += step_sizes * directions
        residuals -= step_sizes * products
        preconditioned = precondition(residuals)
        previous_norms = np.where(is_active, norms, np.inf)
        norms = (residuals * preconditioned).sum(axis=0)
        directions = preconditioned + norms / previous_norms * directions
    return solutions


def _compute_newton_steps(
    derivatives: Derivatives,
    weights: np.ndarray,
    penalties: np.ndarray,
    is_free: np.ndarray,
    rtol: np.ndarray,
) -> np.ndarray:
    """Compute each model's step over its free columns. Other columns get only a ridge of 1, so their step is zero."""
    ridges = np.where(is_free, penalties, 1)
    head = derivatives.head
    blocks = (
        derivatives.head_blocks
        * is_free[head].T[:, :, None]
        * is_free[head].T[:, None, :]
    )
    inverses = _invert_matrices(blocks + ridges[head].T[:, :, None] * np.eye(len(head)))

    def matvec(vectors: np.ndarray) -> np.ndarray:
        return is_free * derivatives.hessians_times(vectors) + ridges * vectors

    def precondition(vectors: np.ndarray) -> np.ndarray:
        preconditioned = vectors / (derivatives.diagonals + ridges)
        preconditioned[head] = np.einsum("mij,jm->im", inverses, vectors[head])
        return preconditioned

    return conjugate_gradients(
        matvec,
        precondition,
        is_free * (derivatives.gradients + penalties * weights),
        rtol,
    )


def _invert_matrices(matrices: np.ndarray) -> np.ndarray:
    """Invert positive definite matrices by the sweep operator. LAPACK's threads can spin for minutes on a busy host."""
    swept = matrices.copy()
    for pivot_index in range(swept.shape[1]):
        pivots = swept[:, pivot_index, [pivot_index]]
        rows = swept[:, pivot_index].copy()
        swept -= rows[:, :, None] * (rows / pivots)[:, None, :]
        swept[:, pivot_index] = swept[:, :, pivot_index] = rows / pivots
        swept[:, pivot_index, [pivot_index]] = -1 / pivots
    return -swept
