"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If A = L L' and the columns of L are rotated until orthogonal, each column is an eigenvector of A scaled by the
square root of its eigenvalue. Small eigenvalues keep their relative accuracy when dimensions differ greatly in scale.
"""

from collections.abc import Iterator

import numpy as np

from boomerang.errors import ModelError

EPSILON = np.finfo(float).eps
MAX_SWEEPS = 60


def eigen_decomposition(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive. `noise_floor` is the amount
    of each diagonal entry that could be due to rounding error alone.
    """
    columns = orthogonalize(pivoted_cholesky(scatter, noise_floor))
    norms = np.linalg.norm(columns, axis=1)
    descending = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in columns])
    return norms[descending] ** 2, (columns / (signs * norms)[:, None])[descending]


def pivoted_cholesky(matrix: np.ndarray, noise_floor: np.ndarray) -> np.ndarray:
    """Return the transpose of the factor L, where L L' = matrix. L is triangular in pivot order.

    Each step pivots on the largest remaining diagonal entry above `noise_floor`. The factorization stops when
    there is none, which reveals the numerical rank.
    """
    columns = np.zeros_like(matrix)
    residual = matrix.diagonal().copy()
    is_active = np.ones(len(matrix), bool)
    for rank in range(len(matrix)):
        candidates = np.where(is_active & (residual > noise_floor), residual, 0)
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return columns[:rank]
        reconstructed = np.einsum("k,kj->j", columns[:rank, pivot], columns[:rank])
        columns[rank] = (
            is_active * (matrix[pivot] - reconstructed) / np.sqrt(residual[pivot])
        )
        residual -= columns[rank] ** 2
        is_active[pivot] = False
    return columns


def orthogonalize(vectors: np.ndarray) -> np.ndarray:
    """Orthogonalize the rows using Jacobi rotations, vectorized over disjoint row pairs."""
    vectors, tolerance = vectors.copy(), EPSILON * max(np.sqrt(vectors.shape[1]), 4)
    for _ in range(MAX_SWEEPS):
        has_rotated = False
        for left_idx, right_idx in _round_robin_pairs(len(vectors)):
            left = vectors[left_idx]
            right = vectors[right_idx]
            alpha = np.vecdot(left, left)
            beta = np.vecdot(right, right)
            gamma = np.vecdot(left, right)
            needs_rotation = np.abs(gamma) > tolerance * np.sqrt(alpha) * np.sqrt(beta)
            zeta = (beta - alpha) / np.where(needs_rotation, 2 * gamma, 1)
            tangent = (
                needs_rotation
                * np.copysign(1, zeta)
                / (np.abs(zeta) + np.hypot(1, zeta))
            )[:, None]
            cosine = 1 / np.hypot(1, tangent)
            vectors[left_idx], vectors[right_idx] = cosine * (
                left - tangent * right
            ), cosine * (right + tangent * left)
            has_rotated |= needs_rotation.any()
        if not has_rotated:
            return vectors
    raise ModelError(f"The Jacobi rotations did not converge in {MAX_SWEEPS} sweeps.")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of disjoint index pairs in round-robin order, covering every pair exactly once."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[: len(indices) // 2 - 1 : -1]
        in_bounds = np.maximum(left_idx, right_idx) < count
        yield left_idx[in_bounds], right_idx[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
