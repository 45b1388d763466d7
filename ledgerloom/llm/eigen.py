"""Eigendecomposition of a positive semidefinite matrix by pivoted Cholesky and one-sided Jacobi (Veselic and Hari, 1989).

If ``A = L @ L.T``, rotating pairs of columns of ``L`` preserves ``L @ L.T``. Once the columns are orthogonal, they are
the eigenvectors, each scaled by the square root of its eigenvalue. Unlike tridiagonal reduction, this computes even
tiny eigenvalues to high relative accuracy, which matters because whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_TINY = np.finfo(np.float64).tiny
_MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular ``factor`` and permutation ``order`` with ``matrix[order][:, order] = factor @ factor.T``.

    The factor's column count equals the matrix rank. A row is treated as linearly dependent once its residual is within
    rounding error of zero relative to its own diagonal entry, so rows are not dropped merely for having a small scale.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    order = np.arange(size)
    residual = matrix.diagonal().copy()
    noise_floor = 64 * size * _EPSILON * matrix.diagonal()
    for rank in range(size):
        residual[residual <= noise_floor[order]] = 0
        pivot = rank + int(residual[rank:].argmax())
        if residual[pivot] == 0:
            return factor[:, :rank], order
        for array in (factor, order, residual):
            array[[rank, pivot]] = array[[pivot, rank]]
        below = slice(rank + 1, size)
        factor[rank, rank] = np.sqrt(residual[rank])
        residual_column = (
            matrix[order[below], order[rank]]
            - factor[below, :rank] @ factor[rank, :rank]
        )
        factor[below, rank] = residual_column / factor[rank, rank]
        residual[below] -= factor[below, rank] ** 2
    return factor, order


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to a copy of ``factor`` until its columns are mutually orthogonal."""
    columns = factor.T.copy()
    tolerance = len(factor) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, left, right, tolerance)
            for left, right in _disjoint_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and the corresponding unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    factor, order = pivoted_cholesky(matrix)
    rotated = orthogonalize_columns(factor)[np.argsort(order)]
    norms = np.linalg.norm(rotated, axis=0)
    signs = np.sign([column[np.abs(column).argmax()] for column in rotated.T])
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (rotated * signs / norms)[:, descending_order]


def _disjoint_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all column pairs in round-robin order, in batches of disjoint pairs that can be rotated simultaneously."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = (left < num_columns) & (right < num_columns)
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each column pair in place and return the number of pairs that were outside ``tolerance``.

    Small-angle rotations are applied even within the tolerance. They remove a small-norm column's residual component
    along a large-norm column, which whitening would amplify by the ratio of their norms.
    """
    x, y = columns[left], columns[right]
    x_sq_norms = (x * x).sum(axis=1)
    y_sq_norms = (y * y).sum(axis=1)
    dot_products = (x * y).sum(axis=1)
    unconverged = np.abs(dot_products) > tolerance * np.sqrt(x_sq_norms) * np.sqrt(
        y_sq_norms
    )
    half_diffs = (y_sq_norms - x_sq_norms) / 2
    tangents = dot_products / np.copysign(
        np.maximum(np.abs(half_diffs) + np.hypot(half_diffs, dot_products), _TINY),
        half_diffs,
    )
    tangents = np.where(unconverged | (tangents**2 < _EPSILON), tangents, 0)[:, None]
    cosines = 1 / np.hypot(1, tangents)
    columns[left], columns[right] = cosines * (x - tangents * y), cosines * (
        y + tangents * x
    )
    return int(unconverged.sum())
