"""Linear algebra for matrices with one large tridiagonal block (``band``), from a term with one level per week.

Exploiting this structure makes each fitting iteration quadratic rather than cubic in the number of weeks.
"""

from __future__ import annotations

import numpy as np

# Covariances between distant weeks decay to subnormal floats, on which arithmetic is many times slower.
_NEGLIGIBLE_THRESHOLD = 1e-100


def build_tridiagonal(diagonal: np.ndarray, off_diagonal: np.ndarray) -> np.ndarray:
    """Build a dense symmetric tridiagonal matrix from its diagonal and off-diagonal."""
    matrix = np.diag(diagonal)
    rows = np.arange(len(off_diagonal))
    matrix[rows, rows + 1] = matrix[rows + 1, rows] = off_diagonal
    return matrix


def zero_out_negligible(values: np.ndarray) -> np.ndarray:
    """Replace values of negligible magnitude with 0."""
    return np.where(np.abs(values) < _NEGLIGIBLE_THRESHOLD, 0, values)


def _tridiagonal_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite tridiagonal matrix row by row from its LDL' factors (Takahashi et al. 1973)."""
    pivots = matrix.diagonal().tolist()
    off_diagonal = matrix.diagonal(1).tolist()
    for row, entry in enumerate(off_diagonal):
        pivots[row + 1] -= entry**2 / pivots[row]
    result = np.diag(1 / np.array(pivots))
    for row in reversed(range(len(off_diagonal))):
        ratio = -off_diagonal[row] / pivots[row]
        next_row = row + 1
        result[row, next_row:] = result[next_row:, row] = (
            ratio * result[next_row, next_row:]
        )
        result[row, row] += ratio * result[row, next_row]
    return zero_out_negligible(result)


def symmetric_inverse(matrix: np.ndarray, band: slice | None = None) -> np.ndarray:
    """Invert a matrix and make the result exactly symmetric, since a stored model keeps only one triangle."""
    if band is None:
        result = np.linalg.inv(matrix)
    else:
        non_band = np.delete(np.arange(len(matrix)), band)
        band_inverse = _tridiagonal_inverse(matrix[band, band])
        schur_basis = np.zeros((len(matrix), len(non_band)))
        schur_basis[non_band], schur_basis[band] = (
            np.eye(len(non_band)),
            -band_inverse @ matrix[band, non_band],
        )
        result = (
            schur_basis @ np.linalg.inv(matrix[non_band] @ schur_basis) @ schur_basis.T
        )
        result[band, band] += band_inverse
    return (result + result.T) / 2


def matmul_tridiagonal(dense: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``dense @ matrix`` for a symmetric tridiagonal matrix."""
    result = dense * matrix.diagonal().copy()
    off_diagonal = matrix.diagonal(1).copy()
    result[:, 1:] += dense[:, :-1] * off_diagonal
    result[:, :-1] += dense[:, 1:] * off_diagonal
    return result


def matmul_block_diagonal(
    dense: np.ndarray, matrix: np.ndarray, band: slice | None
) -> np.ndarray:
    """Compute ``dense @ matrix`` for a block-diagonal matrix with no coupling between ``band`` and other indices."""
    if band is None:
        return dense @ matrix
    non_band = np.delete(np.arange(len(matrix)), band)
    result = np.empty_like(dense)
    result[:, non_band] = dense[:, non_band] @ matrix[np.ix_(non_band, non_band)]
    result[:, band] = matmul_tridiagonal(dense[:, band], matrix[band, band])
    return result
