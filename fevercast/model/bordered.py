"""Symmetric bordered tridiagonal matrices, stored by block to avoid materialising the large block as a dense matrix.

The tridiagonal block occupies the indices ``band``. The few remaining indices form the ``corner``, and the ``border``
couples the two. Time and memory are linear in the length of the band.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from fevercast.model.banded import symmetric_inverse, zero_out_negligible

_RUN_ROWS = 10
_STRICT_LOWER_MASK = np.tri(_RUN_ROWS, k=-1, dtype=bool)


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix stored as its diagonal and off-diagonal (``links``)."""

    diagonal: np.ndarray
    links: np.ndarray

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        columns = values.reshape(len(values), -1)
        off_diagonal = self.links[:, None]
        result = self.diagonal[:, None] * columns
        result[1:] += off_diagonal * columns[:-1]
        result[:-1] += off_diagonal * columns[1:]
        return result.reshape(values.shape)


def _make_recurrence_solver(factors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a solver for ``y[i + 1] = x[i + 1] + factors[i] * y[i]`` that uses one matrix product per block of rows."""
    length = len(factors) + 1
    coeffs = np.concatenate([[0], factors, np.zeros(-length % _RUN_ROWS)]).reshape(
        -1, _RUN_ROWS, 1
    )
    transfer = zero_out_negligible(
        np.where(_STRICT_LOWER_MASK, coeffs, 1).cumprod(axis=1) * ~_STRICT_LOWER_MASK.T
    )
    solve_carry = (
        _make_recurrence_solver(coeffs[1:, 0, 0] * transfer[1:, -1, 0])
        if len(coeffs) > 1
        else None
    )

    def solve(rows: np.ndarray) -> np.ndarray:
        padded = np.concatenate(
            [rows, np.zeros((coeffs.size - length, *rows.shape[1:]))]
        )
        blocks = padded.reshape(len(coeffs), _RUN_ROWS, -1)
        if solve_carry:
            blocks[1:, 0] += (
                coeffs[1:, 0] * solve_carry((transfer[:, -1:] @ blocks)[:, 0])[:-1]
            )
        return (transfer @ blocks).reshape(padded.shape)[:length]

    return solve


def _insert_band(
    band: slice, band_rows: np.ndarray, corner_rows: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [corner_rows[: band.start], band_rows, corner_rows[band.start :]]
    )


class BlockDiagonal(NamedTuple):
    """A matrix with a tridiagonal block (``chain``), a dense ``corner`` block and no border."""

    band: slice
    chain: Tridiagonal
    corner: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return _insert_band(
            self.band,
            self.chain @ vector[self.band],
            self.corner @ np.delete(vector, self.band),
        )


class BorderedInverse:
    """The inverse ``C`` of a positive definite bordered matrix, whose border has one row per band index.

    Stores the ``corner`` and ``border`` of ``C`` in full, and the tridiagonal part of its band block as ``chain``.
    """

    def __init__(self, blocks: BlockDiagonal, border: np.ndarray) -> None:
        self.band, (diagonal, off_diagonal) = blocks.band, blocks.chain
        pivot, rows = 1.0, zip(diagonal.tolist(), [0, *(off_diagonal**2).tolist()])
        self._pivots = np.array(
            [
                pivot := entry - off_diagonal_sq / pivot
                for entry, off_diagonal_sq in rows
            ]
        )
        self._ratios = -off_diagonal / self._pivots[:-1]
        self._forward, self._backward = _make_recurrence_solver(
            self._ratios
        ), _make_recurrence_solver(self._ratios[::-1])

        self._lift = -self._solve(border)
        self.corner = symmetric_inverse(blocks.corner + border.T @ self._lift)
        self.border = self._lift @ self.corner
        # Compute the diagonals of the tridiagonal block's inverse from its LDL' factors (Takahashi et al. 1973).
        self._variances = _make_recurrence_solver(self._ratios[::-1] ** 2)(
            1 / self._pivots[::-1]
        )[::-1]
        self.chain = Tridiagonal(
            self._variances + np.einsum("ij,ij->i", self.border, self._lift),
            self._ratios * self._variances[1:]
            + np.einsum("ij,ij->i", self.border[:-1], self._lift[1:]),
        )

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system for the tridiagonal block alone, using its LDL' factors."""
        intermediate = self._forward(rhs)
        intermediate *= 1 / self._pivots[:, None]
        return self._backward(intermediate[::-1])[::-1]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        band_rhs = vector[self.band]
        corner_result = self.corner @ (
            np.delete(vector, self.band) + band_rhs @ self._lift
        )
        return _insert_band(
            self.band,
            self._solve(band_rhs[:, None])[:, 0] + self._lift @ corner_result,
            corner_result,
        )

    def dense(self) -> np.ndarray:
        """Return the inverse as a dense, exactly symmetric matrix, for storing a model."""
        schur_basis = _insert_band(self.band, self._lift, np.eye(len(self.corner)))
        result = schur_basis @ self.corner @ schur_basis.T
        result[self.band, self.band] += self._solve(np.eye(len(self._lift)))
        return (result + result.T) / 2

    def products(
        self, matrices: Sequence[Tridiagonal]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the trace of ``C A C B`` for each pair of matrices on the band, and the corner of each ``C A C``."""
        derivatives = self._factor_changes(matrices)
        reduced = []
        whitened = []
        traces = derivatives @ derivatives.T
        for row, matrix in enumerate(matrices):
            basis_product = matrix @ self._lift
            reduced.append(self.border.T @ basis_product)
            whitened.append(self._forward(basis_product))
            whitened[row] *= 1 / np.sqrt(self._pivots)[:, None]
            for col in range(row + 1):
                cross_term = np.vdot(whitened[row].T @ whitened[col], self.corner)
                traces[row, col] += 2 * cross_term + np.vdot(
                    reduced[row], reduced[col].T
                )
                traces[col, row] = traces[row, col]
        return traces, [matrix @ self.corner for matrix in reduced]

    def _factor_changes(self, matrices: Sequence[Tridiagonal]) -> np.ndarray:
        """Return the directional derivatives of the LDL' factors of the tridiagonal block ``T`` along each matrix.

        They are scaled so that the dot product of the rows for ``A`` and ``B`` is the trace of ``T^-1 A T^-1 B``.
        """
        diags, off_diags = map(np.array, zip(*matrices))
        diags[:, 1:] += 2 * self._ratios * off_diags
        d_pivots = _make_recurrence_solver(self._ratios**2)(diags.T).T
        off_diags = (off_diags + self._ratios * d_pivots[:, :-1]) * np.sqrt(
            2 * self._variances[1:] / self._pivots[:-1]
        )
        return np.hstack([d_pivots / self._pivots, off_diags])
