"""Linear algebra for a single fit, with one unknown per level of each term regardless of the number of rows.

The effects get a Gaussian approximation at their posterior mode (Rue, Martino and Chopin 2009). The terms' standard
deviations and correlations and the negative-binomial size are set to the mode of the marginal posterior that this
implies, by Newton's method as in Wood (2011), under the priors of Simpson et al. (2017). Poisson counts have an
infinite size. Zero inflation is fitted by expectation-maximization (Lambert 1992).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from fevercast.model.banded import (
    symmetric_inverse,
    matmul_block_diagonal,
    matmul_tridiagonal,
    build_tridiagonal,
)
from fevercast.model.bordered import BlockDiagonal, BorderedInverse, Tridiagonal
from fevercast.model.experiment import (
    AUTOREGRESSIVE,
    INDEPENDENT,
    WALK,
    Experiment,
    Term,
)

INITIAL_SIZE = 10.0
MAX_ITERATIONS = 100
# Standard deviations and size have converged once their logarithms change by less than this.
HYPER_TOLERANCE = 0.01
# An autoregression with more levels than this is never materialized as a dense matrix.
DENSE_LEVELS = 100

_SUM_TO_ZERO_PRECISION = 1e6
# The rate of the exponential prior on 1 / sqrt(size), which shrinks towards the Poisson model.
_SIZE_PRIOR_RATE = 7.0
_SIZE_PROBE = 0.01
# A correlation is optimized as its persistence, ln((1 + rho) / (1 - rho)), under a zero-mean normal prior with this
# precision.
_PERSISTENCE_PRECISION = 0.15
_START_PERSISTENCE, _PERSISTENCE_PROBE = 2.0, 0.01
_ZERO_SHARE_STEPS = 50
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66, 12: -691 / 2730}

Covariance = np.ndarray | BorderedInverse


def polygamma(order: int, x: np.ndarray) -> np.ndarray:
    """Compute derivative ``order + 1`` of ``ln(gamma(x))`` using eight recurrence steps and the asymptotic series."""
    inverse = 1 / (x + 8.0)
    total = math.factorial(order - 1) * inverse ** order if order else np.log(inverse)
    total += math.factorial(order) * (
        inverse ** (order + 1) / 2 + sum(1 / (x + k) ** (order + 1) for k in range(8))
    )
    series = [
        weight * math.factorial(k + order - 1) / math.factorial(k)
        for k, weight in _BERNOULLI.items()
    ]
    return (-1) ** (order + 1) * (
        total + inverse**order * np.polyval([*reversed(series), 0], inverse**2)
    )


class DesignMatrix:
    """A sparse 0/1 design matrix, stored as one column index (slot) per row and term. Slot ``width`` means no effect."""

    def __init__(self, slots: np.ndarray, width: int) -> None:
        self.slots, self.width = slots, width
        self._cells = (slots[:, :, None] * (width + 1) + slots[:, None, :]).reshape(
            -1, slots.shape[1] ** 2
        )
        self._splits: dict[tuple[int, int], _SplitDesignMatrix] = {}

    def predict(self, effects: np.ndarray) -> np.ndarray:
        return np.append(effects, 0)[self.slots].sum(axis=1)

    def variances(self, covariance: Covariance) -> np.ndarray:
        if isinstance(covariance, BorderedInverse):
            return self._split(covariance.band).variances(covariance)
        return np.pad(covariance, (0, 1)).ravel()[self._cells].sum(axis=1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.slots.ravel(), values.repeat(self.slots.shape[1]), self.width + 1
        )[:-1]

    def gram(self, weights: np.ndarray) -> np.ndarray:
        padded_width = self.width + 1
        flat_gram = np.bincount(
            self._cells.ravel(), weights.repeat(self._cells.shape[1]), padded_width**2
        )
        return flat_gram.reshape(padded_width, padded_width)[:-1, :-1]

    def covariance(
        self,
        weights: np.ndarray,
        precision: np.ndarray | BlockDiagonal,
        band: slice | None,
    ) -> Covariance:
        """Invert the sum of the weighted Gram matrix and the prior precision."""
        if isinstance(precision, BlockDiagonal):
            return self._split(precision.band).covariance(weights, precision)
        return symmetric_inverse(self.gram(weights) + precision, band)

    def _split(self, band: slice) -> _SplitDesignMatrix:
        if (cache_key := (band.start, band.stop)) not in self._splits:
            self._splits[cache_key] = _SplitDesignMatrix(self, band)
        return self._splits[cache_key]


class _SplitDesignMatrix:
    """A design matrix split into each row's level in the term at ``band`` and a design matrix for the other terms."""

    def __init__(self, design: DesignMatrix, band: slice) -> None:
        slots = design.slots
        self._length = band.stop - band.start
        in_band = (band.start <= slots) & (slots < band.stop)
        width = design.width - self._length
        self._levels = np.where(in_band, slots - band.start, self._length).min(axis=1)
        self._others = DesignMatrix(
            np.where(in_band, width, slots - self._length * (slots >= band.stop)), width
        )
        self._rows, terms = np.nonzero(
            (self._levels < self._length)[:, None] & (self._others.slots < width)
        )
        self._cells = (
            self._levels[self._rows] * width + self._others.slots[self._rows, terms]
        )

    def covariance(
        self, weights: np.ndarray, precision: BlockDiagonal
    ) -> BorderedInverse:
        band, (diag, off_diag), corner = precision
        ar_block = Tridiagonal(
            diag + np.bincount(self._levels, weights, self._length + 1)[:-1], off_diag
        )
        border = np.bincount(
            self._cells, weights[self._rows], self._length * len(corner)
        ).astype(float, copy=False)
        blocks = BlockDiagonal(band, ar_block, corner + self._others.gram(weights))
        return BorderedInverse(blocks, border.reshape(self._length, -1))

    def variances(self, covariance: BorderedInverse) -> np.ndarray:
        ar_variances = np.append(covariance.chain.diagonal, 0)[self._levels]
        cross_covariances = np.bincount(
            self._rows, covariance.border.ravel()[self._cells], len(ar_variances)
        )
        return (
            ar_variances
            + 2 * cross_covariances
            + self._others.variances(covariance.corner)
        )


def curvature_penalty(positions: np.ndarray, cyclic: bool = False) -> np.ndarray:
    """Build the second-difference penalty matrix. Uneven steps are weighted as in Lindgren and Rue (2008)."""
    identity = np.eye(len(positions))
    if cyclic:
        differences = (
            np.roll(identity, 1, axis=1) - 2 * identity + np.roll(identity, -1, axis=1)
        )
        return differences.T @ differences
    if len(positions) < 3:
        return 0 * identity
    steps = np.diff(positions)
    differences = np.diff(np.diff(identity, axis=0) / steps[:, None], axis=0)
    return differences.T @ (differences * (2 / (steps[:-1] + steps[1:]))[:, None])


def step_penalty(positions: np.ndarray, cyclic: bool = False) -> np.ndarray:
    """Build the first-difference penalty matrix. A step's variance is proportional to its length."""
    identity = np.eye(len(positions))
    differences = (
        np.roll(identity, 1, axis=1) - identity if cyclic else np.diff(identity, axis=0)
    )
    return differences.T @ (
        differences if cyclic else differences / np.diff(positions)[:, None]
    )


def ar1_precision(
    positions: np.ndarray, rho: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the diagonal, off-diagonal and log determinant of the precision for correlations ``rho ** distance``."""
    correlations = rho ** np.diff(positions).astype(int)
    precisions = 1 / (1 - correlations**2)
    return (
        np.append(1, precisions) + np.append(precisions - 1, 0),
        -correlations * precisions,
        np.log(precisions).sum(),
    )


def _term_prior(
    term: Term, positions: np.ndarray, slope_precision: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a term's precision at standard deviation 1, a fixed precision on its null space, and its rank."""
    count = len(positions)
    if term.model in (INDEPENDENT, AUTOREGRESSIVE) or count == 0:
        return np.eye(count), np.zeros((count, count)), count
    constant = np.full((count, count), 1 / count)
    slope = np.zeros((count, count))
    if count > 1 and not term.cyclic:
        # The medians of neighbouring bins can nearly coincide, which would make the matrix ill-conditioned.
        positions = np.r_[
            0, np.maximum(np.diff(positions), 0.02 * np.ptp(positions) / count).cumsum()
        ]
        standardized = (positions - positions.mean()) / positions.std()
        slope = (
            slope
            if term.model == WALK
            else np.outer(standardized, standardized) / count
        )
        positions = standardized if term.scaled else positions
    null_space = constant + slope
    penalty = step_penalty if term.model == WALK else curvature_penalty
    structure = penalty(positions, term.cyclic)
    rank = count - round(null_space.trace())
    if term.scaled and rank:
        # Scale so that the geometric mean of the marginal variances is 1 (Sørbye and Rue 2014).
        structure *= np.exp(
            np.log(
                (np.linalg.inv(structure + null_space) - null_space).diagonal()
            ).mean()
        )
    return (
        structure,
        _SUM_TO_ZERO_PRECISION * count * constant + slope_precision * slope / count,
        rank,
    )


class _Autoregression:
    """An AR(1) term with its term index (``place``), ``slots`` and transformed correlation (``persistence``)."""

    def __init__(self, place: int, slots: slice, positions: np.ndarray) -> None:
        self.place = place
        self.slots = slots
        self._positions = positions
        self.persistence = _START_PERSISTENCE

    def rho(self, shift: float = 0) -> float:
        return math.tanh((self.persistence + shift) / 2)

    def precision(self, sd: float = 1) -> Tridiagonal:
        diag, off_diag, _ = ar1_precision(self._positions, self.rho())
        return Tridiagonal(diag / sd**2, off_diag / sd**2)

    def derivatives(self, sd: float) -> list[tuple[Tridiagonal, float]]:
        """Return the first and second derivatives of the precision and its log determinant w.r.t. the persistence."""
        delta = _PERSISTENCE_PROBE
        evaluations = list(
            zip(
                *[
                    ar1_precision(self._positions, self.rho(shift))
                    for shift in (-delta, 0, delta)
                ]
            )
        )
        first = [(high - low) / (2 * delta) for low, _, high in evaluations]
        second = [(high - 2 * mid + low) / delta**2 for low, mid, high in evaluations]
        return [
            (Tridiagonal(diag / sd**2, off_diag / sd**2), log_det)
            for diag, off_diag, log_det in (first, second)
        ]


class Prior:
    """The joint prior of the intercept, in slot 0, and of each term's levels, which lie at the given positions."""

    def __init__(self, experiment: Experiment, positions: Sequence[np.ndarray]) -> None:
        boundaries = np.cumsum([1, *map(len, positions)])
        self.width = int(boundaries[-1])
        self._rate = experiment.sd_rate
        self.sds = np.full(len(positions), 1 / self._rate)
        self._structure, self._fixed = np.zeros((2, self.width, self.width))
        self._fixed[0, 0] = experiment.intercept_precision
        self._members = np.zeros((len(positions), self.width))
        self._ranks = np.zeros(len(positions))
        self._chains: list[_Autoregression] = []
        for term_index, (term, slots) in enumerate(
            zip(experiment.terms, map(slice, boundaries, boundaries[1:]))
        ):
            term_prior = _term_prior(
                term, positions[term_index], experiment.slope_precision
            )
            (
                self._structure[slots, slots],
                self._fixed[slots, slots],
                self._ranks[term_index],
            ) = term_prior
            self._members[term_index, slots] = 1
            if term.model == AUTOREGRESSIVE and len(positions[term_index]):
                self._chains.append(
                    _Autoregression(term_index, slots, positions[term_index])
                )
        self.band = max(
            (ar_term.slots for ar_term in self._chains),
            key=lambda s: s.stop - s.start,
            default=None,
        )
        self._move(np.zeros(len(positions) + len(self._chains)))

    def correlations(self) -> dict[int, float]:
        """Return the correlation of each autoregressive term that has levels, keyed by term index."""
        return {ar_term.place: ar_term.rho() for ar_term in self._chains}

    def _move(self, step: np.ndarray) -> None:
        self.sds, self._last_step = self.sds * np.exp(step[: len(self.sds)]), step
        for ar_term, change in zip(self._chains, step[len(self.sds) :]):
            ar_term.persistence += change
            self._structure[ar_term.slots, ar_term.slots] = build_tridiagonal(
                *ar_term.precision()
            )

    def _penalty(self) -> np.ndarray:
        return self._structure * (self.sds**-2 @ self._members)

    def precision(self) -> np.ndarray:
        return self._fixed + self._penalty()

    def _surface(
        self, effects: np.ndarray, covariance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal posterior's gradient and curvature w.r.t. the log standard deviations and persistences."""
        penalty = self._penalty()
        membership = self._members
        shrinkage = matmul_block_diagonal(covariance, penalty, self.band)
        penalty_grads = membership * (penalty @ effects)
        roughness = membership @ shrinkage.diagonal() + penalty_grads @ effects
        gradient = roughness - self._ranks + 1 - self._rate * self.sds
        coupling = (
            2 * membership @ (shrinkage * shrinkage.T) @ membership.T
            + 4 * penalty_grads @ covariance @ penalty_grads.T
        )
        curvature = np.pad(
            np.diag(2 * roughness + self._rate * self.sds) - coupling,
            (0, len(self._chains)),
        )
        for row, ar_term in enumerate(self._chains, len(self.sds)):
            slots = ar_term.slots
            (d_penalty, d_log_det), (d2_penalty, d2_log_det) = ar_term.derivatives(
                self.sds[ar_term.place]
            )
            d_penalty = build_tridiagonal(*d_penalty)
            d2_penalty = build_tridiagonal(*d2_penalty)
            d_shrinkage = matmul_tridiagonal(covariance[:, slots], d_penalty)
            d_penalty_grad = d_penalty @ effects[slots]
            moments = covariance[slots, slots] + np.outer(
                effects[slots], effects[slots]
            )
            d_roughness = (moments * d_penalty).sum()
            hyperprior_grad = _PERSISTENCE_PRECISION * ar_term.persistence
            gradient = np.append(
                gradient, (d_log_det - d_roughness) / 2 - hyperprior_grad
            )
            cross_terms = (
                membership @ (d_shrinkage * shrinkage[slots].T).sum(axis=1)
                + 2 * penalty_grads @ covariance[:, slots] @ d_penalty_grad
            )
            cross_terms[ar_term.place] -= d_roughness
            ar_coupling = (
                d_shrinkage[slots] * d_shrinkage[slots].T
            ).sum() / 2 + d_penalty_grad @ covariance[slots, slots] @ d_penalty_grad
            curvature[row, : len(self.sds)] = curvature[: len(self.sds), row] = (
                cross_terms
            )
            curvature[row, row] = (
                ((moments * d2_penalty).sum() - d2_log_det) / 2
                - ar_coupling
                + _PERSISTENCE_PRECISION
            )
        return gradient, curvature

    def learn(self, effects: np.ndarray, covariance: Covariance) -> float:
        """Take a Newton step on the log standard deviations and persistences, and return the largest absolute change."""
        gradient, curvature = self._surface(effects, covariance)
        eigenvalues, eigenvectors = np.linalg.eigh(curvature)
        # The objective may not be concave far from the mode, so cap the step along each eigenvector at one unit.
        slopes = eigenvectors.T @ gradient
        step = eigenvectors @ (
            slopes / np.maximum(np.maximum(eigenvalues, np.abs(slopes)), 0.1)
        )
        if step @ self._last_step < 0:
            step *= min(1, np.linalg.norm(self._last_step) / np.linalg.norm(step) / 2)
        self._move(step)
        return np.abs(step).max(initial=0)


class BorderedPrior(Prior):
    """A :class:`Prior` that stores the long autoregression at index ``place`` separately, in tridiagonal form.

    The inherited matrices cover the other terms. The long autoregression's persistence comes last in each step.
    """

    def __init__(
        self, experiment: Experiment, positions: Sequence[np.ndarray], place: int
    ) -> None:
        start = 1 + sum(map(len, positions[:place]))
        levels = positions[place]
        self._long = _Autoregression(place, slice(start, start + len(levels)), levels)
        super().__init__(
            experiment, [*positions[:place], levels[:0], *positions[place + 1 :]]
        )
        self.width, self._last_step = self.width + len(levels), np.append(
            self._last_step, 0
        )

    def correlations(self) -> dict[int, float]:
        return super().correlations() | {self._long.place: self._long.rho()}

    def _move(self, step: np.ndarray) -> None:
        super()._move(step)
        self._long.persistence += step[-1]

    def precision(self) -> BlockDiagonal:
        return BlockDiagonal(
            self._long.slots,
            self._long.precision(self.sds[self._long.place]),
            super().precision(),
        )

    def _surface(
        self, effects: np.ndarray, covariance: BorderedInverse
    ) -> tuple[np.ndarray, np.ndarray]:
        term_index = self._long.place
        num_terms = len(self.sds)
        sd = self.sds[self._long.place]
        ar_effects = effects[covariance.band]
        other_effects = np.delete(effects, covariance.band)
        gradient, curvature = (
            np.pad(part, (0, 1))
            for part in super()._surface(other_effects, covariance.corner)
        )

        penalty, ((d_penalty, d_log_det), (d2_penalty, d2_log_det)) = (
            self._long.precision(sd),
            self._long.derivatives(sd),
        )
        moments = covariance.chain.diagonal + ar_effects**2
        cross_moments = covariance.chain.links + ar_effects[:-1] * ar_effects[1:]
        roughness, d_roughness, d2_roughness = (
            diag @ moments + 2 * off_diag @ cross_moments
            for diag, off_diag in (penalty, d_penalty, d2_penalty)
        )
        gradient[term_index] += roughness - len(ar_effects)
        gradient[-1] = (
            d_log_det - d_roughness
        ) / 2 - _PERSISTENCE_PRECISION * self._long.persistence

        penalty_grads = np.zeros((2, self.width))
        penalty_grads[:, covariance.band] = penalty @ ar_effects, d_penalty @ ar_effects
        sensitivities = np.array([covariance @ grad for grad in penalty_grads])
        traces, corners = covariance.products([penalty, d_penalty])
        coupling = traces + 2 * penalty_grads @ sensitivities.T
        moment_sensitivities = (
            np.array(corners)
            + 2
            * np.delete(sensitivities, covariance.band, axis=1)[:, :, None]
            * other_effects
        )
        sd_row, persistence_row = np.zeros((2, len(gradient)))
        sd_row[:num_terms], persistence_row[:num_terms] = (
            (moment_sensitivities * self._penalty()).sum(axis=2)
            @ self._members.T
            * [[-2], [1]]
        )
        persistence_row[term_index] = coupling[0, 1] - d_roughness
        for row, ar_term in enumerate(self._chains, num_terms):
            (d_other_penalty, _), _ = ar_term.derivatives(self.sds[ar_term.place])
            sd_row[row] = (
                moment_sensitivities[0, ar_term.slots, ar_term.slots]
                * build_tridiagonal(*d_other_penalty)
            ).sum()
        for row, cross_terms in ((term_index, sd_row), (-1, persistence_row)):
            curvature[row] += cross_terms
            curvature[:, row] += cross_terms
        curvature[term_index, term_index] += 2 * (roughness - coupling[0, 0])
        curvature[-1, -1] = (
            d2_roughness - d2_log_det - coupling[1, 1]
        ) / 2 + _PERSISTENCE_PRECISION
        return gradient, curvature


def series_prior(experiment: Experiment, positions: Sequence[np.ndarray]) -> Prior:
    """Build a dense or bordered prior, whichever is cheaper to fit. Both give the same result."""
    lengths = [
        len(levels) * (term.model == AUTOREGRESSIVE)
        for term, levels in zip(experiment.terms, positions)
    ]
    if max(lengths, default=0) > DENSE_LEVELS:
        return BorderedPrior(experiment, positions, lengths.index(max(lengths)))
    return Prior(experiment, positions)


class Likelihood:
    """Each count's log-likelihood as a function of its log expectation, and its derivatives.

    All are weighted by ``trust``, the probability that the count isn't a false zero.
    """

    def __init__(
        self,
        counts: np.ndarray,
        log_mean: np.ndarray,
        size: float,
        trust: np.ndarray | float = 1.0,
    ) -> None:
        self._counts = counts
        self._log_mean = log_mean
        self._size = size
        self._trust = trust
        if size == math.inf:
            self._share, mean = 0, np.exp(log_mean)
            terms = counts * log_mean - mean, counts - mean, mean
        else:
            log_odds = log_mean - math.log(size)
            total = counts + size
            self._log_scale = np.logaddexp(0, log_odds)
            self._share = np.exp(log_odds - self._log_scale)
            weight = total * self._share * np.exp(-self._log_scale)
            terms = (
                counts * log_odds - total * self._log_scale,
                counts - total * self._share,
                weight,
            )
        self.value, self.slope, self.weight = (trust * term for term in terms)

    def third_derivative(self) -> np.ndarray:
        return self.weight * (2 * self._share - 1)

    def size_slopes(self, variances: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood's slope in ``ln(size)`` at the current size and a slightly larger one."""
        perturbed = Likelihood(
            self._counts,
            self._log_mean,
            self._size * math.exp(_SIZE_PROBE),
            self._trust,
        )
        return np.array([self._size_slope(variances), perturbed._size_slope(variances)])

    def _size_slope(self, variances: np.ndarray) -> float:
        size = self._size
        total = self._counts + self._size
        digammas = polygamma(0, np.append(total, size))
        d_loglik = (
            self._trust * (digammas[:-1] - digammas[-1] - self._log_scale)
            - self.slope / size
        )
        d_weight = self.weight * (1 / total + (2 * self._share - 1) / size)
        return size * (d_loglik - variances * d_weight / 2).sum()


def true_count_probabilities(
    counts: np.ndarray, log_mean: np.ndarray, size: float
) -> np.ndarray:
    """Return the probability that each count is not a false zero, at the best-fitting zero-inflation probability.

    Expectation-maximization is cheap with the expected counts fixed, so it runs in full between steps on the effects.
    """
    is_zero = counts == 0
    true_probs = (counts > 0).astype(float)
    zero_pmf = np.exp(Likelihood(counts[is_zero], log_mean[is_zero], size).value)
    for _ in range(_ZERO_SHARE_STEPS):
        # A pseudocount of one true observation keeps the share of false zeros below 1 for an all-zero series.
        zero_share = (1 - true_probs).sum() / (len(counts) + 1)
        true_probs[is_zero] = (
            (1 - zero_share) * zero_pmf / (zero_share + (1 - zero_share) * zero_pmf)
        )
    return true_probs


def size_step(size: float, slopes: np.ndarray) -> float:
    """Return the change in ``ln(size)`` from a bounded Newton step on ``1 / size``, where the slope is nearly linear."""
    slope, perturbed_slope = (
        slopes + (_SIZE_PRIOR_RATE / np.sqrt(size * np.exp([0, _SIZE_PROBE])) - 1) / 2
    )
    return -math.log1p(
        -np.clip(slope / max((slope - perturbed_slope) / _SIZE_PROBE, 1e-12), -3, 0.8)
    )


def posterior_mode(
    design: DesignMatrix,
    counts: np.ndarray,
    offsets: np.ndarray,
    size: float,
    precision: np.ndarray | BlockDiagonal,
    effects: np.ndarray | None = None,
    steps: int = MAX_ITERATIONS,
    tolerance: float = 1e-6,
    trust: np.ndarray | float = 1.0,
    band: slice | None = None,
) -> tuple[np.ndarray, Covariance, bool]:
    """Run Newton's method with step halving. Return the effects, the inverse curvature and whether it converged."""
    if effects is None:
        effects = np.zeros(design.width)
        effects[0] = math.log(
            (counts.sum() + 0.5) / ((trust * np.exp(offsets)).sum() + 0.5)
        )
    for _ in range(steps):
        log_mean = offsets + design.predict(effects)
        likelihood = Likelihood(counts, log_mean, size, trust)
        penalty_grad = precision @ effects
        covariance = design.covariance(likelihood.weight, precision, band)
        step = covariance @ (design.totals(likelihood.slope) - penalty_grad)
        # A step that changes no log expectation by more than 0.1 always improves the objective, so only check larger ones.
        while 0.1 < np.abs(delta := design.predict(step)).max(initial=0) < np.inf:
            gain = (
                Likelihood(counts, log_mean + delta, size, trust).value
                - likelihood.value
            ).sum()
            if gain > step @ (penalty_grad + precision @ step / 2):
                break
            step /= 2
        effects = effects + step
        if np.abs(step).max() < tolerance:
            return effects, covariance, True
    return effects, covariance, False


class Posterior(NamedTuple):
    effects: np.ndarray
    covariance: Covariance
    size: float
    sds: np.ndarray
    converged: bool
    correlations: dict[int, float]
    zero_share: float

    def dense_covariance(self) -> np.ndarray:
        return (
            self.covariance.dense()
            if isinstance(self.covariance, BorderedInverse)
            else self.covariance
        )


def fit_posterior(
    design: DesignMatrix,
    counts: np.ndarray,
    offsets: np.ndarray,
    prior: Prior,
    overdispersed: bool = True,
    zero_inflated: bool = False,
) -> Posterior:
    """Alternate a Newton step on the effects with updates of the prior, the size and the true-count probabilities.

    Zero-inflated fits initialize all zeros as false, to avoid a local optimum that explains them with a tiny size.
    """
    find_mode = partial(posterior_mode, design, counts, offsets, band=prior.band)
    effects = None
    size = INITIAL_SIZE if overdispersed else math.inf
    true_probs = (counts > 0).astype(float) if zero_inflated else 1.0
    for _ in range(MAX_ITERATIONS):
        steps = 1 if effects is not None else 2
        effects, covariance, _ = find_mode(
            size, prior.precision(), effects, steps, trust=true_probs
        )
        log_mean = offsets + design.predict(effects)
        changes = [prior.learn(effects, covariance)]
        if overdispersed:
            step = size_step(
                size,
                Likelihood(counts, log_mean, size, true_probs).size_slopes(
                    design.variances(covariance)
                ),
            )
            size = size * math.exp(step)
            changes = [*changes, abs(step)]
        if zero_inflated:
            previous_probs = true_probs
            true_probs = true_count_probabilities(counts, log_mean, size)
            changes.append(
                np.abs(true_probs - previous_probs).sum() / math.sqrt(len(counts))
            )
        if hyper_converged := max(changes) < HYPER_TOLERANCE:
            break
    precision = prior.precision()
    effects, covariance, converged = find_mode(
        size, precision, effects, tolerance=1e-3, trust=true_probs
    )
    likelihood = Likelihood(counts, offsets + design.predict(effects), size)
    if zero_inflated:
        # A zero that may be false carries less information than its weight in the fit suggests (Louis 1982).
        information = true_probs * (
            likelihood.weight - (1 - true_probs) * likelihood.slope**2
        ).clip(0)
        covariance = design.covariance(information, precision, prior.band)
    # The posterior is skewed, so correct the mode to approximate the mean.
    skew = true_probs * likelihood.third_derivative()
    effects = effects + covariance @ design.totals(
        skew * design.variances(covariance) / 2
    )
    converged = bool(hyper_converged and converged)
    zero_share = 1 - float(np.mean(true_probs))
    return Posterior(
        effects,
        covariance,
        size,
        prior.sds,
        converged,
        prior.correlations(),
        zero_share,
    )
