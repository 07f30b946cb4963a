"""Vectorised root finding for the negative-binomial size parameter and predictive count quantiles."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.model.predictive import get_zero_share
from fevercast.model.solver import polygamma

SIZE_RANGE = (0.01, 1000.0)
_MAX_COUNT = 1e15
# Finite approximation of the infinite Poisson size. It adds at most 0.1% of the mean to the standard deviation.
_POISSON_SIZE = 1e6
_LEGENDRE = np.polynomial.legendre.leggauss(8)
_NODES = (_LEGENDRE[0] + 1) / 2
_WEIGHTS = _LEGENDRE[1]


def _bisect(
    predicate: Callable[[np.ndarray], np.ndarray],
    low: float,
    high: float,
    num_rows: int,
) -> np.ndarray:
    """Bisect between two positive bounds to find where a monotone predicate becomes true for each row."""
    upper = np.full(num_rows, high)
    step = math.log(high / low)
    for _ in range(40):
        step /= 2
        candidate = upper * math.exp(-step)
        upper = np.where(predicate(candidate), candidate, upper)
    return upper


def _estimate_mle_sizes(samples: pa.Array) -> pa.Array:
    counts = samples.flatten().to_numpy().astype(float)
    lengths = samples.value_lengths().to_numpy()
    sample_ids = np.arange(len(samples)).repeat(lengths)

    def mean_by_sample(values: np.ndarray) -> np.ndarray:
        return np.bincount(sample_ids, values, len(samples)) / lengths

    means = mean_by_sample(counts)

    def is_likelihood_decreasing(size: np.ndarray) -> np.ndarray:
        return mean_by_sample(
            polygamma(0, counts + size[sample_ids]) - polygamma(0, size)[sample_ids]
        ) < np.log1p(means / size)

    overdispersed = mean_by_sample((counts - means[sample_ids]) ** 2) > means
    sizes = np.where(
        overdispersed,
        _bisect(is_likelihood_decreasing, *SIZE_RANGE, len(samples)),
        SIZE_RANGE[1],
    )
    return pa.array(sizes, mask=means == 0)


def with_dispersion(samples: DataFrame, counts_col: str) -> DataFrame:
    """Add ``nb_size``, the maximum-likelihood size for an array of counts given their mean; null if all are 0."""
    return samples.withColumn(
        "nb_size", F.arrow_udf(_estimate_mle_sizes, "double")(counts_col)
    )


def _inverse_digamma(value: np.ndarray) -> np.ndarray:
    value = np.minimum(value, math.log(_MAX_COUNT))
    guess = 1 / np.logaddexp(0, -value)
    return guess - (polygamma(0, guess) - value) / polygamma(1, guess)


def count_quantile(
    log_mean: np.ndarray,
    log_variance: np.ndarray,
    size: np.ndarray,
    level: np.ndarray | float,
) -> np.ndarray:
    """Return a quantile of a negative-binomial or Poisson count whose log mean is Gaussian.

    The count is Poisson with a random rate, so it is at most ``k`` exactly when a Gamma(k + 1) variable exceeds that
    rate. The log of their ratio has a known cumulant generating function, and the Barndorff-Nielsen saddlepoint
    approximation gives the probability that it is positive to within about 0.01, at a cost independent of the count.
    The search runs over the saddlepoint, ``size - tilted_size``, since each saddlepoint maps to exactly one ``k``.
    """
    size, z_score = np.minimum(size, _POISSON_SIZE), np.vectorize(
        NormalDist().inv_cdf, [float]
    )(1 - level)

    def solve_gamma_shape(tilted_size: np.ndarray) -> np.ndarray:
        tilt = size - tilted_size
        return (
            _inverse_digamma(
                polygamma(0, tilted_size)
                - np.log(size)
                + log_mean
                - log_variance * tilt
            )
            - tilt
        )

    def cdf_reaches_level(tilted_size: np.ndarray) -> np.ndarray:
        tilt = size - tilted_size
        shape = solve_gamma_shape(tilted_size)
        tilt = np.where(np.abs(tilt) < 1e-6, 1e-6, tilt)
        tilt_grid = np.append(_NODES, 1)[:, None] * tilt
        curvatures = (
            polygamma(1, np.maximum(shape, 1e-9) + tilt_grid)
            + polygamma(1, size - tilt_grid)
            + log_variance
        )
        mean_curvature = _NODES * _WEIGHTS @ curvatures[:-1]
        signed_root = tilt * np.sqrt(mean_curvature)
        return (shape > 0) & (
            signed_root + np.log(curvatures[-1] / mean_curvature) / (2 * signed_root)
            <= z_score
        )

    return (
        np.ceil(
            solve_gamma_shape(_bisect(cdf_reaches_level, 1e-6, 1e12, len(size))) - 1
        )
        .clip(0)
        .astype(np.int64)
    )


def with_count_quantiles(
    scored_df: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Drop rows without a model and add a column per named quantile of the reported count, including false zeros."""

    def compute_quantile(
        log_mean: pa.Array, log_variance: pa.Array, size: pa.Array, level: pa.Array
    ) -> pa.Array:
        above_zero_share = level.to_numpy() > 0
        conditional_level = np.where(above_zero_share, level.to_numpy(), 0.5).clip(
            1e-12
        )
        counts = count_quantile(
            log_mean.to_numpy(),
            log_variance.to_numpy(),
            size.to_numpy(),
            conditional_level,
        )
        return pa.array(counts * above_zero_share)

    quantile_udf = F.arrow_udf(compute_quantile, "bigint")
    zero_share = get_zero_share(scored_df)
    quantile_cols = {
        name: quantile_udf(
            "log_mean",
            "log_variance",
            "nb_size",
            (level - zero_share) / (1 - zero_share),
        )
        for name, level in levels.items()
    }
    return scored_df.dropna(subset="nb_size").withColumns(quantile_cols)
