"""The predictive cumulative distribution function (CDF) of a count whose expectation is uncertain.

The count is Poisson with a random rate, so it is at most ``k`` exactly when a Gamma(k + 1) variable exceeds that rate.
The log of their ratio has a known characteristic function, which is inverted as in Davies (1973). The inversion uses
the same number of terms for any count, and is accurate to about four decimal places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.model.solver import polygamma

_HALF_STEPS = np.arange(96) + 0.5
# Tail probability beyond this many standard deviations is treated as zero.
_INTEGRATION_RANGE = 10
_ROWS_PER_BATCH = 512


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute complex ``ln(gamma(x))`` up to a constant, by Stirling's series at ``x + 3`` and the gamma recurrence."""
    z = x + 3
    return (
        (z - 0.5) * np.log(z)
        - z
        + (1 / 12 - 1 / (360 * z * z)) / z
        - np.log(x * (x + 1) * (x + 2))
    )


def count_cdf(
    count: np.ndarray, log_mean: np.ndarray, log_variance: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return ``P(X <= count)`` for a negative-binomial or Poisson ``X`` whose log expectation is Gaussian."""
    shape = np.floor(count).clip(0) + 1
    is_dispersed = np.isfinite(size)
    size = np.where(is_dispersed, size, 1)
    mean_log_ratio = (
        polygamma(0, shape)
        - log_mean
        - is_dispersed * (polygamma(0, size) - np.log(size))
    )
    half_width = _INTEGRATION_RANGE * np.sqrt(
        polygamma(1, shape) + log_variance + is_dispersed * polygamma(1, size)
    )
    nodes = (
        1j * _HALF_STEPS[:, None] * 2 * math.pi / (np.abs(mean_log_ratio) + half_width)
    )
    dispersion_term = is_dispersed * (
        _log_gamma(size - nodes) - _log_gamma(size) + nodes * np.log(size)
    )
    expectation_term = nodes**2 * log_variance / 2 - nodes * log_mean
    characteristic_fn = np.exp(
        _log_gamma(shape + nodes)
        - _log_gamma(shape)
        + dispersion_term
        + expectation_term
    )
    cdf = 0.5 + (characteristic_fn.imag / _HALF_STEPS[:, None]).sum(axis=0) / math.pi
    return np.where(
        np.abs(mean_log_ratio) < half_width, cdf.clip(0, 1), mean_log_ratio > 0
    ) * (count >= 0)


def get_zero_share(scored_df: DataFrame) -> Column:
    """Return the zero-inflation probability of scored rows, or 0 if the likelihood is not zero-inflated."""
    return (
        F.coalesce("zero_share", F.lit(0.0))
        if "zero_share" in scored_df.columns
        else F.lit(0.0)
    )


def reported_count_cdf(
    count: Column,
    log_mean: Column,
    log_variance: Column,
    size: Column,
    zero_share: Column,
) -> Column:
    """Evaluate :func:`count_cdf` with zero-inflation probability ``zero_share``. Return null if any input is null."""

    def compute_cdf(
        count: pa.Array, log_mean: pa.Array, log_variance: pa.Array, size: pa.Array
    ) -> pa.Array:
        inputs = np.array(
            [
                values.to_numpy(zero_copy_only=False)
                for values in (count, log_mean, log_variance, size)
            ]
        )
        is_missing = np.isnan(inputs).any(axis=0)
        probabilities = np.zeros(len(count))
        for batch_indices in np.array_split(
            np.flatnonzero(~is_missing), len(count) // _ROWS_PER_BATCH + 1
        ):
            probabilities[batch_indices] = count_cdf(*inputs[:, batch_indices])
        return pa.array(probabilities, mask=is_missing)

    true_count_cdf = F.arrow_udf(compute_cdf, "double")(
        count.cast("double"), log_mean, log_variance, size
    )
    return zero_share * (count >= 0).cast("int") + (1 - zero_share) * true_count_cdf
