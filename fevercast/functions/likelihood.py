"""Negative binomial likelihood with variance ``mean + mean**2 / size``. Reduces to Poisson when size is infinite."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 6


def log_gamma(x: Column) -> Column:
    """Approximate ``ln(gamma(x))`` for ``x > 0`` to about 1e-9, using Stirling's series at ``x + 6`` and shifting back."""
    z = x + float(_SHIFT)
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = reduce(operator.mul, [x + float(k) for k in range(_SHIFT)])
    return (
        (z - 0.5) * F.ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.ln(rising_factorial)
    )


def log_normalizer(count: Column, size: Column) -> Column:
    """Return the terms of the log-PMF that don't depend on the mean."""
    size_terms = log_gamma(count + size) - log_gamma(size) + size * F.ln(size)
    return F.when(size == math.inf, 0).otherwise(size_terms) - log_gamma(count + 1)


def log_kernel(count: Column, log_mean: Column, size: Column) -> Column:
    """Return the terms of the log-PMF that depend on the mean."""
    mean = F.exp(log_mean)
    return count * log_mean - F.when(size == math.inf, mean).otherwise(
        (count + size) * F.ln(size + mean)
    )


def zero_inflated_log_probability(
    log_probability: Column, count: Column, zero_inflation: Column
) -> Column:
    """Adjust a count's log-probability given that a fraction ``zero_inflation`` of all counts are false zeros."""
    may_be_false_zero = (count == 0) & (zero_inflation > 0)
    zero_log_prob = F.ln(zero_inflation + (1 - zero_inflation) * F.exp(log_probability))
    return F.when(may_be_false_zero, zero_log_prob).otherwise(
        log_probability + F.log1p(-zero_inflation)
    )


def false_zero_probability(
    count: Column, log_mean: Column, size: Column, zero_inflation: Column
) -> Column:
    """Return the posterior probability of a false zero given the prior ``zero_inflation``, or 0 for a positive count."""
    mean = F.exp(log_mean)
    p_zero = F.exp(
        -F.when(size == math.inf, mean).otherwise(size * F.log1p(mean / size))
    )
    return F.when(count > 0, 0.0).when(
        count == 0,
        F.try_divide(zero_inflation, zero_inflation + (1 - zero_inflation) * p_zero),
    )
