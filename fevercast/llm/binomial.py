"""Exact binomial tail probabilities and confidence bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fevercast.functions.likelihood import log_gamma

_BISECTION_STEPS = 40


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``events`` in ``trials``. Requires ``events <= trials * rate``.

    Terms more than ten standard deviations below ``events`` are negligible in double precision and are skipped.
    """
    min_k = F.greatest(events - F.ceil(10 * F.sqrt(events)) - 40, F.lit(0))
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(min_k, events),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    log_binom_coef = (
        log_gamma(trials + 1.0)
        - log_gamma(events + 1.0)
        - log_gamma(trials - events + 1.0)
    )
    return cdf_to_pmf_ratio * F.exp(
        log_binom_coef + events * F.ln(rate) + (trials - events) * F.log1p(-rate)
    )


def clopper_pearson_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound: the rate at which the CDF at ``events`` equals ``alpha``."""

    def bisection_step(interval: Column, _: Column) -> Column:
        low, high = interval[0], interval[1]
        middle = (low + high) / 2
        is_below_bound = binomial_cdf(events, trials, middle) > alpha
        return F.when(is_below_bound, F.array(middle, high)).otherwise(
            F.array(low, middle)
        )

    bracket = F.array(events / trials, F.lit(1.0))
    return F.when(
        events < trials,
        F.aggregate(
            F.array_repeat(F.lit(0), _BISECTION_STEPS), bracket, bisection_step
        )[1],
    ).otherwise(1.0)
