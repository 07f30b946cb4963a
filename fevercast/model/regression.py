"""Distributed count regression over any number of rows. Each Newton step is a single Spark aggregation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.runtime import cached

MAX_PASSES = 40
# Newton's method converges quadratically, so the error is negligible after a step this small in the linear predictor.
_STEP_TOLERANCE = 1e-6
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RegressionResult:
    """Estimates by predictor. They are None unless the fit ``converged`` on a unique, finite maximum."""

    coefficients: Mapping[str, float | None]
    std_errors: Mapping[str, float | None]
    fitted_rows: int
    converged: bool


class _LikelihoodSums(NamedTuple):
    rows: int
    cases: float
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def _aggregate_likelihood_sums(
    df: DataFrame, num_predictors: int, log_mean: str, slope: str, weight: str
) -> _LikelihoodSums:
    """Aggregate the log-likelihood, gradient and information matrix from the given per-row SQL expressions."""
    lower_indices = np.tril_indices(num_predictors)
    totals = (
        df.selectExpr("*", f"{log_mean} AS log_mean")
        .selectExpr("*", "exp(log_mean) AS mean")
        .selectExpr("*", f"{slope} AS slope", f"{weight} AS weight")
        .selectExpr(
            "count(*)",
            "sum(count)",
            "sum(count * log_mean - if(size = double('inf'), mean, (count + size) * ln(size + mean)))",
            *[f"sum(slope * x{i})" for i in range(num_predictors)],
            *[f"sum(weight * x{i} * x{j})" for i, j in zip(*lower_indices)],
        )
        .collect()[0]
    )
    values = np.array(totals[3:], dtype=float)
    information = np.zeros((num_predictors, num_predictors))
    information[lower_indices] = information.T[lower_indices] = values[num_predictors:]
    return _LikelihoodSums(*totals[:3], values[:num_predictors], information)


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix, or return None if the predictors are collinear. The check is scale-invariant."""
    if not (np.isfinite(information).all() and (information.diagonal() > 0).all()):
        return None
    scales = np.sqrt(np.outer(information.diagonal(), information.diagonal()))
    scaled = information / scales
    return (
        np.linalg.inv(scaled) / scales
        if np.linalg.eigvalsh(scaled)[0] > _SINGULARITY_TOLERANCE
        else None
    )


def fit_regression(
    df: DataFrame,
    count: Column,
    offset: Column,
    predictors: Mapping[str, Column],
    size: float,
) -> RegressionResult:
    """Maximise the likelihood at a fixed ``size``, which is infinite for Poisson counts.

    Standard errors come from the expected information.
    """
    names = list(predictors)
    num_predictors = len(predictors)
    columns = {"count": count, "offset": offset} | {
        f"x{i}": value for i, value in enumerate(predictors.values())
    }
    slope = "(count - mean) / (1 + mean / size)"
    expected_weight = "mean / (1 + mean / size)"
    observed_weight = f"{expected_weight} * (1 + count / size) / (1 + mean / size)"

    with cached(
        df.select(
            *[value.cast("double").alias(name) for name, value in columns.items()]
        )
    ) as projected_df:
        training_df = projected_df.withColumn("size", F.lit(float(size)))

        def compute_sums(coefficients: np.ndarray, weight: str) -> _LikelihoodSums:
            terms = [
                f"{value!r}D * x{i}" for i, value in enumerate(coefficients.tolist())
            ]
            return _aggregate_likelihood_sums(
                training_df,
                num_predictors,
                " + ".join(["offset", *terms]),
                slope,
                weight,
            )

        # Weighted least squares on the log counts gives an initial estimate close to the maximum.
        initial = _aggregate_likelihood_sums(
            training_df,
            num_predictors,
            "ln(count + 0.5)",
            f"(log_mean - offset) * {expected_weight}",
            expected_weight,
        )
        failed_result = RegressionResult(
            dict.fromkeys(names), dict.fromkeys(names), initial.rows, converged=False
        )
        if (
            not initial.cases
            or (inverse := _invert_information(initial.information)) is None
        ):
            return failed_result

        estimate, step, best_loglik = (
            np.zeros(num_predictors),
            inverse @ initial.gradient,
            -np.inf,
        )
        for _ in range(MAX_PASSES):
            trial = compute_sums(estimate + step, observed_weight)
            if not (
                np.isfinite(trial.log_likelihood)
                and trial.log_likelihood >= best_loglik - 1e-9 * abs(best_loglik)
            ):
                step = step / 2
                continue
            if (inverse := _invert_information(trial.information)) is None:
                return failed_result
            estimate, step, best_loglik = (
                estimate + step,
                inverse @ trial.gradient,
                trial.log_likelihood,
            )
            if step @ initial.information @ step < initial.rows * _STEP_TOLERANCE**2:
                break
        else:
            return failed_result

        estimate = estimate + step
        if (
            covariance := _invert_information(
                compute_sums(estimate, expected_weight).information
            )
        ) is None:
            return failed_result
    std_errors = dict(zip(names, np.sqrt(covariance.diagonal()).tolist()))
    return RegressionResult(
        dict(zip(names, estimate.tolist())), std_errors, initial.rows, converged=True
    )
