"""Tests for autoregressive model fits on long weekly series of simulated counts."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from fevercast.model import solver
from fevercast.model.design import prepare_model_rows
from fevercast.model.experiment import Term
from fevercast.model.fitting import fit_models
from fevercast.model.scoring import score
from tests.test_model import (
    EXPERIMENT,
    fitted,
    series_to_spark_df,
    to_sorted_pandas,
    simulate_series,
)

SEASON = Term("eweek", "rw1", cyclic=True)
TREND = Term("week_no", "ar1")
HEAT = Term("heat", "ar1")


def fit_weekly_series(prior_factory, terms, length, **family):
    """Fit a series with gaps, held-out weeks and missing levels. Return the full design matrix and the posterior."""
    rng = np.random.default_rng(length)
    weeks = np.sort(rng.choice(length + length // 10, length, replace=False))
    term_values = {SEASON: weeks % 52, TREND: weeks, HEAT: rng.integers(0, 12, length)}
    positions, level_indices = zip(
        *[np.unique(term_values[term], return_inverse=True) for term in terms]
    )
    *starts, width = np.cumsum([1, *map(len, positions)])
    col_indices = [
        np.where(rng.random(length) < 0.02, width, start + indices)
        for start, indices in zip(starts, level_indices)
    ]
    col_indices = np.column_stack([0 * weeks, *col_indices])
    train_mask = weeks % 10 > 0
    means = np.exp(
        3
        + np.sin(weeks / 30) / 2
        + np.cos(2 * np.pi * weeks / 52) / 3
        + term_values[HEAT] / 20
    )
    counts = rng.negative_binomial(20, 20 / (20 + means)).astype(float)
    prior = prior_factory(
        replace(EXPERIMENT, features=(), random_effects=terms), positions
    )
    fit = solver.fit_posterior(
        solver.DesignMatrix(col_indices[train_mask], width),
        counts[train_mask],
        np.zeros(train_mask.sum()),
        prior,
        **family
    )
    return solver.DesignMatrix(col_indices, width), fit


@pytest.mark.parametrize(
    ("terms", "length", "family"),
    [
        ((SEASON, TREND), 257, {}),
        ((TREND,), 101, {"overdispersed": False}),
        ((TREND, SEASON), 128, {"zero_inflated": True}),
        ((SEASON, TREND, HEAT), 190, {}),
    ],
)
def test_block_fit_matches_dense_fit(terms, length, family):
    design, block_fit = fit_weekly_series(solver.series_prior, terms, length, **family)
    _, dense_fit = fit_weekly_series(solver.Prior, terms, length, **family)
    assert (
        block_fit.converged
        and dense_fit.converged
        and not isinstance(block_fit.covariance, np.ndarray)
    )
    for attr in ("effects", "size", "sds", "correlations", "zero_share"):
        assert getattr(block_fit, attr) == pytest.approx(
            getattr(dense_fit, attr), rel=1e-7, abs=1e-8
        )
    assert block_fit.dense_covariance() == pytest.approx(dense_fit.covariance, abs=1e-9)
    assert design.variances(block_fit.covariance) == pytest.approx(
        design.variances(dense_fit.covariance), abs=1e-9
    )


def test_fit_memory_grows_at_most_linearly_with_series_length():
    def measure_fit_memory(length):
        tracemalloc.start()
        try:
            design, fit = fit_weekly_series(
                solver.series_prior, (SEASON, TREND), length
            )
            assert fit.converged and (design.variances(fit.covariance) > 0).all()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_fit_memory(1600) < min(5 * measure_fit_memory(400), 8 * 1600**2)


def test_stored_model_with_long_trend_reproduces_fitted_scores(spark):
    experiment = replace(EXPERIMENT, random_effects=(SEASON, TREND))
    df = series_to_spark_df(spark, simulate_series("a", 200)).selectExpr(
        "*", "unix_date(week_date) div 7 AS week_no"
    )
    fitted_pdf = to_sorted_pandas(fitted(df, experiment))
    scored_pdf = to_sorted_pandas(
        score(
            df, fit_models(prepare_model_rows(df, experiment), experiment), experiment
        )
    )
    for column in ("log_mean", "log_variance"):
        assert scored_pdf[column].to_numpy() == pytest.approx(
            fitted_pdf[column].to_numpy()
        )
