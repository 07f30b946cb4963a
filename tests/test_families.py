"""Tests for alternative likelihoods, term models and joint posterior draws on series with known ground truth."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fevercast.model import banded, solver
from fevercast.model.design import prepare_model_rows
from fevercast.model.diagnostics import information_criteria, with_predictive_ordinate
from fevercast.model.experiment import Term
from fevercast.model.fitting import Penalties, fit_models
from fevercast.model.scoring import score
from fevercast.plans import forecasts, likelihoods, outlooks
from tests.support import assert_rows_equal, negative_binomial_logpmf, settings
from tests.test_model import (
    EXPERIMENT,
    TRUE_SIZE,
    fitted,
    series_to_spark_df,
    to_sorted_pandas,
    simulate_series,
)

POISSON_EXPERIMENT = replace(EXPERIMENT, family="poisson")


def with_poisson_counts(series):
    return series.assign(cases=np.random.default_rng(0).poisson(series.truth))


def test_waic_selects_generating_likelihood_per_series(spark, warehouse):
    # Use a constant mean, since the binning error of a varying curve would look like overdispersion.
    constant_series = with_poisson_counts(simulate_series("b").assign(truth=40.0))
    warehouse.publish(
        series_to_spark_df(spark, simulate_series("a"), constant_series),
        "simulated",
        "Simulated",
    )
    comparison_df = likelihoods.compare_families(
        warehouse, [EXPERIMENT, POISSON_EXPERIMENT]
    )
    waic = {(row.area, row.family): row.waic for row in comparison_df.collect()}
    assert (
        waic["a", "poisson"] > waic["a", "nbinomial"] + 500
        and waic["b", "poisson"] < waic["b", "nbinomial"] + 2
    )
    preferred_df = comparison_df.where("preferred").select("area", "family").distinct()
    assert_rows_equal(
        preferred_df,
        [min((key for key in waic if key[0] == area), key=waic.get) for area in "ab"],
    )
    with pytest.raises(ValueError, match="another likelihood"):
        likelihoods.compare_families(
            warehouse, [POISSON_EXPERIMENT, POISSON_EXPERIMENT]
        )


def test_poisson_diagnostics_use_poisson_likelihood(spark):
    series = with_poisson_counts(simulate_series("a"))
    fit_df = fitted(series_to_spark_df(spark, series), POISSON_EXPERIMENT)
    rows = to_sorted_pandas(fit_df).dropna(subset="fitted_count")
    criteria = information_criteria(fit_df, ["area"]).first()
    assert criteria.deviance == pytest.approx(
        -2 * negative_binomial_logpmf(rows.fitted_count, rows["mean"], 1e8).sum(), 1e-5
    )
    assert series.truth[rows.index].between(rows.lower, rows.upper).mean() > 0.6
    (loo_deviance,) = (
        with_predictive_ordinate(fit_df).select(-2 * F.sum(F.ln("cpo"))).first()
    )
    assert loo_deviance == pytest.approx(criteria.waic, 0.01)


@pytest.mark.parametrize("family", ["zeroinflatednbinomial1", "zeroinflatedpoisson1"])
def test_zero_inflated_fit_recovers_false_zero_share_despite_true_zeros(
    spark, warehouse, family
):
    scenarios = {
        "none": (20, 0),
        "some": (20, 0.3),
        "most": (20, 0.7),
        "rare": (1, 0.3),
        "only true": (1, 0),
    }
    series = []
    for area, (rate, share) in scenarios.items():
        area_series = (
            simulate_series(area, 1000, rate)
            if "nbinomial" in family
            else with_poisson_counts(simulate_series(area, 1000, rate))
        )
        is_false_zero = np.random.default_rng(1).random(len(area_series)) < share
        series.append(
            area_series.assign(
                cases=area_series.cases * ~is_false_zero, lost=is_false_zero
            )
        )
    warehouse.publish(
        series_to_spark_df(spark, *series, series[0].assign(area="silent", cases=0)),
        "simulated",
        "Simulated",
    )
    estimates = to_sorted_pandas(
        likelihoods.find_false_zeros(warehouse, replace(EXPERIMENT, family=family))
    )
    assert estimates[estimates.area == "silent"].zero_share.between(0, 1).sum() == 1000
    for area, rows in estimates.merge(pd.concat(series)).groupby("area"):
        assert rows.zero_share.max() == pytest.approx(scenarios[area][1], abs=0.05)
        assert rows.false_zero.mean() == pytest.approx(rows.zero_share.max(), abs=0.01)
        assert rows["mean"].sum() == pytest.approx(rows.truth.sum(), rel=0.1)
        assert (rows.false_zero.isna() == rows.masked).all() and not rows.false_zero[
            rows.cases > 0
        ].any()


@pytest.mark.parametrize("rho", [-0.5, 0.3, 0.95])
def test_ar1_recovers_correlation_with_missing_weeks(rho):
    rng, trend = np.random.default_rng(2), [0.0]
    for shock in rng.normal(0, 0.4 * np.sqrt(1 - rho**2), 499):
        trend.append(rho * trend[-1] + shock)
    weeks = np.flatnonzero(rng.random(500) < 0.8)
    design = solver.DesignMatrix(
        np.column_stack([0 * weeks, 1 + np.arange(len(weeks))]), 1 + len(weeks)
    )
    prior = solver.Prior(
        replace(POISSON_EXPERIMENT, features=(), random_effects=(Term("week", "ar1"),)),
        [weeks],
    )
    counts = rng.poisson(200 * np.exp(np.take(trend, weeks))).astype(float)
    fit = solver.fit_posterior(
        design, counts, np.full(len(weeks), np.log(200)), prior, overdispersed=False
    )
    assert fit.converged and (fit.correlations[0], fit.sds[0]) == pytest.approx(
        (rho, 0.4), abs=0.1
    )


def test_term_priors_match_definitions():
    positions = np.array([0, 1, 2, 5, 7.0])
    values = np.array([0.3, -1, 2, 0.5, 4])
    correlations = (-0.8) ** np.abs(np.subtract.outer(positions, positions))
    diagonal, off_diagonal, log_det = solver.ar1_precision(positions, -0.8)
    assert banded.build_tridiagonal(
        diagonal, off_diagonal
    ) @ correlations == pytest.approx(np.eye(5), abs=1e-12)
    assert log_det == pytest.approx(-np.linalg.slogdet(correlations)[1])
    squared_diffs = np.diff(values) ** 2
    wraparound_penalty = (values[0] - values[-1]) ** 2
    assert values @ solver.step_penalty(positions) @ values == pytest.approx(
        (squared_diffs / np.diff(positions)).sum()
    )
    assert values @ solver.step_penalty(
        positions, cyclic=True
    ) @ values == pytest.approx(squared_diffs.sum() + wraparound_penalty)


@pytest.mark.parametrize("band", [slice(2, 3), slice(2, 40)])
def test_banded_operations_match_dense_operations(band):
    rng = np.random.default_rng(0)
    size = band.stop - band.start
    dense = rng.normal(size=(43, 43))
    blocks = np.eye(43)
    matrix = dense + dense.T + 50 * np.eye(43)
    matrix[band, band] = blocks[band, band] = banded.build_tridiagonal(
        np.full(size, 50.0), rng.normal(0, 9, size - 1)
    )
    assert banded.symmetric_inverse(matrix, band) == pytest.approx(
        np.linalg.inv(matrix), abs=1e-12
    )
    assert banded.matmul_block_diagonal(dense, blocks, band) == pytest.approx(
        dense @ blocks
    )


@pytest.mark.parametrize("model", ["iid", "rw1", "ar1"])
def test_binned_feature_supports_any_term_model(spark, model):
    experiment = replace(
        EXPERIMENT, features=(Term("heat", model, bins=10, scaled=True),)
    )
    series = simulate_series("a")
    input_df = series_to_spark_df(spark, series)
    fit = to_sorted_pandas(fitted(input_df, experiment))
    models = fit_models(prepare_model_rows(input_df, experiment), experiment)
    assert (fit.status == "converged").all() and np.abs(
        np.log(fit["mean"] / series.truth)
    ).median() < 0.1
    assert to_sorted_pandas(
        score(input_df, models, experiment)
    ).log_mean.to_numpy() == pytest.approx(fit.log_mean.to_numpy())


def test_fixed_rw1_and_ar1_penalties_match_definitions():
    levels = np.arange(1.0, 6)
    values = np.array([0.3, -1, 2, 0.5, 4])
    penalties = Penalties(step=7, rho=0.5)
    rw1_precision, ar1_precision = (
        penalties.precision(Term("heat", model), levels) for model in ("rw1", "ar1")
    )
    assert values @ rw1_precision @ values == pytest.approx(
        values @ values + 7 * (np.diff(values) ** 2).sum()
    )
    assert np.linalg.inv(ar1_precision) == pytest.approx(
        0.5 ** np.abs(np.subtract.outer(levels, levels)) / 25
    )


@pytest.mark.parametrize("job", [forecasts.refit_quickly, forecasts.forecast_pooled])
def test_pooled_and_quick_fits_support_poisson_and_any_term_model(
    spark, warehouse, job
):
    terms = {
        "features": (Term("heat", "ar1", bins=20),),
        "random_effects": (Term("eweek", "rw1", cyclic=True),),
    }
    series = [
        with_poisson_counts(simulate_series(f"area {i}", rate=10.0 * i))
        for i in range(1, 7)
    ]
    warehouse.publish(series_to_spark_df(spark, *series), "simulated", "Simulated")
    rows = (
        to_sorted_pandas(job(warehouse, replace(POISSON_EXPERIMENT, **terms)))
        .merge(pd.concat(series))
        .query("iso_year == 2022")
    )
    assert (
        len(rows) == 6 * 52
        and np.abs(np.log(rows["mean"] / rows.truth)).median() < 0.05
    )


def test_pooled_poisson_regression_solves_score_equations(spark, warehouse):
    series = simulate_series("a").query("iso_year < 2022")
    warehouse.publish(series_to_spark_df(spark, series), "simulated", "Simulated")
    coefficients = dict(
        forecasts.regress_pooled(warehouse, POISSON_EXPERIMENT)
        .select("term", "coefficient")
        .collect()
    )
    angle = 2 * np.pi * series.eweek / 53
    design = pd.DataFrame(
        {
            "intercept": 1.0,
            "heat": series.heat,
            "week_sin": np.sin(angle),
            "week_cos": np.cos(angle),
        }
    )
    residuals = series.cases.astype(float) - 2 * np.exp(
        design @ pd.Series(coefficients)
    )
    assert (design.T @ residuals).abs().max() < 1e-5


@pytest.mark.parametrize(
    "job",
    [forecasts.refit_quickly, forecasts.forecast_pooled, forecasts.regress_pooled],
)
def test_pooled_and_quick_fits_reject_zero_inflated_family(spark, warehouse, job):
    warehouse.publish(
        series_to_spark_df(spark, simulate_series("a")), "simulated", "Simulated"
    )
    with pytest.raises(ValueError, match="only nbinomial"):
        job(warehouse, replace(EXPERIMENT, family="zeroinflatedpoisson1"))


def trained(warehouse, *series):
    """Publish the series, then train and store models using only data from before the test year."""
    warehouse.publish(
        series_to_spark_df(warehouse.spark, *series), "simulated", "Simulated"
    )
    return forecasts.train(
        warehouse, EXPERIMENT, warehouse.read("simulated").where("iso_year < 2022")
    )


def test_draws_match_marginal_posteriors_and_are_correlated_across_weeks(warehouse):
    models = trained(warehouse, simulate_series("a"), simulate_series("too short", 60))
    draws = (
        outlooks.simulate_season(warehouse, EXPERIMENT, draws=4100)
        .toArrow()
        .to_pandas()
    )
    scored = to_sorted_pandas(
        score(
            warehouse.read("simulated").where("iso_year = 2022 AND area = 'a'"),
            models,
            EXPERIMENT,
        )
    )
    log_means = np.log(
        draws.pivot(index="draw", columns="week_date", values="expected").to_numpy()
    )
    assert log_means.shape == (4100, 52) and len(np.unique(log_means[:, 0])) == 4100
    assert log_means.mean(axis=0) == pytest.approx(scored.log_mean.to_numpy(), abs=0.01)
    assert log_means.var(axis=0) == pytest.approx(
        scored.log_variance.to_numpy(), rel=0.1
    )
    assert log_means.sum(axis=1).var() > 3 * log_means.var(axis=0).sum()
    variances = draws.expected + draws.expected**2 / scored.nb_size[0]
    assert ((draws.cases - draws.expected) ** 2 / variances).mean() == pytest.approx(
        1, abs=0.03
    )


def test_outlook_depends_on_seed_but_not_on_partitioning_other_series_or_holdout_cases(
    spark, warehouse
):
    def collect_outlook(seed):
        outlook_df = outlooks.outlook(
            warehouse, EXPERIMENT, draws=600, seed=seed
        ).where("area = 'a'")
        return outlook_df.drop("total_actual", "peak_actual").collect()

    series = simulate_series("a")
    trained(warehouse, series)
    baseline = collect_outlook(1)
    reseeded = collect_outlook(2)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False}
    ):
        trained(
            warehouse,
            simulate_series("b"),
            series.assign(cases=series.cases.where(series.iso_year < 2022))[::-1],
        )
        assert collect_outlook(1) == baseline != reseeded


def test_single_series_supports_empty_series_keys(spark, warehouse):
    experiment = replace(POISSON_EXPERIMENT, series_keys=())
    warehouse.publish(
        series_to_spark_df(spark, simulate_series("a")), "simulated", "Simulated"
    )
    forecasts.forecast(warehouse, experiment)
    (row,) = outlooks.outlook(warehouse, experiment, draws=100).collect()
    assert (
        row.season_weeks == 52 and row.total_lower < row.total_median < row.total_upper
    )


def test_season_intervals_have_about_95_percent_coverage_for_unseen_year_effects(
    warehouse,
):
    rng, series = np.random.default_rng(5), []
    for area_series in (simulate_series(f"area {i}", 522) for i in range(120)):
        means = area_series.truth * np.exp(
            rng.normal(0, 0.2, 30)[area_series.iso_year - 2000]
        )
        series.append(
            area_series.assign(
                cases=rng.negative_binomial(TRUE_SIZE, TRUE_SIZE / (TRUE_SIZE + means))
            )
        )
    trained(warehouse, *series)
    rows = outlooks.outlook(warehouse, EXPERIMENT, draws=500).toArrow().to_pandas()
    assert (
        0.87 < rows.total_actual.between(rows.total_lower, rows.total_upper).mean() < 1
    )
    assert 0.87 < rows.peak_actual.between(rows.peak_lower, rows.peak_upper).mean()
