"""Tests of the count models against slow, simple reference implementations on simulated series with known effects."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from fevercast.functions.dates import Period
from fevercast.model import solver
from fevercast.model.design import prepare_model_rows
from fevercast.model.diagnostics import information_criteria, with_predictive_ordinate
from fevercast.model.dispersion import count_quantile, with_dispersion
from fevercast.model.experiment import INDEPENDENT, Experiment, Term
from fevercast.model.fitting import (
    Penalties,
    fit_and_score,
    fit_models,
    fit_with_penalties,
    find_failed_series,
)
from fevercast.model.pooled import fit_pooled, score_pooled
from fevercast.model.regression import fit_regression
from fevercast.model.scoring import score, term_correlations, with_credible_bands
from fevercast.operators.frames import create_local_df
from fevercast.plans.evaluation import held_out_predictions
from fevercast.plans.horizons import forecast_ahead
from fevercast.plans.model_inputs import bin_features
from tests.support import assert_rows_equal, negative_binomial_logpmf

EXPERIMENT = Experiment(
    name="simulated",
    dataset="simulated",
    train=Period(date(2017, 1, 2), date(2022, 1, 3)),
    test=Period(date(2022, 1, 3), date(2023, 1, 2)),
    features=(Term("heat", bins=10, scaled=True),),
    random_effects=(Term("iso_year", INDEPENDENT), Term("eweek", cyclic=True)),
    series_keys=("area",),
)
TRUE_SIZE = 8


def simulate_series(area, weeks=313, rate=20.0):
    """Simulate weekly counts through the end of 2022, with sinusoidal seasonality and a quadratic heat effect."""
    rng = np.random.default_rng(list(area.encode()))
    week_dates = [
        date(2022, 12, 26) - timedelta(weeks=offset)
        for offset in reversed(range(weeks))
    ]
    years, week_numbers, _ = zip(*[week_date.isocalendar() for week_date in week_dates])
    series = pd.DataFrame(
        {
            "area": area,
            "week_date": week_dates,
            "iso_year": years,
            "eweek": week_numbers,
        }
    )
    series["heat"], series["population"] = rng.uniform(-1, 1, weeks), 200_000
    series["truth"] = (
        2
        * rate
        * np.exp(
            0.5 * np.sin(2 * np.pi * series.eweek / 53)
            + series.heat**2
            - series.heat / 2
        )
    )
    series["cases"] = rng.negative_binomial(
        TRUE_SIZE, TRUE_SIZE / (TRUE_SIZE + series.truth)
    )
    return series.astype({"cases": "Int64", "population": "Int64"})


def series_to_spark_df(spark, *series):
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(series), preserve_index=False)
    )


def fitted(df, experiment=EXPERIMENT):
    return with_credible_bands(
        fit_and_score(prepare_model_rows(df, experiment), experiment)
    )


def to_sorted_pandas(df):
    return (
        df.toArrow().to_pandas().sort_values(["area", "week_date"], ignore_index=True)
    )


def test_fit_recovers_true_mean_and_size_parameter(spark):
    series = [simulate_series(area) for area in "abcdef"]
    fitted_pdf = to_sorted_pandas(fitted(series_to_spark_df(spark, *series)))
    true_means = pd.concat(series, ignore_index=True).truth
    assert (
        np.abs(np.log(fitted_pdf["mean"] / true_means))[
            fitted_pdf.phase == "test"
        ].median()
        < 0.08
    )
    assert 0.85 < true_means.between(fitted_pdf.lower, fitted_pdf.upper).mean()
    assert fitted_pdf.nb_size.mean() == pytest.approx(TRUE_SIZE, rel=0.15)


def test_fit_is_invariant_to_held_out_counts_duplicates_and_row_order(spark):
    series = simulate_series("a")
    perturbed = series.assign(cases=series.cases.where(series.iso_year < 2022, 10**6))
    perturbed.loc[300, "cases"] = None
    columns = ["week_date", "mean", "lower", "upper"]
    baseline_df, perturbed_df = (
        fitted(series_to_spark_df(spark, *inputs)).select(*columns)
        for inputs in ([series], [perturbed[::-1], perturbed])
    )
    assert sorted(baseline_df.collect()) == sorted(perturbed_df.collect())


def make_edge_case_series():
    incomplete = simulate_series("gaps")
    (
        incomplete.loc[::3, "heat"],
        incomplete.loc[::5, "cases"],
        incomplete.loc[::7, "population"],
    ) = (np.nan, None, None)
    incomplete.loc[1, ["cases", "population"]], incomplete.loc[2, "cases"] = (5, 0), -4
    return [
        incomplete,
        simulate_series("short", weeks=100),
        simulate_series("zeros").assign(cases=0),
        simulate_series("rare", rate=0.005),
        simulate_series("huge", rate=1e8),
        simulate_series("flat").assign(heat=1.0, cases=7),
        simulate_series("two values").assign(heat=lambda series: np.sign(series.heat)),
        simulate_series("far from zero").assign(
            heat=lambda series: 1e9 + series.heat.round() / 1000
        ),
        simulate_series("no heat").assign(heat=np.nan),
        simulate_series("spike").assign(
            cases=lambda series: (series.index == 100) * 10**6
        ),
    ]


def test_edge_case_series_have_finite_bands_or_are_reported_as_failed(spark):
    scored_df = fitted(series_to_spark_df(spark, *make_edge_case_series()))
    fitted_pdf = to_sorted_pandas(scored_df)
    assert_rows_equal(
        find_failed_series(scored_df, ["area"]), [("short", "too short", 48)]
    )
    assert (
        np.isfinite(fitted_pdf[["mean", "lower", "upper"]]).all(axis=1)
        == (fitted_pdf.area != "short")
    ).all()
    assert not (fitted_pdf.lower > fitted_pdf.upper).any()
    assert fitted_pdf[fitted_pdf.area == "zeros"]["mean"].max() < 0.2
    assert fitted_pdf[fitted_pdf.area == "flat"]["mean"].to_numpy() == pytest.approx(
        7, rel=0.02
    )


@pytest.mark.parametrize("keys", [("area",), ()])
def test_stored_models_reproduce_fitted_scores(spark, keys):
    experiment = replace(EXPERIMENT, series_keys=keys)
    df = series_to_spark_df(spark, *make_edge_case_series()[: None if keys else 1])
    models_df = fit_models(prepare_model_rows(df, experiment), experiment)
    columns = [*keys, "week_date", "log_mean", "log_variance", "nb_size"]
    assert_rows_equal(
        score(df, models_df, experiment).select(*columns),
        fitted(df, experiment).select(*columns),
    )


def test_stored_models_score_unseen_weeks(spark):
    series = simulate_series("a")
    train_pdf = series[(series.iso_year < 2022) & ~series.heat.between(-0.3, 0.3)]
    test_pdf = series[series.iso_year == 2022]
    models_df = fit_models(
        prepare_model_rows(series_to_spark_df(spark, train_pdf), EXPERIMENT), EXPERIMENT
    )
    outlier_pdf = test_pdf[:1].assign(week_date=date(2023, 1, 2), heat=50.0)
    scored_pdf = to_sorted_pandas(
        with_credible_bands(
            score(
                series_to_spark_df(
                    spark, test_pdf, outlier_pdf, simulate_series("unknown", 1)
                ),
                models_df,
                EXPERIMENT,
            )
        )
    )
    assert np.abs(np.log(scored_pdf["mean"] / scored_pdf.truth))[:52].median() < 0.15
    assert scored_pdf["mean"].isna().tolist() == [False] * 53 + [True]


def test_term_correlations_match_stored_covariance(spark):
    models_df = fit_models(
        prepare_model_rows(series_to_spark_df(spark, simulate_series("a")), EXPERIMENT),
        EXPERIMENT,
    )
    (model,), correlations = (
        models_df.collect(),
        term_correlations(models_df, ["area"]).collect(),
    )
    terms, sds = (
        np.array([effect[field] for effect in model.effects])
        for field in ("term", "effect_sd")
    )
    covariance = np.zeros((len(terms), len(terms)))
    covariance[np.tril_indices(len(terms))] = model.covariance
    assert len(correlations) == 6
    for row in correlations:
        block = (covariance / np.outer(sds, sds))[
            np.ix_(terms == row.term_b, terms == row.term_a)
        ]
        assert abs(row.correlation) == pytest.approx(np.abs(block).max())
        assert row.rms_correlation == pytest.approx(np.sqrt((block**2).mean()))


def fit_small_problem():
    rng = np.random.default_rng(5)
    experiment = replace(EXPERIMENT, random_effects=EXPERIMENT.random_effects[:1])
    col_indices = np.column_stack(
        [np.zeros(120, dtype=int), rng.integers(1, 5, 120), rng.integers(5, 11, 120)]
    )
    counts = rng.negative_binomial(
        4, 4 / (4 + np.exp(np.cos(col_indices[:, 2]) + col_indices[:, 1] / 4))
    ).astype(float)
    prior = solver.Prior(experiment, [np.arange(4.0), np.array([0, 1, 2, 4, 5, 9.0])])
    design = solver.DesignMatrix(col_indices, prior.width)
    return (
        design,
        counts,
        prior,
        solver.fit_posterior(design, counts, np.zeros(120), prior),
    )


def test_gaussian_approximation_matches_importance_sampling():
    design, counts, prior, posterior = fit_small_problem()
    noise = np.random.default_rng(0).standard_normal((40_000, prior.width))
    draws = posterior.effects + 1.1 * noise @ np.linalg.cholesky(posterior.covariance).T
    log_weights = negative_binomial_logpmf(
        counts, np.exp(draws[:, design.slots].sum(axis=2)), posterior.size
    ).sum(axis=1)
    log_weights += (
        (noise**2).sum(axis=1) - (draws @ prior.precision() * draws).sum(axis=1)
    ) / 2
    weights = np.exp(log_weights - log_weights.max())
    sds = np.sqrt(posterior.covariance.diagonal())
    assert (
        np.abs((np.average(draws, 0, weights) - posterior.effects) / sds).max() < 0.03
    )
    assert np.sqrt(np.cov(draws.T, aweights=weights).diagonal()) == pytest.approx(
        sds, rel=0.03
    )


def test_size_and_standard_deviations_maximise_the_marginal_posterior():
    design, counts, prior, posterior = fit_small_problem()

    def log_marginal(hyperparams):
        size, prior.sds = hyperparams[0], hyperparams[1:]
        precision = prior.precision()
        effects, covariance, _ = solver.posterior_mode(
            design, counts, np.zeros(120), size, precision
        )
        penalised_loglik = (
            negative_binomial_logpmf(
                counts, np.exp(design.predict(effects)), size
            ).sum()
            - effects @ precision @ effects / 2
        )
        log_hyperprior = (
            (np.log(prior.sds) - EXPERIMENT.sd_rate * prior.sds).sum()
            - 7 / size**0.5
            - math.log(size) / 2
        )
        return (
            penalised_loglik
            + (np.linalg.slogdet(precision)[1] + np.linalg.slogdet(covariance)[1]) / 2
            + log_hyperprior
        )

    estimates = np.r_[posterior.size, posterior.sds]
    perturbed_scores = [
        log_marginal(estimates * np.exp(0.15 * direction))
        for direction in np.r_[np.eye(3), -np.eye(3)]
    ]
    assert posterior.converged and log_marginal(estimates) > max(perturbed_scores)


def compute_mixture_pmf(row, counts):
    """Return the negative binomial PMF of counts, integrated over the row's Gaussian log mean on a fine grid."""
    grid = np.linspace(-6, 6, 241)
    means = np.exp(row["log_mean"] + grid * math.sqrt(row["log_variance"]))
    return np.average(
        np.exp(negative_binomial_logpmf(counts, means[:, None], row["nb_size"])),
        0,
        np.exp(-(grid**2) / 2),
    )


def test_leave_one_out_scores_match_refits(spark):
    series = simulate_series("a", weeks=160)
    held_out_weeks = range(0, 108, 9)
    scored_pdf = to_sorted_pandas(
        with_predictive_ordinate(fitted(series_to_spark_df(spark, series)))
    )
    folds = [
        series.assign(area=str(week), cases=series.cases.where(series.index != week))
        for week in held_out_weeks
    ]
    refits_pdf = to_sorted_pandas(fitted(series_to_spark_df(spark, *folds)))
    expected_cpo = [
        compute_mixture_pmf(
            refits_pdf[refits_pdf.area == str(week)].iloc[week], series.cases[week]
        ).item()
        for week in held_out_weeks
    ]
    assert scored_pdf.cpo[held_out_weeks].tolist() == pytest.approx(
        expected_cpo, rel=0.1
    )


def test_information_criteria_match_monte_carlo_estimates(spark):
    scored_df = fitted(series_to_spark_df(spark, simulate_series("a", weeks=160)))
    fitted_pdf, (criteria,) = (
        to_sorted_pandas(scored_df).dropna(subset="fitted_count"),
        information_criteria(scored_df, ["area"]).collect(),
    )
    means = np.random.default_rng(0).lognormal(
        fitted_pdf.log_mean, np.sqrt(fitted_pdf.log_variance), (50_000, len(fitted_pdf))
    )
    logliks = negative_binomial_logpmf(fitted_pdf.fitted_count, means, criteria.nb_size)
    deviance = (
        -2
        * negative_binomial_logpmf(
            fitted_pdf.fitted_count, fitted_pdf["mean"], criteria.nb_size
        ).sum()
    )
    assert criteria.deviance == pytest.approx(deviance)
    assert criteria.dic == pytest.approx(
        -4 * logliks.mean(axis=0).sum() - deviance, abs=0.3
    )
    assert criteria.waic == pytest.approx(
        -2 * (np.log(np.exp(logliks).mean(axis=0)) - logliks.var(axis=0)).sum(), abs=0.3
    )


@pytest.mark.parametrize("mean", [0.05, 3, 60])
@pytest.mark.parametrize(
    ("variance", "size"), [(0.001, 0.5), (0.05, 10), (0.5, 5000), (0.0001, 5000)]
)
def test_count_quantiles_match_cumulative_probabilities(mean, variance, size):
    row = {"log_mean": math.log(mean), "log_variance": variance, "nb_size": float(size)}
    for level in (0.025, 0.5, 0.975):
        (quantile,) = count_quantile(
            *[np.array([value]) for value in row.values()], level
        )
        probabilities = compute_mixture_pmf(row, np.arange(quantile + 1))
        assert probabilities[:-1].sum() - 0.015 <= level <= probabilities.sum() + 0.015


def test_size_estimate_maximises_likelihood(spark):
    samples = [
        [0, 0, 9, 1, 30],
        [100, 130, 80, 95],
        [0] * 52 + [10**6],
        [1000, 1064],
        [4, 5, 6],
        [7],
        [0, 0],
    ]
    estimates = with_dispersion(
        create_local_df(spark, zip(samples), "counts array<int>"), "counts"
    ).collect()
    assert [row.nb_size for row in estimates[2:]] == [
        pytest.approx(0.01),
        1000,
        1000,
        1000,
        None,
    ]
    for counts, size in estimates[:-1]:
        candidate_sizes = np.r_[
            np.geomspace(0.01, 1000, 200),
            np.clip([size * 0.999, size * 1.001], 0.01, 1000),
        ]
        max_loglik = max(
            negative_binomial_logpmf(counts, np.mean(counts), candidate).sum()
            for candidate in candidate_sizes
        )
        assert (
            negative_binomial_logpmf(counts, np.mean(counts), size).sum()
            >= max_loglik - 1e-8
        )


def test_boundary_value_is_assigned_to_lower_bin(spark):
    series = simulate_series("a", weeks=6).assign(heat=[0, 1, 2, 3, 10, np.nan])
    binned_df = bin_features(
        series_to_spark_df(spark, series),
        replace(EXPERIMENT, features=(Term("heat", bins=5),)),
    )
    assert_rows_equal(
        binned_df.select("bin_no", "bin_value"),
        [(1, 1.0)] * 3 + [(2, 3.0), (5, 10.0), (None, None)],
    )


def test_fixed_penalty_fit_minimises_penalised_objective(spark):
    series = simulate_series("a", weeks=120)
    series = series[~series.heat.between(0, 0.5)].reset_index(drop=True)
    series.loc[3, "heat"] = np.nan
    input_df = prepare_model_rows(
        series_to_spark_df(spark, series, simulate_series("untrained", weeks=2)),
        EXPERIMENT,
    )
    fitted_pdf = to_sorted_pandas(fit_with_penalties(input_df, EXPERIMENT, Penalties()))

    bins = np.ceil(
        10 * (series.heat - series.heat.min()) / (series.heat.max() - series.heat.min())
        - 1e-9
    ).clip(1)
    terms = [
        (series.iso_year, range(2020, 2023)),
        (series.eweek, range(1, 54)),
        (bins, range(1, 11)),
    ]
    design = np.column_stack(
        [
            np.ones(len(series)),
            *[values == level for values, levels in terms for level in levels],
        ]
    )
    penalty = np.diag([1.0] + [25] * 3 + [1] * 63)
    second_diff_indices = [
        [4 + (week + k) % 53 for k in range(3)] for week in range(53)
    ]
    second_diff_indices += [[57 + b, 58 + b, 59 + b] for b in range(8)]
    for indices in second_diff_indices:
        penalty[np.ix_(indices, indices)] += 100 * np.outer([1, -2, 1], [1, -2, 1])
    train_design = design[series.iso_year < 2022]
    effects = np.r_[3.0, np.zeros(66)]
    counts = series.cases[series.iso_year < 2022].to_numpy(float)
    for _ in range(200):
        mean = 2 * np.exp(train_design @ effects)
        gradient = (
            train_design.T @ (10 * (counts - mean) / (10 + mean)) - penalty @ effects
        )
        effects += np.linalg.solve(
            10 * train_design.T @ train_design + penalty, gradient
        )
    assert fitted_pdf["mean"].tolist() == pytest.approx(
        [*(2 * np.exp(design @ effects)), 2, 2], rel=1e-9
    )


def fit_case_regression(df, size=TRUE_SIZE, **predictors):
    return fit_regression(
        df, F.col("cases"), F.lit(0), {"intercept": F.lit(1), **predictors}, size
    )


def test_regression_solves_the_score_equations(spark):
    series = simulate_series("a")
    fit = fit_case_regression(
        series_to_spark_df(spark, series), heat=F.col("heat"), year=F.col("iso_year")
    )
    design = np.column_stack([np.ones(len(series)), series.heat, series.iso_year])
    mean = np.exp(design @ list(fit.coefficients.values()))
    covariance = np.linalg.inv(
        design.T @ (design * (mean / (1 + mean / TRUE_SIZE))[:, None])
    )
    fisher_step = (
        covariance
        @ design.T
        @ ((series.cases.to_numpy(float) - mean) / (1 + mean / TRUE_SIZE))
    )
    assert fit.converged and np.abs(fisher_step).max() < 1e-8
    assert list(fit.std_errors.values()) == pytest.approx(
        np.sqrt(covariance.diagonal()), rel=1e-7
    )


def test_regression_matches_spark_poisson_glm_for_large_size_parameter(spark):
    df = series_to_spark_df(spark, simulate_series("a"))
    poisson = GeneralizedLinearRegression(family="poisson", labelCol="cases").fit(
        VectorAssembler(inputCols=["heat"], outputCol="features").transform(df)
    )
    fit = fit_case_regression(df, size=1e8, heat=F.col("heat"))
    assert list(fit.coefficients.values()) == pytest.approx(
        [poisson.intercept, *poisson.coefficients], abs=1e-5
    )


@pytest.mark.parametrize(
    ("change", "predictor"),
    [
        (lambda series: series, "0.1"),
        (lambda series: series.assign(cases=0), "heat"),
        (
            lambda series: series.assign(cases=series.cases.where(series.heat < 0, 0)),
            "int(heat >= 0)",
        ),
        (lambda series: series[:1], "heat"),
    ],
    ids=["collinear", "all zero", "separated", "one row"],
)
def test_regression_without_unique_finite_mle_returns_no_estimates(
    spark, change, predictor
):
    fit = fit_case_regression(
        series_to_spark_df(spark, change(simulate_series("a"))), x=F.expr(predictor)
    )
    assert not fit.converged and fit.coefficients == fit.std_errors == {
        "intercept": None,
        "x": None,
    }


def test_pooled_model_scores_short_and_unseen_series(spark):
    series = [simulate_series(f"a{n}", weeks=70, rate=5.0 * (n + 1)) for n in range(40)]
    df = series_to_spark_df(
        spark, *series, simulate_series("new", weeks=5).assign(heat=np.nan)
    )
    model = fit_pooled(
        df.where("iso_year < 2022 OR (eweek % 2 = 0 AND area != 'new')"), EXPERIMENT
    )
    scored_pdf = to_sorted_pandas(
        score_pooled(df.where("iso_year = 2022 AND eweek % 2 = 1"), model, EXPERIMENT)
    )
    assert all(curve.converged for curve in model.curves.collect())
    assert (scored_pdf["mean"] > 0).all()
    assert (
        np.abs(np.log(scored_pdf["mean"] / scored_pdf.truth))[
            scored_pdf.area != "new"
        ].median()
        < 0.08
    )


def test_covariance_is_exactly_symmetric():
    rng = np.random.default_rng(0)
    design = solver.DesignMatrix(
        np.column_stack([np.zeros(200, int), rng.integers(1, 30, 200)]), 30
    )
    covariance = solver.posterior_mode(
        design, rng.poisson(5, 200) * 1.0, np.zeros(200), 4.0, np.eye(30) + 1e6
    )[1]
    assert (covariance == covariance.T).all()


def test_held_out_predictions_ignore_rows_with_invalid_count_or_population(spark):
    series = simulate_series("a")
    invalid_pdf = series.iloc[[3, 50, 100, 300]].assign(heat=[99.0, -99.0, 50.0, 70.0])
    invalid_pdf["cases"], invalid_pdf["population"] = pd.array(
        [None, -1, 5, 5]
    ), pd.array([9, 9, 0, None])
    valid_pdf = series.drop(invalid_pdf.index)
    predictions = [
        held_out_predictions(series_to_spark_df(spark, *inputs), EXPERIMENT)
        for inputs in ([valid_pdf, invalid_pdf], [valid_pdf])
    ]
    assert_rows_equal(*predictions)


def test_forecast_ahead_learns_lagged_effect_without_data_leakage(spark, warehouse):
    series = simulate_series("a")
    series["heat"], origin = series.heat.shift(-4).fillna(0), date(2022, 6, 6)
    forecasts = []
    for history in (series, series[series.week_date <= origin]):
        warehouse.publish(
            series_to_spark_df(spark, history, simulate_series("short", 80)),
            EXPERIMENT.dataset,
            "Simulated series",
        )
        forecasts.append(
            forecast_ahead(warehouse, EXPERIMENT, [4, 9]).toArrow().to_pandas()
        )
    full_pdf, truncated_pdf = forecasts
    assert_rows_equal(
        *[
            pdf.drop(columns="cases_actual").values
            for pdf in (full_pdf[full_pdf.origin_date <= origin], truncated_pdf)
        ]
    )
    origin_counts = (
        full_pdf.groupby(["area", "horizon_weeks", "train_rows"]).size().to_dict()
    )
    assert origin_counts == {("a", 4, 257): 52, ("a", 9, 252): 52}
    assert (
        full_pdf.cases_actual.isna().sum() == 4 + 9
        and full_pdf.lower.lt(full_pdf.upper).all()
    )
    errors = (
        full_pdf.merge(series)
        .eval("error = abs(log(mean / truth))")
        .groupby("horizon_weeks")
        .error.median()
    )
    assert errors[4] < min(0.15, errors[9])
    assert warehouse.read("simulated_ahead_trouble").count() == 2


def test_forecast_is_independent_of_data_after_origin(spark, warehouse):
    series = simulate_series("a")
    origin = date(2022, 3, 7)
    forecasts = []
    history_mask = series.week_date <= origin
    perturbed = series.copy()
    perturbed.loc[~history_mask, ["heat", "cases", "population"]] *= 9
    for variant in (series, perturbed, series[history_mask]):
        warehouse.publish(
            series_to_spark_df(spark, variant), EXPERIMENT.dataset, "Simulated"
        )
        forecast_df = forecast_ahead(warehouse, EXPERIMENT, [4])
        forecasts.append(
            forecast_df.where(F.col("origin_date") <= origin)
            .drop("cases_actual")
            .toArrow()
        )
    assert len(forecasts[0]) == 10
    assert_rows_equal(forecasts[1], forecasts[0])
    assert_rows_equal(forecasts[2], forecasts[0])
