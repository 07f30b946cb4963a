"""The forecasts on the delivered series: complete, consistent with each other, and better than a plain rate."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from fevercast.plans import (
    evaluation,
    forecasts,
    horizons,
    likelihoods,
    model_inputs,
    outlooks,
    surveillance,
    training,
    trends,
)
from tests.forecasting import (
    KEY,
    TEST_END,
    TEST_START,
    assert_beats_baseline,
    error,
    read_input_weeks,
    join_output_to_input,
    predict_baseline,
)
from tests.support import connect_duckdb, negative_binomial_logpmf

FEATURES = [
    "days_since_switch",
    "max_t_scale_12_wk_avg_0",
    "nino34_12_wk_avg_4",
    "days_no_rain_12_wk_total_0",
]


@pytest.fixture(scope="module")
def result(spark, realistic_dir):
    return cache(
        lambda query: query(spark, realistic_dir)
        .toArrow()
        .to_pandas(date_as_object=False)
    )


@pytest.fixture(scope="module")
def weeks(realistic_dir):
    return read_input_weeks(realistic_dir)


def test_the_standard_experiment(result, weeks):
    rows = join_output_to_input(weeks, result(forecasts.run_experiment))
    assert (rows.masked == rows.hidden).all()
    assert_beats_baseline(rows, rows.fitted, rows.hidden)


def test_the_national_forecast(result):
    dataset = (
        result(training.publish_training_table)
        .query("population > 0")
        .assign(series_id=0)
    )
    rows = join_output_to_input(
        dataset, result(forecasts.national_forecast).assign(series_id=0)
    )
    fitted = ~rows.masked & (rows.cases >= 0)
    assert (rows.masked == rows.week_date.between(TEST_START, TEST_END)).all() and (
        rows.lower > 0
    ).all()
    assert rows["mean"][fitted].sum() == pytest.approx(
        rows.cases[fitted].sum(), rel=0.03
    )
    assert error(rows["mean"], rows.cases[fitted]) < 0.7 * error(
        predict_baseline(rows, fitted), rows.cases[fitted]
    )


def test_the_district_forecast(result):
    dataset, forecast = (
        result(query).rename(columns={"district_id": "series_id"})
        for query in (training.district_training_table, forecasts.district_forecast)
    )
    rows = join_output_to_input(dataset.query("population > 0"), forecast)
    assert_beats_baseline(rows, ~rows.masked & (rows.cases >= 0), rows.masked)


def test_models_stored_earlier_score_new_weeks(result, weeks):
    trained = (weeks.week_date < TEST_START) & (weeks.cases >= 0)
    later = weeks.assign(rate=predict_baseline(weeks, trained))[
        weeks.week_date >= TEST_START
    ]
    rows = join_output_to_input(later, result(forecasts.score_new_weeks)).dropna(
        subset="mean"
    )
    assert error(rows["mean"], rows.cases) < 0.8 * error(rows.rate, rows.cases)


def test_the_plot_holds_each_observation_and_each_prediction(result, weeks):
    plot = result(forecasts.observed_vs_predicted)
    observed = join_output_to_input(weeks, plot[plot.kind == "observed"])
    assert observed["mean"].equals(observed.cases) and (
        observed[["lower", "upper"]] == 0
    ).all(axis=None)
    predicted = join_output_to_input(
        result(forecasts.run_experiment), plot[plot.kind == "predicted"]
    )
    for band in forecasts.BANDS:
        np.testing.assert_allclose(predicted[f"{band}_out"], predicted[band], rtol=1e-6)


def test_effects_add_up_to_the_predictions(result, weeks):
    effects = result(evaluation.effect_summary)
    rows = weeks[weeks.modelled]
    bins = result(model_inputs.bin_covariates).rename(
        columns={"feature": "term", "bin_no": "level_no"}
    )
    others = rows.assign(intercept=0).melt(
        KEY, ["intercept", "iso_year", "eweek"], "term", "level_no"
    )
    levels = pd.concat([bins.dropna(), others]).merge(rows[[*KEY, "fitted"]])
    level_key = ["series_id", "term", "level_no"]
    assert (
        levels.groupby(level_key).fitted.sum().to_dict()
        == effects.set_index(level_key).fitted_rows.to_dict()
    )

    assert (
        effects[effects.term.isin(FEATURES)]
        .groupby(["series_id", "term"])
        .effect.sum()
        .abs()
        .max()
        < 1e-3
    )
    assert (
        effects.query("term == 'iso_year' and fitted_rows == 0")
        .effect.abs()
        .le(1e-6)
        .all()
    )
    totals = levels.merge(effects).groupby(KEY, as_index=False).effect.sum()
    both = join_output_to_input(rows, totals).merge(result(forecasts.run_experiment))
    np.testing.assert_allclose(
        both.population / 1e5 * np.exp(both.effect),
        np.sqrt(both.lower * both.upper),
        rtol=1e-6,
    )


def test_term_strengths_summarise_the_effects(result):
    effects = (
        result(evaluation.effect_summary)
        .query("term != 'intercept'")
        .groupby(["series_id", "term"])
        .effect
    )
    terms = (
        result(evaluation.term_strengths)
        .query("levels > 0")
        .sort_values(["series_id", "term"])
    )
    assert (
        terms.term_sd > 0
    ).all() and terms.levels.tolist() == effects.size().tolist()
    np.testing.assert_allclose(terms.rate_ratio, np.exp(effects.max() - effects.min()))


def test_every_pair_of_terms_has_a_correlation(result):
    report = result(evaluation.effect_correlations)
    terms = result(evaluation.effect_summary).groupby("series_id").term
    assert (
        report.groupby("series_id")
        .size()
        .equals(terms.nunique() * (terms.nunique() - 1) // 2)
    )
    assert report.correlation.abs().between(report.rms_correlation - 1e-12, 1).all()


def test_information_criteria_are_consistent(result, weeks):
    criteria = result(evaluation.fit_diagnostics).set_index("series_id").sort_index()
    rows = weeks[weeks.fitted & weeks.modelled].merge(result(forecasts.run_experiment))
    rows["deviance"] = -2 * negative_binomial_logpmf(
        rows.cases, rows["mean"], criteria.nb_size[rows.series_id].to_numpy()
    )
    assert criteria.fitted_rows.equals(rows.groupby("series_id").size())
    np.testing.assert_allclose(
        criteria.deviance, rows.groupby("series_id").deviance.sum(), rtol=1e-6
    )
    plausible = criteria.effective_parameters.between(1, 149) & (
        criteria.waic > criteria.deviance
    )
    assert (plausible & ((criteria.waic / criteria.dic - 1).abs() < 0.05)).mean() >= 0.9


def test_leave_one_out_scores_add_up_to_about_the_waic(result, weeks):
    scores = join_output_to_input(
        weeks[weeks.fitted & weeks.modelled], result(evaluation.leave_one_out_scores)
    )
    criteria = result(evaluation.fit_diagnostics).set_index("series_id").sort_index()
    total = -2 * np.log(scores.cpo).groupby(scores.series_id).sum()
    assert scores.cpo.between(0, 1).all() and (scores.cases == scores.cases_out).all()
    assert (
        (total > criteria.deviance) & ((total / criteria.waic - 1).abs() < 0.05)
    ).mean() >= 0.9


def test_predictive_intervals_cover_the_hidden_counts(result, weeks):
    rows = join_output_to_input(
        weeks[weeks.hidden & weeks.modelled], result(forecasts.predictive_intervals)
    )
    assert (rows.count_lower >= 0).all() and rows.count_median.between(
        rows.count_lower, rows.count_upper
    ).all()
    assert (
        rows.cases.between(rows.count_lower, rows.count_upper)[
            rows.cases.notna()
        ].mean()
        >= 0.8
    )
    assert ((1 + rows.count_upper) / (1 + rows.count_lower)).median() < 8


@pytest.mark.parametrize(
    ("name", "start"), [("short", "2019-12-30"), ("long", "2009-12-28")]
)
def test_both_experiments_beat_the_plain_rate(result, weeks, name, start):
    rows = weeks[weeks.cases >= 0].assign(
        trained=lambda rows: rows.week_date.between(start, "2022-12-25")
    )
    rows["miss"] = (
        (np.log1p(predict_baseline(rows, rows.trained)) - np.log1p(rows.cases))
        .abs()
        .where(rows.hidden)
    )
    expected = rows.groupby("series_id").agg(
        {"trained": "sum", "hidden": "sum", "miss": "median"}
    )
    errors = (
        result(evaluation.compare_experiments)
        .query("experiment == @name")
        .sort_values("series_id")
    )
    np.testing.assert_allclose(
        errors[["series_id", "train_rows", "test_rows", "baseline_error"]],
        expected.query("trained >= 52 and hidden > 0").reset_index(),
        rtol=1e-9,
    )
    assert errors.model_error.median() < errors.baseline_error.median()


def test_the_backtest_trains_only_on_earlier_years(result, weeks):
    counted, folds = weeks[weeks.cases >= 0], []
    for year in (2021, 2022, 2023):
        earlier = counted.iso_year < year
        earlier_rows = earlier.groupby(counted.series_id).transform("sum")
        fold = counted.assign(
            rate=predict_baseline(counted, earlier), earlier=earlier_rows
        )
        folds.append(fold[(fold.iso_year == year) & (fold.earlier >= 104)])
    rows = join_output_to_input(pd.concat(folds), result(evaluation.rolling_backtest))
    np.testing.assert_allclose(
        rows[["test_year", "train_rows", "baseline"]],
        rows[["iso_year", "earlier", "rate"]],
    )
    assert error(rows["mean"], rows.cases) < error(rows.baseline, rows.cases)


def test_climate_terms_improve_on_the_season_alone(result):
    gains = result(evaluation.compare_term_sets)
    criteria = result(evaluation.fit_diagnostics).sort_values("series_id")
    waic = gains.pivot(index="series_id", columns="term_set", values="waic")
    np.testing.assert_allclose(waic.full, criteria.waic, rtol=1e-9)
    np.testing.assert_allclose(
        gains.waic_gain, waic.season[gains.series_id].to_numpy() - gains.waic, atol=1e-9
    )
    assert (gains.groupby("term_set").waic_gain.median()[["climate", "full"]] > 0).all()


def test_the_quick_refit_is_close_to_the_tuned_fit(result, weeks):
    rows = join_output_to_input(
        join_output_to_input(weeks, result(forecasts.run_experiment)),
        result(forecasts.fixed_penalty_fit),
    )
    assert (rows.mean_out > 0).all() and error(
        rows.mean_out, rows["mean"][rows.fitted]
    ) < 0.05


def test_the_pooled_forecast(result, weeks):
    trained = (weeks.week_date < TEST_START) & (weeks.cases >= 0)
    later = weeks.assign(rate=predict_baseline(weeks, trained))[
        weeks.week_date >= TEST_START
    ]
    rows = join_output_to_input(later, result(forecasts.pooled_forecast))
    cases = rows.cases[rows.rate.notna()]
    assert (rows["mean"] > 0).all() and np.isfinite(rows["mean"]).all()
    assert error(rows["mean"], cases) < 0.9 * error(rows.rate, cases)


def test_the_pooled_regression_is_at_the_maximum(result, weeks):
    rows = weeks[(weeks.week_date < TEST_START) & (weeks.cases >= 0)].dropna(
        subset=FEATURES
    )
    fit = result(forecasts.pooled_count_regression)
    angle = 2 * np.pi * rows.eweek / 53
    design = rows.assign(intercept=1, week_sin=np.sin(angle), week_cos=np.cos(angle))[
        fit.term
    ].to_numpy(float)
    mean = (
        rows.population.to_numpy() / 1e5 * np.exp(design @ fit.coefficient.to_numpy())
    )
    covariance = np.linalg.inv(design.T @ (design * (mean / (1 + mean / 10))[:, None]))
    assert len(fit) == 7 and (fit.fitted_rows == len(rows)).all()
    assert (
        np.abs(
            covariance @ design.T @ ((rows.cases.to_numpy() - mean) / (1 + mean / 10))
        ).max()
        < 1e-10
    )
    np.testing.assert_allclose(fit.std_error, np.sqrt(covariance.diagonal()), rtol=1e-9)


def test_yearly_sizes_are_roots_of_the_likelihoods_slope(result, realistic_dir):
    counts = connect_duckdb(realistic_dir).sql(
        """SELECT district_id, iso_year, list(cases) AS counts
           FROM (SELECT district_id, isoyear(week_date) AS iso_year, week(week_date), max(cases_total) AS cases
                 FROM strain_weeks WHERE week_date IS NOT NULL AND cases_total >= 0 GROUP BY ALL)
           GROUP BY ALL"""
    )

    def slope(year, size):
        return sum(
            (1 / (size + np.arange(count))).sum() - np.log1p(year.mean_cases / size)
            for count in year.counts
        )

    years = result(surveillance.yearly_dispersion).merge(
        counts.df(), how="outer", validate="1:1"
    )
    for year in years.itertuples():
        assert (year.n_weeks, year.mean_cases) == pytest.approx(
            (len(year.counts), np.mean(year.counts))
        )
        assert np.isnan(year.nb_size) == (year.mean_cases == 0)
        assert not year.nb_size > 0.010001 or slope(year, year.nb_size * (1 - 1e-7)) > 0
        assert not year.nb_size < 1000 or slope(year, year.nb_size * (1 + 1e-7)) < 0


def test_forecasts_ahead_cover_every_origin_and_beat_the_plain_rate(result, weeks):
    expected = []
    for horizon in horizons.HORIZONS:
        ahead = weeks.assign(
            origin_date=weeks.week_date,
            week_date=weeks.week_date + pd.Timedelta(weeks=horizon),
        )
        examples = (
            weeks[(weeks.week_date < TEST_START) & (weeks.cases >= 0)]
            .merge(ahead[KEY])
            .groupby("series_id")
        )
        fits = pd.DataFrame(
            {
                "train_rows": examples.size(),
                "rate": examples.cases.sum() / examples.population.sum(),
            }
        )
        origins = ahead[ahead.origin_date >= TEST_START].merge(
            fits[fits.train_rows >= 52].reset_index()
        )
        expected.append(origins.assign(horizon_weeks=horizon))
    rows = pd.concat(expected).merge(result(horizons.horizon_forecast))
    assert (
        len(rows) == len(result(horizons.horizon_forecast)) == sum(map(len, expected))
    )
    assert rows[["mean", "lower", "upper"]].notna().all(axis=None)
    assert error(rows["mean"], rows.cases_actual) < error(
        rows.population * rows.rate, rows.cases_actual
    )


def test_the_season_outlook(result, weeks):
    rows = result(outlooks.season_outlook).set_index("series_id").sort_index()
    seasons = weeks[weeks.modelled & weeks.hidden].sort_values(
        ["cases", "week_date"], ascending=[False, True]
    )
    observed = seasons.groupby("series_id").agg(
        {"cases": ["size", "sum"], "week_date": "first"}
    )
    assert (
        rows[["season_weeks", "total_actual", "peak_actual"]].to_numpy()
        == observed.to_numpy()
    ).all()
    for measure in ("total", "peak"):
        actual, lower, median, upper = (
            rows[f"{measure}_{point}"]
            for point in ("actual", "lower", "median", "upper")
        )
        assert (
            median.between(lower, upper).all()
            and actual.between(lower, upper).mean() >= 0.65
        )
    assert 1.4 < ((1 + rows.total_upper) / (1 + rows.total_lower)).median() < 4
    assert (rows.peak_upper - rows.peak_lower).median() < pd.Timedelta(weeks=35)


def test_the_delivered_series_prefer_negative_binomial_counts(result, weeks):
    families = result(likelihoods.compare_likelihoods).groupby("family")
    fits = {
        name: join_output_to_input(weeks[weeks.modelled], own) for name, own in families
    }
    for rows in fits.values():
        assert_beats_baseline(rows, rows.fitted, rows.hidden)
    wide, narrow = (fits[name].query("fitted") for name in ("nbinomial", "poisson"))
    assert (wide.preferred != narrow.preferred).all() and wide.groupby(
        "series_id"
    ).preferred.all().mean() >= 0.7
    assert (narrow.upper / narrow.lower).median() < (wide.upper / wide.lower).median()
    criteria = result(evaluation.fit_diagnostics).set_index("series_id").waic
    assert wide.waic.to_numpy() == pytest.approx(
        wide.series_id.map(criteria).to_numpy()
    )
    series = narrow.assign(
        deviance=-2 * negative_binomial_logpmf(narrow.cases, narrow["mean"], 1e8)
    ).groupby("series_id")
    assert (series.waic.max() / series.deviance.sum()).between(1, 2).mean() >= 0.9


def test_the_trend_fills_hidden_and_absent_weeks(result, realistic_dir):
    calendar = connect_duckdb(realistic_dir).sql("""
        WITH reported AS (
            SELECT district_id, date_trunc('week', week_date) AS monday, max(cases_total) AS cases
            FROM strain_weeks WHERE week_date IS NOT NULL GROUP BY ALL
        ), spans AS (
            SELECT district_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
            FROM reported GROUP BY district_id
        )
        SELECT district_id AS series_id, monday::DATE AS week_date, cases, population, week(monday) % 10 = 0 AS hidden
        FROM spans LEFT JOIN reported USING (district_id, monday) JOIN district_population USING (district_id)
        WHERE cal_year = isoyear(monday) AND population > 0""")
    output = result(trends.district_trend).rename(columns={"district_id": "series_id"})
    rows = join_output_to_input(
        calendar.to_arrow_table().to_pandas(date_as_object=False), output
    )
    assert (
        (rows.masked == rows.hidden).all()
        and rows.cases_actual.equals(rows.cases)
        and rows.cases.isna().any()
    )
    fitted = ~rows.hidden & (rows.cases >= 0)
    hidden = rows.cases[rows.hidden]
    assert_beats_baseline(rows, fitted, rows.hidden)
    assert error(rows["mean"], hidden) < 0.7 * error(
        predict_baseline(rows, fitted), hidden
    )
    assert (
        rows.groupby("series_id").rho.max().median() > 0.7
        and (rows.rho.isna() == rows["mean"].isna()).all()
    )
