"""Run experiments: fit per-series or pooled models, and publish the models and predictions."""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.dates import Period, year_week_of
from fevercast.model import design
from fevercast.model.design import TEST, prepare_model_rows
from fevercast.model.dispersion import with_count_quantiles
from fevercast.model.experiment import (
    COLUMN_ALIASES,
    Experiment,
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.model.fitting import (
    INTERCEPT,
    WEEKS_IN_CYCLE,
    Penalties,
    fit_and_score,
    fit_models,
    fit_with_penalties,
    find_failed_series,
)
from fevercast.model.pooled import PooledModel, fit_pooled, score_pooled
from fevercast.model.regression import fit_regression
from fevercast.model.scoring import score, with_credible_bands
from fevercast.operators.frames import create_local_df
from fevercast.plans.model_inputs import load_standard_inputs
from fevercast.plans.training import publish_dataset
from fevercast.runtime import run_concurrently, staged
from fevercast.sinks.progress import ProgressTracker
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.csv import read_csv
from fevercast.sources.stored import ParquetFolder, TableSource

log = logging.getLogger(__name__)

BANDS = ("mean", "lower", "upper")
COUNT_QUANTILES = {"count_lower": 0.025, "count_median": 0.5, "count_upper": 0.975}


def _publish_output(
    warehouse: Warehouse,
    experiment: Experiment,
    output: str,
    df: DataFrame,
    comment: str,
) -> DataFrame:
    """Publish one output of an experiment as ``<experiment>_<output>`` and read it back."""
    warehouse.publish(df, f"{experiment.name}_{output}", comment)
    return warehouse.read(f"{experiment.name}_{output}")


def _report_failed_series(
    warehouse: Warehouse,
    experiment: Experiment,
    fits: DataFrame,
    output: str = "trouble",
) -> None:
    table = f"{experiment.name}_{output}"
    failed_series = find_failed_series(fits, experiment.series_keys)
    if count := warehouse.publish(
        failed_series, table, "Series that were too short to fit or did not converge"
    ):
        log.warning(
            "%d series were too short or did not converge; see %s",
            count,
            warehouse.qualified(table),
        )


def with_all_history(experiment: Experiment) -> Experiment:
    """Return a copy of the experiment that trains on all weeks before the test period and tests on the rest."""
    return replace(
        experiment,
        train=Period(end=experiment.test.start),
        test=Period(start=experiment.test.start),
    )


def _select_training_weeks(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    in_training = experiment.train.contains_week(year_week_of("week_date"))
    return design.deduplicate_weeks(
        dataset.filter(in_training & design.has_valid_count(experiment)),
        experiment.series_keys,
    )


def _store_models(
    warehouse: Warehouse, experiment: Experiment, fitted: DataFrame
) -> DataFrame:
    models = _publish_output(
        warehouse, experiment, "models", fitted, "One fitted additive model per series"
    )
    _report_failed_series(warehouse, experiment, models)
    return models


def _predictions(scored: DataFrame, experiment: Experiment) -> DataFrame:
    masked = design.phase(experiment, year_week_of("week_date")) == TEST
    return with_credible_bands(scored).select(
        *experiment.series_keys, "week_date", masked.alias("masked"), *BANDS
    )


def train(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    dataset: DataFrame,
    train_only: bool = False,
) -> DataFrame:
    """Fit every series, writing the models to ``<experiment>_models`` and failures to ``<experiment>_trouble``."""
    experiment = load_experiment(experiment)
    return _store_models(
        warehouse,
        experiment,
        fit_models(prepare_model_rows(dataset, experiment, train_only), experiment),
    )


def predict(
    warehouse: Warehouse, experiment: ExperimentSource, dataset: DataFrame
) -> DataFrame:
    """Predict each week's expected count and 95% credible interval from the stored models, without refitting."""
    experiment = load_experiment(experiment)
    return _predictions(
        score(dataset, warehouse.read(f"{experiment.name}_models"), experiment),
        experiment,
    )


def forecast(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
) -> DataFrame:
    """Run an experiment on its configured dataset and write predictions for all weeks to ``<experiment>_fitted``.

    Only test targets are masked, so weeks outside both the training and test periods also contribute to the fit.
    """
    experiment = load_experiment(experiment)
    dataset = (tables or warehouse).read(experiment.dataset)
    fits = staged(
        fit_models(prepare_model_rows(dataset, experiment), experiment, with_weeks=True)
    )
    predictions = _predictions(
        fits.select(*experiment.series_keys, F.inline("weeks")), experiment
    )
    _, published = run_concurrently(
        warehouse.spark,
        lambda: _store_models(warehouse, experiment, fits.drop("weeks")),
        lambda: _publish_output(
            warehouse,
            experiment,
            "fitted",
            predictions,
            "Expected weekly cases with 95% bands",
        ),
    )
    return published


def fit_and_store(
    warehouse: Warehouse,
    experiment: Experiment,
    output: str,
    dataset: DataFrame,
    train_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write weekly fitted values to ``<experiment>_<output>`` and failed series to ``<experiment>_<output>_trouble``."""
    scored = with_credible_bands(
        fit_and_score(
            prepare_model_rows(dataset, experiment, train_only), experiment, keep
        )
    )
    published = _publish_output(
        warehouse,
        experiment,
        output,
        scored,
        "Actual and expected weekly cases with 95% bands",
    )
    _report_failed_series(warehouse, experiment, published, f"{output}_trouble")
    return published


def forecast_holdout(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    csv_path: str,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Run an experiment on a CSV dataset with all non-training weeks masked, and write ``<experiment>_holdout``.

    ``types`` overrides the SQL types of columns; by default series keys are read as strings.
    """
    experiment = load_experiment(experiment)
    numeric_columns = [
        *[term.name for term in experiment.terms],
        experiment.target,
        experiment.exposure,
    ]
    default_types = dict.fromkeys(experiment.series_keys, "string") | {
        "week_date": "date"
    }
    default_types |= dict.fromkeys(numeric_columns, "double")
    dataset = read_csv(
        warehouse.spark,
        os.fspath(csv_path),
        default_types | (types or {}),
        COLUMN_ALIASES,
    )
    published = fit_and_store(
        warehouse, experiment, "holdout", dataset, train_only=True
    )
    return published.select(
        *experiment.series_keys, "week_date", "phase", "cases_actual", *BANDS
    )


def forecast_from_sources(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
) -> DataFrame:
    """Publish the training table, fit on it and write ``<experiment>_forecast``. Interrupted runs are resumable."""
    experiment = load_experiment(experiment)

    def fit() -> None:
        fit_and_store(
            warehouse,
            experiment,
            "forecast",
            warehouse.read(experiment.dataset),
            train_only=False,
        )

    with ProgressTracker(
        warehouse, f"{experiment.name}_forecast", (experiment, tables)
    ) as progress:
        progress.step(
            "training table", lambda: publish_dataset(warehouse, experiment, tables)
        )
        progress.step("fit", fit)
    published = warehouse.read(f"{experiment.name}_forecast").withColumn(
        "masked", F.col("phase") == TEST
    )
    return published.select(
        *experiment.series_keys, "week_date", "masked", "cases_actual", *BANDS
    )


def refit_quickly(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Refit every series with a fixed negative binomial size and fixed smoothing penalties.

    Trains on all weeks before the test period and writes the result to ``<experiment>_refit``.
    """
    experiment = with_all_history(load_experiment(experiment))
    model_rows = prepare_model_rows(
        (tables or warehouse).read(experiment.dataset), experiment, train_only=True
    )
    fitted = fit_with_penalties(model_rows, experiment, penalties)
    published = _publish_output(
        warehouse,
        experiment,
        "refit",
        fitted,
        "Expected weekly cases under fixed penalties",
    )
    _report_failed_series(warehouse, experiment, published, "refit_trouble")
    return published.select(*experiment.series_keys, "week_date", "mean")


def forecast_pooled(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
) -> DataFrame:
    """Fit a pooled model on all series' weeks before the test period, publish it, and predict the remaining weeks."""
    experiment = with_all_history(load_experiment(experiment))
    dataset = (tables or warehouse).read(experiment.dataset)
    keys = experiment.series_keys
    if not keys:
        raise ValueError(
            "Pooling needs series keys; a single series has nothing to share"
        )
    experiment.refuse_false_zeros("A pooled fit")
    model = fit_pooled(_select_training_weeks(dataset, experiment), experiment)
    published_model = PooledModel(
        _publish_output(
            warehouse,
            experiment,
            "pooled_curves",
            model.curves,
            "Effects that all series share",
        ),
        _publish_output(
            warehouse,
            experiment,
            "pooled_levels",
            model.levels,
            "Each series' level on the log scale",
        ),
    )
    test_weeks = dataset.filter(
        experiment.test.contains_week(year_week_of("week_date"))
        & (F.col(experiment.exposure) > 0)
    )
    scored = score_pooled(
        design.deduplicate_weeks(test_weeks, keys), published_model, experiment
    )
    predictions = scored.select(
        *keys, "week_date", F.col(experiment.target).alias("cases_actual"), "mean"
    )
    return _publish_output(
        warehouse,
        experiment,
        "pooled_forecast",
        predictions,
        "Expected weekly cases from the pooled model",
    )


def regress_pooled(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    size: float = 10.0,
) -> DataFrame:
    """Estimate the overall linear effect of each feature and of seasonality across all series.

    Trains on all weeks before the test period. ``<experiment>_coefficients`` also records whether the fit converged.
    """
    experiment = with_all_history(load_experiment(experiment))
    experiment.refuse_false_zeros("A pooled regression")
    size = size if experiment.overdispersed else math.inf
    features = [term.name for term in experiment.features]
    angle = 2 * math.pi * F.col("eweek") / WEEKS_IN_CYCLE
    predictors = {INTERCEPT: F.lit(1), **{name: F.col(name) for name in features}}
    predictors |= {"week_sin": F.sin(angle), "week_cos": F.cos(angle)}
    training_weeks = _select_training_weeks(
        (tables or warehouse).read(experiment.dataset).dropna(subset=features),
        experiment,
    )

    fit = fit_regression(
        training_weeks,
        F.col(experiment.target),
        design.offset(experiment),
        predictors,
        size,
    )
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "Pooled regression converged: %s",
        fit.converged,
    )
    coefficients = create_local_df(
        warehouse.spark,
        [
            (
                name,
                fit.coefficients[name],
                fit.std_errors[name],
                fit.fitted_rows,
                fit.converged,
            )
            for name in predictors
        ],
        "term string, coefficient double, std_error double, fitted_rows bigint, converged boolean",
    )
    return _publish_output(
        warehouse,
        experiment,
        "coefficients",
        coefficients,
        "Count regression over all series",
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every week of each input series with credible intervals, holding out 2023 from the fit."""
    return forecast(
        Warehouse.scratch(spark),
        builtin_experiment("short"),
        ParquetFolder(spark, data_dir),
    )


def national_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the national pipeline, from the stored weather, strain and population tables to a weekly forecast."""
    tables = ParquetFolder(spark, data_dir)
    return forecast_from_sources(
        Warehouse.scratch(spark), builtin_experiment("national"), tables
    )


def district_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast pipeline with one model per district, trained on data from 2010 onwards."""
    tables = ParquetFolder(spark, data_dir)
    return forecast_from_sources(
        Warehouse.scratch(spark), builtin_experiment("districts"), tables
    )


def score_new_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekly batch scoring: store models trained before the test period, then score new weeks without refitting."""
    warehouse, (dataset, experiment) = Warehouse.scratch(spark), load_standard_inputs(
        spark, data_dir, "long"
    )
    is_new = with_all_history(experiment).test.contains_week(year_week_of("week_date"))
    train(warehouse, experiment, dataset.filter(~is_new))
    return predict(warehouse, experiment, dataset.filter(is_new)).drop("masked")


def standard_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ``short`` experiment on the input series and return the scored weeks."""
    dataset, experiment = load_standard_inputs(spark, data_dir)
    return fit_and_score(prepare_model_rows(dataset, experiment), experiment)


def build_plot_rows(predictions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each week into an ``observed`` row (with both bounds set to 0) and a ``predicted`` row for plotting."""
    values_by_kind = {
        "observed": [F.col("cases_actual"), F.lit(0), F.lit(0)],
        "predicted": [F.col(name) for name in BANDS],
    }
    structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            *[value.cast("double").alias(name) for name, value in zip(BANDS, values)],
        )
        for kind, values in values_by_kind.items()
    ]
    return predictions.select(*keys, "week_date", F.inline(F.array(*structs)))


def observed_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed counts and fitted credible intervals in long format for the forecast plot."""
    return build_plot_rows(
        with_credible_bands(standard_fit(spark, data_dir)), ("series_id",)
    )


def predictive_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 95% prediction interval of each test week's count, as opposed to its expected value."""
    intervals = with_count_quantiles(
        standard_fit(spark, data_dir).filter(F.col("phase") == TEST), COUNT_QUANTILES
    )
    return intervals.select("series_id", "week_date", "cases_actual", *COUNT_QUANTILES)


def fixed_penalty_fit(
    spark: SparkSession, data_dir: str, penalties: Penalties = Penalties()
) -> DataFrame:
    """Refit every input series with fixed penalties and return the expected weekly cases."""
    tables = ParquetFolder(spark, data_dir)
    return refit_quickly(
        Warehouse.scratch(spark), builtin_experiment("long"), tables, penalties
    )


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2023 for every input series, regardless of length, using effect curves shared across all series."""
    return forecast_pooled(
        Warehouse.scratch(spark),
        builtin_experiment("long"),
        ParquetFolder(spark, data_dir),
    )


def pooled_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall effect of climate and strain age with one regression across all input series."""
    tables = ParquetFolder(spark, data_dir)
    return regress_pooled(
        Warehouse.scratch(spark), builtin_experiment("long"), tables
    ).drop("converged")
