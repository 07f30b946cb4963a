"""Model evaluation and comparison: effects, diagnostics, experiments, backtests and term sets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fevercast.functions.dates import Period, year_week_of
from fevercast.model.design import TEST, has_valid_count, prepare_model_rows
from fevercast.model.diagnostics import (
    forecast_errors,
    information_criteria,
    with_baseline,
    with_predictive_ordinate,
)
from fevercast.model.experiment import (
    Experiment,
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.model.fitting import fit_and_score, fit_models
from fevercast.model.scoring import (
    explode_effects,
    term_correlations,
    summarize_terms,
    with_credible_bands,
)
from fevercast.operators.frames import union_by_name, union_with_label
from fevercast.plans.forecasts import standard_fit
from fevercast.plans.model_inputs import load_standard_inputs
from fevercast.runtime import run_concurrently
from fevercast.sinks.progress import ProgressTracker
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource

BACKTEST_YEARS = (2021, 2022, 2023)
BACKTEST_MIN_ROWS = 104

_STRAIN = ("days_since_switch",)
_CLIMATE = (
    "max_t_scale_12_wk_avg_0",
    "nino34_12_wk_avg_4",
    "days_no_rain_12_wk_total_0",
)
TERM_SETS = {
    "season": (),
    "strain": _STRAIN,
    "climate": _CLIMATE,
    "full": _STRAIN + _CLIMATE,
}


def held_out_predictions(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    """Fit on the training weeks only and return ``mean`` and ``baseline`` for each test week with a valid count.

    Rows without a count or an exposure are dropped first, so their features don't affect binning either.
    """
    keys = experiment.series_keys
    valid_rows = dataset.filter(
        has_valid_count(experiment)
        & experiment.period.contains_week(year_week_of("week_date"))
    )
    model_rows = with_baseline(
        prepare_model_rows(valid_rows, experiment, train_only=True),
        keys,
        experiment.exposure,
    )
    scored = with_credible_bands(
        fit_and_score(model_rows, experiment, keep=["baseline"])
    )
    test_predictions = scored.filter(
        (F.col("phase") == TEST) & F.col("mean").isNotNull()
    )
    return test_predictions.selectExpr(
        *keys,
        "week_date",
        "fitted_rows AS train_rows",
        "cases_actual",
        "baseline",
        "mean",
    )


def evaluate(
    warehouse: Warehouse,
    experiments: Sequence[ExperimentSource],
    tables: TableSource | None = None,
) -> DataFrame:
    """Run experiments concurrently and return the test errors per experiment and series.

    Each writes ``<experiment>_predictions`` and ``<experiment>_errors``. A resumed run skips completed experiments.
    """
    experiments = [load_experiment(source) for source in experiments]
    names = [experiment.name for experiment in experiments]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Give at least one experiment, and each a name of its own: {names}"
        )

    def evaluate_experiment(experiment: Experiment) -> None:
        table = f"{experiment.name}_predictions"
        predictions = held_out_predictions(
            (tables or warehouse).read(experiment.dataset), experiment
        )
        warehouse.publish(
            predictions, table, "Predictions for weeks that the fit did not see"
        )
        errors = forecast_errors(warehouse.read(table), experiment.series_keys)
        warehouse.publish(
            errors, f"{experiment.name}_errors", "Median absolute log error per series"
        )

    with ProgressTracker(warehouse, "+".join(names), (experiments, tables)) as progress:
        run_concurrently(
            warehouse.spark,
            *[
                partial(progress.step, exp.name, partial(evaluate_experiment, exp))
                for exp in experiments
            ],
        )
    return union_with_label(
        "experiment", {name: warehouse.read(f"{name}_errors") for name in names}
    )


def backtest(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    test_years: Sequence[int],
    tables: TableSource | None = None,
) -> DataFrame:
    """Predict each ISO year after training on all earlier years. Each fold runs as experiment ``<experiment>_<year>``."""
    experiment = load_experiment(experiment)

    def build_fold(year: int) -> Experiment:
        test = Period(
            date.fromisocalendar(year, 1, 1), date.fromisocalendar(year + 1, 1, 1)
        )
        name = f"{experiment.name}_{year}"
        train = Period(end=test.start)
        return replace(
            experiment,
            name=name,
            train=train,
            test=test,
            min_fitted_rows=BACKTEST_MIN_ROWS,
        )

    folds = {year: build_fold(year) for year in test_years}
    evaluate(warehouse, list(folds.values()), tables)
    predictions = union_by_name(
        warehouse.read(f"{fold.name}_predictions").withColumn("test_year", F.lit(year))
        for year, fold in folds.items()
    )
    columns = [
        "week_date",
        "test_year",
        "train_rows",
        "cases_actual",
        "baseline",
        "mean",
    ]
    return predictions.select(*experiment.series_keys, *columns)


def term_set_gains(
    dataset: DataFrame, experiment: Experiment, term_sets: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compute the WAIC per series and named feature set, along with its improvement over the first set.

    Rows are prepared once and exploded into one copy per set, with the levels of excluded features set to null.
    """
    keys = experiment.series_keys
    features = [term.name for term in experiment.features]
    if unknown := {name for names in term_sets.values() for name in names} - set(
        features
    ):
        raise ValueError(
            f"The experiment has no feature named {', '.join(sorted(unknown))}"
        )
    term_set = F.col("term_set")
    sets_by_column = {
        f"{name}_level": [label for label, names in term_sets.items() if name in names]
        for name in features
    }
    levels = {
        column: F.when(term_set.isin(labels), F.col(column))
        for column, labels in sets_by_column.items()
    }
    variants = prepare_model_rows(dataset, experiment).withColumn(
        "term_set", F.explode(F.lit(list(term_sets)))
    )
    scored = fit_and_score(
        variants.withColumns(levels),
        replace(experiment, series_keys=(*keys, "term_set")),
    )
    baseline_waic = F.max(
        F.when(term_set == next(iter(term_sets)), F.col("waic"))
    ).over(Window.partitionBy(*keys))
    return information_criteria(scored, [*keys, "term_set"]).select(
        *keys,
        "term_set",
        "fitted_rows",
        "waic",
        (baseline_waic - F.col("waic")).alias("waic_gain"),
    )


def _fit_standard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset, experiment = load_standard_inputs(spark, data_dir)
    return fit_models(prepare_model_rows(dataset, experiment), experiment)


def effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each fitted effect with its uncertainty and sample size in weeks."""
    warehouse = Warehouse.scratch(spark)
    effects = explode_effects(_fit_standard_models(spark, data_dir), ["series_id"])
    warehouse.publish(effects, "effects", "Fitted effects on the log scale")
    return warehouse.read("effects")


def term_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize term importance per series as each term's fitted standard deviation and effect range."""
    return summarize_terms(_fit_standard_models(spark, data_dir), ["series_id"])


def effect_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure confounding of season, climate and strain terms as the strongest posterior correlation per pair."""
    return term_correlations(_fit_standard_models(spark, data_dir), ["series_id"])


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispersion and information criteria (DIC and WAIC) for each series."""
    return information_criteria(standard_fit(spark, data_dir), ["series_id"])


def leave_one_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted week's conditional predictive ordinate (CPO). Low values indicate unlikely observations."""
    scores = with_predictive_ordinate(standard_fit(spark, data_dir))
    return scores.select(
        "series_id", "week_date", F.col("cases_actual").alias("cases"), "cpo"
    )


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test errors of the ``short`` and ``long`` training experiments for every input series."""
    experiments = [builtin_experiment("short"), builtin_experiment("long")]
    errors = evaluate(
        Warehouse.scratch(spark), experiments, ParquetFolder(spark, data_dir)
    )
    return errors.select(
        "series_id",
        "experiment",
        "train_rows",
        "test_rows",
        "baseline_error",
        "model_error",
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, test_years: Sequence[int] = BACKTEST_YEARS
) -> DataFrame:
    """Backtest every input series year by year, training each fold on earlier years only."""
    return backtest(
        Warehouse.scratch(spark),
        builtin_experiment("long"),
        test_years,
        ParquetFolder(spark, data_dir),
    )


def compare_term_sets(
    spark: SparkSession,
    data_dir: str,
    term_sets: Mapping[str, Collection[str]] = TERM_SETS,
) -> DataFrame:
    """Measure the WAIC gain from adding climate and strain terms to a model with only season and year."""
    return term_set_gains(*load_standard_inputs(spark, data_dir), term_sets)
