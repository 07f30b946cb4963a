"""Model calibration checks and outbreak probability forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fevercast.model.design import TEST
from fevercast.model.diagnostics import pit_histogram, with_pit
from fevercast.model.experiment import (
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.model.predictive import reported_count_cdf, get_zero_share
from fevercast.operators.series import repartition_by_series
from fevercast.plans.forecasts import fit_and_store
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource


def check_calibration(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    bins: int = 10,
) -> DataFrame:
    """Return a probability integral transform (PIT) histogram per series: the ``share`` of fitted weeks in each bin.

    Leave-one-out PIT values are written to ``<experiment>_surprises``. A calibrated model has a uniform histogram.
    Excess mass in the outer bins means its intervals are too narrow; in the inner bins, that they are too wide.
    """
    experiment = load_experiment(experiment)
    keys = experiment.series_keys
    table = f"{experiment.name}_surprises"
    fitted = fit_and_store(
        warehouse, experiment, "checked", (tables or warehouse).read(experiment.dataset)
    )
    weeks = with_pit(repartition_by_series(fitted, keys))
    pit_values = weeks.select(*keys, "week_date", "cases_actual", "pit_below", "pit")
    warehouse.publish(
        pit_values,
        table,
        "The chances of a lower count and of no higher one, given the other weeks",
    )
    return pit_histogram(warehouse.read(table), keys, bins)


def warn_of_outbreaks(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    usual_share: float = 0.9,
) -> DataFrame:
    """Return each test week's ``outbreak_chance``, the probability that reported cases exceed its ``threshold``.

    The threshold is the week's exposure times the ``usual_share`` quantile of the case rate in the series' fitted weeks.
    ``outbreak`` is the observed outcome, where the count is known. The result is written to ``<experiment>_warnings``.
    """
    if not 0 < usual_share < 1:
        raise ValueError("The share of usual weeks must lie between 0 and 1")
    experiment = load_experiment(experiment)
    keys = experiment.series_keys
    exposure = experiment.exposure
    table = f"{experiment.name}_warnings"
    dataset = (tables or warehouse).read(experiment.dataset)
    fitted = repartition_by_series(
        fit_and_store(
            warehouse, experiment, "watched", dataset, train_only=True, keep=[exposure]
        ),
        keys,
    )
    threshold_rate = F.percentile(
        F.col("fitted_count") / F.col(exposure), usual_share
    ).over(Window.partitionBy(*keys))
    # Round before flooring so that floating-point error cannot reduce a whole number of cases by one.
    weeks = fitted.withColumn(
        "threshold", F.floor(F.round(threshold_rate * F.col(exposure), 6))
    )
    threshold_cdf = reported_count_cdf(
        *map(F.col, ("threshold", "log_mean", "log_variance", "nb_size")),
        get_zero_share(fitted),
    )
    warnings = weeks.filter(
        (F.col("phase") == TEST) & F.col("mean").isNotNull()
    ).select(
        *keys,
        "week_date",
        "threshold",
        "mean",
        (1 - threshold_cdf).alias("outbreak_chance"),
        "cases_actual",
        (F.col("cases_actual") > F.col("threshold")).alias("outbreak"),
    )
    warehouse.publish(
        warnings, table, "The chance that a week's cases exceed the usual ones"
    )
    return warehouse.read(table)


def fit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PIT histogram of each input series for the built-in ``short`` experiment."""
    return check_calibration(
        Warehouse.scratch(spark),
        builtin_experiment("short"),
        ParquetFolder(spark, data_dir),
    )


def outbreak_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each input series exceeds its historical 90th percentile rate, per week of 2023."""
    return warn_of_outbreaks(
        Warehouse.scratch(spark),
        builtin_experiment("long"),
        ParquetFolder(spark, data_dir),
    )
