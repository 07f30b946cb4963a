"""Smooth each district's weekly cases with seasonal and trend components, imputing unreported weeks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.features.cases import aggregate_weekly_cases
from fevercast.features.training import join_population
from fevercast.features.weeks import DISTRICT_KEYS
from fevercast.functions.dates import ALL_TIME, iso_week_key
from fevercast.model.experiment import (
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.model.fitting import optional_estimate_columns
from fevercast.operators.series import series_window, repartition_by_series
from fevercast.plans.forecasts import BANDS, fit_and_store
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource


def build_district_calendar(tables: TableSource) -> DataFrame:
    """Build a weekly date spine from each district's first report to its last, with population and any ``cases``.

    ``week_no`` is a continuous index across years, for the model term that links each week to the previous one.
    """
    next_week_start = F.lead("week_start").over(series_window(DISTRICT_KEYS))
    # Repartition explicitly: model fitting reuses the window's shuffle, which AQE would coalesce into a few long tasks.
    reported_df = repartition_by_series(
        aggregate_weekly_cases(tables.read("strain_weeks"), keys=DISTRICT_KEYS),
        DISTRICT_KEYS,
    )
    intervals_df = reported_df.withColumn(
        "last_day", F.zeroifnull(F.datediff(next_week_start, "week_start") - 1)
    )
    day_offset = F.col("days_on")
    calendar_df = intervals_df.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), "last_day", F.lit(7)))
    ).withColumns(
        {
            "week_start": F.date_add("week_start", day_offset),
            "cases": F.when(day_offset == 0, F.col("cases")),
        }
    )
    return join_population(
        calendar_df, tables.read("district_population"), DISTRICT_KEYS
    ).select(
        *DISTRICT_KEYS,
        F.col("week_start").alias("week_date"),
        *iso_week_key("week_start"),
        F.floor(F.unix_date("week_start") / 7).alias("week_no"),
        "cases",
        "population",
    )


def smooth_districts(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    hidden: Column | None = None,
) -> DataFrame:
    """Fit an experiment's terms to each district's full calendar and write all weeks to ``<experiment>_smoothed``.

    The experiment's periods are ignored. Weeks matching the ``hidden`` condition are held out and flagged as ``masked``:
    they are estimated as if unreported, to evaluate how well the real gaps are imputed.
    """
    experiment = replace(
        load_experiment(experiment),
        series_keys=DISTRICT_KEYS,
        train=ALL_TIME,
        target="visible_cases",
    )
    is_masked = F.lit(False) if hidden is None else hidden
    calendar_df = build_district_calendar(tables or warehouse)
    training_df = calendar_df.withColumns(
        {"masked": is_masked, "visible_cases": F.when(~is_masked, F.col("cases"))}
    )
    fitted_df = fit_and_store(
        warehouse, experiment, "smoothed", training_df, keep=["masked", "cases"]
    )
    actual_cases = F.col("cases").alias("cases_actual")
    return fitted_df.select(
        *DISTRICT_KEYS,
        "week_date",
        "masked",
        actual_cases,
        *BANDS,
        *optional_estimate_columns(experiment),
    )


def district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's smoothed weekly cases and trend autocorrelation ``rho``, holding out every tenth week."""
    tables = ParquetFolder(spark, data_dir)
    is_holdout = F.col("eweek") % 10 == 0
    smoothed_df = smooth_districts(
        Warehouse.scratch(spark), builtin_experiment("trend"), tables, is_holdout
    )
    return smoothed_df.withColumnRenamed("week_no_rho", "rho")
