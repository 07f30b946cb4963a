"""End-to-end pipeline from raw weather files, bulletins and case layers to the national weekly forecast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.features.cases import count_strains
from fevercast.features.climate import rolled_dry_days, rolled_heat
from fevercast.features.strains import compute_strain_age_and_cases
from fevercast.features.training import match_weeks
from fevercast.functions.dates import ALL_TIME, Period
from fevercast.model.design import TEST
from fevercast.model.experiment import (
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.operators.frames import union_with_label
from fevercast.plans.case_loads import STRAIN_COUNTS, load_cases
from fevercast.plans.forecasts import BANDS, fit_and_store
from fevercast.plans.sea import load_sea_surface
from fevercast.plans.weather_loads import load_rainfall, load_temperature
from fevercast.runtime import run_concurrently
from fevercast.sinks.progress import ProgressTracker
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.files import Delivery, delivery_id
from fevercast.sources.stored import ParquetFolder, TableSource, read_population
from fevercast.sources.weather import WEEKLY_FOLDERS

STRAIN_TABLE = "case_strain_weeks"


def _count_weekly_strains(cases: DataFrame, period: Period) -> DataFrame:
    """Count cases by week and strain for onset dates in the period. Map layers have no district ID."""
    national_columns = {
        "district_id": F.lit(None).cast("bigint"),
        "serotype": F.array_join("serotype", ","),
    }
    return count_strains(
        cases.filter(period.contains("onset_date")).withColumns(national_columns)
    )


def _build_training_table(
    warehouse: Warehouse, population: DataFrame, period: Period
) -> DataFrame:
    """Build the national training table. The line list is complete, so weeks missing from it have zero cases."""
    heat = rolled_heat(warehouse.read("temperature"), period)
    # Cases are already filtered to the period, and the Monday of their first week may fall before its start.
    strains = compute_strain_age_and_cases(warehouse.read(STRAIN_TABLE), ALL_TIME)
    dry_days = rolled_dry_days(warehouse.read("rainfall"), period)
    return match_weeks(
        heat, strains, dry_days, warehouse.read("sea_surface"), population, period
    ).fillna({"cases": 0})


def forecast_from_deliveries(
    warehouse: Warehouse,
    weather_files: Delivery,
    bulletins: Delivery,
    case_layers: Delivery,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
) -> DataFrame:
    """Load all deliveries, build the national training table, and write ``<experiment>_forecast``.

    Only the population is read from ``tables``. Each stage writes a table, rejected input is quarantined as in the
    standalone loads, and ``<experiment>_stages`` records all their row counts. An interrupted run resumes after the last
    completed stage when rerun with the same deliveries. Returns each week's features, cases and forecast.
    """
    experiment, spark = load_experiment(experiment), warehouse.spark
    if experiment.series_keys:
        raise ValueError(
            "Delivered files name no districts, so the experiment must not have series keys"
        )
    population = read_population(tables or warehouse)
    forecast_table = f"{experiment.name}_forecast"
    load_steps = {
        "rainfall": partial(
            load_rainfall, warehouse, weather_files, weekly_folders=weekly_folders
        ),
        "temperature": partial(
            load_temperature, warehouse, weather_files, weekly_folders=weekly_folders
        ),
        "sea_surface": partial(load_sea_surface, warehouse, bulletins),
        "cases": partial(load_cases, warehouse, case_layers),
    }

    def publish_strain_counts() -> None:
        warehouse.publish(
            _count_weekly_strains(warehouse.read("cases"), experiment.period),
            STRAIN_TABLE,
            STRAIN_COUNTS,
        )

    def publish_training_table() -> None:
        weeks = _build_training_table(warehouse, population, experiment.period)
        warehouse.publish(
            weeks,
            experiment.dataset,
            "Weekly features, cases and population",
            unique=["week_date"],
        )

    transform_steps = {
        STRAIN_TABLE: publish_strain_counts,
        experiment.dataset: publish_training_table,
        forecast_table: lambda: fit_and_store(
            warehouse, experiment, "forecast", warehouse.read(experiment.dataset)
        ),
    }
    delivery_id_tasks = [
        partial(delivery_id, spark, source)
        for source in (weather_files, bulletins, case_layers, population)
    ]
    settings = run_concurrently(spark, *delivery_id_tasks), experiment, weekly_folders
    with ProgressTracker(warehouse, f"{experiment.name}_chain", settings) as progress:
        run_concurrently(
            spark,
            *[
                partial(progress.step, table, load)
                for table, load in load_steps.items()
            ],
        )
        for table, transform in transform_steps.items():
            progress.step(table, transform)
        stage_tables = [
            *load_steps,
            *[f"{table}_rejected" for table in load_steps],
            *transform_steps,
        ]
        row_counts = {
            table: warehouse.read(table).select(F.count("*").alias("row_count"))
            for table in stage_tables
        }
        warehouse.publish(
            union_with_label("stage", row_counts),
            f"{experiment.name}_stages",
            "Rows in each stage's table",
        )

    weeks = warehouse.read(experiment.dataset).drop("iso_year", "eweek", "cases")
    fitted = warehouse.read(forecast_table).withColumn("masked", F.col("phase") == TEST)
    return weeks.join(
        fitted.select("week_date", "masked", "cases_actual", *BANDS), "week_date"
    )


def deliveries_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national weekly forecast and its features using only the raw deliveries and the population."""
    tables = ParquetFolder(spark, data_dir)
    deliveries = map(tables.read, ("weather_lines", "bulletin_lines", "case_layers"))
    return forecast_from_deliveries(
        Warehouse.scratch(spark), *deliveries, builtin_experiment("national"), tables
    )
