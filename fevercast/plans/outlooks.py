"""Seasonal forecasts of total cases and peak week, with intervals from joint posterior draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.dates import Period, year_week_of
from fevercast.model.design import deduplicate_weeks
from fevercast.model.draws import (
    INTERVAL_QUANTILES,
    sample_posterior,
    season_intervals,
    total_and_peak,
)
from fevercast.model.experiment import (
    Experiment,
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.operators.frames import with_columns_computed_once
from fevercast.plans.forecasts import train
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource

DEFAULT_DRAWS = 2000


def _select_season_weeks(
    tables: TableSource, experiment: Experiment, season: Period | None
) -> DataFrame:
    in_season = (season or experiment.test).contains_week(year_week_of("week_date"))
    weeks = tables.read(experiment.dataset).filter(
        in_season & (F.col(experiment.exposure) > 0)
    )
    return deduplicate_weeks(weeks, experiment.series_keys)


def simulate_season(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    season: Period | None = None,
    draws: int = DEFAULT_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Simulate a season from the experiment's stored models, returning one row per series, draw and week.

    ``season`` defaults to the test period. Aggregate the rows to compute multi-week statistics, such as the
    probability that cases exceed a clinic's capacity for three consecutive weeks.
    """
    experiment = load_experiment(experiment)
    weeks = _select_season_weeks(tables or warehouse, experiment, season)
    models = warehouse.read(f"{experiment.name}_models")
    return sample_posterior(weeks, models, experiment, draws, seed)


def outlook(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    season: Period | None = None,
    draws: int = DEFAULT_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Write each series' season total and peak week, with 95% intervals, to ``<experiment>_outlook``.

    Summarizes the draws from :func:`simulate_season` and includes the total and peak observed so far.
    """
    experiment = load_experiment(experiment)
    # Including the experiment name in the keys keeps the join below an equi-join when there are no series keys.
    join_keys = ["experiment", *experiment.series_keys]
    name = F.lit(experiment.name)
    samples = simulate_season(warehouse, experiment, tables, season, draws, seed)
    intervals = with_columns_computed_once(
        season_intervals(samples, experiment.series_keys), experiment=name
    )
    weeks = with_columns_computed_once(
        _select_season_weeks(tables or warehouse, experiment, season), experiment=name
    )
    total, peak = total_and_peak(experiment.target)
    observed = weeks.groupBy(*join_keys).agg(
        F.count("*").cast("int").alias("season_weeks"),
        total.alias("total_actual"),
        peak.alias("peak_actual"),
    )
    columns = [
        f"{measure}_{suffix}"
        for measure in ("total", "peak")
        for suffix in ("actual", *INTERVAL_QUANTILES)
    ]
    summary = observed.join(intervals, join_keys).select(
        *join_keys[1:], "season_weeks", *columns
    )
    warehouse.publish(
        summary,
        f"{experiment.name}_outlook",
        "Each series' total cases and peak week over a season",
    )
    return warehouse.read(f"{experiment.name}_outlook")


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each input series' total cases and peak week for 2023, with that year's cases held out of training."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, data_dir)
    experiment = builtin_experiment("short")
    train(warehouse, experiment, tables.read(experiment.dataset))
    return outlook(warehouse, experiment, tables)
