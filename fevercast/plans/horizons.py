"""Multi-horizon forecasts from the data available at each origin week, including dates past the end of the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.dates import iso_week_key, year_week_of
from fevercast.model.design import deduplicate_weeks, has_valid_count
from fevercast.model.experiment import (
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.model.scoring import score, with_credible_bands
from fevercast.plans.forecasts import BANDS, train, with_all_history
from fevercast.runtime import staged
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource

HORIZONS = (4, 8)
_CALENDAR_TERMS = ("iso_year", "eweek")


def forecast_ahead(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    horizons: Sequence[int],
    tables: TableSource | None = None,
) -> DataFrame:
    """Forecast each horizon for every origin week from the test period onwards, and write ``<experiment>_ahead``.

    Fits one model per series and horizon on the weeks before the test period, with features lagged by the horizon.
    Only the year and week terms come from the target date. Series without a model are omitted from the output and
    listed in ``<experiment>_ahead_trouble``.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError(
            f"Give at least one horizon, each of a week or more: {horizons}"
        )
    base = with_all_history(load_experiment(experiment))
    experiment = replace(
        base,
        name=f"{base.name}_ahead",
        series_keys=(*base.series_keys, "horizon_weeks"),
    )
    dataset = (tables or warehouse).read(base.dataset)
    join_keys = [*base.series_keys, "week_date"]
    weeks = staged(
        deduplicate_weeks(dataset.filter(F.col(base.exposure) > 0), base.series_keys)
    )

    target_date = F.date_add("week_date", F.col("horizon_weeks") * 7)
    lagged_features = weeks.withColumn(
        "horizon_weeks", F.explode(F.lit(sorted(set(horizons))))
    ).select(
        *experiment.series_keys,
        F.col("week_date").alias("origin_date"),
        target_date.alias("week_date"),
        *iso_week_key(target_date),
        *[term.name for term in base.terms if term.name not in _CALENDAR_TERMS],
        base.exposure,
    )
    training_weeks = weeks.filter(
        has_valid_count(base) & base.train.contains_week(year_week_of("week_date"))
    )
    examples = lagged_features.drop(base.exposure).join(
        training_weeks.select(*join_keys, base.target, base.exposure), join_keys
    )
    models = train(warehouse, experiment, examples).dropna(subset="nb_size")

    test_features = lagged_features.filter(
        base.test.contains_week(year_week_of("origin_date"))
    )
    train_row_counts = models.select(
        *experiment.series_keys, F.col("fitted_rows").alias("train_rows")
    )
    actuals = weeks.select(*join_keys, F.col(base.target).alias("cases_actual"))
    scored = with_credible_bands(score(test_features, models, experiment)).join(
        train_row_counts, list(experiment.series_keys)
    )
    columns = [
        *base.series_keys,
        "origin_date",
        "horizon_weeks",
        "week_date",
        "train_rows",
        "cases_actual",
        *BANDS,
    ]
    forecasts = scored.join(actuals, join_keys, "left").select(*columns)
    warehouse.publish(
        forecasts,
        experiment.name,
        "Expected cases some weeks after each origin, with 95% bands",
    )
    return warehouse.read(experiment.name)


def horizon_forecast(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Forecast each input series from every week since 2022-12-26, four and eight weeks ahead by default."""
    tables = ParquetFolder(spark, data_dir)
    return forecast_ahead(
        Warehouse.scratch(spark), builtin_experiment("long"), horizons, tables
    )
