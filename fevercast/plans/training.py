"""Build, publish and refresh the weekly feature and training tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast import schemas
from fevercast.features import climate
from fevercast.features.cases import aggregate_weekly_cases
from fevercast.features.correlations import compute_lagged_correlations
from fevercast.features.strains import (
    find_week_key_mismatches,
    compute_strain_ages_by_week_key,
)
from fevercast.features.training import (
    climate_features,
    find_source_gaps,
    build_training_table,
)
from fevercast.features.weeks import (
    DISTRICT_KEYS,
    assign_weeks_in_period,
    with_week_key,
)
from fevercast.functions.dates import Period, in_any_week, iso_week_key
from fevercast.model.experiment import (
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.operators.frames import union_by_name
from fevercast.plans.sea import load_sea_surface
from fevercast.plans.weather_loads import load_rainfall, load_temperature
from fevercast.runtime import run_concurrently, staged
from fevercast.schemas import TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.progress import ProgressTracker
from fevercast.sinks.quarantine import (
    filter_accepted,
    deduplicate_accepted,
    quarantine,
    filter_rejected,
)
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources import weather
from fevercast.sources.files import LINE_ID, Delivery, delivery_id
from fevercast.sources.stored import ParquetFolder, TableSource, read_table
from fevercast.sources.weather import RAIN, STATION_DAY, WEEKLY_FOLDERS, Feed

DISTRICT_WEEK = ("district_id", "week_start")
HISTORY_PERIOD = Period(date(2010, 1, 1), date(2023, 12, 31))

WEEKLY_DRY_DAYS = TableSpec(
    "Days with rain readings and dry days, per district and week",
    {
        "district_id": schemas.DISTRICT_ID,
        "week_start": schemas.WEEK_START,
        "days": ("int", "Days with any reading"),
        "dry_days": ("int", "Days on which no station measured rain"),
    },
    key=DISTRICT_WEEK,
    date_column="week_start",
)
INCREMENTAL_READINGS = schemas.RAINFALL.with_columns(
    "Rain readings that were delivered after the weekly table was built",
    district_id=schemas.DISTRICT_ID,
)


def publish_dataset(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Build an experiment's training table, publish it under its dataset name and return it.

    ``keys`` overrides the experiment's series keys. The existing table is kept if any series has duplicate weeks.
    """
    experiment = load_experiment(experiment)
    if keys is not None:
        experiment = replace(experiment, series_keys=tuple(keys))
    warehouse.publish(
        build_training_table(
            tables or warehouse, experiment.period, experiment.series_keys
        ),
        experiment.dataset,
        "Weekly climate and strain features, cases and population",
        unique=[*experiment.series_keys, "iso_year", "eweek"],
    )
    return warehouse.read(experiment.dataset)


def build_climate_features(
    warehouse: Warehouse,
    weather_files: Delivery,
    bulletins: Delivery,
    period: Period = HISTORY_PERIOD,
    table: str = "climate_features",
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
) -> DataFrame:
    """Load rainfall, temperature and bulletins concurrently, then publish the national weekly climate features.

    Rerunning after an interruption skips completed loads, provided the deliveries are unchanged.
    """
    delivery_ids = [
        delivery_id(warehouse.spark, delivery)
        for delivery in (weather_files, bulletins)
    ]
    load_kwargs = {
        "warehouse": warehouse,
        "delivery": weather_files,
        "weekly_folders": weekly_folders,
    }
    with ProgressTracker(warehouse, table, (delivery_ids, weekly_folders)) as progress:
        run_concurrently(
            warehouse.spark,
            lambda: progress.step("rainfall", lambda: load_rainfall(**load_kwargs)),
            lambda: progress.step(
                "temperature", lambda: load_temperature(**load_kwargs)
            ),
            lambda: progress.step(
                "sea_surface", lambda: load_sea_surface(warehouse, bulletins)
            ),
        )
        warehouse.publish(
            climate_features(warehouse, period),
            table,
            "National weekly climate features",
        )
    return warehouse.read(table)


def build_dry_days(
    warehouse: Warehouse, rainfall: DataFrame, table: str = "weekly_dry_days"
) -> None:
    """Build the weekly dry-day table from all readings and write each station's latest district to ``<table>_stations``."""
    weekly_table = KeyedTable(warehouse, table, WEEKLY_DRY_DAYS)
    stations_df = rainfall.groupBy("station_id").agg(
        F.max_by("district_id", "obs_date").alias("district_id")
    )
    run_concurrently(
        warehouse.spark,
        lambda: weekly_table.upsert(
            climate.weekly_dry_days(rainfall, keys=DISTRICT_KEYS)
        ),
        lambda: warehouse.publish(
            stations_df,
            f"{table}_stations",
            "The district of each station's latest reading",
        ),
    )


def _assign_districts_to_readings(
    stations_df: DataFrame, delivery: Delivery, feed: Feed
) -> DataFrame:
    """Keep each station-day's first line in the weekly files and look up its district. Rejected lines get a ``reason``."""
    lines_df = weather.read_weather_lines(
        stations_df.sparkSession, delivery, feed, [weather.WEEKLY]
    )
    parsed_df = weather.with_rejection_reason(
        weather.parse_weather_readings(lines_df, feed, [weather.WEEKLY])
    )
    projected_df = parsed_df.select(
        *STATION_DAY, *LINE_ID, *feed.measures, "line_text", "reason"
    )
    deduped_df = staged(deduplicate_accepted(projected_df, STATION_DAY, LINE_ID))
    rejection_reason = F.when(F.col("district_id").isNull(), "unknown station")
    # Accepted lines are limited to one per station and day. Rejected lines are unbounded, so they bypass the join.
    enriched_df = filter_accepted(deduped_df).join(stations_df, "station_id", "left")
    return union_by_name(
        [
            enriched_df.withColumn("reason", rejection_reason),
            filter_rejected(deduped_df),
        ]
    )


def refresh_dry_days(
    warehouse: Warehouse,
    rainfall: DataFrame,
    delivery: Delivery,
    table: str = "weekly_dry_days",
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
) -> DataFrame:
    """Incrementally refresh the :func:`build_dry_days` table from weekly rainfall files and return the changes.

    Readings missing from ``rainfall`` are stored in ``<table>_readings``. Only the delivered weeks are read, and only
    the district-weeks with such readings are recomputed, from both tables. The refresh is idempotent: the result
    matches a full rebuild even if a delivery is replayed.
    """
    weekly_table = KeyedTable(warehouse, table, WEEKLY_DRY_DAYS)
    incremental_table = KeyedTable(warehouse, f"{table}_readings", INCREMENTAL_READINGS)
    feed = RAIN.with_weekly_folders(weekly_folders)
    station_day_keys = list(STATION_DAY)
    district_week_keys = list(DISTRICT_WEEK)
    parsed_df = staged(
        _assign_districts_to_readings(
            warehouse.read(f"{table}_stations"), delivery, feed
        )
    )
    incoming_df = assign_weeks_in_period(filter_accepted(parsed_df))

    week_starts = [
        week_start
        for (week_start,) in incoming_df.select("week_start").distinct().collect()
    ]
    existing_df = rainfall.filter(in_any_week("obs_date", week_starts))
    new_df = incoming_df.join(
        existing_df.join(incoming_df, station_day_keys, "left_semi"),
        station_day_keys,
        "left_anti",
    )
    run_concurrently(
        warehouse.spark,
        lambda: incremental_table.insert_new(new_df),
        lambda: quarantine(parsed_df, warehouse, table),
    )

    incremental_df = assign_weeks_in_period(
        incremental_table.read().filter(in_any_week("obs_date", week_starts))
    )
    grouped_new_readings = incremental_df.join(
        incoming_df, station_day_keys, "left_semi"
    ).groupBy(*DISTRICT_WEEK)
    affected_weeks_df = staged(
        grouped_new_readings.agg(F.count("*").alias("new_readings"))
    )
    readings_df = union_by_name(
        [assign_weeks_in_period(existing_df), incremental_df]
    ).join(affected_weeks_df, district_week_keys, "left_semi")
    recomputed_df = climate.weekly_dry_days(readings_df, keys=DISTRICT_KEYS).join(
        affected_weeks_df, district_week_keys
    )
    before_df = weekly_table.read_around(affected_weeks_df).selectExpr(
        *DISTRICT_WEEK, "dry_days AS dry_days_before"
    )
    changes_df = staged(recomputed_df.join(before_df, district_week_keys, "left"))
    weekly_table.upsert(changes_df)
    after_cols = [F.col(name).alias(f"{name}_after") for name in ("days", "dry_days")]
    return changes_df.select(
        *DISTRICT_WEEK, "new_readings", "dry_days_before", *after_cols
    )


def temperature_feature(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    window: int = 12,
    lag: int = 0,
) -> DataFrame:
    """Return the rolling mean of the mean-centred weekly maximum temperature for each district."""
    temperature_df = read_table(spark, data_dir, "temperature")
    return with_week_key(
        climate.rolled_heat(temperature_df, period, DISTRICT_KEYS, window, lag),
        DISTRICT_KEYS,
    )


def sst_anomaly_feature(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    window: int = 12,
    lag: int = 4,
) -> DataFrame:
    """Return the lagged rolling mean of the sea surface temperature (SST) anomaly."""
    rolling_df = climate.rolled_sea_anomaly(
        read_table(spark, data_dir, "sea_surface"), period, window, lag
    )
    return rolling_df.select(
        "obs_date", *iso_week_key("obs_date"), rolling_df.columns[-1]
    )


def dry_days_feature(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    window: int = 12,
    lag: int = 0,
) -> DataFrame:
    """Return the rolling count of dry days for each district, reset at the start of each ISO year."""
    rainfall_df = read_table(spark, data_dir, "rainfall")
    return with_week_key(
        climate.rolled_dry_days(rainfall_df, period, DISTRICT_KEYS, window, lag),
        DISTRICT_KEYS,
    )


def strain_switch_feature(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    year_mode: str = "iso",
) -> DataFrame:
    """Return the days since the dominant strain last changed, per district and week."""
    return compute_strain_ages_by_week_key(
        read_table(spark, data_dir, "strain_weeks"), period, DISTRICT_KEYS, year_mode
    )


def strain_key_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Find weeks that are dropped, duplicated or filled from another year when keying the strain feature by calendar year."""
    return find_week_key_mismatches(
        read_table(spark, data_dir, "strain_weeks"), period, DISTRICT_KEYS
    )


def weekly_target(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return the forecast target: reported cases per district and week."""
    return with_week_key(
        aggregate_weekly_cases(
            read_table(spark, data_dir, "strain_weeks"), period, DISTRICT_KEYS
        ),
        DISTRICT_KEYS,
    )


def publish_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the national training table for 2020 to 2023."""
    return publish_dataset(
        Warehouse.scratch(spark),
        builtin_experiment("national"),
        ParquetFolder(spark, data_dir),
    )


def district_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the training table for 2010 to 2023, with one series per district."""
    return publish_dataset(
        Warehouse.scratch(spark),
        builtin_experiment("districts"),
        ParquetFolder(spark, data_dir),
    )


def files_to_climate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national weekly climate features end to end from the raw weather files and bulletins."""
    deliveries = [
        read_table(spark, data_dir, name)
        for name in ("weather_lines", "bulletin_lines")
    ]
    return build_climate_features(Warehouse.scratch(spark), *deliveries)


def weekly_rain_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dry-day table, refresh it from the weekly rainfall files and return the affected weeks."""
    warehouse = Warehouse.scratch(spark)
    rainfall_df = read_table(spark, data_dir, "rainfall")
    build_dry_days(warehouse, rainfall_df)
    return refresh_dry_days(
        warehouse, rainfall_df, read_table(spark, data_dir, "weather_lines")
    )


def feature_grid(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (4, 12, 26),
    lags: Sequence[int] = (0, 4, 8),
) -> DataFrame:
    """Compute each district's temperature and dry-day features for every window and lag, for feature selection."""
    temperature_df, rainfall_df = (
        read_table(spark, data_dir, name) for name in ("temperature", "rainfall")
    )
    return climate.build_window_lag_grid(
        temperature_df, rainfall_df, HISTORY_PERIOD, windows, lags, DISTRICT_KEYS
    )


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each district's weekly cases with lagged temperature, rainfall and SST anomaly."""
    return compute_lagged_correlations(ParquetFolder(spark, data_dir))


def training_week_gaps(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Find district-weeks that would be missing or incomplete in the training table, and flag the missing sources."""
    return find_source_gaps(ParquetFolder(spark, data_dir), period)
