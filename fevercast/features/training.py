"""Build the weekly training table and find gaps in its source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.features.cases import aggregate_yearly_population
from fevercast.features.climate import (
    rolled_dry_days,
    rolled_heat,
    compute_weekly_sea_anomaly,
)
from fevercast.features.strains import compute_strain_age_and_cases
from fevercast.features.weeks import assign_weeks_in_period, with_week_key
from fevercast.functions.dates import Period, iso_year, week_start
from fevercast.operators.frames import union_with_label
from fevercast.operators.series import series_window
from fevercast.sources.stored import TableSource, read_population


def join_weekly(
    spine_df: DataFrame, weekly_dfs: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join weekly DataFrames onto ``spine_df``. A DataFrame without the series keys applies to every series."""
    for weekly_df in weekly_dfs:
        spine_df = spine_df.join(
            weekly_df,
            [*[key for key in keys if key in weekly_df.columns], "week_start"],
            "left",
        )
    return spine_df


def _broadcast_if_single_series(
    weekly_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Broadcast a weekly aggregate if it has no series keys, since it then has at most one row per week."""
    return weekly_df if keys else F.broadcast(weekly_df)


def join_population(
    weekly_df: DataFrame, population: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join yearly ``population``, matching each week's ISO year to the population's calendar year."""
    yearly_df = aggregate_yearly_population(population, keys).drop("districts")
    keyed_df = weekly_df.withColumn("cal_year", iso_year("week_start"))
    return keyed_df.join(yearly_df, [*keys, "cal_year"], "left").drop("cal_year")


def climate_features(
    tables: TableSource, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute heat, dry days and sea anomaly for each week with temperature readings."""
    heat_df = rolled_heat(tables.read("temperature"), period, keys)
    dry_days_df = _broadcast_if_single_series(
        rolled_dry_days(tables.read("rainfall"), period, keys), keys
    )
    sea_anomaly_df = _broadcast_if_single_series(
        compute_weekly_sea_anomaly(tables.read("sea_surface"), period)
    )
    return with_week_key(
        join_weekly(heat_df, [dry_days_df, sea_anomaly_df], keys), keys
    )


def build_training_table(
    tables: TableSource,
    period: Period,
    keys: Sequence[str] = (),
    extra_features: Sequence[DataFrame] = (),
    heat_centres: DataFrame | None = None,
) -> DataFrame:
    """Build a table of features, cases and population for each series and week with temperature readings.

    Before the join, each source is aggregated to one row per series and week, with rolling windows over its own weeks.
    Weeks missing from a source get nulls, except ``days_since_switch``, which defaults to 0. ``extra_features`` are
    additional DataFrames keyed by ``week_start``. A national table needs no district data: it falls back to the
    ``population`` table if ``district_population`` is missing.
    """
    heat_df = rolled_heat(
        tables.read("temperature"), period, keys, centres=heat_centres
    )
    strains_df = compute_strain_age_and_cases(tables.read("strain_weeks"), period, keys)
    dry_days_df = rolled_dry_days(tables.read("rainfall"), period, keys)
    population = tables.read("district_population") if keys else read_population(tables)
    return match_weeks(
        heat_df,
        strains_df,
        dry_days_df,
        tables.read("sea_surface"),
        population,
        period,
        keys,
        extra_features,
    )


def match_weeks(
    heat_df: DataFrame,
    strains_df: DataFrame,
    dry_days_df: DataFrame,
    sea_surface: DataFrame,
    population: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    extra_features: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join per-series weekly features into :func:`build_training_table` rows, computing sea anomaly over ``period``."""
    feature_dfs = [
        _broadcast_if_single_series(strains_df.drop("first_date"), keys),
        _broadcast_if_single_series(compute_weekly_sea_anomaly(sea_surface, period)),
        _broadcast_if_single_series(dry_days_df, keys),
        *extra_features,
    ]
    joined_df = join_weekly(heat_df, feature_dfs, keys)
    joined_df = joined_df.select(
        *[name for name in joined_df.columns if name != "cases"], "cases"
    )
    training_df = join_population(joined_df, population, keys).fillna(
        {"days_since_switch": 0}
    )
    return with_week_key(training_df.withColumn("week_date", F.col("week_start")), keys)


def find_source_gaps(tables: TableSource, period: Period) -> DataFrame:
    """Return the district-weeks in the period that are missing any of the training table's five sources."""
    date_columns = {
        "temperature": "obs_date",
        "rainfall": "obs_date",
        "strain_weeks": "week_date",
    }
    flags = {
        "temperature": "has_temperature",
        "rainfall": "has_rain",
        "strain_weeks": "has_strains",
    }

    # Keep rows outside the period, with a null week, because they still show that a district exists.
    def read_district_weeks(table: str, date_column: str) -> DataFrame:
        week = F.when(period.contains(date_column), week_start(date_column))
        return tables.read(table).select("district_id", week.alias("week_start"))

    reported_df = (
        union_with_label(
            "source",
            {
                table: read_district_weeks(table, column)
                for table, column in date_columns.items()
            },
        )
        .groupBy("district_id", "week_start")
        .agg(
            *[
                F.bool_or(F.col("source") == table).alias(flag)
                for table, flag in flags.items()
            ]
        )
    )
    # Fill gaps by expanding each reported week up to the next one. The first range also covers any earlier weeks.
    first_monday, last_monday = period.first_and_last_week()
    district_window = series_window(["district_id"], "reported_week")
    week_ranges_df = reported_df.withColumnRenamed(
        "week_start", "reported_week"
    ).withColumns(
        {
            "first": F.when(
                F.row_number().over(district_window) == 1, first_monday
            ).otherwise(F.col("reported_week")),
            "last": F.coalesce(
                F.date_sub(F.lead("reported_week").over(district_window), 7),
                last_monday,
            ),
        }
    )
    spine_df = (
        week_ranges_df.filter("first <= last")
        .withColumn(
            "days_on",
            F.explode(F.sequence(F.lit(0), F.datediff("last", "first"), F.lit(7))),
        )
        .withColumn("week_start", F.date_add("first", "days_on"))
        .withColumns(
            {
                flag: F.col(flag) & (F.col("week_start") == F.col("reported_week"))
                for flag in flags.values()
            }
        )
    )
    sea_weeks_df = (
        assign_weeks_in_period(tables.read("sea_surface"), period)
        .groupBy("week_start")
        .agg(F.lit(True).alias("has_sea"))
    )
    joined_df = join_weekly(
        spine_df, [_broadcast_if_single_series(sea_weeks_df)], ["district_id"]
    )
    joined_df = join_population(
        joined_df, tables.read("district_population"), ["district_id"]
    )

    all_flags = [*flags.values(), "has_sea", "has_population"]
    flagged_df = joined_df.withColumn(
        "has_population", F.col("population").isNotNull()
    ).fillna(False, all_flags)
    return flagged_df.filter(~F.least(*all_flags)).select(
        "district_id", "week_start", *all_flags
    )
