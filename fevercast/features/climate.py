"""Weekly heat, dry days and sea surface temperature anomaly, and their rolling and lagged features.

``keys`` lists the columns that identify a series; without keys, all stations form one national series. The period
filter is applied before any window, so features have no warm-up from earlier data. NaN is treated as null throughout.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.features.weeks import assign_weeks_in_period
from fevercast.functions.dates import ALL_TIME, Period, iso_year
from fevercast.functions.values import nan_to_null, zero_if_null
from fevercast.operators.frames import union_by_name
from fevercast.operators.series import (
    series_window,
    repartition_by_series,
    lag_or_zero,
    mean_centre,
    rolling_mean,
    rolling_sum,
)

WINDOW_WEEKS = 12
SEA_LAG_WEEKS = 4
WEEKDAY_RAIN_COLUMNS = (
    "rain_mon",
    "rain_tue",
    "rain_wed",
    "rain_thu",
    "rain_fri",
    "rain_sat",
    "rain_sun",
)


def compute_weekly_mean(
    readings: DataFrame,
    measure: str,
    period: Period = ALL_TIME,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average a measure over all station-days in each week. This differs from the mean of per-station means."""
    return (
        assign_weeks_in_period(readings, period)
        .groupBy(*keys, "week_start")
        .agg(F.avg(nan_to_null(measure)).alias(measure))
    )


def pivot_rain_by_weekday(
    rainfall: DataFrame, period: Period = ALL_TIME, keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot rainfall into seven weekday columns, summed over stations: 0 if unmeasured, null if the day has no rows.

    Pivoting aggregates readings to weeks in a single shuffle, with one row per week.
    """
    daily_df = assign_weeks_in_period(rainfall, period).withColumns(
        {
            "weekday": F.datediff("obs_date", "week_start"),
            "rain": zero_if_null(nan_to_null("rainfall_amt_total"), "double"),
        }
    )
    weekday_totals = [
        F.expr(f"sum(rain) FILTER (WHERE weekday = {day}) AS {name}")
        for day, name in enumerate(WEEKDAY_RAIN_COLUMNS)
    ]
    return daily_df.groupBy(*keys, "week_start").agg(*weekday_totals)


def count_days_with_readings() -> Column:
    """Count the days with readings across the :func:`pivot_rain_by_weekday` columns."""
    return reduce(
        operator.add,
        [F.col(name).isNotNull().cast("int") for name in WEEKDAY_RAIN_COLUMNS],
    )


def count_dry_days() -> Column:
    """Count the days on which no station measured rain across the :func:`pivot_rain_by_weekday` columns."""
    return reduce(
        operator.add,
        [F.col(name).eqNullSafe(0).cast("int") for name in WEEKDAY_RAIN_COLUMNS],
    )


def weekly_dry_days(
    rainfall: DataFrame, period: Period = ALL_TIME, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each week's ``days`` with readings and the ``dry_days`` among them."""
    pivoted_df = pivot_rain_by_weekday(rainfall, period, keys)
    return pivoted_df.select(
        *keys,
        "week_start",
        count_days_with_readings().alias("days"),
        count_dry_days().alias("dry_days"),
    )


def compute_heat_centres(
    temperature: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Compute each series' ``centre`` for :func:`rolled_heat`: the unweighted mean of its weekly values."""
    return (
        compute_weekly_mean(temperature, "dbt_max", period, keys)
        .groupBy(*keys)
        .agg(F.avg("dbt_max").alias("centre"))
    )


def rolled_heat(
    temperature: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    window: int = WINDOW_WEEKS,
    lag: int = 0,
    centres: DataFrame | None = None,
) -> DataFrame:
    """Compute ``max_t_scale_<window>_wk_avg_<lag>``, the lagged rolling mean of centred weekly means of daily maxima.

    Values are centred on the mean of the whole period, including test weeks, unless ``centres`` supplies the output of
    :func:`compute_heat_centres` for another period. A series missing from ``centres`` has null centred values.
    """
    return compute_rolling_heat(
        compute_weekly_mean(temperature, "dbt_max", period, keys),
        keys,
        window,
        lag,
        centres,
    )


def compute_rolling_heat(
    weeks: DataFrame,
    keys: Sequence[str],
    window: int = WINDOW_WEEKS,
    lag: int = 0,
    centres: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`rolled_heat` from pre-aggregated weekly means of ``dbt_max``."""
    feature = lag_or_zero(
        rolling_mean("heat", series_window(keys), window), series_window(keys), lag
    )
    if centres is None:
        weeks = weeks.withColumn("heat", mean_centre("dbt_max", keys))
    else:
        weeks = weeks.join(centres, list(keys), "left").withColumn(
            "heat", F.col("dbt_max") - F.col("centre")
        )
    return weeks.select(
        *keys, "week_start", feature.alias(f"max_t_scale_{window}_wk_avg_{lag}")
    )


def rolled_sea_anomaly(
    sea_surface: DataFrame,
    period: Period,
    window: int = WINDOW_WEEKS,
    lag: int = SEA_LAG_WEEKS,
) -> DataFrame:
    """Compute ``nino34_<window>_wk_avg_<lag>`` by ``obs_date``: the lagged mean anomaly over ``window`` rows."""
    date_window = series_window((), "obs_date")
    feature = lag_or_zero(
        rolling_mean(nan_to_null("ssta"), date_window, window), date_window, lag
    )
    period_df = sea_surface.filter(period.contains("obs_date"))
    return period_df.select("obs_date", feature.alias(f"nino34_{window}_wk_avg_{lag}"))


def compute_weekly_sea_anomaly(
    sea_surface: DataFrame,
    period: Period,
    window: int = WINDOW_WEEKS,
    lag: int = SEA_LAG_WEEKS,
) -> DataFrame:
    """Return the latest :func:`rolled_sea_anomaly` value for each ``week_start``."""
    rolling_df = rolled_sea_anomaly(sea_surface, period, window, lag)
    feature_name = rolling_df.columns[-1]
    return (
        assign_weeks_in_period(rolling_df)
        .groupBy("week_start")
        .agg(F.max_by(feature_name, "obs_date").alias(feature_name))
    )


def rolled_dry_days(
    rainfall: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    window: int = WINDOW_WEEKS,
    lag: int = 0,
    reset_each_year: bool = True,
) -> DataFrame:
    """Compute ``days_no_rain_<window>_wk_total_<lag>``, the lagged rolling sum of dry days over ``window`` weeks.

    The sum resets each ISO year unless ``reset_each_year`` is false; the lag always crosses year boundaries.
    """
    return compute_rolling_dry_days(
        weekly_dry_days(rainfall, period, keys), keys, window, lag, reset_each_year
    )


def compute_rolling_dry_days(
    weeks: DataFrame,
    keys: Sequence[str],
    window: int = WINDOW_WEEKS,
    lag: int = 0,
    reset_each_year: bool = True,
) -> DataFrame:
    """Compute :func:`rolled_dry_days` from pre-aggregated weekly ``dry_days``."""
    sum_window = series_window(
        [*keys, iso_year("week_start")] if reset_each_year else keys
    )
    feature = lag_or_zero(
        rolling_sum("dry_days", sum_window, window), series_window(keys), lag
    ).cast("int")
    return weeks.select(
        *keys, "week_start", feature.alias(f"days_no_rain_{window}_wk_total_{lag}")
    )


def build_window_lag_grid(
    temperature: DataFrame,
    rainfall: DataFrame,
    period: Period,
    windows: Sequence[int],
    lags: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute heat and dry days for every window and lag in long format. Readings are aggregated and sorted once."""
    window_spec = series_window(keys)

    def build_feature_grid(
        weeks: DataFrame, feature_name: str, value: Column, rolling_fn: Callable
    ) -> DataFrame:
        values_df = repartition_by_series(weeks, keys).withColumn("value", value)
        rolling_df = values_df.withColumns(
            {
                f"rolled_{window}": rolling_fn("value", window_spec, window)
                for window in windows
            }
        )
        variants = [
            F.struct(
                F.lit(feature_name).alias("feature"),
                F.lit(window).alias("window_weeks"),
                F.lit(lag).alias("lag_weeks"),
                lag_or_zero(F.col(f"rolled_{window}"), window_spec, lag)
                .cast("double")
                .alias("feature_value"),
            )
            for window in windows
            for lag in lags
        ]
        return rolling_df.withColumn("variants", F.array(*variants)).select(
            *keys, "week_start", F.inline("variants")
        )

    heat_df = build_feature_grid(
        compute_weekly_mean(temperature, "dbt_max", period, keys),
        "heat",
        mean_centre("dbt_max", keys),
        rolling_mean,
    )
    dry_days_df = build_feature_grid(
        weekly_dry_days(rainfall, period, keys),
        "dry_days",
        F.col("dry_days"),
        rolling_sum,
    )
    return union_by_name([heat_df, dry_days_df])
