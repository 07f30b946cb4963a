"""Tests for weekly features, using inputs small enough to verify by hand."""

from datetime import date, timedelta
from math import nan
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fevercast.features import cases, climate, strains, training
from fevercast.functions.dates import ALL_TIME, Period
from fevercast.sources.stored import ParquetFolder
from tests.deliveries import table
from tests.support import assert_rows_equal

DISTRICT_KEYS = ["district_id"]


def day(week, weekday=0):
    """Return the date at the given week and weekday offset from the Monday of ISO week 2022-W51."""
    return date(2022, 12, 19) + timedelta(weeks=week, days=weekday)


def collect_ordered_values(df):
    return [row[-1] for row in df.orderBy(*df.columns[:-1]).collect()]


def make_temperature_df(spark, weekly_readings):
    rows = [
        (f"S{n}", day(week), temperature, None, None, 1)
        for week, readings in enumerate(weekly_readings)
        for n, temperature in enumerate(readings)
    ]
    return table(spark, "temperature", rows)


def make_rainfall_df(spark, daily_readings):
    rows = [
        (f"S{n}", reading_date, rainfall, None, 1)
        for reading_date, readings in daily_readings.items()
        for n, rainfall in enumerate(readings)
    ]
    return table(spark, "rainfall", rows)


def test_temperature_feature_is_mean_centred_lagged_rolling_average(spark):
    temperature_df = make_temperature_df(spark, [[29.0, 31.0, nan], [32.0], [34.0]])
    feature_df = climate.rolled_heat(temperature_df, ALL_TIME, window=2, lag=1)
    assert feature_df.columns[-1] == "max_t_scale_2_wk_avg_1"
    assert collect_ordered_values(feature_df) == [0, -2, -1]


@pytest.mark.parametrize("options", [{"window": 0}, {"lag": -1}])
def test_rejects_invalid_window_or_lag(spark, options):
    feature_builders = {
        "temperature": climate.rolled_heat,
        "rainfall": climate.rolled_dry_days,
        "sea_surface": climate.rolled_sea_anomaly,
    }
    for table_name, build_feature in feature_builders.items():
        with pytest.raises(ValueError):
            build_feature(table(spark, table_name, []), ALL_TIME, **options)


def test_sea_anomaly_skips_nulls_and_has_no_warm_up(spark):
    sea_surface_df = table(
        spark,
        "sea_surface",
        [(day(n), None, ssta) for n, ssta in enumerate([9.0, 1.0, 2.0, None, 4.0], -1)],
    )
    assert collect_ordered_values(
        climate.rolled_sea_anomaly(sea_surface_df, Period(day(0)), window=2, lag=1)
    ) == [0, 1, 1.5, 2]
    assert collect_ordered_values(
        climate.rolled_sea_anomaly(sea_surface_df, Period(day(0)), window=1, lag=1)
    ) == [0, 1, 2, None]


def test_day_is_dry_if_no_station_measured_rain(spark):
    daily_readings = {
        day(0, n): readings
        for n, readings in enumerate([[0.0, 0.0], [0.0, 1.2], [None, nan], [0.0, None]])
    }
    assert_rows_equal(
        climate.weekly_dry_days(make_rainfall_df(spark, daily_readings)),
        [(day(0), 4, 3)],
    )


def test_dry_day_rolling_sum_resets_each_year_but_lag_does_not(spark):
    rainfall_df = make_rainfall_df(
        spark,
        {
            day(week, n): [0.0]
            for week, count in enumerate([2, 3, 1])
            for n in range(count)
        },
    )
    assert collect_ordered_values(climate.rolled_dry_days(rainfall_df, ALL_TIME)) == [
        2,
        5,
        1,
    ]
    assert collect_ordered_values(
        climate.rolled_dry_days(rainfall_df, ALL_TIME, reset_each_year=False)
    ) == [2, 5, 6]
    assert collect_ordered_values(
        climate.rolled_dry_days(rainfall_df, ALL_TIME, window=3, lag=1)
    ) == [0, 2, 5]


@pytest.mark.parametrize("keys", [[], DISTRICT_KEYS])
def test_tie_retains_dominant_strain_for_one_week_only(spark, keys):
    weekly_top_strains = [[1], [1], [1, 2], [1, 2], [2], [3, 4], [3], [], [3]]
    rows = [
        (1, day(week), f"D{code}", 5, 9, 9)
        for week, strain_codes in enumerate(weekly_top_strains)
        for code in strain_codes
    ]
    strain_weeks_df = table(
        spark,
        "strain_weeks",
        [*rows, *rows, (1, day(1), "d2", 99, 9, 9), (1, day(1), "D2", 4, 9, 9)],
    )
    assert collect_ordered_values(
        strains.days_since_switch(strain_weeks_df, ALL_TIME, keys)
    ) == [0, 7, 14, 0, 0, 0, 0, 7]


def test_national_counts_sum_per_district_maximums(spark):
    counts = [
        (1, "D1", 4, 100),
        (1, "D1", 5, 110),
        (1, "D1", None, 100),
        (1, "D2", 3, 100),
        (2, "D2", 3, 7),
    ]
    report_dates = {1: day(0), 2: day(0, weekday=6)}
    strain_weeks_df = table(
        spark,
        "strain_weeks",
        [(district, report_dates[district], *rest, 0) for district, *rest in counts],
    )
    assert collect_ordered_values(strains.find_weekly_top_strains(strain_weeks_df)) == [
        [2]
    ]
    assert collect_ordered_values(
        strains.find_weekly_top_strains(strain_weeks_df, keys=DISTRICT_KEYS)
    ) == [[1], [2]]
    assert collect_ordered_values(cases.aggregate_weekly_cases(strain_weeks_df)) == [
        117
    ]
    assert cases.aggregate_weekly_cases(strain_weeks_df, collapse=False).count() == 5


def test_training_table_keeps_week_with_only_temperature_data(spark):
    input_dfs = {"temperature": make_temperature_df(spark, [[30.0]])}
    tables = SimpleNamespace(
        read=lambda name: input_dfs.get(name, table(spark, name, [])),
        exists=input_dfs.__contains__,
    )
    assert_rows_equal(
        training.build_training_table(tables, ALL_TIME),
        [(2022, 51, 0.0, 0, None, None, None, None, day(0))],
    )


def test_district_rows_match_single_district_run(spark, small_dir):
    tables = ParquetFolder(spark, small_dir)
    district_filter = (
        F.col("district_id") == tables.read("temperature").first().district_id
    )
    filtered_tables = SimpleNamespace(
        read=lambda name: tables.read(name).filter(
            "true" if name == "sea_surface" else district_filter
        )
    )
    full_result = training.build_training_table(
        tables, ALL_TIME, DISTRICT_KEYS
    ).toArrow()
    assert_rows_equal(
        training.build_training_table(filtered_tables, ALL_TIME, DISTRICT_KEYS),
        spark.createDataFrame(full_result).filter(district_filter),
    )
