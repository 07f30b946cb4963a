"""Tests for reports, audits and features on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fevercast.plans import (
    audits,
    case_loads,
    model_inputs,
    sites,
    surveillance,
    training,
    weather_loads,
    weather_scans,
)
from fevercast.sources.stored import SCHEMAS
from tests.deliveries import make_line_rows
from tests.support import assert_rows_equal

NAN = math.nan
MON = date(2023, 1, 9)
TUE = date(2023, 1, 10)
SUN = date(2023, 1, 15)
HDB = "HDB_RESIDENTIAL"
LANDED = "LANDED_RESIDENTIAL"
ARCHIVE_PATH = "z/weather_1982_2021/Daily Rain 1982-2021.csv"
WEEKLY_RAIN_PATH = "n/weather_2023/Weekly Rain 20230101-20230301.csv"
WEEKLY_TEMPERATURE_PATH = "n/weather_2023/Weekly DBT_RH.csv"


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the given tables to Parquet, leaves the rest empty, and returns a query runner."""

    def write_tables(**tables):
        for name, ddl in SCHEMAS.items():
            rows = pa.array(
                tables.get(name, []),
                pa.struct(to_arrow_schema(StructType.fromDDL(ddl))),
            )
            pq.write_table(
                pa.Table.from_struct_array(rows), tmp_path / f"{name}.parquet"
            )
        return lambda query, *args: query(spark, str(tmp_path), *args)

    return write_tables


def week(offset):
    return MON + timedelta(weeks=offset)


def rain(day, amount, station="A", district=1):
    return (station, day, amount, None, district)


def heat(day, degrees, station="A", district=1):
    return (station, day, degrees, None, degrees, district)


def make_report_row(
    report_id,
    case_id,
    onset=MON,
    cluster=None,
    serotype=None,
    postal=None,
    size=None,
    day=1,
):
    return (
        report_id,
        case_id,
        cluster,
        onset,
        serotype,
        None,
        postal,
        size,
        1,
        datetime(2024, 1, day),
    )


def test_table_summary_and_distinct_values(given):
    run_query = given(
        rainfall=[rain(MON, NAN), rain(TUE, 2.5), rain(SUN, None)],
        case_reports=[
            make_report_row(1, "A", None, serotype=""),
            make_report_row(2, "A", TUE, serotype=" 2"),
            make_report_row(3, "B", TUE),
        ],
        site_release=[
            (1, None, "hdb", None, 4),
            (2, None, "HDB", None, 6),
            (3, None, "HDB", None, None),
        ],
    )
    empty_summaries = [
        (name, 0, None, None, 0, None)
        for name in ("temperature", "sea_surface", "strain_weeks")
    ]
    populated_summaries = [
        ("rainfall", 3, MON, SUN, 2, 2.5),
        ("case_reports", 3, TUE, TUE, 3, None),
    ]
    assert_rows_equal(
        run_query(audits.table_summary),
        [
            *empty_summaries,
            *populated_summaries,
            ("site_release", 3, None, None, 1, 6.0),
        ],
    )
    value_counts = [
        ("serotype", "", 1),
        ("serotype", " 2", 1),
        ("serotype", None, 1),
        ("residential", None, 3),
    ]
    assert_rows_equal(
        run_query(audits.distinct_values),
        [*value_counts, ("premise_type", "hdb", 1), ("premise_type", "HDB", 2)],
    )


def test_strain_data_quality_and_week_key_audits(given):
    monday = date(2019, 12, 30)
    sunday = date(2021, 1, 3)
    dirty_counts = [
        ("D1", 1, 5),
        ("D1", 2, 6),
        ("d2", None, 5),
        ("d2", None, 5),
        (None, 1, None),
        (None, 2, None),
    ]
    strain_rows = [(1, monday, *row, None) for row in dirty_counts]
    strain_rows += [
        (1, sunday, "D1", 1, 5, 1),
        (2, sunday, "D1", 1, None, 1),
        (3, None, "D1", 1, 5, 1),
    ]
    run_query = given(strain_weeks=strain_rows)
    expected_issues = [
        (1, monday, 6, 1, 1, 2, 2),
        (2, sunday, 1, 0, 0, 0, 0),
        (3, None, 1, 0, 0, 1, 0),
    ]
    assert_rows_equal(run_query(audits.strain_weeks_audit), expected_issues)
    expected_keys = [
        (monday, 2020, 1, 2019, 202001, "2019-12-30", True, 6),
        (sunday, 2020, 53, 2021, 202053, "2020-12-28", True, 2),
    ]
    assert_rows_equal(run_query(audits.week_key_audit), expected_keys)


def test_station_outages_report_seven_days_without_measurements(given):
    run_query = given(
        rainfall=[
            rain(MON, 0.0),
            rain(SUN, NAN),
            rain(date(2023, 1, 17), 1.0),
            rain(date(2023, 1, 24), 1.0),
        ]
    )
    outages_df = run_query(audits.station_outages).select(
        "table_name", "station_id", "first_day", "last_day", "days"
    )
    assert_rows_equal(outages_df, [("rainfall", "A", TUE, date(2023, 1, 16), 7)])


def test_weekly_file_header_drift_and_date_parsing_reports(given):
    files = {
        WEEKLY_RAIN_PATH: "Station,Date,Note\nA,2/1/2023\nA,1/20/2023\n\nA,1/1/2023\nA,5/5/2023",
        "a" + WEEKLY_RAIN_PATH: '\ufeff"STATION", Date ,No te',
        WEEKLY_TEMPERATURE_PATH: "Date,Max DBT\n9/1/2023,30",
        ARCHIVE_PATH: "Station,Date\nA,9/1/2015",
    }
    run_query = given(weather_lines=make_line_rows(files))
    expected_headers = [
        ("rain", "station,date,note", 2, 4, ["note"], True),
        ("temperature", "date,maxdbt", 1, 1, [], False),
    ]
    assert_rows_equal(run_query(weather_scans.header_drift_report), expected_headers)
    expected_date_counts = [
        (WEEKLY_RAIN_PATH, 4, 2, 1, 1, 1),
        ("a" + WEEKLY_RAIN_PATH, 0, 0, 0, 0, 0),
        (WEEKLY_TEMPERATURE_PATH, 1, 0, 0, 1, 0),
    ]
    assert_rows_equal(
        run_query(weather_scans.weekly_file_date_report), expected_date_counts
    )


def test_rainfall_duplicate_audit_and_incremental_load(given):
    header = "Station,Date,Total Rain\n"
    weekly_csv = (
        "A,9/1/2023,5\nA,10/1/2023,2\nA,10/1/2023,2.0\na,10/1/2023,7\nA,15/1/2023,8"
    )
    line_rows = make_line_rows(
        {WEEKLY_RAIN_PATH: header + weekly_csv, ARCHIVE_PATH: header + "A,9/1/2023,NA"}
    )
    run_query = given(
        weather_lines=line_rows, rainfall=[rain(SUN, None), rain(MON, NAN, "B")]
    )
    expected_duplicates = [
        (ARCHIVE_PATH, 2, "A", MON, None, 2, True, True),
        (WEEKLY_RAIN_PATH, 2, "A", MON, 5.0, 2, False, True),
        (WEEKLY_RAIN_PATH, 3, "A", TUE, 2.0, 2, True, False),
        (WEEKLY_RAIN_PATH, 4, "A", TUE, 2.0, 2, False, False),
    ]
    assert_rows_equal(
        run_query(weather_scans.rainfall_duplicate_audit), expected_duplicates
    )
    expected_summaries = [
        ("A", 3, 2, 1, SUN, 2.0),
        ("a", 1, 1, 0, TUE, 7.0),
        ("B", 1, 0, 0, MON, None),
    ]
    assert_rows_equal(
        run_query(weather_loads.rainfall_incremental_load), expected_summaries
    )


def test_daily_cases_clusters_and_strain_counts_from_case_reports(given):
    reports = [
        make_report_row(9, "A", MON, "8", "4", 10, size=5),
        make_report_row(1, "A", TUE, " 007", "2, 1,2", 10, size=5, day=2),
        make_report_row(2, "B", SUN, "9", "3", 11, size=4),
        make_report_row(3, "B", SUN, "7", "pending", None),
        make_report_row(4, "", MON, "7", "3", 12),
        make_report_row(5, "C", date(2019, 1, 1), "0"),
        make_report_row(6, "D", None, "6"),
    ]
    run_query = given(case_reports=reports)
    assert_rows_equal(
        run_query(surveillance.daily_case_counts), [(MON, 2), (TUE, 1), (SUN, 2)]
    )
    assert_rows_equal(
        run_query(surveillance.cluster_summary),
        [(7, 2, TUE, SUN, 1, [1, 2]), (6, 1, None, None, 0, [])],
    )
    assert_rows_equal(
        run_query(surveillance.largest_cluster_reports),
        [(9, "A", "8", MON, 10, 5), (1, "A", " 007", TUE, 10, 5)],
    )
    expected_counts = [
        (1, MON, "D1", 1, 2, 1),
        (1, MON, "D2", 1, 2, 1),
        (1, date(2018, 12, 31), None, 0, 1, 0),
    ]
    assert_rows_equal(run_query(case_loads.weekly_strain_counts), expected_counts)


def test_case_window_spans_365_days_before_release_to_364_after(given):
    day_offsets = [-366, -365, -1, 0, 1, 364, 365]
    reports = [
        make_report_row(i, f"C{i}", MON + timedelta(offset), postal=1)
        for i, offset in enumerate(day_offsets)
    ]
    site_rows = [
        (1, "S", HDB, MON, 10),
        (2, "S", HDB, MON, None),
        (3, None, HDB, MON, None),
        (4, "T", HDB, None, 5),
    ]
    run_query = given(case_reports=reports, site_release=site_rows)
    assert_rows_equal(
        run_query(sites.cases_around_release), [("S", 2, 10, 2, 3), (None, 1, 0, 0, 0)]
    )


def test_yearly_incidence_and_dominant_strain_periods(given):
    counts = [
        (0, "D1", 5, 4),
        (0, "D1", 5, 9),
        (1, "D1", 3, 9),
        (1, "D2", 3, 9),
        (3, "D1", 3, 2),
        (3, "D2", 3, 2),
    ]
    counts += [(4, "D3", None, None), (4, "D1", 99, None), (52, "D3", 1, 1)]
    strain_rows = [(1, week(offset), *values, None) for offset, *values in counts]
    run_query = given(
        strain_weeks=strain_rows, district_population=[(1, 2023, 50_000), (1, 2024, 0)]
    )
    assert_rows_equal(
        run_query(surveillance.yearly_incidence),
        [(1, 2023, 3, 20, 2, 40.0), (1, 2024, 1, 1, 2, None)],
    )
    expected_periods = [
        (1, MON, week(1), 2, [1], None),
        (1, week(3), week(3), 1, [1, 2], [1]),
    ]
    assert_rows_equal(
        run_query(surveillance.dominant_strain_spells),
        [*expected_periods, (1, week(4), week(52), 2, [3], [1, 2])],
    )


def test_calendar_year_keys_drop_duplicate_and_mislabel_weeks_at_year_boundary(given):
    dates = [
        date(2019, 1, 6),
        date(2019, 6, 3),
        date(2019, 12, 30),
        date(2020, 1, 5),
        date(2021, 1, 3),
    ]
    untyped_row = (1, date(2020, 12, 28), "untyped", 1, 1, 1)
    run_query = given(
        strain_weeks=[untyped_row, *[(1, day, "D1", 1, 1, 1) for day in dates]]
    )
    expected_differences = [
        (1, 2019, 1, 0, [0, 14]),
        (1, 2020, 1, 14, []),
        (1, 2020, 53, 21, []),
        (1, 2021, 53, None, [21]),
    ]
    assert_rows_equal(
        run_query(training.strain_key_reconciliation), expected_differences
    )
    expected_calendar_rows = [
        (1, 2019, 1, 0),
        (1, 2019, 23, 7),
        (1, 2019, 1, 14),
        (1, 2021, 53, 21),
    ]
    assert_rows_equal(
        run_query(training.strain_switch_feature, training.HISTORY_PERIOD, "calendar"),
        expected_calendar_rows,
    )


def test_feature_grid_uses_row_based_windows_and_lags_across_year_boundary(given):
    weeks = [week(-2), week(0), week(1)]
    temperature = map(heat, weeks, [28.0, 30.0, 35.0])
    rainfall = map(rain, weeks, [0.0, NAN, 4.0])
    run_query = given(temperature=list(temperature), rainfall=list(rainfall))
    feature_values = {
        ("heat", 0): [-3, -2, 1.5],
        ("heat", 1): [0, -3, -2],
        ("dry_days", 0): [1, 2, 1],
        ("dry_days", 1): [0, 1, 2],
    }
    expected = [
        (1, day, name, 2, lag, float(x))
        for (name, lag), series in feature_values.items()
        for day, x in zip(weeks, series)
    ]
    assert_rows_equal(run_query(training.feature_grid, [2], [0, 1]), expected)


def test_lag_correlations_align_weeks_by_date(given):
    run_query = given(
        strain_weeks=[
            (1, week(offset), "D1", 1, cases, 1)
            for offset, cases in [(2, 1), (3, 2), (6, 3)]
        ],
        temperature=[heat(week(0), 30.0), heat(week(1), 32.0), heat(week(4), 31.0)],
        rainfall=[rain(week(offset), 5.0) for offset in (2, 3, 6)],
        sea_surface=[(week(1), None, 3.0), (week(2), None, 2.0), (week(5), None, 1.0)],
    )
    expected = [(1, "heat", 2, 3, 0.5), (1, "rain", 0, 3, None), (1, "sea", 1, 3, -1.0)]
    assert_rows_equal(run_query(training.lag_correlations), expected)


def test_training_week_gaps_include_every_week_with_missing_source(given):
    run_query = given(
        temperature=[
            heat(MON, None),
            heat(week(1), 30.0),
            heat(date(2023, 12, 31), 30.0, district=2),
        ],
        rainfall=[rain(SUN, None)],
        strain_weeks=[(1, TUE, None, None, None, None)],
        sea_surface=[(TUE, None, None)],
        district_population=[(1, 2023, 5), (2, 2023, None)],
    )
    gaps = {
        row[:2]: row[2:] for row in run_query(training.training_week_gaps).collect()
    }
    assert len(gaps) == 2 * 731 - 1 and (1, MON) not in gaps
    assert gaps[1, week(1)] == (True, False, False, False, True)
    assert gaps[2, MON] == (False, False, False, True, False)
    assert gaps[2, date(2023, 12, 25)] == gaps[1, date(2009, 12, 28)] == (False,) * 5


def test_encode_terms_assigns_dense_ranks(given):
    rows = [
        (1, week(-2), 2022, 52, 0.0, 7, NAN, 0, 1, 100_000),
        (1, week(0), 2023, 2, 1.0, 7, 0.5, 50, None, 0),
        (1, week(1), 2023, 3, 25.0, 7, -0.5, 10, 1, 200_000),
    ]
    expected_levels = [
        (1, week(-2), 1, 3, 1, 1, None, 1, 0.0),
        (1, week(0), 2, 1, 1, 1, 2, 3, None),
    ]
    run_query = given(forecast_inputs=rows + rows[:1])
    assert_rows_equal(
        run_query(model_inputs.encode_terms),
        [*expected_levels, (1, week(1), 2, 2, 1, 2, 1, 2, math.log(2))],
    )
