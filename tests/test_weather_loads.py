"""Tests for loading weather files and bulletins, including reruns and recovery after an interruption."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from fevercast.features.climate import weekly_dry_days
from fevercast.plans import (
    sea,
    sea_sql,
    strict_loads,
    training,
    weather_loads,
    weather_loads_sql,
    weather_scans,
)
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.weather import RAIN
from tests.deliveries import make_lines_df, read_stored_files, table, write_files
from tests.support import (
    SimulatedInterrupt,
    assert_matches_sql,
    assert_rows_equal,
    finished_tasks,
    stopping,
    total,
)

ARCHIVE_PATH = "n/weather_1982_2021/Daily Rain 1982-2021.csv"
WEEKLY_RAIN_PATH = "n/weather_2023/Weekly Rain 20230109-20230122.csv"
WEEKLY_TEMPERATURE_PATH = "n/weather_2023/Weekly DBT_RH 20230109-20230115.csv"
MONDAY = date(2023, 1, 9)
TUESDAY = date(2023, 1, 10)


def test_weather_folder_load_matches_reference_sql(warehouse, small_dir, tmp_path):
    files = read_stored_files(small_dir, "weather_lines")
    write_files(
        tmp_path,
        files
        | {
            path: text.encode("latin-1")
            for path, text in files.items()
            if "/Temp" in path
        },
    )
    rain_report = weather_loads.load_rainfall(warehouse, tmp_path)
    temperature_report = weather_loads.load_temperature(
        warehouse, tmp_path, keep_humidity=True
    )
    assert_matches_sql(
        warehouse.read(rain_report.table), weather_loads_sql.LOADED_RAINFALL, small_dir
    )
    assert_matches_sql(
        warehouse.read(temperature_report.table),
        weather_loads_sql.LOADED_TEMPERATURE_HUMIDITY,
        small_dir,
    )


def test_scans_read_each_era_and_quarantine_invalid_lines(spark, warehouse, tmp_path):
    header = "Station,Date,Total Rain\n"
    files = {
        ARCHIVE_PATH: header + "archive,1/2/2015,1\narchive,30/2/2015,1",
        "n/weather_2022/Rain 6.csv": "Station,Year,Month,Day\nmonthly,2022,6,28\n,2022,6,28",
        "n/weather_2022/From 27Jun2022/Weekly Rain 20220627-20220703.csv": header
        + "summer,6/28/2022,1",
        WEEKLY_RAIN_PATH: header + "later,9/1/2023,1",
    }
    write_files(tmp_path, files)
    scans = [
        weather_scans.scan_archives(warehouse, tmp_path, RAIN),
        weather_scans.scan_2022(warehouse, tmp_path, RAIN, need_station=True),
        weather_scans.scan_weekly_files(spark, tmp_path, RAIN),
    ]
    stations = [sorted(row.station_id for row in scan.collect()) for scan in scans]
    assert stations == [["archive"], ["monthly", "summer"], ["later", "summer"]]
    assert_rows_equal(
        warehouse.read("rain_archive_rejected").select("line_text"),
        [("archive,30/2/2015,1",)],
    )
    assert_rows_equal(
        warehouse.read("rain_2022_rejected").select("line_no", "reason"),
        [(3, "no station")],
    )


def test_bulletin_folder_load_matches_reference_sql_and_is_idempotent(
    warehouse, small_dir, tmp_path
):
    files = read_stored_files(small_dir, "bulletin_lines")
    write_files(tmp_path, files)
    for mtime, path in enumerate(files, 1_700_000_000):
        os.utime(tmp_path / path, (mtime, mtime))
    first_report, rerun_report = (
        sea.load_sea_surface(warehouse, tmp_path) for _ in range(2)
    )
    assert_matches_sql(
        warehouse.read(first_report.table), sea_sql.LOADED_SEA_SURFACE, small_dir
    )
    assert (rerun_report.loaded_rows, rerun_report.skipped_rows) == (
        0,
        first_report.loaded_rows,
    )


def test_rainfall_load_accounts_for_every_line_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    lines_df = make_lines_df(
        spark,
        {
            WEEKLY_RAIN_PATH: "Station,Date,Total Rain\nS1,9/1/2023,5\nS1,10/1/2023,2\n,9/1/2023,1\nS1234567890,9/1/2023,1",
            ARCHIVE_PATH: "Station,Date,Total Rain\nS1,9/1/2023,NA\nS1,31/2/2020,1",
        },
    )
    commit_prefix = f"ALTER VIEW {warehouse.qualified('rainfall')} "
    with stopping(
        monkeypatch, spark, "sql", lambda sql: sql.startswith(commit_prefix)
    ), pytest.raises(SimulatedInterrupt):
        weather_loads.load_rainfall(warehouse, lines_df)
    assert warehouse.read("rainfall").count() == 0

    reports = [weather_loads.load_rainfall(warehouse, lines_df) for _ in range(2)]
    assert [(r.loaded_rows, r.skipped_rows, r.rejected_rows) for r in reports] == [
        (2, 0, 3),
        (0, 2, 3),
    ]
    assert_rows_equal(
        warehouse.read("rainfall"),
        [("S1", MONDAY, None, None), ("S1", TUESDAY, 2.0, None)],
    )
    assert_rows_equal(
        warehouse.read("rainfall_repeats"), [("S1", MONDAY, 2, True, ARCHIVE_PATH, 2)]
    )
    assert_rows_equal(
        warehouse.read("rainfall_rejected").select("line_no", "reason"),
        [(3, "no valid date"), (4, "no station"), (5, "station over 10 characters")],
    )


def test_output_files_are_sorted_by_date(spark, small_dir):
    for path in weather_loads.ingest_rainfall(spark, small_dir).inputFiles()[:5]:
        dates = [row.obs_date for row in spark.read.parquet(path).collect()]
        assert dates == sorted(dates)


def test_temperature_upsert_uses_latest_file_and_is_idempotent(spark, warehouse):
    header = "Station,Date,Max DBT\n"
    initial_files = {
        WEEKLY_TEMPERATURE_PATH: header + "A,9/1/2023,30\nB,9/1/2023,31\nC,9/1/2023,32"
    }
    weather_loads.load_temperature(warehouse, make_lines_df(spark, initial_files))
    earlier_csv = header + "A,9/1/2023,99"
    latest_csv = header + "A,9/1/2023,\nB,9/1/2023,31\nD,9/1/2023,33"
    updates_df = make_lines_df(
        spark,
        {
            "z" + WEEKLY_TEMPERATURE_PATH: earlier_csv,
            WEEKLY_TEMPERATURE_PATH: latest_csv,
        },
    )
    first_df, rerun_df = (
        weather_loads.merge_temperature_delivery(warehouse, updates_df)
        for _ in range(2)
    )
    assert_rows_equal(
        first_df.select("station_id", "action"),
        [("A", "updated"), ("B", "unchanged"), ("D", "inserted")],
    )
    assert_rows_equal(rerun_df.select("action"), [("unchanged",)] * 3)
    merged_df = warehouse.read("temperature").select("station_id", "dbt_max")
    assert_rows_equal(merged_df, [("A", None), ("B", 31.0), ("C", 32.0), ("D", 33.0)])


def test_incremental_dry_days_refresh_matches_full_rebuild(spark, warehouse):
    existing_rows = [
        ("S1", date(2022, 1, 3), 0.0, None, 2),
        ("S1", MONDAY, 0.0, None, 1),
        ("S2", TUESDAY, 0.0, None, 1),
    ]
    rainfall_df = table(spark, "rainfall", existing_rows)
    header = "Station,Date,Total Rain\n"
    training.build_dry_days(warehouse, rainfall_df)
    first_batch_df = make_lines_df(
        spark,
        {WEEKLY_RAIN_PATH: header + "S1,9/1/2023,9\nS1,10/1/2023,4\nS9,11/1/2023,0"},
    )
    second_batch_df = make_lines_df(
        spark, {"z" + WEEKLY_RAIN_PATH: header + "S2,11/1/2023,0\nS2,16/1/2023,NA"}
    )

    assert_rows_equal(
        training.refresh_dry_days(warehouse, rainfall_df, first_batch_df),
        [(1, MONDAY, 1, 2, 2, 1)],
    )
    changes_df = training.refresh_dry_days(warehouse, rainfall_df, second_batch_df)
    assert_rows_equal(
        changes_df, [(1, MONDAY, 1, 1, 3, 2), (1, date(2023, 1, 16), 1, None, 1, 1)]
    )
    assert_rows_equal(
        training.refresh_dry_days(warehouse, rainfall_df, first_batch_df),
        [(1, MONDAY, 1, 2, 3, 2)],
    )

    all_readings_df = rainfall_df.unionByName(
        warehouse.read("weekly_dry_days_readings")
    )
    assert_rows_equal(
        warehouse.read("weekly_dry_days"),
        weekly_dry_days(all_readings_df, keys=["district_id"]),
    )
    assert_rows_equal(
        warehouse.read("weekly_dry_days_rejected").select("line_no", "reason"),
        [(4, "unknown station")],
    )


def test_resumed_climate_features_job_skips_completed_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    files = {
        WEEKLY_RAIN_PATH: "Station,Date,Total Rain\nS1,9/1/2023,0",
        WEEKLY_TEMPERATURE_PATH: "Station,Date,Max DBT\nS1,9/1/2023,30",
    }
    folders = write_files(tmp_path / "weather", files), write_files(
        tmp_path / "sea", {"b.txt": "preamble"}
    )
    with stopping(monkeypatch, training, "load_temperature"), pytest.raises(
        SimulatedInterrupt
    ):
        training.build_climate_features(warehouse, *folders)
    with stopping(monkeypatch, training, "load_rainfall"), stopping(
        monkeypatch, training, "load_sea_surface"
    ):
        features_df = training.build_climate_features(warehouse, *folders)
    assert_rows_equal(
        features_df.filter(F.col("eweek") == 2), [(2023, 2, 0.0, 1, None)]
    )


def test_resumed_job_reruns_load_when_input_changes(spark, warehouse, monkeypatch):
    original_df, changed_df = (
        make_lines_df(spark, {WEEKLY_RAIN_PATH: f"Station,Date\n{station},9/1/2023"})
        for station in ("S1", "S2")
    )
    bulletins_df = make_lines_df(spark, {"b.txt": "preamble"})
    with stopping(monkeypatch, training, "load_temperature"), pytest.raises(
        SimulatedInterrupt
    ):
        training.build_climate_features(warehouse, original_df, bulletins_df)
    training.build_climate_features(warehouse, changed_df, bulletins_df)
    assert_rows_equal(
        warehouse.read("rainfall").select("station_id"), [("S1",), ("S2",)]
    )


def test_additional_weekly_folders_are_opt_in(warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "n/weather_2025/Weekly Rain 20250106-20250112.csv": "Station,Date\nS1,6/1/2025"
        },
    )
    assert weather_loads.load_rainfall(warehouse, tmp_path).loaded_rows == 0
    assert (
        weather_loads.load_rainfall(
            warehouse, tmp_path, weekly_folders=["weather_202*"]
        ).loaded_rows
        == 1
    )


@pytest.mark.parametrize(
    "stopped_at",
    [
        None,
        (KeyedTable, "insert_new", lambda table, _: table.name.endswith(".rainfall")),
        (Warehouse, "publish"),
    ],
    ids=["run twice", "stopped before the rows", "stopped before the report"],
)
def test_strict_load_rejects_entire_file_with_invalid_date(
    warehouse, tmp_path, monkeypatch, stopped_at
):
    header = "Station,Date,Total Rain\n"
    inbox_path = "inbox/Weekly Rain 20230109-20230115.csv"
    files = {
        ARCHIVE_PATH: header + "S1,9/1/2023,1\nS1,31/2/2020,1",
        inbox_path: header + "S1,9/1/2023,5\nS1,9/1/2023,6\nS1,1/1/1999,7",
        WEEKLY_TEMPERATURE_PATH: "Station,Date\n,9/1/2023",
        WEEKLY_RAIN_PATH + ".bak": header + "S2,9/1/2023,1",
    }
    folders = write_files(tmp_path / "weather", files), write_files(
        tmp_path / "sea", {"b.txt": "only a preamble"}
    )
    with pytest.raises(strict_loads.MalformedDeliveryError, match="2 files"):
        strict_loads.load_strictly(warehouse, *folders, fail_if_refused=True)
    assert not warehouse.exists("rainfall")

    expected = [
        ("rain", "refused", 2, 1, 0),
        ("rain", "loaded", 3, 1, 1),
        ("temperature", "refused", 1, 0, 0),
    ]
    expected += [("none", "ignored", 1, None, 0), ("sea", "loaded", 0, 0, 0)]
    if stopped_at:
        with stopping(monkeypatch, *stopped_at), pytest.raises(SimulatedInterrupt):
            strict_loads.load_strictly(warehouse, *folders)
    for _ in range(1 if stopped_at else 2):
        assert_rows_equal(
            strict_loads.load_strictly(warehouse, *folders).drop("file_path"), expected
        )
    assert_rows_equal(warehouse.read("rainfall"), [("S1", MONDAY, 5.0, None)])
    rejected_df = warehouse.read("rainfall_rejected").select("line_no", "reason")
    assert_rows_equal(
        rejected_df, [(2, "file refused"), (3, "no valid date"), (4, "no valid date")]
    )


def make_archive_lines(spark, n_lines, skewed_line_sql):
    """Generate archive lines: every third comes from ``skewed_line_sql``, and the rest each have a unique station."""
    default_line_sql = "concat('S', id, ',', date_format(date_add(DATE '2000-01-01', int(id % 7000)), 'd/M/y'), ',1')"
    line_sql = f"CASE WHEN id = 0 THEN 'Station,Date,Total Rain' WHEN id % 3 = 0 THEN {skewed_line_sql} ELSE {default_line_sql} END"
    columns = [
        f"'{ARCHIVE_PATH}' AS file_path",
        "id AS line_no",
        f"{line_sql} AS line_text",
        "localtimestamp() AS received_at",
    ]
    return spark.range(n_lines + 1).selectExpr(*columns)


def test_rainfall_load_shuffles_once_and_splits_skewed_date(spark, warehouse):
    with finished_tasks(spark) as tasks:
        report = weather_loads.load_rainfall(
            warehouse,
            make_archive_lines(spark, 180_000, "concat('S', id, ',9/1/2010,1')"),
        )
    assert report.loaded_rows == 180_000 < total(tasks, "shuffled") < 1.05 * 180_000
    assert max(task["written"] for task in tasks) < 180_000 / 5
    assert len(warehouse.read("rainfall").inputFiles()) <= 20 + 2 * 8


def test_skewed_station_date_key_is_aggregated_before_shuffle(spark, warehouse):
    with finished_tasks(spark) as tasks:
        report = weather_loads.load_rainfall(
            warehouse, make_archive_lines(spark, 180_000, "concat('S0,9/1/2010,', id)")
        )
    assert report.loaded_rows == 120_001 < total(tasks, "shuffled") < 1.05 * 120_000
    assert_rows_equal(
        warehouse.read("rainfall_repeats").drop("file_path"),
        [("S0", date(2010, 1, 9), 60_000, True, 3)],
    )


def test_multiline_csv_parsing_is_opt_in(warehouse, tmp_path):
    text = 'Station,Remark,Date,Total Rain,Max DBT\r\nS1,"gauge\r\nS2,,9/1/2023,7,7\r\nmoved",9/1/2023,5,31\r\n'
    write_files(tmp_path, {WEEKLY_RAIN_PATH: text, WEEKLY_TEMPERATURE_PATH: text})
    for load, expected_value in [
        (weather_loads.load_rainfall, 5.0),
        (weather_loads.load_temperature, 31.0),
    ]:
        loaded_df = warehouse.read(load(warehouse, tmp_path, multiline=True).table)
        assert [row[:3] for row in loaded_df.collect()] == [
            ("S1", MONDAY, expected_value)
        ]
    assert (
        weather_loads.load_rainfall(warehouse, tmp_path, "by_line").rejected_rows == 2
    )
    assert_rows_equal(warehouse.read("by_line"), [("S2", MONDAY, 7.0, None)])
