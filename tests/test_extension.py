"""Tests that incremental training table updates match a full rebuild and read only the new weeks."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fevercast.features import carried
from fevercast.features.training import build_training_table
from fevercast.functions.dates import Period
from fevercast.plans import extension, training
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import FilteredTableSource, ParquetFolder
from tests.deliveries import table
from tests.support import (
    SimulatedInterrupt,
    assert_rows_equal,
    finished_tasks,
    settings,
    stopping,
    total,
)

DATE_COLUMN_BY_TABLE = {
    "temperature": "obs_date",
    "rainfall": "obs_date",
    "strain_weeks": "week_date",
}
NEW_YEAR = date(2024, 1, 1)


def only(tables, period):
    """Filter the source tables to ``period``, with a 20-week lookback and no end date for sea surface data."""
    sst_filter = (
        {"sea_surface": F.col("obs_date") >= period.start - timedelta(weeks=20)}
        if period.start
        else {}
    )
    return FilteredTableSource(
        tables,
        {name: period.contains(column) for name, column in DATE_COLUMN_BY_TABLE.items()}
        | sst_filter,
    )


def test_incremental_runs_match_full_rebuild(spark, warehouse, small_dir, monkeypatch):
    tables = ParquetFolder(spark, small_dir)
    first_end = date(2024, 3, 4)
    second_end = date(2024, 3, 11)
    initial_df = extension.start_dataset(warehouse, "weeks", tables)
    assert_rows_equal(initial_df, training.district_training_table(spark, small_dir))
    with stopping(monkeypatch, Warehouse, "publish"), pytest.raises(SimulatedInterrupt):
        extension.extend_dataset(
            warehouse,
            "weeks",
            only(tables, Period(date(2023, 12, 25))),
            until=first_end,
        )
    appended_counts = [
        extension.extend_dataset(
            warehouse, "weeks", only(tables, Period(since)), until=until
        ).count()
        for since, until in [
            (None, first_end),
            (first_end, second_end),
            (second_end, None),
            (None, first_end),
        ]
    ]
    assert [count > 0 for count in appended_counts] == [False, True, True, False]
    centres_df = warehouse.read("weeks_centres")
    rebuilt_df = build_training_table(
        tables,
        Period(training.HISTORY_PERIOD.start),
        ["district_id"],
        heat_centres=centres_df,
    )
    assert_rows_equal(
        warehouse.read("weeks"),
        initial_df.union(rebuilt_df.filter(F.col("week_date") >= NEW_YEAR)),
    )

    query_plans = []
    monkeypatch.setattr(
        extension,
        "staged",
        lambda df: query_plans.append(df._jdf.queryExecution().toString()) or df,
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert extension.extend_dataset(warehouse, "weeks", tables).count() == 0
    scans = [
        line
        for line in query_plans[0].splitlines()
        if "FileScan" in line and small_dir in line
    ]
    assert len(scans) == 3 and all("_date,2024-03-11)" in scan for scan in scans)


def test_sst_lookback_covers_rolling_window_and_includes_revisions(spark, warehouse):
    def publish_table(name, rows):
        warehouse.publish(table(spark, name, rows), name, "Made up")

    def publish_sst(anomalies):
        publish_table(
            "sea_surface",
            [
                (NEW_YEAR + timedelta(2, weeks=week), 27.0, ssta)
                for week, ssta in anomalies.items()
            ],
        )

    def extend_and_get_anomaly(week):
        appended_df = extension.extend_dataset(
            warehouse, "weeks", until=NEW_YEAR + timedelta(weeks=week + 1)
        )
        return appended_df.first().nino34_12_wk_avg_4

    publish_table(
        "temperature",
        [
            ("A", NEW_YEAR + timedelta(weeks=week), 30.0, None, None, 1)
            for week in (-2, 0, 1)
        ],
    )
    for name in ("rainfall", "strain_weeks", "district_population"):
        publish_table(name, [])
    publish_sst({week: float(week) for week in range(-100, 1, 2)})
    extension.start_dataset(warehouse, "weeks")

    # Only every other week has a row, so week 0 averages weeks -30 to -8 and week 1 averages weeks -28 to -6.
    assert extend_and_get_anomaly(0) == -19
    assert warehouse.read("weeks_state").filter(
        "source = 'sea'"
    ).first().week_start == date(2023, 6, 21)
    publish_sst({week: float(week) for week in range(-26, 1, 2)} | {-28: -16.0, 1: 1.0})
    assert extend_and_get_anomaly(1) == -17 + 1


def test_incremental_run_matches_hand_computed_values(spark, warehouse):
    def publish_table(name, rows):
        warehouse.publish(table(spark, name, rows), name, "Made up")

    def run_incremental(**options):
        appended_df = extension.extend_dataset(warehouse, "weeks", **options)
        return appended_df.drop(
            "iso_year", "nino34_12_wk_avg_4", "population", "week_date"
        )

    temperature_by_day = {-14: 30.0, -2: 32.0, -1: 40.0, 0: 36.0, 7: 34.0}
    temperature_rows = [
        ("A", NEW_YEAR + timedelta(day), degrees, None, None, 1)
        for day, degrees in temperature_by_day.items()
    ]
    strain_rows = [
        (1, NEW_YEAR + timedelta(weeks=week), "D1", 5, 9, 9) for week in range(-6, 2)
    ]
    publish_table(
        "temperature", [*temperature_rows, ("B", NEW_YEAR, 33.0, None, None, 2)]
    )
    publish_table(
        "rainfall",
        [("A", NEW_YEAR + timedelta(day), 0.0, None, 1) for day in (-1, 0, 1, 7)],
    )
    publish_table("strain_weeks", [*strain_rows, (1, NEW_YEAR, "D2", 5, 9, 9)])
    for name in ("sea_surface", "district_population"):
        publish_table(name, [])
    extension.start_dataset(warehouse, "weeks")

    # The temperature baseline is 31. Including 31 December, weekly means are 30, 36 and 36. District 2 has no baseline.
    assert_rows_equal(
        run_incremental(until=date(2024, 1, 8)),
        [(1, 1, 3.0, 42, 2, 9), (2, 1, None, 0, None, None)],
    )
    publish_table(
        "strain_weeks",
        [*strain_rows, (1, NEW_YEAR - timedelta(weeks=3), "D3", 6, 9, 9)],
    )
    assert_rows_equal(run_incremental(reopen=True), [(1, 2, 3.0, 21, 3, 9)])


@pytest.mark.parametrize(
    ("source", "row"),
    [
        ("temperature", ("A", date(2020, 1, 6), 30.0, None, None, 1)),
        ("strain_weeks", (1, date(2020, 1, 6), "D1", 5, 9, 9)),
    ],
)
def test_initial_build_scans_source_once(spark, warehouse, source, row):
    for name in (*DATE_COLUMN_BY_TABLE, "sea_surface", "district_population"):
        warehouse.publish(
            table(spark, name, [row] * 10_000 if name == source else []),
            name,
            "Made up",
        )
    with finished_tasks(spark) as tasks:
        extension.start_dataset(warehouse, "weeks")
    assert 10_000 <= total(tasks, "read") < 11_000


def test_extract_state_prunes_old_weeks_before_shuffle(spark):
    weekly_df = spark.range(10_000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'heat', 'strains') AS source",
        "id DIV 2 AS week_start",
        "1 AS district_id",
        "0 AS age",
    )
    with finished_tasks(spark) as tasks:
        state_rows = (
            carried.extract_state(weekly_df, ["district_id"])
            .select("source", "week_start")
            .collect()
        )
    assert_rows_equal(
        state_rows,
        [
            *[("heat", week) for week in range(4989, 5000)],
            ("strains", 4998),
            ("strains", 4999),
        ],
    )
    assert total(tasks, "shuffled") < 100


def test_days_since_switch_carries_over_with_duplicate_untyped_and_null_count_rows(
    spark, warehouse
):
    labels = {
        -5: "D1",
        -4: None,
        -3: "D1",
        -2: "",
        -1: "D1",
        0: "mixed",
        1: "D1",
        2: "D2",
    }
    week_starts = {week: NEW_YEAR + timedelta(weeks=week) for week in labels}
    strain_rows = [
        (district, week_starts[week], labels[week], None, 9, 9)
        for week in labels
        for district in (1, 1, None)
    ]
    sources = {
        "temperature": [
            ("A", day, None, None, None, 1) for day in week_starts.values()
        ],
        "strain_weeks": strain_rows,
    }
    for name in (*DATE_COLUMN_BY_TABLE, "sea_surface", "district_population"):
        warehouse.publish(table(spark, name, sources.get(name, [])), name, "Made up")
    extension.start_dataset(warehouse, "weeks")
    state_df = (
        warehouse.read("weeks_state")
        .filter("source = 'strains'")
        .select("district_id", "leaders", "age")
    )
    assert_rows_equal(
        state_df, [(district, [1], age) for district in (1, None) for age in (0, 1)]
    )
    extension.extend_dataset(warehouse, "weeks")
    expected = zip(week_starts.values(), [0, 0, 7, 0, 14, 0, 21, 0], strict=True)
    assert_rows_equal(
        warehouse.read("weeks").select("week_date", "days_since_switch"), expected
    )
