"""Tests that incremental read and write costs scale with the batch size, not the target table size."""

import re
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from fevercast import schemas
from fevercast.operators.frames import conform_columns, create_local_df
from fevercast.operators.keys import LEADING_ROWS, KeyViolationError
from fevercast.plans import case_loads, sites, training
from fevercast.sinks import keyed, lookups
from fevercast.sinks.key_index import KeyIndex
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import quarantine
from fevercast.sources.stored import ParquetFolder, get_column_types
from tests.deliveries import (
    SITE_HEADER,
    make_binary_files_df,
    make_lines_df,
    table,
    make_workbook,
)
from tests.support import (
    SimulatedInterrupt,
    assert_rows_equal,
    finished_tasks,
    settings,
    total,
)

DAYS = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
SUMS_TABLE_SPEC = schemas.TableSpec(
    "Sums",
    {"name": ("string", ""), "n": ("bigint", "")},
    ("name",),
    bucket_columns=("name",),
)


def counts(spark, *rows):
    return create_local_df(spark, rows, "name string, n bigint")


def make_rainfall_df(spark, station, days, amount=0.0):
    return table(spark, "rainfall", [(station, day, amount, None, 1) for day in days])


def spy_on_calls(monkeypatch, target, name):
    """Patch a function and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_upsert_rewrites_one_month_on_update_and_no_existing_rows_on_insert(
    spark, warehouse
):
    target = KeyedTable(warehouse, "rainfall", schemas.RAINFALL)
    target.upsert(make_rainfall_df(spark, "A", DAYS))
    assert (
        target.upsert(make_rainfall_df(spark, "A", [date(2023, 2, 14)], 5.0)).rows == 28
    )
    assert (
        target.upsert(make_rainfall_df(spark, "B", [date(2023, 3, 14)], 2.0)).rows == 1
    )
    assert_rows_equal(
        warehouse.read("rainfall").selectExpr("count(*)", "sum(rainfall_amt_total)"),
        [(366, 7.0)],
    )


def test_compaction_merges_parts_and_preserves_label(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "PARTS_PER_TIER", 2)
    target = KeyedTable(warehouse, "rainfall", schemas.RAINFALL)
    part_counts = []
    target.merge(make_rainfall_df(spark, "S", DAYS[:1]), None, "first")
    for i in range(7):
        target.append(make_rainfall_df(spark, f"S{i}", DAYS[:1]))
        part_counts.append(len(target.parts()))
    assert part_counts == [1, 2, 1, 2, 2, 3, 1]
    assert (target.label(), warehouse.read("rainfall").count()) == ("first", 8)


def generate_daily_readings(ids_df, num_stations):
    """Generate one reading per ID, cycling through all stations for each consecutive day."""
    date_expr = f"date_add(DATE '2020-01-01', int(id DIV {num_stations})) AS obs_date"
    return ids_df.selectExpr(
        f"concat('S', id % {num_stations}) AS station_id", date_expr
    )


def test_initial_load_reads_input_once_and_splits_skewed_date(spark, warehouse):
    skewed_day_df = generate_daily_readings(
        spark.range(100, 60_100, numPartitions=8), 100_000
    )
    history_df = generate_daily_readings(
        spark.range(120_000, numPartitions=8), 100
    ).union(skewed_day_df)
    target = KeyedTable(warehouse, "rainfall", schemas.RAINFALL)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    with settings(spark, small_partition_conf), finished_tasks(spark) as tasks:
        target.insert_new(history_df)
    assert total(tasks, "read") == total(tasks, "written") == 180_000
    assert max(task["written"] for task in tasks) < 180_000 / 6


def test_batch_above_broadcast_threshold_shuffles_only_keys_of_matching_stations(
    spark, warehouse
):
    target = KeyedTable(warehouse, "rainfall", schemas.RAINFALL)
    target.insert_new(generate_daily_readings(spark.range(100_000), 100))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ), finished_tasks(spark) as tasks:
        result = target.insert_new(
            generate_daily_readings(spark.range(0, 110_000, 50), 100)
        )
    assert (result.rows, result.skipped) == (200, 2000)
    assert total(tasks, "shuffled") < 100_000 / 10


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_insert_detects_conflicts_on_null_empty_and_duplicate_keys(
    spark, warehouse, broadcast_bytes
):
    target = KeyedTable(warehouse, "rainfall", schemas.RAINFALL)
    ddl = "station_id string, obs_date date"
    edge_keys = [(None, DAYS[0]), ("", DAYS[1]), ("A", None), ("A", DAYS[0])]
    new_keys = [("", DAYS[0]), (None, DAYS[1])]
    history = [*edge_keys, ("A", DAYS[0]), ("B", DAYS[0])]
    results = [
        target.insert_new(create_local_df(spark, rows, ddl))
        for rows in ([], history, [], edge_keys + new_keys, new_keys)
    ]
    assert [(result.rows, result.skipped) for result in results] == [
        (0, 0),
        (6, 0),
        (0, 0),
        (2, 5),
        (0, 2),
    ]
    assert_rows_equal(
        target.read().select("station_id", "obs_date"), history + new_keys
    )


def reports(spark, ids_df, serotype="1", first_id=0):
    """Generate one case report per ID, with onset dates spread over nine years and 1% of rows malformed."""
    reports_df = ids_df.selectExpr(
        f"id + {first_id} AS report_id",
        "concat('C', id) AS case_id",
        f"date_add(DATE '2016-01-01', int((id + {first_id}) % 3200)) AS onset_date",
        f"if(id % 100 = 0, 'pending', '{serotype}') AS serotype",
        "TIMESTAMP_NTZ '2025-01-01' AS received_at",
    )
    return conform_columns(reports_df, get_column_types("case_reports"))


def test_merge_cost_is_stable_when_history_grows_tenfold(spark, warehouse):
    rows_read = []
    for size in (100_000, 1_000_000):
        table_name = f"cases_{size}"
        case_loads.merge_case_reports(
            warehouse, reports(spark, spark.range(size)), table_name
        )
        with finished_tasks(spark) as tasks:
            case_loads.merge_case_reports(
                warehouse,
                reports(spark, spark.range(0, 99_500, 199), "2", size),
                table_name,
            )
        rows_read.append(total(tasks, "read"))
        assert total(tasks, "written") < 4 * 500
        summary_df = warehouse.read(table_name).groupBy("serotype", "reports").count()
        assert_rows_equal(summary_df, [([2], 2, 495), ([1], 1, size * 99 // 100 - 495)])
    assert rows_read[1] < 1.25 * rows_read[0] < 5 * 500 * lookups.PAGE_ROWS


def test_merge_reads_each_report_batch_once(spark, warehouse):
    for start, end in [(0, 2000), (1000, 3000)]:
        rows_read = spark.sparkContext.accumulator(0)
        ids_rdd = spark.sparkContext.range(start, end, numSlices=2).map(
            lambda x: rows_read.add(1) or (x,)
        )
        case_loads.merge_case_reports(
            warehouse, reports(spark, ids_rdd.toDF("id bigint"), first_id=10 * start)
        )
        assert rows_read.value == end - start
    assert_rows_equal(
        warehouse.read("current_cases").groupBy("reports").count(),
        [(1, 1980), (2, 990)],
    )


def test_bucket_selection_avoids_full_scan_of_large_key_set(spark, warehouse):
    target = KeyedTable(warehouse, "counts", SUMS_TABLE_SPEC)
    target.append(spark.range(1000).toDF("name"))
    with finished_tasks(spark) as tasks:
        candidates_df = target.read_around(
            spark.range(100_000, numPartitions=2).toDF("name")
        )
    assert total(tasks, "read") < 100_000 / 4 and total(tasks, "shuffled") == 0
    assert candidates_df.count() == 1000


@pytest.mark.parametrize("max_pushed", [0, lookups.MAX_PUSHED_KEYS])
def test_finds_all_keys_when_hot_key_fills_leading_rows(
    spark, warehouse, monkeypatch, max_pushed
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", max_pushed)
    target = KeyedTable(warehouse, "counts", SUMS_TABLE_SPEC)
    rows = [("hot", 1), (None, 2), ("", 3), ("rare", 4)]
    target.append(counts(spark, *rows))
    assert_rows_equal(
        target.read_around(counts(spark, *rows[:1] * LEADING_ROWS, *rows)), rows
    )


def test_merge_handles_empty_rejected_and_duplicate_initial_batches(spark, warehouse):
    duplicates_df = reports(spark, spark.range(1, 2).union(spark.range(1, 3)))
    missing_id_df = reports(spark, spark.range(3, 5)).replace(
        {"C3": None, "C4": ""}, subset="case_id"
    )
    results = [
        case_loads.merge_case_reports(warehouse, df)
        for df in (duplicates_df.limit(0), missing_id_df, duplicates_df, duplicates_df)
    ]
    row_counts = [
        (result.loaded_rows, result.skipped_rows, result.rejected_rows)
        for result in results
    ]
    assert row_counts == [(0, 0, 0), (0, 0, 2), (3, 0, 0), (0, 3, 0)]
    assert_rows_equal(
        warehouse.read("current_cases").select("case_id", "reports"),
        [("C1", 2), ("C2", 1)],
    )


def cases(ids_df):
    """Generate one case per ID, with onset dates spread over nine years."""
    onset_expr = "date_add(DATE '2016-01-01', int(id % 3200)) AS onset_date"
    return ids_df.selectExpr("concat('C', id) AS case_id", onset_expr)


def test_key_check_cost_is_stable_when_line_list_grows_tenfold(spark, warehouse):
    rows_read = []
    for size in (100_000, 1_000_000):
        target = KeyedTable(warehouse, f"cases_{size}", schemas.CASES)
        target.insert_new(cases(spark.range(size)))
        with finished_tasks(spark) as tasks:
            result = target.insert_new(
                cases(spark.range(0, 99_750, 399).union(spark.range(size, size + 250)))
            )
        rows_read.append(total(tasks, "read"))
        assert (result.rows, result.skipped, target.read().count()) == (
            250,
            250,
            size + 250,
        )
    assert rows_read[1] < 1.25 * rows_read[0] < 2 * 500 * lookups.PAGE_ROWS


@pytest.mark.parametrize("max_pushed", [0, lookups.MAX_PUSHED_KEYS])
def test_key_index_stays_consistent_after_partition_change_and_compaction(
    spark, warehouse, monkeypatch, max_pushed
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", max_pushed)
    monkeypatch.setattr(keyed, "PARTS_PER_TIER", 2)
    target = KeyedTable(warehouse, "cases", schemas.CASES)
    ddl = "case_id string, onset_date date"
    target.insert_new(
        create_local_df(spark, [("a", DAYS[0]), ("b", DAYS[40]), (None, None)], ddl)
    )
    for day in (DAYS[41], None):
        target.upsert(create_local_df(spark, [("a", day)], ddl))
    result = target.insert_new(
        create_local_df(
            spark, [(case_id, DAYS[99]) for case_id in ("a", "b", "c", None)], ddl
        )
    )
    assert (result.rows, result.skipped) == (1, 3)
    expected = [("a", None), ("b", DAYS[40]), ("c", DAYS[99]), (None, None)]
    assert_rows_equal(target.read().select("case_id", "onset_date"), expected)
    retired_load_ids = {
        path.rpartition("keys-")[2]
        for path in target.retire_old_parts()
        if "/keys-" in path
    }
    assert len(retired_load_ids) == 3 and not retired_load_ids & keyed.get_load_ids(
        target.parts()
    )


def test_ignores_keys_indexed_by_interrupted_load(spark, warehouse, monkeypatch):
    target = KeyedTable(warehouse, "cases", schemas.CASES)
    original_add = KeyIndex.add

    def add_then_interrupt(*args):
        original_add(*args)
        raise SimulatedInterrupt

    target.insert_new(cases(spark.range(3)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(KeyIndex, "add", add_then_interrupt)
        target.insert_new(cases(spark.range(5)))
    assert target.insert_new(cases(spark.range(3, 5)), on_conflict="error").rows == 2
    with pytest.raises(KeyViolationError):
        target.insert_new(cases(spark.range(4, 6)), on_conflict="error")


@pytest.mark.parametrize("load", [sites.load_release_sites, sites.load_sites_strictly])
def test_site_load_reads_about_one_page_per_site_from_large_table(
    spark, warehouse, load
):
    postal_codes = {"stored": range(0, 100_000, 1000), "new": range(-100, 0)}
    sheets = {
        office: [[postal, "H", "A", DAYS[0], 1] for postal in codes]
        for office, codes in postal_codes.items()
    }
    workbooks = {
        f"{office}/hdb.xlsx": make_workbook({"Sheet1": [SITE_HEADER, *rows]})
        for office, rows in sheets.items()
    }
    KeyedTable(warehouse, "site_release", schemas.SITE_RELEASE).insert_new(
        spark.range(300_000).toDF("postal")
    )
    with finished_tasks(spark) as tasks:
        load(warehouse, make_binary_files_df(spark, workbooks))
    assert total(tasks, "read") < 2 * 200 * lookups.PAGE_ROWS
    assert_rows_equal(
        warehouse.read("site_release").selectExpr("count(*)", "sum(total_dwelling)"),
        [(300_100, 100)],
    )


def test_quarantine_deduplicates_only_against_matching_source_files(spark, warehouse):
    def make_rejected_df(ids_df):
        return ids_df.selectExpr(
            "string(id DIV 50) AS file_path",
            "id % 50 AS line_no",
            "'no date' AS reason",
        )

    quarantine(make_rejected_df(spark.range(300_000)), warehouse, "rainfall")
    with finished_tasks(spark) as tasks:
        assert (
            quarantine(
                make_rejected_df(spark.range(299_900, 300_400)), warehouse, "rainfall"
            )
            == 500
        )
    assert total(tasks, "read") < 10_000
    assert warehouse.read("rainfall_rejected").count() == 300_400


def test_bloom_filters_skip_page_reads_for_new_keys(spark, warehouse):
    target = KeyedTable(warehouse, "counts", SUMS_TABLE_SPEC)
    target.append(spark.range(200_000).toDF("name"))
    with finished_tasks(spark) as tasks:
        assert target.lookup(spark.range(-500, 0).toDF("name")).collect() == []
    assert total(tasks, "read") < 500 * lookups.PAGE_ROWS / 10


@pytest.mark.parametrize("max_pushed", [0, lookups.MAX_PUSHED_KEYS])
def test_lookup_returns_same_rows_with_predicate_pushdown_or_join(
    spark, warehouse, monkeypatch, max_pushed
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", max_pushed)
    monkeypatch.setattr(lookups, "KEYS_PER_SCAN", 40)
    target = KeyedTable(warehouse, "counts", SUMS_TABLE_SPEC)
    rows = [(None, 1), ("", 2), *[(str(n), n) for n in range(2000)]]
    target.append(counts(spark, *rows[::2]))
    target.append(counts(spark, *rows[1::2]))
    assert_rows_equal(
        target.lookup(counts(spark, *rows[:100], *rows[:5], ("absent", 0))), rows[:100]
    )
    assert target.lookup(counts(spark)).count() == 0
    assert target.read_around(counts(spark, rows[9])).count() <= 2 * lookups.PAGE_ROWS


def test_compacts_small_loads_without_rewriting_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "PARTS_PER_TIER", 2)
    target = KeyedTable(warehouse, "counts", replace(SUMS_TABLE_SPEC, buckets=1))
    history_parts = target.append(spark.range(200_000).toDF("name")).parts
    for name in "ab":
        target.append(counts(spark, (name, 1)))
    assert history_parts < target.parts() and len(target.parts()) == 2


def test_dry_days_refresh_scans_and_recomputes_only_delivered_weeks(
    spark, warehouse, tmp_path, monkeypatch
):
    pq.write_table(
        make_rainfall_df(spark, "A", DAYS[::2]).toArrow(), tmp_path / "rainfall.parquet"
    )
    rainfall_df = ParquetFolder(spark, str(tmp_path)).read("rainfall")
    training.build_dry_days(warehouse, rainfall_df)
    staged_calls = spy_on_calls(monkeypatch, training, "staged")
    dry_days_calls = spy_on_calls(monkeypatch, training.climate, "weekly_dry_days")
    delivery = {
        "n/weather_2023/Weekly Rain 20230101-20231231.csv": "Station,Date\nA,14/1/2023\nA,30/12/2023"
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            training.refresh_dry_days(
                warehouse, rainfall_df, make_lines_df(spark, delivery)
            ).count()
            == 2
        )
        plans = "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for (df,) in staged_calls
        )
    scans = re.findall(r"rainfall\.parquet.*", plans)
    assert scans and all("LessThan(obs_date,2023-01-16)" in scan for scan in scans)
    assert dry_days_calls[0][0].count() == 2 * (4 + 1)
