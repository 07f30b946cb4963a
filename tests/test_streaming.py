"""Tests that streaming output is independent of batch boundaries and order, and that queries recover from failures."""

import os
import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fevercast.features.strains import find_dominant_strains, find_weekly_top_strains
from fevercast.operators.keys import last_per_key
from fevercast.sinks.keyed import KeyedTable
from fevercast.streaming import cases
from fevercast.streaming.runner import STATE_SETTINGS, stream_table
from tests.deliveries import table
from tests.support import assert_rows_equal, finished_tasks, stopping, total

MONDAY = date(2023, 1, 9)
WEEKLY_RAIN_PATH = "n/weather_2023/Weekly Rain 20230109-20230115.csv"


@pytest.fixture(params=["in order", "reversed"])
def feed(request, spark, tmp_path, monkeypatch):
    """Run a job over ``{table: rows}`` batches, fail it once between a batch's write and commit, then restart it."""

    def run(start_query, batches):
        table_names = list(dict.fromkeys(name for batch in batches for name in batch))
        for batch_no, batch in enumerate(
            batches[:: 1 if request.param == "in order" else -1]
        ):
            for name, rows in batch.items():
                path = tmp_path / name / f"{batch_no}.parquet"
                path.parent.mkdir(exist_ok=True)
                pq.write_table(table(spark, name, rows).toArrow(), path)
                os.utime(path, (1_700_000_000 + batch_no,) * 2)

        def process_pending_batches():
            start_query(
                *[
                    stream_table(spark, str(tmp_path / name), name, 1)
                    for name in table_names
                ]
            ).awaitTermination()

        call_counter = count(1)
        with stopping(
            monkeypatch,
            spark.catalog,
            "dropGlobalTempView",
            lambda view: next(call_counter) == 2,
        ):
            with pytest.raises(StreamingQueryException):
                process_pending_batches()
        process_pending_batches()

    return run


def make_report_row(report_id, case_id, onset, delay_days, postal=None, district=None):
    received_at = datetime(2023, 1, 9, 23) + timedelta(days=delay_days)
    return (
        report_id,
        case_id,
        None,
        onset,
        None,
        None,
        postal,
        None,
        district,
        received_at,
    )


def test_each_case_is_counted_once_using_its_earliest_report(warehouse, feed):
    batches = [
        [make_report_row(1, "undated", None, 0)],
        [
            make_report_row(2, "undated", date(2020, 1, 1), 1),
            make_report_row(3, "A", MONDAY, 14),
            make_report_row(4, "", MONDAY, 14),
        ],
        [
            make_report_row(5, "A", date(2022, 6, 1), 15),
            make_report_row(6, "B", MONDAY, 15),
        ],
    ]
    feed(
        partial(cases.maintain_daily_cases, warehouse),
        [{"case_reports": rows} for rows in batches],
    )
    assert_rows_equal(warehouse.read("daily_cases"), [(None, MONDAY, 2, 1)])


def append_and_restart_stream(start_query, df, source_dir, table_name):
    """Append rows to the source directory, restart the query, and return the total and updated state row counts."""
    df.write.mode("append").parquet(str(source_dir))
    query = start_query(stream_table(df.sparkSession, str(source_dir), table_name))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    return state_metrics.numRowsTotal, state_metrics.numRowsUpdated


def test_failure_between_state_update_and_sink_commit_preserves_exactly_once_counts(
    spark, warehouse, tmp_path, monkeypatch
):
    start_query = partial(cases.maintain_daily_cases, warehouse)
    district = 2**62 + 1
    later = make_report_row(2, "A", MONDAY, 20)
    earlier = make_report_row(1, "A", MONDAY, 0, district=district)
    append_and_restart_stream(
        start_query, table(spark, "case_reports", [later]), tmp_path, "case_reports"
    )
    with stopping(monkeypatch, KeyedTable, "_commit"), pytest.raises(
        StreamingQueryException
    ):
        append_and_restart_stream(
            start_query,
            table(spark, "case_reports", [earlier]),
            tmp_path,
            "case_reports",
        )
    start_query(stream_table(spark, str(tmp_path), "case_reports")).awaitTermination()
    assert_rows_equal(warehouse.read("daily_cases"), [(district, MONDAY, 1, 0)])
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_report_batch_updates_only_affected_cases_and_days(spark, warehouse, tmp_path):
    start_query = partial(cases.maintain_daily_cases, warehouse)
    history = [make_report_row(n, f"C{n}", MONDAY, 1, district=n) for n in range(6000)]
    append_and_restart_stream(
        start_query, table(spark, "case_reports", history), tmp_path, "case_reports"
    )
    batch = [
        make_report_row(0, "C7", MONDAY, 0, district=8),
        *[make_report_row(n, "C9", MONDAY, 2) for n in range(50)],
    ]
    with finished_tasks(spark) as tasks:
        assert append_and_restart_stream(
            start_query, table(spark, "case_reports", batch), tmp_path, "case_reports"
        ) == (6000 // 100, 1)
    assert total(tasks, "read") < 400
    assert_rows_equal(
        warehouse.read("daily_cases").filter("district_id IN (7, 8)"),
        [(8, MONDAY, 2, 0)],
    )


def test_strain_stream_matches_batch_feature_and_updates_only_affected_districts(
    spark, warehouse, tmp_path
):
    rng = random.Random(0)
    start_query = partial(cases.maintain_dominant_strains, warehouse)
    days = [MONDAY - timedelta(days_ago) for days_ago in range(60)] + [None]
    strains = ["D1", "D1", "D1", "D2", "D0", "d3"]

    def make_strain_weeks_df(districts):
        rows = [
            (n, *map(rng.choice, (days, strains, [1, 2, 2, None])), 0, 0)
            for n in [*districts] * 30
        ]
        return table(spark, "strain_weeks", rows)

    append_and_restart_stream(
        start_query, make_strain_weeks_df(range(300)), tmp_path, "strain_weeks"
    )
    assert append_and_restart_stream(
        start_query, make_strain_weeks_df(range(0, 300, 10)), tmp_path, "strain_weeks"
    ) == (300, 30)
    weekly_df = find_dominant_strains(
        find_weekly_top_strains(
            spark.read.parquet(str(tmp_path)), keys=["district_id"]
        ),
        ["district_id"],
    )
    latest_df = last_per_key(weekly_df, ["district_id"], ["week_start"])
    assert_rows_equal(
        warehouse.read("current_strains"),
        latest_df.withColumn("run_age", latest_df.run_age * 7),
    )


def test_reports_are_counted_by_release_status(spark, warehouse, feed):
    release_dates = {1: None, 2: MONDAY, 3: MONDAY + timedelta(days=1)}
    sites_df = table(
        spark,
        "site_release",
        [(postal, None, None, day, None) for postal, day in release_dates.items()],
    )
    batches = [
        [make_report_row(0, "A", MONDAY, 0, postal) for postal in postals]
        for postals in ([None, 1, 2], [2, 3, 4])
    ]
    feed(
        lambda reports_df: cases.maintain_release_status_counts(
            warehouse, reports_df, sites_df
        ),
        [{"case_reports": rows} for rows in batches],
    )
    counts = dict(
        warehouse.read("release_status_counts")
        .select("site_status", "reports")
        .collect()
    )
    assert counts == {
        "unlisted": 2,
        "never_released": 1,
        "released": 2,
        "before_release": 1,
    }


def test_late_correction_shortens_current_dominant_strain_run(warehouse, feed):
    history = [
        (district, MONDAY - timedelta(weeks=age), "D1", 5, 9, 9)
        for district in (1, 2)
        for age in range(5)
    ]
    late_rows = [
        (1, MONDAY - timedelta(weeks=2), "D3", 6, 9, 9),
        (2, MONDAY, "D3", 5, 9, 9),
    ]
    feed(
        partial(cases.maintain_dominant_strains, warehouse),
        [{"strain_weeks": history}, {"strain_weeks": late_rows}],
    )
    assert_rows_equal(
        warehouse.read("current_strains"), [(1, MONDAY, [1], 7), (2, MONDAY, [1], 28)]
    )
