"""Tests for the audit of weekly strain reports, using synthetic data."""

from datetime import date
from itertools import combinations_with_replacement, product

from fevercast.plans import audits, audits_sql
from fevercast.sources.stored import SCHEMAS
from tests.support import assert_matches_sql, assert_rows_equal, finished_tasks, total

MONDAY = date(2023, 1, 2)


def write_table(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["strain_weeks"]).write.parquet(
        f"{folder}/strain_weeks.parquet"
    )
    return str(folder)


def test_each_distinct_row_is_shuffled_about_once_despite_duplicates(spark, tmp_path):
    rows = [
        (district, MONDAY, f"D{strain}", strain, 30, 10)
        for district in range(2000)
        for strain in range(1, 5)
    ]
    folder = write_table(spark, tmp_path, [*rows, *[rows[0]] * 30_000])
    with finished_tasks(spark) as tasks:
        assert_rows_equal(
            audits.strain_weeks_audit(spark, folder),
            [(0, MONDAY, 30_004, 30_000, 0, 1, 0)],
        )
    assert total(tasks, "shuffled") < 1.05 * len(rows)


def test_audit_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audits, "RETURNS_PER_TASK", 200)
    folder = write_table(
        spark, tmp_path, [(district, MONDAY, "d2", 1, 1, 1) for district in range(4000)]
    )
    counts_df = (
        audits.strain_weeks_audit(spark, folder)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1.5 * 200


def test_audit_matches_sql_for_all_one_and_two_row_weeks(spark, tmp_path):
    row_variants = list(
        product([None, "D0", "D9", "d9", "D10"], [None, 1, 2], [None, 5, 6], [3])
    )
    weeks = [
        week
        for size in (1, 2)
        for week in combinations_with_replacement(row_variants, size)
    ]
    days = [MONDAY, date(1970, 1, 1), None]
    rows = [
        (district or None, day, *row)
        for district, week in enumerate(weeks)
        for day in days
        for row in week
    ]
    folder = write_table(spark, tmp_path, rows)
    assert_matches_sql(
        audits.strain_weeks_audit(spark, folder),
        audits_sql.SUSPECT_STRAIN_WEEKS,
        folder,
    )
