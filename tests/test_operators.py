"""Tests for the generic operators, including their handling of skewed keys and files."""

import random

import pytest
from pyspark.sql import functions as F

from fevercast.operators import frames, keys, lines
from fevercast.operators.frames import create_local_df
from tests.support import assert_rows_equal, settings


def test_first_and_last_per_key_return_entire_rows(spark):
    rows = [("a", 2, 5.0), ("a", 1, None), (None, 4, 1.0), (None, 3, 2.0)]
    df = create_local_df(spark, rows, "k string, n int, v double")
    assert_rows_equal(
        keys.first_per_key(df, ["k"], ["n"], F.count("*")),
        [("a", 1, None, 2), (None, 3, 2.0, 2)],
    )
    assert_rows_equal(
        keys.last_per_key(df, ["k"], ["n"]), [("a", 2, 5.0), (None, 4, 1.0)]
    )


def test_skewed_key_has_exact_aggregates_and_balanced_partitions(spark):
    df = spark.range(6000).withColumn("key", F.when(F.col("id") >= 3000, F.col("id")))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        duplicates_df = keys.find_duplicate_rows(
            df, ["key"], ["id"], last=(F.max, F.col("id"))
        )
        partition_counts = (
            duplicates_df.groupBy(F.spark_partition_id(), "copies", "last")
            .count()
            .collect()
        )
    assert {(row.copies, row.last) for row in partition_counts} == {(3000, 2999)}
    assert sum(row["count"] for row in partition_counts) == 3000
    assert max(row["count"] for row in partition_counts) < 600


@pytest.mark.parametrize("years", [[2020, 2020], [2020, None]])
def test_null_and_duplicate_keys_are_rejected(spark, years):
    with pytest.raises(keys.KeyViolationError):
        keys.require_unique_key(
            create_local_df(spark, [(year,) for year in years], "year int"), ["year"]
        )


def test_lines_are_numbered_across_blocks(spark):
    rng, rows, expected = random.Random(1), [], []
    for file_no in range(40):
        line_numbers = sorted(
            rng.sample(range(-5, 4 * lines.BLOCK_LINES), rng.randint(1, 12))
        )
        file_lines = [
            (f"f{file_no}", n, rng.choice(["", "1,2", "Date,x", "upDATEd"]))
            for n in line_numbers
        ]
        body_lines = [line for line in file_lines[1:] if line[2]]
        data_lines = (
            body_lines[1:]
            if body_lines and "date" in body_lines[0][2].lower()
            else body_lines
        )
        rows += file_lines
        expected += [(*line, row_no) for row_no, line in enumerate(data_lines, 1)]
    rng.shuffle(rows)
    df = create_local_df(
        spark, rows, "file_path string, line_no bigint, line_text string"
    )
    assert_rows_equal(lines.without_second_header(df), expected)


def test_leading_lines_are_skipped_by_rank_not_line_number(spark):
    df = create_local_df(
        spark,
        [("a", 7), ("a", 90), ("a", 8), ("b", 1)],
        "file_path string, line_no bigint",
    )
    assert_rows_equal(lines.skip_leading_lines(df, 2), [("a", 90)])


def test_dataframes_are_unioned_by_name_and_conformed_to_schema(spark):
    first_df = create_local_df(spark, [(1, "x")], "a int, b string")
    second_df = create_local_df(spark, [("y", 2.0)], "b string, c double")
    result_df = frames.conform_columns(
        frames.union_by_name([first_df, second_df]),
        {"b": "string", "a": "bigint", "d": "date"},
    )
    assert result_df.dtypes == [("b", "string"), ("a", "bigint"), ("d", "date")]
    assert_rows_equal(result_df, [("x", 1, None), ("y", None, None)])


def test_computed_column_is_not_inlined_into_filters(spark):
    df = frames.with_columns_computed_once(
        spark.range(3), digest=F.md5(F.col("id").cast("string"))
    )
    plan = (
        df.filter("digest > 'a' AND length(digest) > 1")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("md5(") == 1
