"""Tests for the source file readers. All input files, including the corrupt ones, are synthetic."""

import io
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from fevercast.plans.sites import parse_site_rows
from fevercast.sources import weather
from fevercast.sources.csv import read_csv
from fevercast.sources.files import read_lines
from fevercast.sources.layers import CHUNK_RECORDS, read_layers
from fevercast.sources.stored import RenamedTableSource
from fevercast.sources.workbooks import CHUNK_ROWS
from tests.deliveries import (
    SITE_HEADER,
    make_binary_files_df,
    make_layer,
    make_lines_df,
    make_workbook,
    write_files,
)
from tests.support import assert_rows_equal, settings

WEEK = "20230109-20230115"


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a+b c%.txt": "".join(f"{n}\r\n" for n in range(1, 3001)),
            "deep/er/short.txt": "1\n2",
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        rows = read_lines(spark, tmp_path).collect()
    assert len(rows) == 3002
    assert all(row.line_text == str(row.line_no) for row in rows)
    assert {row.file_path.rpartition("/")[2] for row in rows} == {
        "a+b c%.txt",
        "short.txt",
    }


def test_large_input_split_is_distributed_across_partitions(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "large.txt": "".join(f"{n}\n" for n in range(1, 300_001)),
            "short.txt": "1\n2",
        },
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_df = read_lines(spark, tmp_path).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_sizes = [
            count
            for _, count in lines_df.filter("line_text = string(line_no)")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 300_002 and max(partition_sizes) < 200_000


def test_2022_temperature_files_are_parsed_as_latin1_by_column_position(
    spark, tmp_path
):
    positional_csv = "Max DBT,°C\nSÃ©,2022,3,4,27.5,80,31,24,180,4,180,12\n".encode(
        "latin-1"
    )
    weekly_csv = "Max DBT,Date,Station Code\n30,1/10/2023,Sé\n"
    write_files(
        tmp_path,
        {
            "weather_2022/Temp 1.csv": positional_csv,
            f"weather_2023/Weekly DBT_RH {WEEK}.csv": weekly_csv,
        },
    )
    readings_df = weather.parse_weather_readings(
        weather.read_weather_lines(spark, tmp_path), weather.TEMPERATURE
    )
    assert_rows_equal(
        readings_df.select("station_id", "obs_date", *weather.TEMPERATURE.measures),
        [
            ("SÃ©", date(2022, 3, 4), 31.0, 24.0, 27.5, None, None, 80.0),
            ("Sé", date(2023, 1, 10), 30.0, *[None] * 5),
        ],
    )


def test_each_file_is_parsed_using_its_own_header(spark):
    files = {
        f"n/weather_2023/Weekly Rain {WEEK}.csv": 'Date,X,SttaionCode,RainAmount,Total Rain\n9/1/2023,"a, b",S1,1,2',
        f"n/weather_2023/Weekly Rain {WEEK} (1).csv": '﻿"ID_STATION", DATE \n\n S2 ,1/10/2023,surplus\nS3',
        f"n/weather_2023/Weekly Rain {WEEK}.csv.bak": "Date,Station\n9/1/2023,S4",
        f"n/weather_2025/Weekly Rain {WEEK}.csv": "Date,Station\n9/1/2023,S5",
    }
    readings_df = weather.parse_and_validate_readings(
        make_lines_df(spark, files), weather.RAIN
    )
    assert_rows_equal(
        readings_df.select(
            "station_id", F.day("obs_date"), "rainfall_amt_total", "reason"
        ),
        [
            ("S1", 9, 1.0, None),
            ("S2", 10, None, None),
            ("S3", None, None, "no valid date"),
        ],
    )


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_columns_are_resolved_by_name_and_cast(spark, shared):
    rows = [
        ["Note", *reversed(SITE_HEADER)],
        ["x", " 12 ", date(2020, 2, 29), " a & b ", "HDB", 100001.0],
        ["only a note"],
        [None, 2.5, "TBC", "", "é", "n/a"],
        [None, None, 1e12, None, None, "0042"],
    ]
    workbook = make_workbook({"Cover": [["Postal"], [1]], "Sheet1": rows}, shared)
    parsed_df = (
        parse_site_rows(make_binary_files_df(spark, {"hdb.xlsx": workbook}))
        .filter("row_no > 1")
        .drop("file_path", "reason")
    )
    assert_rows_equal(
        parsed_df,
        [
            (2, 100001, "HDB", " a & b ", date(2020, 2, 29), 12),
            (4, None, "é", None, None, None),
            (5, 42, *[None] * 4),
        ],
    )


def test_large_sheet_is_parsed_by_multiple_tasks(spark):
    row_count = 6 * CHUNK_ROWS
    workbook = make_workbook(
        {
            "Sheet1": [
                SITE_HEADER,
                *[[row_no, f"type {row_no}"] for row_no in range(2, row_count + 2)],
            ]
        }
    )
    parsed_df = parse_site_rows(
        make_binary_files_df(spark, {"large": workbook})
    ).withColumn("task", F.spark_partition_id())
    matches_row_no = F.expr(
        "postal = row_no AND premise_type = concat('type ', row_no)"
    )
    match_count, task_count = parsed_df.agg(
        F.count_if(matches_row_no), F.count_distinct("task")
    ).first()
    assert match_count == row_count and task_count > 2


def test_sheet_parser_handles_xml_prefixes_comments_and_missing_cell_references(spark):
    def make_row_xml(*values):
        return (
            "<x:row>"
            + "".join(f'<x:c t="str"><x:v>{value}</x:v></x:c>' for value in values)
            + "</x:row>"
        )

    body = (
        "<!-- <row> -->"
        + make_row_xml(*SITE_HEADER)
        + "<x:row/>"
        + make_row_xml(7, "<![CDATA[<row >]]>")
    )
    template = zipfile.ZipFile(io.BytesIO(make_workbook({"Sheet1": []})))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as workbook:
        for name in template.namelist():
            sheet_xml = f'<x:worksheet xmlns:x="urn:sheet"><x:sheetData>{body}</x:sheetData></x:worksheet>'
            workbook.writestr(
                name, sheet_xml if "worksheets" in name else template.read(name)
            )
    parsed_df = parse_site_rows(
        make_binary_files_df(spark, {"hdb.xlsx": buffer.getvalue()})
    ).filter("row_no > 1")
    assert_rows_equal(
        parsed_df.select("row_no", "postal", "premise_type"), [(3, 7, "<row >")]
    )


def test_unreadable_workbooks_return_only_a_rejection_reason(spark):
    valid_workbook = make_workbook({"Sheet1": [SITE_HEADER, [1, "a", "b", 40000, 2]]})
    files = {
        "cut off": valid_workbook[: len(valid_workbook) // 2],
        "scrambled": valid_workbook[:80] + bytes(20) + valid_workbook[100:],
        "empty": b"",
        "other sheet": make_workbook({"Sheet2": [SITE_HEADER]}),
        "column missing": make_workbook({"Sheet1": [SITE_HEADER[:4], [1]]}),
    }
    parsed_df = parse_site_rows(make_binary_files_df(spark, files)).select(
        "file_path", "row_no", F.col("reason").isNotNull()
    )
    assert_rows_equal(parsed_df, [(path, None, True) for path in files])


def test_layer_records_are_read_by_field_name(spark):
    widths = {"NOTE": 200, "LOCALITY": 13, "CLUSTER_ID": 4}
    valid_layer = make_layer(
        widths,
        [("", " Rue Façade\x85", "7"), ("", "gone", "8"), ("x\ny", "", "  09")],
        deleted=[2],
    )
    files = {
        "good": valid_layer,
        "cut off": valid_layer[:-5],
        "text": b"UTF-8",
        "nothing": b"",
        "no records": make_layer(widths, []),
    }
    fields = {"CLUSTER_ID": "cluster", "LOCALITY": "locality", "SIZE_": "size"}
    assert_rows_equal(
        read_layers(make_binary_files_df(spark, files), fields).drop("record"),
        [
            ("good", 1, "7", "Rue Façade\x85", None, None),
            ("good", 3, "09", None, None, None),
            (
                "cut off",
                None,
                None,
                None,
                None,
                "unreadable layer: records are cut off",
            ),
            ("text", None, None, None, None, "unreadable layer: no dBASE header"),
            ("nothing", None, None, None, None, "unreadable layer: no dBASE header"),
        ],
    )


def test_large_layer_is_parsed_by_multiple_tasks(spark):
    record_count = 10 * CHUNK_RECORDS + 1
    content = make_layer(
        {"N": 6}, [(str(record_no),) for record_no in range(1, record_count + 1)]
    )
    records_df = read_layers(
        make_binary_files_df(spark, {"large": content}), {"N": "n"}
    )
    records_df = records_df.withColumn("task", F.spark_partition_id())
    match_count, task_count = records_df.agg(
        F.count_if(F.expr("n = record_no")), F.count_distinct("task")
    ).first()
    assert match_count == record_count and task_count > 2


def test_renamed_source_maps_table_and_column_names(spark, warehouse):
    warehouse.publish(
        spark.sql("SELECT DATE '2023-01-04' AS date, 0.5D AS ssta"),
        "anomalies",
        "Named otherwise",
    )
    source = RenamedTableSource(
        warehouse,
        {"sea_surface": "anomalies"},
        {"obs_date": "date", "week_date": "date"},
    )
    assert source.read("sea_surface").columns == ["obs_date", "ssta"]
    assert source.exists("sea_surface") and not source.exists("rainfall")


def test_csv_columns_are_resolved_by_name_or_alias(spark, tmp_path):
    write_files(
        tmp_path, {"data.csv": "extra,date,cases\nx,2023-01-02,4\ny,2023-01-09,\n"}
    )
    df = read_csv(
        spark,
        str(tmp_path),
        {"cases": "int", "week_date": "date"},
        {"date": "week_date"},
    )
    assert_rows_equal(df, [(4, date(2023, 1, 2)), (None, date(2023, 1, 9))])
    with pytest.raises(ValueError, match="population"):
        read_csv(spark, str(tmp_path), {"population": "int"})


def test_csv_files_with_inconsistent_column_order_are_rejected(spark, tmp_path):
    write_files(tmp_path, {"one.csv": "a,b\n1,2\n", "two.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()
