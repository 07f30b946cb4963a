"""Tests for parallel, bounded-memory reads of large DBF layers, worksheets and quoted CSV. All files are synthetic."""

import random
import struct
import tracemalloc
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from fevercast.operators import lines
from fevercast.plans.sites import parse_site_rows
from fevercast.sources import layer_ranges, workbook_parts
from fevercast.sources.files import READ_BYTES, StorageError, open_files
from fevercast.sources.layers import open_layers, read_layers, find_unreadable_layers
from fevercast.sources.records import read_records
from fevercast.sources.workbooks import pieces_in_place, workbook_pieces
from tests.deliveries import (
    SITE_HEADER,
    make_binary_files_df,
    parse_csv_records,
    make_layer,
    make_workbook,
    write_files,
)
from tests.support import assert_rows_equal, finished_tasks, settings, total

FIELDS = {"N": "n", "NOTE": "note", "ABSENT": "absent"}


def measure_peak_memory(chunks):
    """Consume an iterator and return the peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        assert sum(1 for _ in chunks) > 1
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def with_folder_as_path(df):
    return df.withColumn("file_path", F.split_part("file_path", F.lit("/"), F.lit(-2)))


def make_numbered_layer(num_records):
    return make_layer(
        {"N": 7, "NOTE": 9},
        [(str(n), f"é\n{n % 7}") for n in range(1, num_records + 1)],
        range(5, num_records, 5),
    )


@pytest.mark.parametrize(
    "split_bytes, schemes",
    [(1000, ["file"]), (layer_ranges.SPLIT_BYTES, ["file"]), (1000, [])],
)
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, split_bytes, schemes
):
    monkeypatch.setattr("fevercast.sources.files.ARROW_SCHEMES", schemes)
    valid_dbf = make_numbered_layer(300)
    contents = {
        "good 100% #1+?": valid_dbf,
        "cut off": valid_dbf[:-5],
        "text": b"UTF-8",
        "no records": make_numbered_layer(0),
    }
    contents |= {
        "other version": b"\x07" + valid_dbf[1:],
        "narrow": valid_dbf[:10] + struct.pack("<H", 3) + valid_dbf[12:],
    }
    files = {f"{folder}/a.dbf": content for folder, content in contents.items()}
    write_files(tmp_path, files | {"x/b.dbf": valid_dbf, "_hidden/a.dbf": valid_dbf})
    splits_df = open_layers(spark, tmp_path, ["a.dbf"], split_bytes)
    whole_files_df = make_binary_files_df(spark, files)
    assert (
        read_layers(splits_df, FIELDS).dtypes
        == read_layers(whole_files_df, FIELDS).dtypes
    )
    assert_rows_equal(
        with_folder_as_path(read_layers(splits_df, FIELDS)),
        with_folder_as_path(read_layers(whole_files_df, FIELDS)),
    )
    assert_rows_equal(
        with_folder_as_path(find_unreadable_layers(splits_df)),
        with_folder_as_path(find_unreadable_layers(whole_files_df)),
    )


def test_reads_single_layer_in_parallel_without_shuffle(spark, tmp_path):
    write_files(tmp_path, {"office/a.dbf": make_numbered_layer(100_001)})
    records_df = read_layers(
        open_layers(spark, tmp_path / "off*", ["a.dbf"], 300_000), FIELDS
    )
    assert "Exchange" not in records_df._jdf.queryExecution().executedPlan().toString()
    with_partition_df = records_df.withColumn("task", F.spark_partition_id())
    assert with_partition_df.agg(
        F.count_if(F.expr("n = record_no")), F.count_distinct("task")
    ).first() == (80_001, 6)
    assert (
        read_layers(open_layers(spark, tmp_path, ["other.dbf"]), FIELDS).collect() == []
    )


def test_reads_byte_range_beyond_4gb_in_bounded_chunks(tmp_path):
    num_records = 300_000_000
    header = make_numbered_layer(0)[:-1]
    path = tmp_path / "sparse.dbf"
    with path.open("wb") as file:
        file.write(header[:4] + struct.pack("<I", num_records) + header[8:])
        file.seek(len(header) + (num_records - 1) * 17)
        file.write(b" last".ljust(17))
    file_size = path.stat().st_size
    last_range = (
        f"file:{path}",
        file_size,
        file_size - layer_ranges.SPLIT_BYTES,
        file_size,
    )
    *_, (*_, record_offset, chunk) = layer_ranges.read_record_chunks(*last_range)
    assert (
        record_offset + len(chunk) // 17 == num_records
        and chunk[-17:].strip() == b"last"
    )
    assert (
        measure_peak_memory(layer_ranges.read_record_chunks(*last_range))
        < 4 * layer_ranges.CHUNK_BYTES
    )


def make_sites_workbook(num_rows):
    return make_workbook(
        {
            "Sheet1": [
                SITE_HEADER,
                *[[n, f"type {n}", f"<row> {n}", 40_000, n] for n in range(num_rows)],
            ]
        }
    )


def test_decoding_memory_is_stable_when_sheet_grows_tenfold():
    small_peak, large_peak = (
        measure_peak_memory(
            workbook_pieces("Sheet1", SITE_HEADER, "a", make_sites_workbook(num_rows))
        )
        for num_rows in (4000, 40_000)
    )
    assert large_peak < 1.2 * small_peak


def test_streams_3gb_workbook_from_storage(spark, tmp_path):
    # ZIP archives are read from the end, so the leading sparse region simulates entries the sheet doesn't need.
    path = tmp_path / "100% #1+é.xlsx"
    with path.open("wb") as file:
        file.seek(3 << 30)
        file.write(make_sites_workbook(50))
    sites_df = parse_site_rows(open_files(spark, tmp_path)).filter("row_no > 1")
    assert_rows_equal(
        sites_df.select("postal", "sector_id"), [(n, f"<row> {n}") for n in range(50)]
    )
    assert (
        measure_peak_memory(pieces_in_place("Sheet1", SITE_HEADER, f"file:{path}"))
        < 4 * READ_BYTES
    )


def test_workbooks_fall_back_to_whole_file_reads_for_unsupported_schemes(
    spark, tmp_path, monkeypatch
):
    write_files(
        tmp_path,
        {"a.xlsx": make_sites_workbook(9), "b.xlsx": make_sites_workbook(9)[:-30]},
    )
    file_refs_df = open_files(spark, tmp_path)
    monkeypatch.setattr("fevercast.sources.files.ARROW_SCHEMES", [])
    whole_files_df = open_files(spark, tmp_path)
    assert set(whole_files_df.columns) - set(file_refs_df.columns) == {"file_bytes"}
    assert_rows_equal(parse_site_rows(file_refs_df), parse_site_rows(whole_files_df))


def test_streamed_and_in_memory_reads_handle_corruption_identically(tmp_path):
    valid_xlsx = make_sites_workbook(5)
    offsets = range(0, len(valid_xlsx), 3)
    variants = [
        *[valid_xlsx[:n] for n in offsets],
        *[valid_xlsx[n:] for n in offsets],
        *[valid_xlsx[:n] + b"~" + valid_xlsx[n + 1 :] for n in offsets],
    ]
    for content in variants:
        path = f"file:{write_files(tmp_path, {'a.xlsx': content})}/a.xlsx"
        in_memory_chunks = list(workbook_pieces("Sheet1", SITE_HEADER, path, content))
        assert list(pieces_in_place("Sheet1", SITE_HEADER, path)) == in_memory_chunks


def test_filesystem_error_is_not_treated_as_workbook_corruption(monkeypatch):
    filesystem = MagicMock()
    file = filesystem.open_input_file.return_value.__enter__.return_value
    file.size.return_value, file.read_at.side_effect = 1000, OSError("timed out")
    monkeypatch.setattr(
        "fevercast.sources.files.arrow_location", lambda path: (filesystem, path)
    )
    with pytest.raises(StorageError):
        list(pieces_in_place("Sheet1", SITE_HEADER, "file:/a.xlsx"))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 500])
def test_sheet_parsing_handles_arbitrary_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(workbook_parts, "CHUNK_BYTES", chunk_bytes)
    sheet = workbook_parts.Sheet(make_sites_workbook(20), "Sheet1", SITE_HEADER[::-1])
    shared_strings = dict(sheet.strings())
    rows = [
        row
        for row_offset, xml in sheet.runs()
        for row in workbook_parts.parse_chunk_rows(xml, row_offset, shared_strings.get)
    ]
    assert sheet.columns == [5, 4, 3, 2, 1]
    assert [(row_no, cells[3][0]) for row_no, cells in rows[1:]] == [
        (n + 2, f"<row> {n}") for n in range(20)
    ]


def test_repeated_shared_string_is_joined_once_per_chunk(spark):
    files_df = make_binary_files_df(
        spark,
        {"a": make_workbook({"Sheet1": [SITE_HEADER, *[[10**6, "HDB"]] * 10_000]})},
    )
    with finished_tasks(spark) as tasks:
        assert (
            parse_site_rows(files_df).filter("premise_type = 'HDB'").count() == 10_000
        )
    assert total(tasks, "shuffled") < 100


@pytest.mark.parametrize(
    "split_bytes, block_lines", [(97, 3), (1 << 27, lines.BLOCK_LINES)]
)
def test_quoted_csv_parsing_is_independent_of_split_and_block_size(
    spark, tmp_path, monkeypatch, split_bytes, block_lines
):
    monkeypatch.setattr(lines, "BLOCK_LINES", block_lines)
    texts = [
        "".join(random.Random(seed).choices('"",,,\n\n\n  \rabé語', k=12 * seed + 1))
        for seed in range(30)
    ]
    texts += [
        '\ufeff"a\nb",c',
        "\ufeffx\n",
        "\n\n",
        '""\n \n',
        'a,"' + "\n" * 300 + '"\nb\n"open\n\nto the end',
    ]
    write_files(tmp_path, {f"{n}/file.csv": text for n, text in enumerate(texts)})
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        records_df = read_records(spark, tmp_path)
    assert_rows_equal(
        with_folder_as_path(records_df),
        [
            (str(n), *record)
            for n, text in enumerate(texts)
            for record in parse_csv_records(text)
        ],
    )
