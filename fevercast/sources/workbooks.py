"""Read named columns of one sheet from many ``.xlsx`` workbooks.

The first step incrementally unzips each workbook into row chunks and batches of shared strings. Each chunk is joined to
the strings it references, with one row per chunk and string regardless of how often the string is used. Chunks are
repartitioned so that a very large sheet is parsed in parallel, and a second step extracts their cells. Type conversion
is left to column expressions. Workbooks in a folder are read in place, so other sheets and images incur no I/O.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.functions.parsing import parse_digits
from fevercast.operators.frames import union_by_name, unpack_rows
from fevercast.runtime import staged, get_parallelism
from fevercast.sources.files import opened_in_task
from fevercast.sources.workbook_parts import (
    CORRUPT_FILE_ERRORS,
    CHUNK_ROWS,
    Sheet,
    parse_chunk_rows,
)

EXCEL_EPOCH = date(1899, 12, 30)

_CHUNK_KEY = ["file_path", "rows_before"]
_PIECES_PER_BATCH = 16
_PIECE_DDL = """file_path string, reason string, strings map<string, string>,
    rows_before int, xml binary, wanted array<int>, uses array<string>"""
_ROW_DDL = (
    "file_path string, row_no int, cells array<struct<text: string, number: string>>"
)


def workbook_pieces(
    sheet_name: str, names: Sequence[str], path: str, content: bytes | BinaryIO
) -> Iterator[tuple]:
    """Yield a row per batch of shared ``strings`` and per sheet chunk, or one row with a ``reason`` if unreadable."""
    try:
        sheet = Sheet(content, sheet_name, names)
    except CORRUPT_FILE_ERRORS as error:
        yield path, f"unreadable workbook: {error}", None, None, None, None, None
        return
    strings = sheet.strings()
    while batch := list(islice(strings, CHUNK_ROWS)):
        yield path, None, batch, None, None, None, None
    for rows_before, xml in sheet.runs():
        yield path, None, None, rows_before, xml, sheet.columns, sheet.strings_in(xml)


def pieces_in_place(
    sheet_name: str, names: Sequence[str], path: str
) -> Iterator[tuple]:
    """Open a file by path and yield its :func:`workbook_pieces`. File system errors fail the task, so Spark retries."""
    with opened_in_task(path) as file:
        yield from workbook_pieces(sheet_name, names, path, file)


def _parse_chunk(
    path: str, rows_before: int, xml: bytes, wanted: list[int], strings: list | None
) -> Iterator[tuple]:
    for row_no, cells in parse_chunk_rows(xml, rows_before, dict(strings or ()).get):
        yield path, row_no, [cells.get(column) for column in wanted]


def read_sheet(
    files: DataFrame, sheet_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the named sheet from every workbook, keyed by ``file_path`` and ``row_no``; the header is row 1.

    ``columns`` maps header names to output column names. Each output is a cell struct for :func:`text_cell`,
    :func:`whole_cell` or :func:`date_cell`. A file that is corrupt, or lacks the sheet or a column, produces one row
    with a ``reason`` and no data. If there is no ``file_bytes`` column, files are opened by path.
    """
    split_fn, content_cols = (
        (workbook_pieces, ["file_bytes"])
        if "file_bytes" in files.columns
        else (pieces_in_place, [])
    )
    workbooks = files.select("file_path", *content_cols)
    pieces = staged(
        unpack_rows(
            workbooks,
            partial(split_fn, sheet_name, list(columns)),
            _PIECE_DDL,
            _PIECES_PER_BATCH,
        )
    )
    strings = pieces.select("file_path", F.explode("strings").alias("index", "text"))
    used_strings = pieces.select(*_CHUNK_KEY, F.explode("uses").alias("index")).join(
        strings, ["file_path", "index"]
    )
    strings_by_chunk = used_strings.groupBy(*_CHUNK_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("index", "text")))
    )
    chunks = (
        pieces.select(*_CHUNK_KEY, "xml", "wanted")
        .dropna()
        .repartition(get_parallelism(files.sparkSession), *_CHUNK_KEY)
    )
    parsed = unpack_rows(
        chunks.join(strings_by_chunk, _CHUNK_KEY, "left"),
        _parse_chunk,
        _ROW_DDL,
        CHUNK_ROWS,
    )
    rows = union_by_name([parsed, pieces.select("file_path", "reason").dropna()])
    cells = [
        F.get("cells", position).alias(name)
        for position, name in enumerate(columns.values())
    ]
    return rows.select("file_path", "row_no", *cells, "reason")


def text_cell(cell: Column) -> Column:
    """Return a cell's text unchanged, or null if it is empty or not a text cell."""
    return F.nullif(cell["text"], F.lit(""))


def whole_cell(cell: Column) -> Column:
    """Parse an integer from a cell containing a whole number or digits stored as text."""
    number = cell["number"].try_cast("decimal(38, 18)")
    return F.coalesce(
        F.when(number % 1 == 0, number.try_cast("bigint")), parse_digits(cell["text"])
    )


def date_cell(cell: Column) -> Column:
    """Convert an Excel serial number to a date, or null if outside the years 1 to 9999."""
    serial = F.floor(cell["number"].try_cast("double"))
    is_in_range = serial.between(
        (date.min - EXCEL_EPOCH).days, (date.max - EXCEL_EPOCH).days
    )
    return F.date_add(F.lit(EXCEL_EPOCH), F.when(is_in_range, serial).cast("int"))
