"""Builders for raw test input files, and brute-force reference parsers to read them back."""

import html
import io
import re
import struct
import zipfile
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from fevercast.operators.frames import create_local_df
from fevercast.sources.stored import FILES_SCHEMA, LINES_SCHEMA, SCHEMAS

ARRIVAL_TIME = datetime(2024, 1, 1)
SITE_HEADER = [
    "Postal",
    "PremiseType",
    "Sector_ID",
    "FirstSustainedReleaseDate_Postal",
    "TotalDwelling",
]
EXCEL_EPOCH = date(1899, 12, 30)
_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark, name, rows):
    """Create a DataFrame from ``rows`` with the schema of the named stored table."""
    return create_local_df(spark, rows, SCHEMAS[name])


def make_line_rows(files, start_day=0):
    """Return one row per line of ``{path: text}``, with file arrival times one day apart."""
    return [
        (path, line_no, line, ARRIVAL_TIME + timedelta(days=day))
        for day, (path, text) in enumerate(files.items(), start_day)
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def make_lines_df(spark, files):
    return create_local_df(spark, make_line_rows(files), LINES_SCHEMA)


def make_binary_files_df(spark, files):
    return create_local_df(
        spark,
        [(path, content, ARRIVAL_TIME) for path, content in files.items()],
        FILES_SCHEMA,
    )


def write_files(output_dir, files):
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return output_dir


def read_stored_files(data_dir, name):
    """Read the files in a raw delivery table as ``{path: bytes or text}``, sorted by path."""
    rows = pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    rows.sort(key=lambda row: (row["file_path"], row.get("line_no")))
    if "file_bytes" in rows[0]:
        return {row["file_path"]: row["file_bytes"] for row in rows}
    by_file = groupby(rows, lambda row: row["file_path"])
    return {
        path: "".join(row["line_text"] + "\n" for row in file_rows)
        for path, file_rows in by_file
    }


def make_workbook(sheets, use_shared_strings=True):
    """Build an ``.xlsx`` file from ``{sheet name: rows}``, using shared or inline strings."""
    shared_strings = {}

    def render_cell(address, value):
        if isinstance(value, date):
            value = (value - EXCEL_EPOCH).days
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f"<r><t>{html.escape(value[:1])}</t></r><r><t>{html.escape(value[1:])}</t></r>"
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        index = shared_strings.setdefault(f"<si>{text}</si>", len(shared_strings))
        return f'<c r="{address}" t="s"><v>{index}</v></c>'

    def render_row(row_no, row):
        return f'<row r="{row_no}">{"".join(render_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(row))}</row>'

    buffer, sheet_entries = io.BytesIO(), ""
    relationships = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
            body = "".join(
                render_row(row_no, row) for row_no, row in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>",
            )
            sheet_entries += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="r{sheet_index}"/>'
            relationships += f'<Relationship Id="r{sheet_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{relationships}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        )
    return buffer.getvalue()


def make_layer(widths, records, deleted=()):
    """Build a dBASE III file with character fields defined by ``{name: width}``."""
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(widths), 1 + sum(widths.values())
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    body = "".join(
        ("*" if record_no in deleted else " ")
        + "".join(map(str.ljust, record, widths.values()))
        for record_no, record in enumerate(records, 1)
    )
    return header + b"\r" + body.encode("latin-1") + b"\x1a"


def parse_site_sheet(content):
    """Parse a workbook into ``(row_no, postal, premise, sector, release date, dwellings)`` rows; None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(r'name="Sheet1"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    if not sheet_match:
        return None
    target = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]
    cells_by_row = {}
    for column, row, attrs, xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"]
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attrs
            else extract_text(xml) if "inlineStr" in attrs else float(extract_text(xml))
        )
        cells_by_row.setdefault(int(row), {})[column] = value
    columns = {name: column for column, name in cells_by_row.pop(1, {}).items()}
    if not set(SITE_HEADER) <= set(columns):
        return None

    def parse_int(value):
        return int(value) if re.fullmatch(r" *\d+ *|\d+\.0", str(value)) else None

    rows = []
    for row_no, cells in cells_by_row.items():
        postal, premise, sector, release_date, dwellings = (
            cells.get(columns[name]) for name in SITE_HEADER
        )
        release_date = (
            EXCEL_EPOCH + timedelta(days=release_date)
            if isinstance(release_date, float)
            else None
        )
        rows.append(
            (
                row_no,
                parse_int(postal),
                premise or None,
                sector or None,
                release_date,
                parse_int(dwellings),
            )
        )
    return [row for row in rows if row[1:] != (None,) * 5]


def parse_layer_records(content):
    """Yield non-deleted dBASE records as ``(record_no, {field: text or None})``; a truncated file yields nothing."""
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    if len(content) < header_size + n_records * record_size:
        return
    fields = [
        struct.unpack_from("<11s5xB", content, offset)
        for offset in range(32, header_size - 1, 32)
    ]
    for index in range(n_records):
        record = io.StringIO(
            content[header_size + index * record_size :][:record_size].decode("latin-1")
        )
        if record.read(1) != "*":
            values = {
                name.rstrip(b"\0").decode(): record.read(width).strip(" ")
                for name, width in fields
            }
            yield index + 1, {name: text or None for name, text in values.items()}


def parse_csv_records(text):
    """Parse CSV text one character at a time into non-empty ``(record_no, start_line, cells)`` records."""
    records = [(1, [""])]
    in_quotes = False
    line_no = 1
    for character in text:
        in_quotes, line_no, cells = (
            in_quotes ^ (character == '"'),
            line_no + (character == "\n"),
            records[-1][1],
        )
        if in_quotes or character not in ",\n":
            cells[-1] += character
        elif character == ",":
            cells.append("")
        else:
            records.append((line_no, [""]))
    non_empty = enumerate((record for record in records if record[1] != [""]), 1)
    return [
        (record_no, start, [cell.replace('"', "").strip(" ") for cell in cells])
        for record_no, (start, cells) in non_empty
    ]
