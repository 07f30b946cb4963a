"""Split a sheet and the shared strings of an ``.xlsx`` file into chunks during streaming decompression.

Neither is fully loaded into memory and other parts aren't read, so a task holds only a few chunks at any file size.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat

CHUNK_ROWS = 2048
CHUNK_BYTES = 256 << 10
# Exceptions raised by zipfile, zlib and the XML parsers for truncated, encrypted or inconsistent workbooks.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.error,
    SyntaxError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

# Matches a row start tag or the end of sheetData. Comments and CDATA, even if unterminated, are matched to skip them.
_ROW_BOUNDARY = re.compile(
    rb"(?s)<(?:(?:\w+:)?(?P<row>row)[\s/>]|/(?:\w+:)?(?P<end>sheetData).*|!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z))"
)
_INTEGER_VALUE = re.compile(rb"v>(\d{1,10})<")

# A (text, number) pair with at most one value set.
Cell = tuple[str | None, str | None]
SheetRow = tuple[int, dict[int, Cell]]


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic guides."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    return "".join(
        part.findtext(f"{namespace}t", "")
        for part in (item, *item.findall(f"{namespace}r"))
    )


def parse_chunk_rows(
    xml: bytes, rows_before: int, lookup_string: Callable[[str], str | None]
) -> Iterator[SheetRow]:
    """Yield each row's number and cells by column number. A row or cell with no reference follows the previous one."""
    parser = ElementTree.XMLPullParser(["start"])
    row_no = rows_before
    parser.feed(xml)
    _, sheet = next(parser.read_events())
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = (
            int(row.get("r"))
            if re.fullmatch(r"[0-9]{1,9}", row.get("r", ""))
            else row_no + 1
        )
        cells = {}
        column = 0
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")[:3]
            column = 0 if letters else column + 1
            for letter in letters:
                column = column * 26 + ord(letter) - ord("A") + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                cells[column] = ("".join(map(_extract_rich_text, cell)), None)
            elif cell_type in ("s", "str"):
                cells[column] = (
                    lookup_string(value) if cell_type == "s" else value,
                    None,
                )
            elif cell_type == "n":
                cells[column] = (None, value)
        yield row_no, cells


class Sheet:
    """A validated worksheet. ``columns`` holds the column numbers of the requested header names in row 1.

    Corruption is detected on construction, so a workbook that would fail midway never produces partial output.
    """

    def __init__(
        self, content: bytes | BinaryIO, sheet: str, names: Sequence[str]
    ) -> None:
        file = content if isinstance(content, io.IOBase) else io.BytesIO(content)
        self._book = zipfile.ZipFile(file)
        self._strings_part = None
        parts = {}
        for rel in ElementTree.XML(self._book.read("xl/_rels/workbook.xml.rels")):
            part = parts[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if (
                rel.attrib["Type"].endswith("/sharedStrings")
                and part in self._book.namelist()
            ):
                self._strings_part = part
        sheet_entries = ElementTree.XML(self._book.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        entry = next(
            (entry for entry in sheet_entries if entry.get("name") == sheet), None
        )
        if entry is None:
            raise ValueError(f"no sheet named {sheet}")
        (self._part,) = [
            parts[value] for name, value in entry.items() if name.endswith("}id")
        ]
        expat.ParserCreate(namespace_separator="}").ParseFile(
            self._book.open(self._part)
        )

        (_, first_row), header_indexes, header_strings, self._n_strings = (
            next(self.runs(max_rows=1), (0, b"<none/>")),
            set(),
            {},
            0,
        )
        list(parse_chunk_rows(first_row, 0, header_indexes.add))
        for index, text in self.strings():
            self._n_strings += 1
            if index in header_indexes:
                header_strings[index] = text
        header = dict(parse_chunk_rows(first_row, 0, header_strings.get)).get(1, {})
        column_by_name = {
            text: column for column, (text, _) in reversed(header.items())
        }
        if missing := [name for name in names if name not in column_by_name]:
            raise ValueError(f"no column named {', '.join(missing)}")
        self.columns = [column_by_name[name] for name in names]

    def strings(self) -> Iterator[tuple[str, str]]:
        """Yield ``(index, text)`` for each shared string. The index is a string, as stored in cells."""
        if not self._strings_part:
            return
        events = ElementTree.iterparse(
            self._book.open(self._strings_part), ["start", "end"]
        )
        _, root = next(events)
        items = (
            item
            for event, item in events
            if event == "end" and item.tag.rpartition("}")[2] == "si"
        )
        for index, item in enumerate(items):
            yield str(index), _extract_rich_text(item)
            root.clear()

    def runs(self, max_rows: int = CHUNK_ROWS) -> Iterator[tuple[int, bytes]]:
        """Yield the row offset and XML of each chunk of rows. Each chunk is prefixed with the sheet's opening XML."""
        xml_prefix, buffer, rows_before = b"", b"", 0
        for block in iter(partial(self._book.open(self._part).read, CHUNK_BYTES), b""):
            buffer += block
            boundaries = [
                match for match in _ROW_BOUNDARY.finditer(buffer) if match.lastgroup
            ]
            if not boundaries:
                continue
            xml_prefix = xml_prefix or buffer[: boundaries[0].start()]
            for offset in range(0, len(boundaries) - 1, max_rows):
                chunk_bounds = boundaries[offset : offset + max_rows + 1]
                yield rows_before + offset, xml_prefix + buffer[
                    chunk_bounds[0].start() : chunk_bounds[-1].start()
                ]
            if boundaries[-1].lastgroup == "end":
                return
            buffer, rows_before = (
                buffer[boundaries[-1].start() :],
                rows_before + len(boundaries) - 1,
            )

    def strings_in(self, run: bytes) -> list[str]:
        """Return the indexes of all shared strings that a chunk references. May include false positives."""
        return sorted(
            index.decode()
            for index in set(_INTEGER_VALUE.findall(run))
            if int(index) < self._n_strings
        )
