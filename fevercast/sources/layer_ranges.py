"""A splittable Spark data source for dBASE files, so map layers of any size can be read in parallel.

Files are split by size alone, and small files are packed into shared partitions. Each task reads the file header, seeks
to the records that start in its byte range, and emits them undecoded in small chunks, each paired with the header.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fevercast.runtime import get_file_system
from fevercast.sources.files import arrow_location

SPLIT_BYTES = 32 << 20
CHUNK_BYTES = 256 << 10

_OPEN_COST_BYTES = 256 << 10
# Struct format and end offset of the header fields: record count, header size and record size.
_SIZES, _SIZES_END = "<4xIHH", 12
_MAX_HEADER_BYTES = 0xFFFF
_COLUMNS = {
    "file_path": "string",
    "file_size": "long",
    "file_bytes": "binary",
    "skipped": "long",
    "run": "binary",
}


@dataclass
class FileRangePartition(InputPartition):
    """Byte ranges read by one task, as ``(path, file_size, start, end)``. Offsets are relative to the first record."""

    ranges: list[tuple[str, int, int, int]] = field(default_factory=list)
    cost: int = 0


def _list_files(root: str, names: Sequence[str]) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file named in ``names``, skipping hidden paths as Spark's built-in readers do."""
    fs, path = arrow_location(root)
    file_infos: list[FileInfo] = [fs.get_file_info(path)]
    if file_infos[0].type == FileType.Directory:
        file_infos = fs.get_file_info(FileSelector(path, recursive=True))
    for info in file_infos:
        relative_path = info.path.removeprefix(path)
        if (
            info.is_file
            and info.base_name in names
            and "/." not in relative_path
            and "/_" not in relative_path
        ):
            yield root + relative_path, info.size


def read_record_chunks(
    path: str, file_size: int, start: int, end: int
) -> Iterator[tuple]:
    """Yield chunks of the records that start in a byte range, each with the index of its first record (``skipped``).

    A file with no usable records yields one empty chunk, so its header can still be validated.
    """
    fs, location = arrow_location(path)
    with fs.open_input_file(location) as file:
        leading_bytes = file.read(_MAX_HEADER_BYTES)
        record_count, header_size, record_size = struct.unpack_from(
            _SIZES, leading_bytes.ljust(_SIZES_END, b"\0")
        )
        header = leading_bytes[: max(header_size, _SIZES_END)]
        if not 0 < record_count * record_size <= file_size - header_size:
            yield from [(path, file_size, header, 0, b"")] if start == 0 else []
            return
        start_index, end_index = (
            min(-(-offset // record_size), record_count) for offset in (start, end)
        )
        records_per_chunk = max(CHUNK_BYTES // record_size, 1)
        for index in range(start_index, end_index, records_per_chunk):
            chunk = file.read_at(
                min(records_per_chunk, end_index - index) * record_size,
                header_size + index * record_size,
            )
            yield path, file_size, header, index, chunk


class RecordRangeReader(DataSourceReader):
    def __init__(
        self, roots: Sequence[str], names: Sequence[str], split_bytes: int
    ) -> None:
        self._roots = roots
        self._names = names
        self._split_bytes = split_bytes

    def partitions(self) -> list[FileRangePartition]:
        partitions = [FileRangePartition()]
        for path, file_size in sorted(
            file for root in self._roots for file in _list_files(root, self._names)
        ):
            for start in range(0, file_size, self._split_bytes):
                if partitions[-1].cost >= self._split_bytes:
                    partitions.append(FileRangePartition())
                partitions[-1].ranges.append(
                    (path, file_size, start, start + self._split_bytes)
                )
                partitions[-1].cost += (
                    min(file_size - start, self._split_bytes) + _OPEN_COST_BYTES
                )
        return partitions

    def read(self, partition: FileRangePartition) -> Iterator[pa.RecordBatch]:
        for file_range in partition.ranges:
            for row in read_record_chunks(*file_range):
                yield pa.record_batch(
                    {name: [value] for name, value in zip(_COLUMNS, row)}
                )


class RecordRangeDataSource(DataSource):
    """The ``dbase_ranges`` data source. Options: ``roots`` and ``names`` (JSON lists), ``split_bytes`` (integer)."""

    @classmethod
    def name(cls) -> str:
        return "dbase_ranges"

    def schema(self) -> str:
        return ", ".join(map(" ".join, _COLUMNS.items()))

    def reader(self, schema: object) -> RecordRangeReader:
        return RecordRangeReader(
            *[
                json.loads(self.options[option])
                for option in ("roots", "names", "split_bytes")
            ]
        )


def read_record_ranges(
    spark: SparkSession,
    folder: str | os.PathLike,
    names: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read record chunks from the named files under a folder or glob. ``file_bytes`` contains only the header."""
    fs, pattern = get_file_system(spark, os.fspath(folder))
    roots = [status.getPath().toString() for status in fs.globStatus(pattern) or ()]
    if not roots:
        raise FileNotFoundError(f"No such folder: {folder}")
    spark.dataSource.register(RecordRangeDataSource)
    options = {
        "roots": json.dumps(roots),
        "names": json.dumps(list(names)),
        "split_bytes": split_bytes,
    }
    return spark.read.format(RecordRangeDataSource.name()).options(**options).load()
