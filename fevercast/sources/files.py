"""Read folders of source files as DataFrames: one row per line for text, one row per file for binary formats.

Every loader accepts a :data:`Delivery`: either a folder path, or such a DataFrame if the files were already ingested.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from fevercast.runtime import qualify_path, staged

Delivery = str | os.PathLike | DataFrame

LINE_ID = ("file_path", "line_no")
ARRIVAL_ORDER = ("received_at", *LINE_ID)
# File system schemes supported by both Hadoop and PyArrow.
ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")
READ_BYTES = 256 << 10
CHUNK_LINES = 1 << 13


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def is_readable_from_tasks(spark: SparkSession, delivery: Delivery) -> bool:
    """Return whether the delivery is a folder whose files Python tasks can open directly."""
    if isinstance(delivery, DataFrame):
        return False
    return qualify_path(spark, os.fspath(delivery)).split(":")[0] in ARROW_SCHEMES


class StorageError(Exception):
    """A file system failure. Not an ``OSError``, because decoders such as ``zipfile`` report those as corrupt files."""


class _SeekableFile(io.RawIOBase):
    """A file with ``BytesIO`` seek semantics, so out-of-range offsets in corrupt data don't raise storage errors."""

    def __init__(self, file: NativeFile, path: str) -> None:
        self._file = file
        self._path = path
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max(offset + (0, self._position, self._size)[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(f"Could not read {self._path}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def opened_in_task(path: str) -> Iterator[io.BufferedReader]:
    """Open a file listed by :func:`open_files`, fetching byte ranges on demand."""
    fs, location = arrow_location(path)
    with fs.open_input_file(location) as file:
        yield io.BufferedReader(_SeekableFile(file, path), READ_BYTES)


def _recursive_reader(spark: SparkSession, name_pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=name_pattern)


def source_file_path() -> Column:
    """Return the decoded source file path. Spark reports a URI, in which ``%20`` is a space but ``+`` is literal."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    ).alias("file_path")


def source_file_mtime() -> Column:
    """Return the source file's modification time, which is used as its arrival time."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at")
    )


def decode_text(raw_bytes: Column, is_latin1: Column) -> Column:
    """Decode bytes as UTF-8, or as Latin-1 if ``is_latin1`` is true or they are not valid UTF-8."""
    latin1_text = F.decode(raw_bytes.cast("binary"), "ISO-8859-1")
    return F.coalesce(
        F.when(~is_latin1, F.try_validate_utf8(raw_bytes.cast("string"))), latin1_text
    )


def _restore_dropped_bytes(lines_df: DataFrame) -> DataFrame:
    """Restore the byte-order mark (BOM) and the empty line after a trailing line feed, which Spark's reader drops.

    Both are inferred from the file size in excess of the lines and their separators: a BOM adds 3 bytes and a trailing
    line feed adds 1.
    """
    surplus_df = lines_df.withColumn(
        "surplus", F.col("file_size") - F.col("text_bytes") - (F.col("last_line") - 1)
    )
    restored_text = F.concat_ws(
        "", F.when(F.expr("line_no = 1 AND surplus IN (3, 4)"), "\ufeff"), "line_text"
    )
    restored_lines = F.array_compact(
        F.array(
            restored_text,
            F.when(F.expr("line_no = last_line AND surplus IN (1, 4)"), ""),
        )
    )
    lines_df = surplus_df.select(
        "file_path",
        "line_no",
        F.posexplode(restored_lines).alias("added", "line_text"),
        "received_at",
    )
    return lines_df.withColumn("line_no", F.col("line_no") + F.col("added"))


def read_lines(
    spark: SparkSession,
    delivery: Delivery,
    name_pattern: str = "*",
    latin1_paths: str | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Read the lines of all files under a folder, numbered from 1 within each file.

    Large files are read in parallel splits. The scan is staged once in the shared folder, which makes the line order
    within each split stable and avoids reopening many small files in later steps. Spark assigns the largest files to
    the same few tasks, so lines are first repartitioned in chunks of at most ``CHUNK_LINES`` to avoid skew. A line's
    number is its position in its chunk plus the line counts of the file's preceding chunks.

    With ``verbatim``, lines are split only on line feeds, preserving carriage returns and byte-order marks.
    """
    if isinstance(delivery, DataFrame):
        return delivery
    is_latin1 = source_file_path().rlike(latin1_paths) if latin1_paths else F.lit(False)
    raw_df = _recursive_reader(spark, name_pattern).text(
        os.fspath(delivery), lineSep="\n" if verbatim else None
    )
    decoded_df = raw_df.select(
        source_file_path(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_no"),
        decode_text(F.col("value"), is_latin1).alias("line_text"),
        source_file_mtime(),
        *(
            [F.col("_metadata.file_size"), F.octet_length("value").alias("line_bytes")]
            if verbatim
            else []
        ),
    )
    chunk_key = ["file_path", "split_start", "run"]
    file_window = Window.partitionBy("file_path")
    staged_df = staged(
        decoded_df.withColumn("run", F.expr(f"scan_no div {CHUNK_LINES}")).repartition(
            *chunk_key
        )
    )
    totals = (
        {"text_bytes": F.sum("line_bytes"), "last_line": F.count("*")}
        if verbatim
        else {}
    )
    subtotals = [total.alias(name) for name, total in totals.items()]
    chunks_df = staged_df.groupBy(*chunk_key).agg(
        F.count("*").alias("size"), F.max("scan_no").alias("last_no"), *subtotals
    )
    line_offset = (
        F.sum("size").over(file_window.orderBy("split_start", "run")) - F.col("last_no")
    ).alias("shift")
    offsets_df = chunks_df.select(
        *chunk_key,
        line_offset,
        *[F.sum(name).over(file_window).alias(name) for name in totals],
    )
    lines_df = staged_df.join(offsets_df, chunk_key).withColumn(
        "line_no", F.col("scan_no") + F.col("shift")
    )
    return (_restore_dropped_bytes(lines_df) if verbatim else lines_df).select(
        *LINE_ID, "line_text", "received_at"
    )


def delivery_id(spark: SparkSession, delivery: Delivery) -> str:
    """Fingerprint a delivery from its file paths, sizes and modification times, or from all rows of a DataFrame."""
    if not isinstance(delivery, DataFrame):
        delivery = (
            _recursive_reader(spark, "*")
            .format("binaryFile")
            .load(os.fspath(delivery))
            .drop("content")
        )
    count, digest = delivery.select(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    return f"{count}:{digest}"


def read_files(
    spark: SparkSession, delivery: Delivery, name_pattern: str = "*"
) -> DataFrame:
    """Read the path, binary content and arrival time of every file under a folder."""
    if isinstance(delivery, DataFrame):
        return delivery
    raw_df = (
        _recursive_reader(spark, name_pattern)
        .format("binaryFile")
        .load(os.fspath(delivery))
    )
    return raw_df.select(
        source_file_path(), F.col("content").alias("file_bytes"), source_file_mtime()
    )


def open_files(
    spark: SparkSession, delivery: Delivery, name_pattern: str = "*"
) -> DataFrame:
    """Like :func:`read_files`, but omit the content if :func:`opened_in_task`, which has no size limit, can read it."""
    files_df = read_files(spark, delivery, name_pattern)
    return (
        files_df.drop("file_bytes")
        if is_readable_from_tasks(spark, delivery)
        else files_df
    )
