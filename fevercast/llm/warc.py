"""Read and write WARC archives with deduplicated payloads.

A page has ``page_id``, ``url``, ``html`` and an optional ``captured_at`` timestamp; other columns are ignored. Every
row becomes one record. Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and
control characters in a URL are percent-encoded. Among duplicate payloads, the page with the smallest id (nulls last) is
written as the response record. Rows that share that id and payload are all responses.

Tasks access the files directly, so the folder must be reachable from all executors through ``pyarrow.fs``. Each task
attempt writes uniquely named files, and the manifest, which Spark commits, lists only the files of successful
attempts. Executor failures therefore never drop or duplicate records.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fevercast.llm.batches import SLICE_BYTES, iter_bounded_slices
from fevercast.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    text_bytes,
    join_by_document_key,
)
from fevercast.llm.skew import salted_left_join
from fevercast.llm.staging import stage, stage_result
from fevercast.llm.warc_records import encode_capture, iter_gzip_members, parse_capture
from fevercast.operators.keys import with_key_aggregates
from fevercast.runtime import (
    qualify_path,
    get_file_system,
    get_parallelism,
    generate_unique_id,
)

ARCHIVE_BYTES = 1 << 30
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
CAPTURE_DDL = (
    "page_id long, url string, date string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, path string, offset long, length long"
)
_MANIFEST = "_manifest"
_BYTES_PER_READING_TASK = 128 << 20
_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the keys of pages whose payload duplicates an ``original`` with a smaller id. Payloads aren't shuffled."""
    candidates = captures.where(F.length(text_bytes("html")) >= min_revisit_bytes)
    payload_hash = F.unhex(F.sha2(text_bytes("html"), 256)).alias("payload")
    digests = stage(
        candidates.select(
            *key_columns("page_id", "html"), payload_hash, "page_id", "url", "date"
        )
    )
    capture = F.struct("rank", "page_id", "date", "url")
    with_original = with_key_aggregates(
        digests, ["payload"], ["rank"], original=(F.min, capture)
    )
    return with_original.where(F.col("rank") > F.col("original.rank")).select(
        *KEY_COLUMNS, "original"
    )


def write_archives(
    pages: DataFrame,
    folder: str | os.PathLike,
    min_revisit_bytes: int = 0,
    default_time: datetime = UNKNOWN_TIME,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write pages to a folder with no archives from earlier runs, and return the :func:`list_archives` result.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. Pages without a timestamp get ``default_time``.
    The writer rolls over to a new file after the record that brings the current one to ``archive_bytes``.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, os.fspath(folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = _resolve_filesystem(folder)
        filesystem.create_dir(directory)
        rows = (
            row
            for batch in batches
            for chunk in iter_bounded_slices(batch)
            for row in chunk.to_pylist()
        )
        records = (encode_capture(row, row["payload"], row["original"]) for row in rows)
        for first_record in records:
            filename = f"{generate_unique_id()}.warc.gz"
            with filesystem.open_output_stream(
                f"{directory}/{filename}", None, _BUFFER_BYTES
            ) as archive:
                bytes_written = archive.write(first_record)
                while bytes_written < archive_bytes and (record := next(records, None)):
                    bytes_written += archive.write(record)
            yield pa.record_batch({"name": [filename], "length": [bytes_written]})

    captured_at = (
        F.col("captured_at").try_cast("timestamp")
        if "captured_at" in pages.columns
        else F.lit(None)
    )
    captured_at_utc = F.to_utc_timestamp(
        F.coalesce(captured_at, F.lit(default_time)), F.current_timezone()
    )
    date = F.date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        date,
        "html",
    )
    revisits = stage_result(spark, lambda: _find_revisits(captures, min_revisit_bytes))
    joined = join_by_document_key(captures, revisits, "page_id", "html").withColumn(
        "payload", text_bytes("html")
    )
    joined.drop("html").mapInArrow(
        write_files, "name string, length long"
    ).write.parquet(f"{folder}/{_MANIFEST}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """List each archive's ``path`` and ``length`` from the manifest, falling back to a scan for ``.warc.gz`` files."""
    filesystem, manifest_path = get_file_system(spark, f"{folder}/{_MANIFEST}")
    if filesystem.exists(manifest_path):
        manifest = spark.read.schema("name string, length long").parquet(
            f"{folder}/{_MANIFEST}"
        )
        return manifest.select(
            F.concat(F.lit(f"{folder}/"), "name").alias("path"), "length"
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(os.fspath(folder)).select("path", "length")


def _read_file(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_stream(fs_path, None, _BUFFER_BYTES) as archive:
        try:
            for offset, length, record in iter_gzip_members(archive):
                if capture := parse_capture(record):
                    rows.append(
                        capture | {"path": path, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_captures(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read one :data:`CAPTURE_DDL` row per response or revisit record. Files are streamed, and corrupt files raise.

    ``path``, ``offset`` and ``length`` locate the record. The optional ``payload`` is null for revisits.
    """
    spark_schema = StructType.fromDDL(CAPTURE_DDL + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(path, arrow_schema)

    n_files, n_bytes = archives.select(F.count("*"), F.sum("length")).first()
    n_tasks = max(
        math.ceil((n_bytes or 0) / _BYTES_PER_READING_TASK),
        get_parallelism(archives.sparkSession),
    )
    return (
        archives.select("path")
        .repartition(min(n_tasks, n_files) or 1)
        .mapInArrow(read_files, spark_schema)
    )


def read_pages(archives: DataFrame) -> DataFrame:
    """Like :func:`read_captures`, but include every ``payload``, resolving revisits to their original response."""
    responses = read_captures(archives, with_payload=True).where(
        F.col("record_type") == "response"
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return salted_left_join(
        stage(read_captures(archives)), payloads, ["payload_digest"], ["path", "offset"]
    )
