"""Read the attribute tables (dBASE III, Latin-1) of map layers. Geometry files aren't needed and aren't opened.

The format is a header followed by fixed-width records, so it is decoded entirely with column expressions. Files in a
folder are read in record ranges, regardless of size. A file in a landing table is a single binary value, which is split
into chunks of records and repartitioned across tasks.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.parsing import (
    file_name,
    parse_compact_date,
    parse_iso_date,
    trim_to_null,
)
from fevercast.runtime import get_parallelism
from fevercast.sources.files import Delivery, read_files, is_readable_from_tasks
from fevercast.sources.layer_ranges import SPLIT_BYTES, read_record_ranges

CHUNK_RECORDS = 2048

# Valid version bytes at offset 0: dBASE III, IV and V, Visual FoxPro, and the variants with a memo file.
_DBASE_VERSIONS = (0x03, 0x04, 0x05, 0x30, 0x83, 0x8B, 0xF5)
_DESCRIPTOR_BYTES = 32
_DESCRIPTORS_UP_TO_TERMINATOR = r"(?s)\G([^\r].{31})"
_DELETION_MARKER = "*"


def open_layers(
    spark: SparkSession,
    delivery: Delivery,
    file_names: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load the named files for :func:`read_layers`. Files that only Hadoop can open are read without splitting."""
    if not is_readable_from_tasks(spark, delivery):
        return read_files(spark, delivery, "*.dbf").filter(
            file_name("file_path").isin(list(file_names))
        )
    return read_record_ranges(spark, delivery, file_names, split_bytes)


def _is_split(files: DataFrame) -> bool:
    return "run" in files.columns


def _read_uint_le(offset: int, size: int) -> Column:
    """Read a little-endian unsigned integer at a 0-based file offset."""
    hex_bytes = [
        F.hex(F.substring("file_bytes", offset + byte_pos, 1))
        for byte_pos in range(size, 0, -1)
    ]
    return F.conv(F.concat(*hex_bytes), 16, 10).cast("bigint")


def _read_text_at(offset: Column, size: Column) -> Column:
    return F.decode(
        F.substring("file_bytes", (offset + 1).cast("int"), size.try_cast("int")),
        "ISO-8859-1",
    )


def _parse_header(files: DataFrame) -> DataFrame:
    """Add the sizes from the header, the field ``names`` and ``widths``, and a ``reason`` if the file is unreadable."""
    header_size = F.col("header_size")
    record_size = F.col("record_size")
    descriptor_text = _read_text_at(
        F.lit(_DESCRIPTOR_BYTES), header_size - _DESCRIPTOR_BYTES
    )
    file_size = F.col("file_size") if _is_split(files) else F.length("file_bytes")
    has_header = (
        _read_uint_le(0, 1).isin(*_DBASE_VERSIONS)
        & header_size.between(_DESCRIPTOR_BYTES + 1, file_size)
        & (
            F.aggregate("widths", F.lit(1), lambda total, width: total + width)
            <= record_size
        )
    )
    is_complete = header_size + F.col("record_count") * record_size <= file_size
    reason = F.when(
        has_header, F.when(~is_complete, "unreadable layer: records are cut off")
    )
    validated = (
        files.withColumns(
            {
                "record_count": _read_uint_le(4, 4),
                "header_size": _read_uint_le(8, 2),
                "record_size": _read_uint_le(10, 2),
            }
        )
        .withColumn(
            "descriptors",
            F.regexp_extract_all(descriptor_text, F.lit(_DESCRIPTORS_UP_TO_TERMINATOR)),
        )
        .withColumn(
            "names",
            F.transform(
                "descriptors",
                lambda text: F.regexp_extract(text, r"^([^\x00 ]{0,11})", 1),
            ),
        )
        .withColumn(
            "widths",
            F.transform("descriptors", lambda text: F.ascii(text.substr(17, 1))),
        )
        .withColumn("reason", reason.otherwise("unreadable layer: no dBASE header"))
    )
    return (
        validated.filter("reason IS NULL OR skipped = 0")
        if _is_split(files)
        else validated
    )


def find_unreadable_layers(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` of each unreadable file, checking only its header and size."""
    return _parse_header(files).select("file_path", "reason").dropna(subset="reason")


def _field_span(name: str) -> Column:
    """Return a field's start and width, or nulls if the layer lacks it. Position 1 is the deletion marker."""
    position = F.nullif(F.array_position("names", name), F.lit(0)).cast("int")
    start = F.aggregate(
        F.slice("widths", 1, position - 1), F.lit(2), lambda total, width: total + width
    )
    return F.struct(start.alias("start"), F.get("widths", position - 1).alias("width"))


def read_layers(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return the non-deleted records of every layer, keyed by ``file_path`` and ``record_no``.

    ``record_no`` also counts deleted records. ``fields`` maps attribute names to output column names. Values are
    trimmed strings, or null if blank or missing; ``record`` is the raw record. An unreadable file produces one row with
    a ``reason`` and no data.
    """
    is_readable = F.col("reason").isNull()
    body = _read_text_at(
        F.col("header_size"), F.col("record_count") * F.col("record_size")
    )

    def explode_chunks(text: Column, records_per_chunk: int) -> Column:
        pattern = F.format_string(
            "(?s)(.{1,%d})", F.col("record_size") * records_per_chunk
        )
        return F.posexplode(
            F.when(is_readable, F.regexp_extract_all(text, pattern)).otherwise(
                F.array(F.lit(""))
            )
        )

    file_columns = ["file_path", "reason", "record_size", *fields.values()]
    layers = _parse_header(files).withColumns(
        {name: _field_span(attribute) for attribute, name in fields.items()}
    )
    if _is_split(files):
        chunks = layers.withColumn("run", F.decode("run", "ISO-8859-1"))
    else:
        exploded = layers.select(
            *file_columns, explode_chunks(body, CHUNK_RECORDS).alias("run_no", "run")
        )
        repartitioned = exploded.repartition(
            get_parallelism(files.sparkSession), "file_path", "run_no"
        )
        chunks = repartitioned.withColumn("skipped", F.col("run_no") * CHUNK_RECORDS)
    records = chunks.select(
        *file_columns,
        "skipped",
        explode_chunks(F.col("run"), 1).alias("place", "record"),
    )
    numbered = records.withColumn(
        "record_no",
        F.when(is_readable, F.col("skipped") + F.col("place") + 1).cast("int"),
    )
    values = [
        trim_to_null(
            F.substring("record", F.col(f"{name}.start"), F.col(f"{name}.width"))
        ).alias(name)
        for name in fields.values()
    ]
    active_records = numbered.filter(~F.col("record").startswith(_DELETION_MARKER))
    return active_records.select("file_path", "record_no", *values, "record", "reason")


def parse_attribute_date(text: Column) -> Column:
    """Parse a date attribute, stored as ``YYYYMMDD`` in date fields and sometimes as ``YYYY-MM-DD`` in text fields."""
    return F.coalesce(parse_compact_date(text), parse_iso_date(text))
