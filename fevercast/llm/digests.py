"""SHA-256 digests (lowercase hex) for comparing large results across runs or systems."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fevercast.llm.batches import list_lengths, lengths_to_offsets

_DIGESTS_PER_BATCH = 10_000


def packed_ids_sha256(ids_column: str) -> Column:
    """Hash each list of ids in its token file encoding: little-endian unsigned 32-bit integers."""

    def digest_ids(id_lists: pa.Array) -> pa.Array:
        packed = id_lists.flatten().to_numpy().astype("<u4")
        bounds = pairwise(lengths_to_offsets(list_lengths(id_lists)))
        return pa.array(
            [hashlib.sha256(packed[start:end]).hexdigest() for start, end in bounds],
            pa.string(),
        )

    return F.arrow_udf(digest_ids, "string")(ids_column)


def lines_sha256(
    df: DataFrame, key_column: str, order_column: str, line: Column
) -> DataFrame:
    """Return the ``sha256`` of each key's lines, sorted by ``order_column`` and joined with newlines.

    Partial SHA-256 digests can't be merged, so a single task reads all lines of a key. The lines are streamed from
    Spark's external sort rather than collected in memory.
    """
    schema = StructType([df.schema[key_column]]).add("sha256", "string")
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_group(lines: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(lines)[1])
        for _, next_line in lines:
            digest.update(b"\n" + next_line)
        return digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            pair
            for batch in batches
            for pair in zip(batch[key_column].to_pylist(), batch["line"].to_pylist())
        )
        digests = (
            (key, digest_group(group)) for key, group in groupby(lines, itemgetter(0))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    lines_df = df.select(key_column, order_column, line.cast("binary").alias("line"))
    return (
        lines_df.repartition(key_column)
        .sortWithinPartitions(key_column, order_column)
        .mapInArrow(digest_partition, schema)
    )
