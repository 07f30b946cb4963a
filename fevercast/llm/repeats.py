"""Count passage hashes across the corpus and identify the duplicated hashes in each text.

A corpus produces a hash every few bytes, and nearly all are unique, so hashes are not shuffled as individual rows or
with their documents. Instead, texts are grouped into blocks. Each block pre-aggregates its hash counts and shuffles
them packed by hash range, and only duplicates are joined back. Even a very frequent hash costs one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fevercast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lookup_indices,
    find_run_starts,
)
from fevercast.llm.staging import stage
from fevercast.runtime import get_parallelism

BLOCK_BYTES = 4 << 20
HASHES_PER_RANGE = 1 << 20
_ROW_OVERHEAD_BYTES = 64


class TextBlocks(NamedTuple):
    """Staged rows with a binary ``text`` and a ``block`` id, plus the total text size in bytes."""

    rows: DataFrame
    n_bytes: int


class DuplicateHashes(NamedTuple):
    """A block's hashes that occur more than once in the corpus, with their corpus-wide counts."""

    hashes: np.ndarray
    totals: np.ndarray

    def totals_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count for each of the given hashes from this block."""
        return np.append(self.totals, 1)[lookup_indices(hashes, self.hashes)]


def assign_blocks(texts: DataFrame) -> TextBlocks:
    """Group adjacent rows into blocks. Texts are never split, so a block may exceed its target size by one text."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
            )
            bytes_seen = offsets[-1]
            yield batch.append_column(
                "block", pa.array(first_block_id + offsets[:-1] // BLOCK_BYTES)
            )

    observation = Observation()
    rows = texts.mapInArrow(
        add_block_ids, StructType([*texts.schema]).add("block", "long")
    )
    return TextBlocks(
        stage(rows.observe(observation, F.sum(F.length("text")).alias("bytes"))),
        observation.get["bytes"] or 0,
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _pack_hash_ranges(
    block_id: int, occurrences: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    hashes, counts = np.unique(occurrences, return_counts=True)
    hash_ranges = (((hashes >> 32) * np.uint64(n_ranges)) >> 32).astype(np.int64)
    starts = find_run_starts(hash_ranges)
    offsets = np.append(starts, len(hashes))
    return pa.record_batch(
        {
            "hash_range": hash_ranges[starts],
            "block": np.full(len(starts), block_id),
            "hashes": to_binary_array(offsets, hashes),
            "counts": to_binary_array(offsets, counts.astype(np.uint32)),
        }
    )


def _find_duplicates_in_range(parts: pa.Table) -> pa.Table:
    (hashes, offsets), (counts, _) = _unpack_binary(
        parts["hashes"], np.uint64
    ), _unpack_binary(parts["counts"], np.uint32)
    order = hashes.argsort()
    starts = find_run_starts(hashes[order])
    totals = np.empty(len(hashes), np.int64)
    totals[order] = np.add.reduceat(counts[order], starts, dtype=np.int64).repeat(
        np.diff(starts, append=len(order))
    )
    duplicate_indices = np.flatnonzero(totals > 1)
    duplicate_offsets = np.searchsorted(duplicate_indices, offsets)
    packed_columns = {
        "hashes": to_binary_array(duplicate_offsets, hashes[duplicate_indices]),
        "totals": to_binary_array(duplicate_offsets, totals[duplicate_indices]),
    }
    return pa.table({"block": parts["block"], **packed_columns}).filter(
        np.diff(duplicate_offsets) > 0
    )


def map_with_duplicate_hashes(
    blocks: TextBlocks,
    hash_fn: Callable[[pa.Array], np.ndarray],
    bytes_per_hash: float,
    map_fn: Callable[[pa.Table, DuplicateHashes], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Count the hashes from ``hash_fn(texts)`` across all blocks, then apply ``map_fn(rows, duplicates)`` per block.

    Hashes must be uniformly distributed over uint64. ``bytes_per_hash`` is only used to size the hash ranges.
    """
    min_ranges = math.ceil(blocks.n_bytes / bytes_per_hash / HASHES_PER_RANGE)
    n_ranges = max(min_ranges, 2 * get_parallelism(blocks.rows.sparkSession))

    def count_block_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            starts = find_run_starts(block_ids).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield _pack_hash_ranges(
                    block_ids[start], hash_fn(batch["text"][start:end]), n_ranges
                )

    def process_block(rows: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        (hashes, _), (totals, _) = _unpack_binary(
            block_duplicates["hashes"], np.uint64
        ), _unpack_binary(block_duplicates["totals"], np.int64)
        return map_fn(rows, DuplicateHashes(hashes, totals))

    texts = blocks.rows.select("block", "text")
    partial_counts = texts.mapInArrow(
        count_block_hashes, "hash_range long, block long, hashes binary, counts binary"
    )
    duplicates = partial_counts.groupBy("hash_range").applyInArrow(
        _find_duplicates_in_range, "block long, hashes binary, totals binary"
    )
    return (
        blocks.rows.groupBy("block")
        .cogroup(stage(duplicates).groupBy("block"))
        .applyInArrow(process_block, output_schema)
    )
