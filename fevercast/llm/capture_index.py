"""Build a globally sorted capture index with an external k-way merge sort.

Each capture is one CDXJ line: URL key, timestamp and a JSON object. Byte order sorts a URL's captures chronologically,
with ties within a second broken by the JSON. Each task sorts its lines into runs, then range-partitions the runs into
shards using sampled splitters and divides them into small blocks. Each shard's runs are merged with a loser tree.
Splitters are lines rather than URL keys, so a heavily captured URL can span multiple shards.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import SLICE_BYTES, iter_bounded_slices
from fevercast.llm.documents import null_to_empty
from fevercast.llm.staging import stage
from fevercast.runtime import get_parallelism

LINES_PER_SHARD = 1_000_000
RUN_BYTES = 32 << 20
LINES_PER_BLOCK = 256
_SAMPLES_PER_SHARD = 20
_SPLITTER_BYTES = 2048
_LINES_PER_BATCH = 4096
_INDEX_COLUMNS = ("url_key", "timestamp", "shard", "position", "line")


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org/a?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.

    Scheme, user, ``www``, the ports 80 and 443 and the fragment go. Text without ``://`` is only put in lower case.
    """
    normalized = F.regexp_replace(F.lower(url), r"[\x00-\x20]", "%20")
    pattern = r"://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::80|:443|(:\d+))?(?=[/?#]|\z)/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in (1, 2, 3, 4)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    key = F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )
    return F.when(normalized.contains("://"), key).otherwise(normalized)


def loser_tree_merge(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs with one comparison per level of the tree (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost its comparison, so advancing the winner only updates its path to the root.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + k) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_blocks(blocks: Iterable[tuple[int, bytes | None, bytes]]) -> Iterator[bytes]:
    """Merge sorted runs supplied as blocks of (run id, preceding line in the run or ``None``, lines).

    Blocks must be sorted by the preceding line, which is the order in which the merge needs them. This is Knuth's
    forecasting technique, and it keeps about one block per run in memory.
    """
    blocks, buffers = iter(blocks), defaultdict(deque)
    next_block = next(blocks, None)

    def fetch_blocks_after(last_line: bytes | None) -> None:
        nonlocal next_block
        while next_block and next_block[1] == last_line:
            buffers[next_block[0]].append(next_block[2])
            next_block = next(blocks, None)

    def iter_run_lines(run_id: int) -> Iterator[bytes]:
        while buffers[run_id]:
            lines = buffers[run_id].popleft().split(b"\n")
            yield from lines
            fetch_blocks_after(lines[-1])

    fetch_blocks_after(None)
    return loser_tree_merge([iter_run_lines(run_id) for run_id in buffers])


def _sample_splitters(lines: DataFrame, lines_per_shard: int) -> list[bytes]:
    """Sample range boundaries that give roughly equal-sized shards. The boundaries don't affect the sort order."""
    n_lines = lines.count()
    n_shards = max(
        math.ceil(n_lines / lines_per_shard), get_parallelism(lines.sparkSession)
    )
    sample = lines.sample(
        min(1.0, n_shards * _SAMPLES_PER_SHARD / max(n_lines, 1)), seed=0
    )
    sorted_sample = (
        sample.select(F.substring("line", 1, _SPLITTER_BYTES))
        .toArrow()
        .column(0)
        .sort()
    )
    return sorted(
        set(sorted_sample[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].to_pylist())
    )


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[list[bytes]]:
    lines, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_bounded_slices(batch["line"], min(run_bytes, SLICE_BYTES)):
            lines += chunk.to_pylist()
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= run_bytes:
                yield sorted(lines)
                lines, buffered_bytes = [], 0
    if lines:
        yield sorted(lines)


def _build_run_blocks(
    lines: DataFrame, splitters: list[bytes], run_bytes: int
) -> DataFrame:
    splitters_broadcast = lines.sparkSession.sparkContext.broadcast(splitters)
    block_type = pa.struct(
        {
            "shard": pa.int32(),
            "run": pa.int64(),
            "after": pa.binary(),
            "lines": pa.binary(),
        }
    )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, run in enumerate(
            _iter_sorted_runs(batches, run_bytes), TaskContext.get().partitionId() << 32
        ):
            boundaries = [
                0,
                *(bisect_left(run, splitter) for splitter in splitters_broadcast.value),
                len(run),
            ]
            blocks = []
            for shard, (start, end) in enumerate(pairwise(boundaries)):
                for offset in range(start, end, LINES_PER_BLOCK):
                    content = b"\n".join(
                        run[offset : min(offset + LINES_PER_BLOCK, end)]
                    )
                    blocks.append(
                        (
                            shard,
                            run_id,
                            run[offset - 1] if offset > start else None,
                            content,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(blocks, block_type))

    return lines.mapInArrow(
        sort_partition, "shard int, run long, after binary, lines binary"
    )


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in iter_bounded_slices(batch))
    rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    for shard, blocks in groupby(rows, itemgetter(0)):
        merged = merge_blocks(block[1:] for block in blocks)
        offset = 0
        while lines := list(islice(merged, _LINES_PER_BATCH)):
            positions = {
                "shard": np.full(len(lines), shard, np.int32),
                "position": offset + np.arange(len(lines)),
            }
            yield pa.record_batch({**positions, "line": pa.array(lines, pa.binary())})
            offset += len(lines)


def build_capture_index(
    captures: DataFrame,
    lines_per_shard: int = LINES_PER_SHARD,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Globally sort captures by ``url_key`` and ``timestamp``, derived from their ``url`` and ISO ``date``.

    Also adds ``shard`` and ``position``, which record the sort order, and the CDXJ ``line``, which can be written as
    text to produce the index. A null URL or date gives an empty key or timestamp and sorts first. Duplicates are kept.
    """
    captures = captures.drop(*_INDEX_COLUMNS)
    timestamp = F.substring(
        F.regexp_replace(null_to_empty("date"), "[^0-9]", ""), 1, 14
    )
    line = F.concat_ws(
        " ", url_key(null_to_empty("url")), timestamp, F.to_json(F.struct("*"))
    )
    lines = stage(captures.select(line.cast("binary").alias("line")))
    splitters = _sample_splitters(lines, lines_per_shard)
    partitioned_blocks = _build_run_blocks(lines, splitters, run_bytes).repartitionById(
        len(splitters) + 1, "shard"
    )
    sorted_blocks = partitioned_blocks.sortWithinPartitions("shard", "after")
    merged = sorted_blocks.mapInArrow(
        _merge_shards, "shard int, position long, line binary"
    )

    fields = F.split(F.col("line").cast("string"), " ", 3)
    capture = F.from_json(fields[2], captures.schema).alias("capture")
    index_cols = [
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        "shard",
        "position",
        F.col("line").cast("string"),
    ]
    return merged.select(capture, *index_cols).select("capture.*", *_INDEX_COLUMNS)
