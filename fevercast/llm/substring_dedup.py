"""Exact substring deduplication: remove long substrings that also occur earlier in the corpus (Lee et al. 2022).

A window is a substring of the minimum length. In a shard's suffix array, identical windows are adjacent and share a
long enough common prefix; all but the first occurrence are removed. Windows never cross document boundaries, may
overlap, and are matched against the original input rather than the partially deduplicated text.

Identical windows are always assigned to the same shard, so no cross-shard comparison is needed. A window's anchor is
the minimum hash of its shorter substrings (Schleimer et al. 2003). Consecutive windows with the same anchor form a
segment. Segments are partitioned by anchor, and those with a unique anchor are skipped. Hashes only determine where
bytes are compared, so the result is exact. To handle skew, the segments of a hot anchor are deduplicated, as whole
texts are up front, and then repartitioned by the hash of each full window.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import flatten_bytes, ranges, splitmix64_mix, find_true_runs
from fevercast.llm.documents import KEY_COLUMNS, KEY_DDL, key_columns, let, text_bytes
from fevercast.llm.repeats import (
    TextBlocks,
    DuplicateHashes,
    assign_blocks,
    map_with_duplicate_hashes,
)
from fevercast.llm.spans import merge_spans, slice_outside_spans, with_removed_spans
from fevercast.llm.staging import stage, stage_result
from fevercast.llm.suffix_arrays import permuted_lcp, build_suffix_array
from fevercast.operators.frames import union_by_name
from fevercast.runtime import get_parallelism

SHARD_BYTES = 1 << 20
MAX_SEGMENTS_PER_ANCHOR = 1024
_SHARDS_PER_TASK = 16
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_COLUMNS = (*KEY_COLUMNS, "start")
_POSITION_SORT_KEYS = [(name, "ascending") for name in _POSITION_COLUMNS]
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of windows sharing an anchor: source row, byte range, anchor, and whether the anchor repeats in the run."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    is_periodic: np.ndarray


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_HASH_BASE)
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, width, 2**64)) + hashes[step:]
        )
        width = width + step
    return hashes


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def build_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Group the windows of concatenated texts into segments. Bytes are hashed in chunks that fit the CPU cache."""
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    anchors = np.zeros(len(data), np.uint64)
    is_start = np.zeros(len(data), bool)
    ends_with_anchor = np.zeros(len(data), bool)
    for pos in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_substrings(
            data[pos : pos + _WINDOWS_PER_CHUNK + window - 1], anchor_bytes
        )
        minima = _sliding_minima(hashes, window - anchor_bytes + 1)
        anchors[pos : pos + len(minima)] = minima
        ends_with_anchor[pos : pos + len(minima)] = (
            hashes[window - anchor_bytes :] == minima
        )
    is_start[1:] = anchors[1:] != anchors[:-1]
    is_start[offsets[:-1][n_windows > 0]] = True

    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], (offsets[:-1] + n_windows)[rows]
    )
    anchor_repeats = np.flatnonzero(ends_with_anchor & ~is_start)
    is_periodic = np.searchsorted(anchor_repeats, starts) < np.searchsorted(
        anchor_repeats, ends
    )
    fields = (
        rows,
        starts,
        ends + window - 1,
        splitmix64_mix(anchors[starts]),
        is_periodic,
    )
    return Segments(*[column[starts < ends] for column in fields])


def _find_repeated_segments(
    blocks: TextBlocks, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their span and the anchor's ``total`` count.

    Each block emits a distinct segment once. Its duplicates in that block are merged into spans with a null ``text``.
    """

    def extract_anchors(texts: pa.Array) -> np.ndarray:
        segments = build_anchored_segments(*flatten_bytes(texts), window, anchor_bytes)
        return np.append(segments.anchors, segments.anchors[segments.is_periodic])

    def extract_segments(
        texts: pa.Table, duplicate_hashes: DuplicateHashes
    ) -> pa.Table:
        texts = texts.sort_by(_POSITION_SORT_KEYS)
        data, offsets = flatten_bytes(texts["text"])
        segments = build_anchored_segments(data, offsets, window, anchor_bytes)
        totals = duplicate_hashes.totals_of(segments.anchors)
        rows, starts, ends, anchors, _, totals = [
            column[totals > 1] for column in (*segments, totals)
        ]
        buffer = data.tobytes()
        contents = pa.array(
            [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

        is_duplicate = np.ones(len(rows), bool)
        extends_span = np.zeros(len(rows), bool)
        is_duplicate[
            np.unique(contents.dictionary_encode().indices, return_index=True)[1]
        ] = False
        extends_span[1:] = (
            is_duplicate[1:]
            & is_duplicate[:-1]
            & (rows[1:] == rows[:-1])
            & (starts[1:] <= ends[:-1])
        )
        run_starts = np.flatnonzero(~extends_span)
        shifts = (texts["start"].to_numpy() - offsets[:-1])[rows[run_starts]]
        return pa.table(
            {
                **{name: texts[name].take(rows[run_starts]) for name in KEY_COLUMNS},
                "start": (starts[run_starts] + shifts).astype(np.int32),
                "end": (np.maximum.reduceat(ends, run_starts) + shifts).astype(
                    np.int32
                ),
                "text": contents.take(
                    pa.array(run_starts, mask=is_duplicate[run_starts])
                ),
                "anchor": anchors[run_starts].view(np.int64),
                "total": totals[run_starts],
            }
        )

    ddl = f"{KEY_DDL}, start int, end int, text binary, anchor long, total long"
    return stage(
        map_with_duplicate_hashes(
            blocks,
            extract_anchors,
            (window - anchor_bytes + 2) / 2,
            extract_segments,
            ddl,
        )
    )


def find_duplicate_window_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each span of windows that also occur earlier in the concatenated texts."""
    symbols = np.append(
        np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), np.uint16(0)
    )
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    suffixes = build_suffix_array(symbols)
    matches_previous = permuted_lcp(symbols, suffixes) >= window

    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[
        ranges(text_starts, np.maximum(np.diff(offsets) - window + 1, 0))
    ] = True
    windows = suffixes[is_window_start[suffixes]]
    first_occurrences = np.minimum.reduceat(
        windows, np.flatnonzero(~matches_previous[windows])
    )
    is_window_start[first_occurrences] = False
    starts, ends = find_true_runs(is_window_start)
    rows = np.searchsorted(text_starts, starts, "right") - 1
    return rows, starts - text_starts[rows], ends - text_starts[rows] + window - 1


def _find_spans_in_shards(segments: DataFrame, window: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_POSITION_SORT_KEYS)
        rows, starts, ends = find_duplicate_window_spans(
            *flatten_bytes(shard["text"]), window
        )
        segment_starts = shard["start"].to_numpy()[rows]
        span = {
            "start": (segment_starts + starts).astype(np.int32),
            "end": (segment_starts + ends).astype(np.int32),
        }
        return pa.table(
            {**{name: shard[name].take(rows) for name in KEY_COLUMNS}, **span}
        )

    n_bytes = segments.select(F.sum(F.length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / SHARD_BYTES)
    n_tasks = max(
        math.ceil(n_shards / _SHARDS_PER_TASK), get_parallelism(segments.sparkSession)
    )
    sharded = segments.select(
        F.pmod("anchor", F.lit(n_shards)).alias("shard"), *_POSITION_COLUMNS, "text"
    )
    shards = sharded.repartition(n_tasks, "shard").groupBy("shard")
    return shards.applyInArrow(search_shard, f"{KEY_DDL}, start int, end int")


def _get_first_occurrences(segments: DataFrame, *columns: str) -> DataFrame:
    return (
        segments.groupBy(*columns)
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*", *columns)
    )


def _exclude_first_occurrences(segments: DataFrame, earliest: TextBlocks) -> DataFrame:
    return segments.select(*_POSITION_COLUMNS, "end").join(
        earliest.rows, list(_POSITION_COLUMNS), "left_anti"
    )


def find_repeated_spans(
    docs: DataFrame, window: int, max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Return byte spans, by document key, covering exactly the windows that also occur earlier. Spans may overlap."""
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    texts = texts.withColumns({"start": F.lit(0), "end": F.length("text")}).filter(
        F.col("end") >= window
    )
    blocks = assign_blocks(_get_first_occurrences(texts, "text"))
    spans = [_exclude_first_occurrences(texts, blocks)]
    candidates = []
    for anchor_bytes in (max(window // 3, 1), window):
        repeated = _find_repeated_segments(blocks, window, anchor_bytes)
        is_segment = F.col("text").isNotNull()
        is_skewed = F.col("total") > max_segments_per_anchor
        skewed = repeated.filter(is_segment & is_skewed)
        # Range partitioning keeps an anchor's segments in few blocks, so shared windows can be deduplicated locally.
        blocks = assign_blocks(
            _get_first_occurrences(skewed, "anchor", "text").repartitionByRange(
                "anchor", *_POSITION_COLUMNS
            )
        )
        spans += [
            repeated.filter(~is_segment).select(*_POSITION_COLUMNS, "end"),
            _exclude_first_occurrences(skewed, blocks),
        ]
        candidates.append(repeated.filter(is_segment & ~is_skewed))
        if not blocks.n_bytes:
            break
    return union_by_name(
        [
            *spans,
            _find_spans_in_shards(union_by_name([*candidates, blocks.rows]), window),
        ]
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove all but the first occurrence of every substring of ``min_bytes`` bytes from ``text``.

    Adds ``n_bytes`` (before removal), ``removed_spans`` (byte offsets), ``n_spans``, ``n_removed`` and ``kept_bytes``.
    A span may split a character, whose remaining bytes become U+FFFD in ``text``. Texts with nothing to remove,
    including nulls, are unchanged. ``max_segments_per_anchor`` only affects partitioning, never the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")

    def remove_spans(data: Column) -> Column:
        slices = slice_outside_spans(
            F.col("removed_spans"),
            F.length(data),
            lambda start, length: F.substring(data, start, length),
        )
        return F.array_join(slices.cast("array<string>"), "")

    def find_spans() -> DataFrame:
        return merge_spans(
            find_repeated_spans(docs, min_bytes, max_segments_per_anchor)
        )

    deduplicated = with_removed_spans(
        docs, stage_result(docs.sparkSession, find_spans).hint("merge")
    ).withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("long"),
            "kept_bytes": let(text_bytes(), remove_spans).cast("binary"),
        }
    )
    valid_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return deduplicated.withColumn(
        "text", F.when(F.col("n_spans") > 0, valid_text).otherwise(F.col("text"))
    )
