"""Detect benchmark contamination in training documents with suffix arrays, and drop contaminated documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is a word n-gram of
a benchmark item, or the entire item if it is shorter. A document is contaminated if it contains any window. Items with
no words never match, rows with the same ``item_id`` count as one item, and items with a null id contaminate documents
but are not listed. Very long documents are searched whole, in a correspondingly larger shard.

Each task builds suffix arrays over shards of its own documents, so the corpus is never shuffled. The benchmark is
broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import (
    Words,
    to_list_array,
    split_lowercase_words,
    map_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    cache_per_worker,
    ranges,
    to_struct_array,
    find_true_runs,
)
from fevercast.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    rank_to_id,
    key_columns,
    exclude_by_keys,
    text_bytes,
    join_by_document_key,
)
from fevercast.llm.spans import SPANS_DDL, covered_length
from fevercast.llm.staging import stage, stage_result
from fevercast.llm.suffix_search import SuffixMatches, Shard
from fevercast.operators.frames import union_by_name

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD_BYTES = 32
_LOW_32_MASK = 0xFFFFFFFF
_LONGEST_MATCH_DDL = "struct<n_words: long, start: long, item_id: string>"


class BenchmarkBlock(NamedTuple):
    """A block of benchmark items, sorted by id."""

    ids: pa.Array
    words: Words

    @classmethod
    def of(cls, rows: pa.Table) -> BenchmarkBlock:
        rows = rows.sort_by("item_id")
        return cls(
            rows["item_id"].combine_chunks(), split_lowercase_words(rows["text"])
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_bytes = (
        items.select(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_id in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    build_report: Callable[..., pa.RecordBatch],
    ddl: str,
) -> DataFrame:
    """Call ``build_report(rows, items)`` for every document shard and benchmark block, and union the results."""
    texts = docs.select(*key_columns(), text_bytes().alias("text"))

    def scan_corpus(block: pa.Table) -> DataFrame:
        get_items = cache_per_worker(docs.sparkSession, BenchmarkBlock.of, block)

        def search_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
            return build_report(rows, get_items())

        return stage(map_slices(texts, search_shard, ddl, SHARD_BYTES))

    return union_by_name(
        map(scan_corpus, _iter_benchmark_blocks(benchmark, block_bytes))
    )


def _matching_text_item_pairs(
    shard: Shard, matches: SuffixMatches, mask: np.ndarray
) -> np.ndarray:
    """Return the distinct pairs, packed as ``text << 32 | item``, for the suffix matches selected by ``mask``."""
    passage_texts = np.unique(
        lengths_to_run_ids(matches.n_places) << 32 | shard.text_of[matches.places]
    )
    n_texts = np.bincount(passage_texts >> 32)
    passage_items = np.unique(matches.passages[mask] << 32 | matches.items[mask])
    passages = passage_items >> 32
    items = passage_items & _LOW_32_MASK
    text_indices = (
        passage_texts[ranges(lengths_to_offsets(n_texts)[passages], n_texts[passages])]
        & _LOW_32_MASK
    )
    return np.unique(text_indices << 32 | items.repeat(n_texts[passages]))


def _build_document_report(
    rows: pa.RecordBatch, items: BenchmarkBlock, window_words: int
) -> pa.RecordBatch:
    shard = Shard(rows["text"])
    window_lengths = np.minimum(items.words.counts, window_words)
    window_ends, match_lengths, match_items = np.zeros(
        (3, len(shard.text_of)), np.int64
    )
    text_item_pairs = np.empty(0, np.int64)
    for matches in shard.search(items.words):
        first_items = matches.items[np.unique(matches.passages, return_index=True)[1]]
        match_lengths[matches.places] = matches.length
        match_items[matches.places] = first_items.repeat(matches.n_places)
        is_window = window_lengths[matches.items] == matches.length
        if is_window.any():
            starts = matches.places[
                np.isin(
                    lengths_to_run_ids(matches.n_places), matches.passages[is_window]
                )
            ]
            window_ends[starts] = starts + matches.length
            text_item_pairs = np.union1d(
                text_item_pairs, _matching_text_item_pairs(shard, matches, is_window)
            )

    positions = np.arange(len(shard.text_of))
    text_starts = shard.text_starts
    starts, ends = find_true_runs(np.maximum.accumulate(window_ends) > positions)
    base_offsets = text_starts[shard.text_of[starts]]
    spans = to_struct_array(
        start=(starts - base_offsets).astype(np.int32),
        end=(ends - base_offsets).astype(np.int32),
    )
    best_starts = (
        np.minimum.reduceat(-match_lengths << 32 | positions, text_starts[:-1])
        & _LOW_32_MASK
    )
    best_item_ids = items.ids.take(
        pa.array(match_items[best_starts], mask=match_lengths[best_starts] == 0)
    )
    item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(rows) + 1))
    return pa.record_batch(
        {
            **{name: rows[name] for name in KEY_COLUMNS},
            "n_words": shard.n_words,
            "hits": to_list_array(np.searchsorted(starts, text_starts), spans),
            "item_ids": to_list_array(
                item_offsets, items.ids.take(text_item_pairs & _LOW_32_MASK)
            ),
            "longest": to_struct_array(
                n_words=match_lengths[best_starts],
                start=best_starts - text_starts[:-1],
                item_id=best_item_ids,
            ),
        }
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Aggregate matches across all benchmark blocks into one row per document key."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def build_report(rows: pa.RecordBatch, items: BenchmarkBlock) -> pa.RecordBatch:
        return _build_document_report(rows, items, window_words)

    def merge_arrays(column: str) -> Column:
        return F.sort_array(F.array_compact(F.flatten(F.collect_set(column))))

    ddl = f"{KEY_DDL}, n_words long, hits {SPANS_DDL}, item_ids array<string>, longest {_LONGEST_MATCH_DDL}"
    sort_key = F.struct(
        -F.col("longest.n_words"),
        "longest.start",
        F.isnull("longest.item_id"),
        "longest.item_id",
    )
    grouped = _search_shards(docs, benchmark, block_bytes, build_report, ddl).groupBy(
        *KEY_COLUMNS, "n_words"
    )
    overlaps = grouped.agg(
        covered_length(merge_arrays("hits")).alias("n_hit"),
        F.array_distinct(merge_arrays("item_ids")).alias("item_ids"),
        F.min_by(
            F.when(F.col("longest.n_words") > 0, F.col("longest")), sort_key
        ).alias("longest_match"),
    )
    return overlaps.withColumn("contaminated", F.col("n_hit") > 0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``n_hit``, the number of words covered by matching windows; ``item_ids``, the sorted string ids of
    items with a matching window; ``contaminated``; and ``longest_match``, the ``n_words``, ``start`` and ``item_id`` of
    the longest word sequence shared with any item, even if shorter than a window. Ties are broken by earliest start,
    then lowest id. ``longest_match`` is null if no words are shared.
    """
    overlaps = stage_result(
        docs.sparkSession,
        lambda: _find_overlaps(docs, benchmark, window_words, block_bytes),
    )
    return join_by_document_key(docs, overlaps)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _find_overlaps(docs, benchmark, window_words, block_bytes)
            .filter("contaminated")
            .select(*KEY_COLUMNS)
        )

    return exclude_by_keys(
        docs, stage_result(docs.sparkSession, find_contaminated_keys)
    )


def _build_item_report(rows: pa.RecordBatch, items: BenchmarkBlock) -> pa.RecordBatch:
    rows = rows.sort_by([(name, "ascending") for name in KEY_COLUMNS])
    shard = Shard(rows["text"])
    lengths, packed_starts = np.zeros((2, len(items.ids)), np.int64)
    for matches in shard.search(items.words):
        earliest_starts = np.minimum.reduceat(
            matches.places, lengths_to_offsets(matches.n_places)[:-1]
        )[matches.passages]
        matched_items, first_indices = np.unique(matches.items, return_index=True)
        lengths[matched_items] = matches.length
        packed_starts[matched_items] = np.minimum.reduceat(
            earliest_starts << 32 | matches.item_starts, first_indices
        )
    text_indices = shard.text_of[packed_starts >> 32]
    positions = {
        "start": (packed_starts >> 32) - shard.text_starts[text_indices],
        "item_start": packed_starts & _LOW_32_MASK,
    }
    columns = {
        "item_id": items.ids,
        "n_words": lengths,
        **{name: rows[name].take(text_indices) for name in KEY_COLUMNS},
        **positions,
    }
    return pa.record_batch(columns).filter(lengths > 0)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Return the longest matching word sequence for each ``item_id`` that shares a word with the corpus.

    The match is ``n_words`` long, begins at ``item_start`` in the item, and first occurs in ``doc_id`` at ``start``.
    """
    ddl = f"item_id string, n_words long, {KEY_DDL}, start long, item_start long"
    sort_key = F.struct(
        -F.col("n_words"), *KEY_COLUMNS, "start", "item_start", "n_words"
    )
    grouped = _search_shards(
        docs, benchmark, block_bytes, _build_item_report, ddl
    ).groupBy("item_id")
    best_matches = grouped.agg(F.min(sort_key).alias("best"))
    doc_id = rank_to_id(F.col("best.rank")).alias("doc_id")
    return best_matches.select(
        "item_id", "best.n_words", "best.item_start", doc_id, "best.start"
    )
