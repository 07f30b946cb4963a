"""Align two tokenizations of a corpus to transfer labels, logits or embeddings between vocabularies.

A is a byte-level BPE tokenizer whose input is prefixed with a space, and B is a SentencePiece model, which adds that
space itself. Their token byte ranges are coalesced into **groups**, which end at shared token boundaries. Every
combination of an A token and a B token in a group is a **link**. The **count** of an id pair is its document frequency:
the number of rows in which it is linked.

Texts are processed in blocks of a few megabytes. Each block's distinct words are aligned once and staged, along with
its texts as sequences of word ids. A block emits each of its pairs once and retrieves the corpus-wide counts through a
join, so only the tokenizers are broadcast and a frequent pair costs one row per block.

A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenization fails to round-trip, as with
U+2581, which SentencePiece treats as a space. Every row counts as a document here, including duplicates, and document
ids are ignored. All pairs tied for the highest count are marked as best. Very long texts are aligned in full, using
memory proportional to their length.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fevercast.llm.batches import (
    BATCH_BYTES,
    iter_bounded_slices,
    distinct_per_run,
    gather_lists,
    configure_batch_size,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    cache_per_worker,
    lookup_indices,
    to_struct_array,
)
from fevercast.llm.documents import null_to_empty
from fevercast.llm.intervals import (
    ID_BITS,
    ID_MASK,
    link_tokens_within_groups,
    assign_token_groups,
)
from fevercast.llm.staging import stage
from fevercast.llm.tokenizer_pair import (
    TokenizerPair,
    read_tokenizers,
    split_space_prefixed_words,
)

WORD_SLICE_BYTES = 256 << 10
TOKEN_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_PACKED_COLUMNS = ("texts", *TOKEN_COLUMNS)
_WORD_SCHEMA = pa.schema(
    {**dict.fromkeys(TOKEN_COLUMNS, pa.list_(pa.int32())), "is_exact": pa.bool_()}
)


class Alignment(NamedTuple):
    """The result of :func:`align_tokens`.

    In ``documents``, ``text`` is replaced by ``a_ids`` and ``b_ids``, plus ``a_sizes`` and ``b_sizes``, which hold each
    side's token count per group. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the numbers of tokens, groups and
    links. ``n_best`` counts the links whose pair is marked as best, and ``count_sum`` sums the counts of all links.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``. ``is_best`` marks the highest ``count`` for each ``a_id``.
    """

    documents: DataFrame
    pairs: DataFrame


def _align_words(tokenizers: TokenizerPair, words: pa.Array) -> pa.RecordBatch:
    """Compute the tokens and groups of each word. Both sides split at word boundaries, so groups never span words."""
    a, b = tokenizers.encode(words)
    a_groups, b_groups = assign_token_groups(a.lengths, b.lengths)
    a_sizes = np.bincount(a_groups).astype(np.int32)
    b_sizes = np.bincount(b_groups).astype(np.int32)
    group_offsets = np.append(a_groups, len(a_sizes))[a.ids.offsets.to_numpy()]
    sizes = [
        to_list_array(group_offsets, a_sizes),
        to_list_array(group_offsets, b_sizes),
    ]
    return pa.record_batch([a.ids, b.ids, *sizes, a.is_exact], schema=_WORD_SCHEMA)


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def _pack_lists(lists: pa.ListArray) -> bytes:
    """Serialize numeric lists as compressed Parquet, which takes less than half the space of Spark's shuffle format."""
    sink = pa.BufferOutputStream()
    write_options = {"use_dictionary": False, "use_byte_stream_split": True}
    pq.write_table(
        pa.table({"lists": lists}), sink, compression="zstd", **write_options
    )
    return sink.getvalue().to_pybytes()


def _unpack_lists(packed: pa.Scalar) -> pa.ListArray:
    return (
        pq.ParquetFile(packed.as_buffer())
        .read(use_threads=False)["lists"]
        .combine_chunks()
    )


class _AlignedBlock:
    """A block of ``texts`` encoded as lists of word ids, with the :data:`TOKEN_COLUMNS` of each distinct word."""

    def __init__(self, lists: Mapping[str, pa.ListArray]) -> None:
        self.lists = lists
        self._sequence = lists["texts"].flatten().to_numpy()
        self._n_words = list_lengths(lists["texts"])
        a_ids, b_ids, a_sizes, b_sizes = (
            lists[name].flatten().to_numpy() for name in TOKEN_COLUMNS
        )
        links = link_tokens_within_groups(
            lengths_to_run_ids(a_sizes), a_ids, lengths_to_run_ids(b_sizes), b_ids
        )
        encoded = pa.array(links.pairs).dictionary_encode()
        self.pairs = encoded.dictionary
        self._weights = links.weights
        self._links = to_list_array(
            links.groups.searchsorted(
                lengths_to_offsets(list_lengths(lists["a_sizes"]))
            ),
            encoded.indices,
        )

    @classmethod
    def of(cls, tokenizers: TokenizerPair, texts: pa.Array) -> _AlignedBlock:
        words = split_space_prefixed_words(texts)
        aligned = [
            _align_words(tokenizers, chunk)
            for chunk in iter_bounded_slices(words.vocabulary, WORD_SLICE_BYTES)
        ]
        table = pa.Table.from_batches(aligned, _WORD_SCHEMA)
        is_exact = (
            _segment_sums(~table["is_exact"].to_numpy()[words.ids], words.counts) == 0
        )
        word_ids = to_list_array(
            lengths_to_offsets(words.counts * is_exact),
            words.ids[is_exact.repeat(words.counts)],
        )
        return cls(
            {
                "texts": word_ids,
                **{name: table[name].combine_chunks() for name in TOKEN_COLUMNS},
            }
        )

    def pair_counts(self) -> np.ndarray:
        """Return the document frequency of each of the ``pairs`` within this block."""
        word_ids, n_words = distinct_per_run(self._sequence, self._n_words)
        links = gather_lists(self._links, word_ids, lengths_to_offsets(n_words))
        pair_indices, _ = distinct_per_run(
            links.flatten().to_numpy(), list_lengths(links)
        )
        return np.bincount(pair_indices, minlength=len(self.pairs))

    def tokens(self) -> dict[str, pa.ListArray]:
        """Return the :data:`TOKEN_COLUMNS` for each text."""
        return {
            name: gather_lists(
                self.lists[name], self._sequence, lengths_to_offsets(self._n_words)
            )
            for name in TOKEN_COLUMNS
        }

    def written_groups(self) -> pa.Array:
        """Format each text's groups as a string such as ``1,2|7;3|8,9``."""
        ids = {
            side: self.lists[f"{side}_ids"].flatten().cast(pa.string()) for side in "ab"
        }
        sizes = {
            side: self.lists[f"{side}_sizes"].flatten().to_numpy() for side in "ab"
        }
        sides = [
            pc.binary_join(
                to_list_array(lengths_to_offsets(sizes[side]), ids[side]), ","
            )
            for side in "ab"
        ]
        groups = pc.binary_join_element_wise(*sides, "|")
        words = pc.binary_join(
            to_list_array(
                lengths_to_offsets(list_lengths(self.lists["a_sizes"])), groups
            ),
            ";",
        )
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets(self._n_words), words.take(self._sequence)
            ),
            ";",
        )

    def totals(self, is_best: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the :data:`TOTAL_COLUMNS` for each text from the corpus-wide statistics of ``pairs``."""
        pairs = self._links.values.to_numpy()
        n_links = list_lengths(self._links)
        per_word = [
            list_lengths(self.lists[name]) for name in ("a_ids", "b_ids", "a_sizes")
        ]
        per_word += [
            _segment_sums(self._weights * factor, n_links)
            for factor in (1, is_best[pairs], counts[pairs])
        ]
        return {
            name: _segment_sums(values[self._sequence], self._n_words)
            for name, values in zip(TOTAL_COLUMNS, per_word)
        }


def _align_blocks(
    df: DataFrame, get_tokenizers: Callable[[], TokenizerPair]
) -> DataFrame:
    """Return one row per ``block`` with its packed lists, pair counts (``held``) and passthrough columns (``others``)."""

    def align_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        block = _AlignedBlock.of(get_tokenizers(), batch["text"])
        counts = block.pair_counts()
        nested = {
            "held": to_struct_array(pair=block.pairs, count=counts).filter(counts > 0),
            "others": batch["others"],
        }
        return pa.record_batch(
            {
                "block": [block_id],
                **{name: [_pack_lists(block.lists[name])] for name in _PACKED_COLUMNS},
                **{
                    name: to_list_array([0, len(values)], values)
                    for name, values in nested.items()
                },
            }
        )

    def align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for batch in batches
            for chunk in iter_bounded_slices(batch, 2 * BATCH_BYTES)
        )
        yield from map(
            align_block, count(TaskContext.get().partitionId() << 32), slices
        )

    columns = [
        "block long",
        *[f"{name} binary" for name in _PACKED_COLUMNS],
        "held array<struct<pair: long, count: long>>",
    ]
    schema = StructType.fromDDL(", ".join(columns)).add(
        "others", ArrayType(df.schema["others"].dataType)
    )
    return df.mapInArrow(align_blocks, schema)


def align_tokens(
    docs: DataFrame,
    byte_level_file: str | os.PathLike,
    sentencepiece_file: str | os.PathLike,
    as_text: bool = False,
) -> Alignment:
    """Align each text's tokens from a ``tokenizers`` file and a SentencePiece model, and count the linked id pairs.

    If ``as_text`` is set, the four array columns are replaced by a single ``groups`` string such as ``1,2|7;3|8,9``.
    """

    def expand_block(block_table: pa.Table, pair_stats: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        block = _AlignedBlock(
            {name: _unpack_lists(block_table[name][0]) for name in _PACKED_COLUMNS}
        )
        indices = lookup_indices(block.pairs, pair_stats["pair"].combine_chunks())
        totals = block.totals(
            *[
                np.append(pair_stats[name].to_numpy(), 0)[indices]
                for name in ("is_best", "count")
            ]
        )
        tokens = {"groups": block.written_groups()} if as_text else block.tokens()
        return pa.table({**tokens, **totals, "others": block_table["others"][0].values})

    output_fields = (
        {"groups": "string"} if as_text else dict.fromkeys(TOKEN_COLUMNS, "array<int>")
    )
    output_fields |= dict.fromkeys(TOTAL_COLUMNS, "long")
    configure_batch_size(docs.sparkSession)
    get_tokenizers = cache_per_worker(
        docs.sparkSession,
        TokenizerPair,
        *read_tokenizers(byte_level_file, sentencepiece_file),
    )
    text = (
        F.coalesce(F.try_validate_utf8(null_to_empty()), F.lit(""))
        .cast("binary")
        .alias("text")
    )
    input_df = docs.select(
        F.struct("*").dropFields("text", *output_fields).alias("others"), text
    )
    blocks = stage(_align_blocks(input_df, get_tokenizers))
    block_pairs = blocks.select(F.col("block").alias("holder"), F.inline("held"))

    a_id = F.shiftright("pair", ID_BITS).cast("int")
    b_id = F.col("pair").bitwiseAND(ID_MASK).cast("int")
    counts = block_pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    # Each window partition is bounded by the size of B's vocabulary.
    pairs = stage(
        counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy(a_id))
        )
    )

    stats_by_block = (
        block_pairs.drop("count").join(pairs.hint("merge"), "pair").groupBy("holder")
    )
    schema = StructType.fromDDL(", ".join(map(" ".join, output_fields.items())))
    schema.add("others", blocks.schema["others"].dataType.elementType)
    aligned_docs = (
        blocks.drop("held")
        .groupBy("block")
        .cogroup(stats_by_block)
        .applyInArrow(expand_block, schema)
    )
    unpacked_pairs = pairs.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "count", "is_best"
    )
    return Alignment(aligned_docs.select("others.*", *output_fields), unpacked_pairs)
