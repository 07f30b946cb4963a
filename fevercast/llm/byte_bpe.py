"""Byte-level BPE tokenization using merge ranks, run as DuckDB queries within each partition.

Texts are split into words, and each byte of a slice's distinct words becomes a token row. A recursive query joins the
rows to the merge table and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins
token ids to their pieces and concatenates them in order. There is no shuffle, so frequent words cause no skew.

Token ids match tiktoken's ``encode_ordinary``: special token strings are treated as ordinary text. Invalid UTF-8 is
replaced with U+FFFD. Long texts are encoded whole, using memory proportional to their length. A very long word, such as
a repeated character, takes one iteration per distinct merge rather than per byte, and its rows are passed to DuckDB in
overlapping windows of bounded size.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import count

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.llm import byte_bpe_sql
from fevercast.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    gather_lists,
    configure_batch_size,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    cache_per_worker,
    lookup_indices,
    ranges,
    make_sliced_udf,
)
from fevercast.llm.documents import sanitize_utf8, with_struct_fields
from fevercast.llm.merge_ranks import (
    SPLIT_PATTERN,
    build_merge_table,
    newer_characters,
    read_ranks,
    split_words,
    build_vocabulary_table,
)

QUERY_BYTES = 768 << 10
LONG_WORD_BYTES = 48
OVERLAP_BYTES = 1024
_NO_TOKEN = -1


def _connect() -> duckdb.DuckDBPyConnection:
    """Open a single-threaded, in-memory DuckDB connection with disk spilling disabled.

    Register inputs as NumPy columns, since scanning an Arrow table would make DuckDB wait on additional threads.
    """
    return duckdb.connect(
        config={"threads": 1, "async_threads": 0, "temp_directory": ""}
    )


class WordEncoder:
    """Encodes words by applying BPE merges to their token rows."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table) -> None:
        self._database = _connect()
        self._database.register(
            "given", {name: merges[name].to_numpy() for name in merges.column_names}
        )
        self._database.execute("CREATE TABLE merges AS FROM given")
        self._pieces = vocabulary["piece"].combine_chunks()
        self._ids = vocabulary["id"].to_numpy()
        self._byte_ids = self._ids[
            lookup_indices(pa.array(bytes([byte]) for byte in range(256)), self._pieces)
        ]

        data, offsets = flatten_bytes(self._pieces)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._can_adjoin = np.zeros((256, 256), bool)
        self._can_adjoin[data[inner_positions - 1], data[inner_positions]] = True

        *pair_ids, merged_ids = (column.to_numpy() for column in merges.columns)
        is_monotonic = all(
            ((ids < merged_ids) | np.isin(ids, self._byte_ids)).all()
            for ids in pair_ids
        )
        self._long_query = (
            byte_bpe_sql.MERGE_ALL_PAIR_OCCURRENCES
            if is_monotonic
            else byte_bpe_sql.MERGE_LEFTMOST_PAIR
        )

    def _contract(self, words: pa.Array, query: str) -> np.ndarray:
        """Run the merge query and return the id of the token starting at each byte, or ``_NO_TOKEN``."""
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = _NO_TOKEN
        positions = {
            "word": lengths_to_run_ids(np.diff(offsets)).astype(np.int32),
            "start": np.arange(len(data), dtype=np.int32),
        }
        self._database.register(
            "byte_rows", {**positions, "id": ids, "next_id": next_ids}
        )
        tokens = self._database.execute(query).fetchnumpy()
        ids_by_offset = np.full(len(data), _NO_TOKEN, np.int32)
        ids_by_offset[tokens["start"]] = tokens["id"]
        return ids_by_offset

    def _contract_in_windows(self, words: pa.Array, query: str) -> np.ndarray:
        """Like :meth:`_contract`, but process a word too long for one query in overlapping windows.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes. Each
        window therefore starts at a token near the end of the previous one and is accepted if it reproduces that
        token. Otherwise it is retried with a larger overlap.
        """
        if len(words) > 1:
            return self._contract(words, query)
        data, _ = flatten_bytes(words)
        ids_by_offset = np.full(len(data), _NO_TOKEN, np.int32)
        n_encoded = 0
        overlap = OVERLAP_BYTES
        while n_encoded < len(data):
            start = max(n_encoded - overlap, 0)
            end = min(n_encoded + QUERY_BYTES, len(data))
            while start and ids_by_offset[start] == _NO_TOKEN:
                start -= 1
            window_ids = self._contract(
                to_binary_array(np.array([0, end - start]), data[start:end]), query
            )
            if start and window_ids[0] != ids_by_offset[start]:
                overlap *= 2
            else:
                ids_by_offset[start:end], n_encoded, overlap = (
                    window_ids,
                    end,
                    OVERLAP_BYTES,
                )
        return ids_by_offset

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. As in tiktoken, an in-vocabulary word maps directly to its token.

        Other words are first split between bytes that are never adjacent in any token, since no merge can span them.
        """
        data, offsets = flatten_bytes(words)
        vocab_indices = lookup_indices(words, self._pieces)
        word_lengths = np.diff(offsets)
        is_token = (vocab_indices >= 0) & (word_lengths > 0)
        ids_by_offset = np.full(len(data), _NO_TOKEN, np.int32)
        ids_by_offset[offsets[:-1][is_token]] = self._ids[vocab_indices[is_token]]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_adjoin[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(boundaries, data)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        needs_merging = ~is_token.repeat(word_lengths)[starts]
        is_long = lengths > LONG_WORD_BYTES
        for mask, query in [
            (~is_long, byte_bpe_sql.MERGE_LEFTMOST_PAIR),
            (is_long, self._long_query),
        ]:
            mask = mask & needs_merging
            slices = iter_bounded_slices(segments.filter(mask), QUERY_BYTES)
            if encoded := [self._contract_in_windows(chunk, query) for chunk in slices]:
                ids_by_offset[ranges(starts[mask], lengths[mask])] = np.concatenate(
                    encoded
                )

        token_starts = np.flatnonzero(ids_by_offset != _NO_TOKEN)
        return to_list_array(
            token_starts.searchsorted(offsets), ids_by_offset[token_starts]
        )


class PieceDecoder:
    """Decodes lists of token ids by concatenating their pieces in order."""

    def __init__(self, vocabulary: pa.Table) -> None:
        self._database = _connect()
        hex_pieces = np.array(
            [piece.hex() for piece in vocabulary["piece"].to_pylist()], object
        )
        self._database.register(
            "given", {"id": vocabulary["id"].to_numpy(), "digits": hex_pieces}
        )
        self._database.execute("CREATE TABLE pieces AS FROM given")

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        positions = {
            "row_no": lengths_to_run_ids(list_lengths(lists)),
            "position": np.arange(len(ids), dtype=np.int32),
        }
        self._database.register("id_rows", {**positions, "id": ids})
        texts = dict(
            self._database.execute(byte_bpe_sql.CONCAT_PIECES_IN_ORDER).fetchall()
        )
        return pa.array(
            [texts.get(row_no, b"") for row_no in range(len(lists))], pa.binary()
        )


def encode(
    docs: DataFrame, rank_file: str | os.PathLike, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, encoding each match of ``split_pattern`` independently."""
    spark = docs.sparkSession
    ranks = read_ranks(rank_file)
    pattern = regex.compile(split_pattern)
    if pattern.groups:
        raise ValueError("The split pattern must not have capturing groups")
    configure_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, WordEncoder, build_vocabulary_table(ranks), build_merge_table(ranks)
    )
    newer_chars_broadcast = spark.sparkContext.broadcast(newer_characters())

    def encode_batch(texts: pa.Array) -> pa.Array:
        word_to_index = defaultdict(count().__next__)
        words_per_text = (
            split_words(text, pattern, newer_chars_broadcast.value)
            for text in texts.to_pylist()
        )
        word_indices = [
            np.fromiter(map(word_to_index.__getitem__, words), np.int32, len(words))
            for words in words_per_text
        ]
        ids = get_encoder().encode(pa.array(list(word_to_index), pa.binary()))
        return gather_lists(
            ids,
            np.concatenate(word_indices),
            lengths_to_offsets(np.array([len(indices) for indices in word_indices])),
        )

    ids = make_sliced_udf(encode_batch, "array<int>", 2 * BATCH_BYTES)(sanitize_utf8())
    return with_struct_fields(docs, F.struct(ids.alias("token_ids"))).drop("text")


def decode(df: DataFrame, rank_file: str | os.PathLike) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is valid UTF-8 if the ids encode a complete text.

    Null and out-of-vocabulary ids are skipped. A null list decodes to empty bytes.
    """
    configure_batch_size(df.sparkSession)
    get_decoder = cache_per_worker(
        df.sparkSession, PieceDecoder, build_vocabulary_table(read_ranks(rank_file))
    )

    def decode_batch(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_decoder().decode(chunk)
                for chunk in iter_bounded_slices(lists, QUERY_BYTES)
            ]
        )

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))
