"""Count SentencePiece BPE tokens without materializing them.

Texts are split into fixed-width chunks regardless of word boundaries. A transducer compiled from the vocabulary
processes all chunks of a batch at once, giving each chunk a map from its possible entry states to an exit state and a
token count. A parallel prefix scan composes the maps, so chunks need not be processed sequentially, however long the
text is (Mytkowicz et al. 2014). No shuffle is required.

The counts match SentencePiece's without BOS and EOS tokens: an empty text has zero tokens, and special token strings
are treated as ordinary text.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fevercast.llm.batches import (
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    cache_per_worker,
    ranges,
    make_sliced_udf,
)
from fevercast.llm.documents import sanitize_utf8
from fevercast.llm.transducer import END_OF_TEXT, START, CountingTransducer

SPACE_MARK = "▁"
CHUNK_WIDTH = 128
# To bound memory, a worker that has compiled more states than this resets its cache before the next batch.
MAX_STATES = 120_000


def load_merge_ranks(model_file: str | os.PathLike) -> dict[str, float]:
    """Load each non-special piece's merge rank. The model must use byte fallback and normalize only spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model_file))
    probe = " Aﬁ\t é  "
    expected = f" {probe}".replace(" ", SPACE_MARK)
    if model.normalize(probe) != expected or not model.is_byte(
        model.piece_to_id("<0x00>")
    ):
        raise ValueError(
            "The model must have byte fallback, a leading space and no other normalization"
        )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in normal_ids
    }


class StateMaps(NamedTuple):
    """State maps of consecutive chunks. Entries and exits are packed as ``chunk << 32 | state``; entries are sorted."""

    entries: np.ndarray
    exits: np.ndarray
    emitted: np.ndarray


def _expand_to_equal_chunks(entries: np.ndarray, content_ids: np.ndarray) -> np.ndarray:
    """Propagate each entry state to every chunk with identical content."""
    keys = np.unique(content_ids[entries >> 32] << 32 | entries & 0xFFFFFFFF)
    sizes = np.bincount(content_ids)
    chunk_ids = content_ids.argsort()[
        ranges(lengths_to_offsets(sizes)[keys >> 32], sizes[keys >> 32])
    ]
    return chunk_ids << 32 | (keys & 0xFFFFFFFF).repeat(sizes[keys >> 32])


def build_state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> StateMaps:
    """Build each chunk's state map over the start state and every possible exit state of the previous chunk.

    Runs from different states converge quickly, so nearly all chunks are read just twice. In periodic text they never
    converge, and a state would advance only one chunk per iteration. A state that is still new after two iterations is
    therefore propagated to all identical chunks, so the iteration count depends on the period, not the text length.
    """
    runs, visited = [], np.empty(0, np.int64)
    contents = to_binary_array(
        np.arange(len(chunks) + 1) * chunks.shape[1], chunks.ravel()
    )
    content_ids = contents.dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.arange(len(chunks)) << 32 | START
    while len(entries):
        states, emitted = transducer.run(entries & 0xFFFFFFFF, chunks[entries >> 32])
        exits = ((entries >> 32) + 1) << 32 | states
        runs.append((entries, exits, emitted))
        visited = np.concatenate([visited, entries])
        entries = np.setdiff1d(exits[exits >> 32 < len(chunks)], visited)
        if len(runs) > 1 and len(entries):
            entries = np.setdiff1d(
                _expand_to_equal_chunks(entries, content_ids), visited
            )
    order = np.argsort(visited)
    return StateMaps(*[np.concatenate(column)[order] for column in zip(*runs)])


def compute_token_offsets(maps: StateMaps, n_chunks: int) -> np.ndarray:
    """Compute the token count before each chunk, followed by the total, using a Blelloch scan.

    The up-sweep composes maps that span 2, 4, 8 and more chunks. The down-sweep applies them to the start state,
    doubling at each level the number of chunks whose actual entry state is known.
    """
    sentinel = len(maps.entries)
    levels = [
        (
            np.append(np.searchsorted(maps.entries, maps.exits), sentinel),
            np.append(maps.emitted, 0),
        )
    ]
    while 1 << len(levels) <= n_chunks:
        successors, emitted = levels[-1]
        levels.append((successors[successors], emitted + emitted[successors]))
    entries = np.zeros(1, np.int64)
    totals = np.zeros(1, np.int64)
    for successors, emitted in reversed(levels):
        totals = np.column_stack([totals, totals + emitted[entries]]).ravel()
        entries = np.column_stack([entries, successors[entries]]).ravel()
    return totals[: n_chunks + 1]


def count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], width: int = CHUNK_WIDTH
) -> np.ndarray:
    """Count the tokens in each text. Texts are padded with ``END_OF_TEXT`` so that no chunk spans two texts."""
    prefixed = [f" {text}" if text else "" for text in texts]
    lengths = np.array([len(text) for text in prefixed])
    padding = width - lengths % width
    stream = "".join(
        text + " " * count for text, count in zip(prefixed, padding.tolist())
    )
    symbols = transducer.symbol_of[to_code_points(stream.replace(" ", SPACE_MARK))]
    bounds = lengths_to_offsets(lengths + padding)
    symbols[ranges(bounds[:-1] + lengths, padding)] = END_OF_TEXT
    chunks = symbols.reshape(-1, width)
    return np.diff(
        compute_token_offsets(build_state_maps(transducer, chunks), len(chunks))[
            bounds // width
        ]
    )


def count_tokens(docs: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Add an ``n_tokens`` column. The model file is read on the driver, and its vocabulary is broadcast."""
    get_transducer = cache_per_worker(
        docs.sparkSession, CountingTransducer, load_merge_ranks(model_file)
    )

    def compute_token_counts(texts: pa.Array) -> pa.Array:
        transducer = get_transducer()
        if len(transducer.states) > MAX_STATES:
            transducer.forget()
        return pa.array(count_batch_tokens(transducer, texts.to_pylist()))

    return docs.withColumn(
        "n_tokens", make_sliced_udf(compute_token_counts, "long")(sanitize_utf8())
    )
