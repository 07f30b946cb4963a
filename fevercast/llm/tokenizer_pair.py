"""Apply a byte-level BPE tokenizer (A) and a SentencePiece model (B) to the same bytes, word by word.

A word runs from a space to the next space that follows a non-whitespace character. Neither tokenizer has a token that
crosses such a boundary, so a text's tokens are those of its words, and each distinct word is encoded only once.
"""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fevercast.llm.batches import (
    Words,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from fevercast.llm.intervals import ID_MASK

SPACE_MARK = "▁"
_WORDS_PER_CALL = 64
_PROBE_TEXT = "  Two  spaces,\tﬁve Ａ café\n "

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    flags = np.zeros((256, 256), bool)
    for whitespace in (
        chr(codepoint).encode()
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ):
        flags[
            whitespace[-2] if len(whitespace) > 1 else slice(None), whitespace[-1]
        ] = True
    return flags


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ~_IS_WHITESPACE_SUFFIX[data[positions - 2], data[positions - 1]]


def split_space_prefixed_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Prepend a space to each text and split it into words. Empty texts have no words; no word is a single space."""
    data, offsets = flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _follows_non_whitespace(data, spaces)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(boundaries, data).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(boundaries.searchsorted(offsets)),
    )


def read_tokenizers(
    byte_level_file: str | os.PathLike, sentencepiece_file: str | os.PathLike
) -> tuple[str, bytes]:
    """Load the :class:`TokenizerPair` arguments, rejecting tokenizers that alter text or cross word boundaries."""
    definition = Path(byte_level_file).read_text(encoding="utf-8")
    model = Path(sentencepiece_file).read_bytes()
    config = json.loads(definition)
    processor = SentencePieceProcessor(model_proto=model)
    pre_tokenizer = config["pre_tokenizer"] or {}
    vocabulary = config["model"]["vocab"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config["added_tokens"])
        or not all(
            chr(codepoint) in vocabulary
            for codepoint in [*_PRINTABLE_BYTES, *_CODEPOINT_TO_BYTE]
        )
    ):
        raise ValueError(
            "The first tokenizer must be plain byte-level BPE, without a normalizer or added words"
        )
    if any(
        SPACE_MARK in piece.lstrip(SPACE_MARK)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError("The SentencePiece model must not have pieces that span words")
    if (
        b"".join(
            _piece_to_bytes(processor, piece_id)
            for piece_id in processor.encode(_PROBE_TEXT)
        )
        != f" {_PROBE_TEXT}".encode()
    ):
        raise ValueError(
            "The SentencePiece model must add a leading space and otherwise keep texts as they are"
        )
    if max(len(vocabulary) + len(config["added_tokens"]), len(processor)) > ID_MASK:
        raise ValueError(f"A vocabulary may have at most {ID_MASK} ids")
    return definition, model


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:-1])
        if processor.is_byte(piece_id)
        else piece.replace(SPACE_MARK, " ").encode()
    )


class Tokens(NamedTuple):
    """Token ids per word, the byte length of each token, and whether each word's tokens decode back to it."""

    ids: pa.ListArray
    lengths: np.ndarray
    is_exact: np.ndarray

    def only(self, word_mask: np.ndarray) -> Tokens:
        """Return the same words, with empty token lists where ``word_mask`` is false."""
        counts = np.diff(self.ids.offsets.to_numpy())
        token_mask = word_mask.repeat(counts)
        return Tokens(
            to_list_array(
                lengths_to_offsets(counts * word_mask),
                self.ids.values.filter(token_mask),
            ),
            self.lengths[token_mask],
            word_mask,
        )


class _TokenBytesTable:
    """Lookup table from token id to bytes."""

    def __init__(self, entries: list[bytes]) -> None:
        self._bytes = pa.array(entries, pa.binary())
        self.lengths = pc.binary_length(self._bytes).to_numpy()

    def tokens(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> Tokens:
        decoded = pc.binary_join(to_list_array(offsets, self._bytes.take(ids)), b"")
        return Tokens(
            to_list_array(offsets, ids),
            self.lengths[ids],
            pc.equal(decoded, words).to_numpy(False),
        )


class TokenizerPair:
    """Both tokenizers, loaded in one worker. Special token strings are treated as ordinary text."""

    def __init__(self, byte_level_definition: str, sentencepiece_model: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(byte_level_definition)
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        entries = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        self._a_spellings = _TokenBytesTable(
            [
                entry.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
                for entry in entries
            ]
        )
        self._b_spellings = _TokenBytesTable(
            [_piece_to_bytes(self._b, piece_id) for piece_id in range(len(self._b))]
        )

    def _encode_a(self, words: pa.Array) -> Tokens:
        """Encode words in concatenated batches to reduce call overhead, then assign tokens to words by byte length."""
        data, offsets = flatten_bytes(words)
        is_batch_end = ~_follows_non_whitespace(data, offsets[1:]) | (
            np.arange(len(words))[::-1] % _WORDS_PER_CALL == 0
        )
        batches = [
            data[start:end].tobytes().decode()
            for start, end in pairwise([0, *offsets[1:][is_batch_end].tolist()])
        ]
        encoded = (
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return self._a_spellings.tokens(
            words,
            ids,
            lengths_to_offsets(self._a_spellings.lengths[ids]).searchsorted(offsets),
        )

    def _encode_b(self, words: pa.Array) -> Tokens:
        encoded = self._b.encode(
            [word[1:] for word in words.cast(pa.string()).to_pylist()], num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return self._b_spellings.tokens(
            words, ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        )

    def encode(self, words: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode words from :func:`split_space_prefixed_words` with both tokenizers.

        A word that fails to round-trip through either tokenizer gets an empty token list in both results.
        """
        a = self._encode_a(words)
        b = self._encode_b(words)
        return a.only(a.is_exact & b.is_exact), b.only(a.is_exact & b.is_exact)
