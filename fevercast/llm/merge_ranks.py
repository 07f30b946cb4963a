"""Build byte-level BPE lookup tables from a ``.tiktoken`` rank file, and pre-tokenize texts into words."""

from __future__ import annotations

import base64
import math
import os
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from fevercast.llm.batches import to_code_points

# The published split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK = (1 << 22) - 1
MAX_TOKEN_BYTES = (1 << 10) - 1
_UNASSIGNED_CODE_POINT = np.uint32(0x10FFFF)


def read_ranks(rank_file: str | os.PathLike) -> dict[bytes, int]:
    """Read each token's rank, which is also its id. Raise ``ValueError`` if the file can't encode every byte."""
    lines = [
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)) or len(
        set(ranks.values())
    ) < len(ranks):
        raise ValueError(
            "A rank file must hold all 256 single bytes, and no rank twice"
        )
    if not all(
        0 <= rank <= MAX_RANK and len(token) <= MAX_TOKEN_BYTES
        for token, rank in ranks.items()
    ):
        raise ValueError(
            f"Ranks must lie between 0 and {MAX_RANK}, and tokens have at most {MAX_TOKEN_BYTES} bytes"
        )
    return ranks


def _find_final_merge_pair(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """Apply BPE merges to a token's bytes and return the final two parts, or None if merging stops earlier."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, math.inf), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return one merge rule per reachable token: the input pair ``id`` and ``next_id``, and its rank as ``merged``.

    A token's bytes merge in the same order inside any word as in isolation, so no other pair can produce it.
    """
    merges = [
        (_find_final_merge_pair(token, ranks), rank)
        for token, rank in ranks.items()
        if len(token) > 1
    ]
    rows = np.array(
        [(ranks[pair[0]], ranks[pair[1]], rank) for pair, rank in merges if pair],
        np.int32,
    )
    return pa.table(dict(zip(("id", "next_id", "merged"), rows.reshape(-1, 3).T)))


def build_vocabulary_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return a table mapping each token ``id`` to its bytes in ``piece``."""
    return pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "piece": pa.array(list(ranks), pa.binary()),
        }
    )


@cache
def newer_characters() -> np.ndarray:
    """Return a mask of code points that are letters or numbers in ``regex`` but unassigned in tiktoken's Unicode data."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=single_bytes, special_tokens={}
    )
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[to_code_points(bytes(encoding.encode_ordinary(alphanumerics)).decode())] = True
    return mask


def split_words(
    text: str, pattern: regex.Pattern, unassigned_mask: np.ndarray
) -> list[str]:
    """Return the matches of a split pattern, treating code points flagged by :func:`newer_characters` as unassigned."""
    if (
        text.isascii()
        or not (
            is_unassigned := unassigned_mask.take(code_points := to_code_points(text))
        ).any()
    ):
        return pattern.findall(text, concurrent=False)
    masked = (
        np.where(is_unassigned, _UNASSIGNED_CODE_POINT, code_points)
        .tobytes()
        .decode("utf-32-le")
    )
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]
