"""Test that byte-level BPE encoding matches tiktoken and decoding restores the bytes. All texts are synthetic."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fevercast.llm import byte_bpe
from fevercast.llm.merge_ranks import (
    SPLIT_PATTERN,
    build_merge_table,
    newer_characters,
    read_ranks,
    build_vocabulary_table,
)
from fevercast.llm.queries import (
    MULTILINGUAL_RANKS,
    byte_token_round_trip,
    resolve_tokenizer_path,
)
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def make_word_encoder(ranks):
    return byte_bpe.WordEncoder(build_vocabulary_table(ranks), build_merge_table(ranks))


def assert_matches_tiktoken(encoder, ranks, words):
    expected = list(
        map(make_tiktoken_encoding(ranks, r"(?s).+").encode_ordinary, words)
    )
    assert encoder.encode(pa.array(words, pa.binary())).to_pylist() == expected


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.mark.parametrize("name", [MULTILINGUAL_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    newer_unicode_text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in newer_characters().nonzero()[0][::500]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(600),
        newer_unicode_text,
        generate_text(0, 500_000),
    ]
    path = resolve_tokenizer_path(name)
    encode = make_tiktoken_encoding(read_ranks(path)).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path), path), expected
    )


def test_long_words_and_runs_match_tiktoken(ranks):
    rng = random.Random(0)
    words = [
        unit * length
        for unit in ("a", " ", "-", "ab", "the", "語")
        for length in (*range(45, 70), 4001)
    ]
    words += [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ab", "ACGT", "aeinst", ".-")
    ]
    words += ["x" + "." * 300_001, generate_text(1, 3000).replace(" ", "")]
    assert_matches_tiktoken(make_word_encoder(ranks), ranks, words)


def patch_and_record_window_sizes(monkeypatch, query_bytes, overlap_bytes):
    """Patch in smaller windows and return a list that records the size in bytes of each subsequent query."""
    sizes = []
    original_contract = byte_bpe.WordEncoder._contract

    def contract_spy(*args):
        token_starts = original_contract(*args)
        sizes.append(len(token_starts))
        return token_starts

    monkeypatch.setattr(byte_bpe, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(byte_bpe, "OVERLAP_BYTES", overlap_bytes)
    monkeypatch.setattr(byte_bpe.WordEncoder, "_contract", contract_spy)
    return sizes


def test_multi_window_words_match_tiktoken_with_bounded_query_size(ranks, monkeypatch):
    sizes = patch_and_record_window_sizes(monkeypatch, 401, 1)
    rng = random.Random(1)
    words = ["x" + unit * (3000 // len(unit)) for unit in ("a", "-", "ab", "the")] + [
        "語" * 1000
    ]
    words += [
        "".join(rng.choices(alphabet, k=2000)) for alphabet in ("ab", "ACGT", ".-")
    ]
    assert_matches_tiktoken(make_word_encoder(ranks), ranks, words)
    assert max(sizes) < 600


def test_window_extends_backward_when_suffix_changes_earlier_tokens(monkeypatch):
    """Each letter pair ranks before the pair to its left, so appending a letter shifts every token boundary."""
    sizes = patch_and_record_window_sizes(monkeypatch, 5, 1)
    word = "abcdefghijklmnopq"
    pairs = [
        word[start : start + 2].encode() for start in reversed(range(len(word) - 1))
    ]
    ranks = {
        piece: rank
        for rank, piece in enumerate([bytes([byte]) for byte in range(256)] + pairs)
    }
    assert_matches_tiktoken(make_word_encoder(ranks), ranks, [word, word[:-1]])
    assert max(sizes) > 10


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", max_size=120)),
)
def test_arbitrary_rank_order_matches_tiktoken(tokens, words):
    """A generated token may rank before the two tokens that form it, or be unreachable by any merge."""
    pieces = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    assert_matches_tiktoken(
        make_word_encoder(ranks), ranks, [*words, *tokens, "".join(tokens) * 9]
    )


def test_custom_split_pattern_matches_tiktoken(spark, ranks):
    pattern = r"\p{L}+|\p{N}{1,3}|[^\p{L}\p{N}]"
    texts = generate_fuzz_texts(50)
    encoded_df = byte_bpe.encode(
        documents(spark, texts), resolve_tokenizer_path(MULTILINGUAL_RANKS), pattern
    )
    assert_rows_equal(
        encoded_df,
        enumerate(map(make_tiktoken_encoding(ranks, pattern).encode_ordinary, texts)),
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"caf\xe9!").cast("string").alias("text")
    )
    encoded_df = byte_bpe.encode(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    assert_rows_equal(
        encoded_df, [(0, make_tiktoken_encoding(ranks).encode_ordinary("caf�!"))]
    )


def test_decoding_skips_unknown_ids_and_keeps_partial_characters(spark, ranks):
    rows = [([ranks[b"\xe8"], 99_999, None, ranks[b" the"]],), (None,), ([],), ([-1],)]
    decoded_df = byte_bpe.decode(
        create_local_df(spark, rows, "token_ids array<int>"),
        resolve_tokenizer_path(MULTILINGUAL_RANKS),
    )
    assert_rows_equal(
        decoded_df.select("decoded"), [(b"\xe8 the",), (b"",), (b"",), (b"",)]
    )


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256"):
        read_ranks(tmp_path / "few.tiktoken")


def test_round_trip_digests_match_for_full_table(spark, realistic_dir, ranks):
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for row in read_stored_rows(realistic_dir, "documents"):
        ids = encode(row["text"] or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(content).hexdigest() for content in contents],
            )
        )
    assert_rows_equal(byte_token_round_trip(spark, realistic_dir), expected)
