"""Test suffix arrays and substring deduplication against brute-force implementations."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fevercast.llm import substring_dedup
from fevercast.llm.substring_dedup import remove_repeated_substrings
from fevercast.llm.suffix_arrays import permuted_lcp, build_suffix_array
from fevercast.llm.suffix_search import build_suffix_array_by_doubling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal


def assert_sorted_suffixes(data):
    text = data + b"\0"
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    suffixes = build_suffix_array(symbols)
    assert (
        suffixes.tolist()
        == build_suffix_array_by_doubling(symbols).tolist()
        == expected
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert permuted_lcp(symbols, suffixes)[suffixes].tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(st.text("abc"), st.integers(1, 12))
def test_suffix_arrays_of_short_and_periodic_texts(text, repeats):
    assert_sorted_suffixes(text.encode() * repeats)


@pytest.mark.parametrize(
    "text",
    [generate_text(0, 1500), generate_text(1, 60) * 5, "a" * 900 + "b" + "a" * 500],
    ids=len,
)
def test_suffix_arrays_of_longer_texts(text):
    assert_sorted_suffixes(text.encode())


def brute_force_dedup(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), len(removed), sum(
            offset - 1 not in removed for offset in removed
        ), kept_bytes


def make_corpus():
    passage = generate_text(1, 60)
    numeric_text = "".join(f"{i}," for i in range(200))
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        numeric_text,
        f"<{numeric_text[10:109]}>",
        f"<{numeric_text[200:300]}>",
        numeric_text[400:450],
        numeric_text[450:520],
        "é" + numeric_text[:150] + "é",
        "©" + numeric_text[:150] + "è",
        *[
            f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed - 500, 9)}"
            for seed in range(100, 160)
        ],
        *[replace_random_words(generate_text(2, 300), seed, 6) for seed in range(8)],
        *[
            "".join(rng.choices(["ab", "a", "\0"], [30, 1, 1], k=200))
            for _ in range(10)
        ],
        generate_text(3, 20_000) + generate_text(3, 900),
    ]


@pytest.mark.parametrize("window, crowd", [(100, 1024), (100, 3), (7, 20)])
def test_removed_bytes_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, window, crowd
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    deduplicated_df = remove_repeated_substrings(
        documents(spark, make_corpus()), window, crowd
    )
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    assert_rows_equal(
        deduplicated_df.select(*columns), list(brute_force_dedup(make_corpus(), window))
    )


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [(2, "abcdé"), (2, "abcdé"), (None, "abcdé"), (5, "abcdè!"), (6, None)]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), min_bytes=4
    ).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df,
        [(2, "abcdé"), (2, "abcdé"), (None, ""), (5, "\ufffd!"), (6, None)],
    )
