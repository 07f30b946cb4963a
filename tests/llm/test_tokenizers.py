"""Test that token counting, encoding and decoding exactly match the reference tokenizer libraries."""

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fevercast.llm import bpe, token_counts
from fevercast.llm.queries import (
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from fevercast.llm.token_counts import (
    count_batch_tokens,
    count_tokens,
    load_merge_ranks,
)
from fevercast.llm.transducer import CountingTransducer
from fevercast.operators.frames import create_local_df
from tests import support
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
)
from tests.support import assert_rows_equal

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(0, 60_000),
    *generate_fuzz_texts(600),
]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(
        load_merge_ranks(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.integers(1, 9),
)
def test_token_counts_match_sentencepiece_for_any_chunk_width(
    pieces, transducer, texts, width
):
    assert count_batch_tokens(transducer, texts, width).tolist() == list(
        map(len, pieces.encode(texts, num_threads=1))
    )


def test_token_counts_match_sentencepiece_for_concatenated_pieces(pieces, transducer):
    rng = random.Random(0)
    texts = [
        pieces.decode(rng.choices(range(300, len(pieces)), k=6)).replace(" ", "")
        for _ in range(1500)
    ]
    assert count_batch_tokens(transducer, texts, 16).tolist() == list(
        map(len, pieces.encode(texts, num_threads=1))
    )


@pytest.mark.parametrize("unit", ["-", " ", "=", "ab", "=-="])
def test_transducer_calls_stay_bounded_as_periodic_text_grows(
    pieces, transducer, monkeypatch, unit
):
    original_run, call_counts = transducer.run, []
    monkeypatch.setattr(
        transducer,
        "run",
        lambda *args: call_counts.append(call_counts.pop() + 1) or original_run(*args),
    )
    for length in (50_000, 5_000_000):
        text = "word" + unit * (length // len(unit))
        call_counts.append(0)
        assert count_batch_tokens(transducer, [text]).tolist() == [
            len(pieces.encode(text))
        ]
    assert call_counts[1] <= call_counts[0] + 1 < 30


@pytest.mark.parametrize("max_states", [0, token_counts.MAX_STATES])
def test_token_counts_match_sentencepiece_for_edge_cases_and_long_texts(
    spark, pieces, monkeypatch, max_states
):
    monkeypatch.setattr(token_counts, "MAX_STATES", max_states)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = (
            count_tokens(
                documents(spark, TEXTS), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
            )
            .drop("text")
            .toArrow()
        )
    assert_rows_equal(
        actual, [(n, len(pieces.encode(text or ""))) for n, text in enumerate(TEXTS)]
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 200, bpe.MAX_BROADCAST_WORDS])
def test_round_trip_is_independent_of_broadcast_limit(
    spark, library, max_broadcast_words
):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (4, "shares an id"), (None, TEXTS[5])]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}
    ):
        actual = bpe.decode(
            bpe.encode(documents(spark, rows), path, max_broadcast_words), path
        ).toArrow()
    encoded = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, ids, library.decode(ids, skip_special_tokens=False))
            for doc_id, ids in encoded
        ],
    )


def test_encodes_frequent_word_too_long_to_broadcast(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "MIN_SALTED_COUNT", 100)
    long_word = "=-" * bpe.MAX_BROADCAST_WORD_BYTES
    texts = [
        f"{long_word} {i} {generate_text(i, 5)} {long_word}{i}\n{long_word}"
        for i in range(300)
    ]
    encoded = bpe.encode(
        documents(spark, texts), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert_rows_equal(
        encoded,
        [
            (n, library.encode(text, add_special_tokens=False).ids)
            for n, text in enumerate(texts)
        ],
    )


def test_salting_spreads_skewed_word_across_join_keys(spark):
    n_frequent = bpe.MIN_SALTED_COUNT
    word = F.when(F.col("id") % 3 == 0, "frequent").otherwise(
        (F.col("id") % 3000).cast("string")
    )
    occurrences = spark.range(3 * n_frequent).select(
        F.col("id").alias("position"), word.alias("word")
    )
    occurrences = occurrences.withColumns({"rank": F.lit(0), "variant": F.lit(0)})
    salted_df, lookup_df = bpe.salt_frequent_words(
        occurrences, occurrences.groupBy("word").count().withColumn("ids", F.lit([1]))
    )
    key_counts = salted_df.join(lookup_df, "word").groupBy("word").count()
    n_joined, max_rows_per_key = key_counts.select(
        F.sum("count"), F.max("count")
    ).first()
    assert n_joined == 3 * n_frequent and max_rows_per_key < n_frequent / 100


def test_decoding_skips_unknown_ids(spark, library):
    df = create_local_df(
        spark,
        [([320, 99_999, None, 49_407],), (None,), ([],), ([-1],)],
        "token_ids array<int>",
    )
    decoded = bpe.decode(df, resolve_tokenizer_path(WORD_TOKENIZER)).select("decoded")
    assert_rows_equal(
        decoded,
        [
            (library.decode([320, 49_407], skip_special_tokens=False),),
            ("",),
            ("",),
            ("",),
        ],
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        bpe.load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
