"""Test the corpus pipeline end to end and stage by stage, using synthetic documents and benchmark data."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fevercast.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FOOTER = "\nAbout us\nContact\nAll rights reserved"
QUESTION = generate_text(999, 20)


def test_pipeline_removes_dirty_data_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(400)} | {
        400: generate_text(400, 150) + FOOTER
    }
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", "### ")
        for doc_id in range(500, 520)
    }
    dirty = {
        600: "too short",
        601: None,
        602: generate_text(602, 150) + FOOTER,
        603: clean[7],
        604: replace_random_words(clean[8], 0, 1),
        605: f"{generate_text(605, 100)} {QUESTION}",
    }
    docs = documents(spark, (clean | low_quality | dirty).items())
    tables = {
        "documents": docs.withColumns(
            {"lang": F.lit("en"), "n_chars": F.length("text")}
        ),
        "labels": make_labels_df(
            spark,
            "quality",
            [(n, 1) for n in range(350)] + [(n, 0) for n in range(500, 510)],
        ),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in (clean | {602: generate_text(602, 150)}).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, "en", len(text), ids, tokenizer.decode(ids), len(ids)))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "name, n_kept", list(zip(dict(corpus_pipeline.STAGES), [2, 13, 12, 13, 13]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, None),
                *[(-1, generate_text(0, 80))] * 2,
            ],
        )
    )
    result_df = stage(spark, docs, small_dir)
    empty_df = stage(spark, docs.limit(0), small_dir)
    assert (len(result_df.collect()), empty_df.collect()) == (n_kept, [])
    assert result_df.dtypes == empty_df.dtypes and (
        name == "tokenization" or result_df.dtypes == docs.dtypes
    )


def test_pipeline_processes_multi_megabyte_texts_without_truncation(spark, tmp_path):
    long_texts = [
        " ".join(f"{word}{seed}" for word in generate_text(seed, 300_000).split())
        for seed in range(4)
    ]
    texts = [
        long_texts[0] + FOOTER,
        long_texts[1] + " again" * 310_000,
        long_texts[2] + FOOTER,
        replace_random_words(long_texts[0], 0, 500),
        f"{long_texts[3]} {QUESTION}",
    ]
    make_labels_df(spark, "quality", []).write.parquet(str(tmp_path / "labels.parquet"))
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encode = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER)).encode
    expected = [
        (n, encode(text, add_special_tokens=False).ids)
        for n, text in [(0, texts[0]), (2, long_texts[2])]
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids"),
        expected,
    )
