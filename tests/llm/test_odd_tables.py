"""Test that every operator handles empty tables, nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from fevercast.llm import bpe, byte_bpe
from fevercast.llm.alignment import align_tokens
from fevercast.llm.decontamination import find_contamination
from fevercast.llm.jaccard_join import with_components
from fevercast.llm.line_dedup import remove_repeated_lines
from fevercast.llm.quality import evaluate_quality
from fevercast.llm.queries import (
    BYTE_TOKENIZER,
    MULTILINGUAL_RANKS,
    SENTENCEPIECE_MODEL,
    URL_RULES,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from fevercast.llm.substring_dedup import remove_repeated_substrings
from fevercast.llm.token_counts import count_tokens
from fevercast.llm.toxicity import score_toxicity
from fevercast.llm.url_filter import classify_urls
from fevercast.sources.stored import ParquetFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def round_trip(docs, tables):
    return bpe.decode(
        bpe.encode(docs, resolve_tokenizer_path(WORD_TOKENIZER)),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )


def byte_round_trip(docs, tables):
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    return byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path)


def alignment(docs, tables):
    return align_tokens(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    ).documents


def as_pages(docs):
    return docs.withColumns({"page_id": F.col("doc_id"), "url": F.col("text")})


OPERATORS = {
    "token counts": lambda docs, tables: count_tokens(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ),
    "quality": lambda docs, tables: evaluate_quality(docs, tables.read("labels")),
    "lines": lambda docs, tables: remove_repeated_lines(docs),
    "substrings": lambda docs, tables: remove_repeated_substrings(docs),
    "urls": lambda docs, tables: classify_urls(as_pages(docs), URL_RULES),
    "near duplicates": lambda docs, tables: with_components(docs),
    "decontamination": lambda docs, tables: find_contamination(
        docs, tables.read("benchmark")
    ),
    "toxicity": lambda docs, tables: score_toxicity(docs, tables.read("labels")),
    "round trip": round_trip,
    "byte round trip": byte_round_trip,
    "alignment": alignment,
}
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "no id"),
    (3, "shares an id"),
    *[(-(2**63), generate_text(0, 80))] * 2,
]


@pytest.fixture(params=OPERATORS)
def operator(request, spark, small_dir):
    return lambda docs: OPERATORS[request.param](docs, ParquetFolder(spark, small_dir))


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_preserves_rows_and_passes_through_extra_columns(spark, operator):
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline = operator(docs).toArrow()
    with_conflicts = operator(with_conflicting_columns(docs)).toArrow()
    assert_rows_equal(baseline.select(["doc_id"]), [row[:1] for row in EDGE_CASE_ROWS])
    assert_rows_equal(with_conflicts.select(baseline.column_names), baseline)
    passthrough_columns = [
        name
        for name in with_conflicting_columns(docs).columns[2:]
        if name not in baseline.column_names
    ]
    assert_rows_equal(
        with_conflicts.select(passthrough_columns),
        [passthrough_columns] * len(EDGE_CASE_ROWS),
    )
