"""Test queries on the installed datasets against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fevercast.llm import queries, queries_sql, staging
from tests.conftest import require_dataset
from tests.llm.corpus import run_duckdb_query, read_stored_rows
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.llm.test_warc import digest
from tests.support import assert_rows_equal

REFERENCE_SQL = {
    queries.quality_verdicts: queries_sql.QUALITY_SIGNALS,
    queries.deduplicated_lines: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.benchmark_overlaps: queries_sql.BENCHMARK_OVERLAPS,
}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def read_texts_by_id(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_stored_rows(data_dir, "documents")
        )
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, realistic_dir, query):
    expected = run_duckdb_query(REFERENCE_SQL[query], realistic_dir)
    actual = query(spark, realistic_dir).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_url_verdicts_follow_rules(spark, realistic_dir):
    verdicts = queries.url_verdicts(spark, realistic_dir).collect()
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in verdicts]
    assert_rows_equal(
        rule_verdicts, run_duckdb_query(queries_sql.URL_RULE_VERDICTS, realistic_dir)
    )
    assert {row.verdict for row in verdicts if not row.rule} == {"allow", "block"}


def test_archived_captures_match_source_pages(spark, realistic_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        (row["page_id"], row["html"] or "")
        for row in read_stored_rows(realistic_dir, "pages")
    ):
        reference = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest(html), *reference))
    assert_rows_equal(
        queries.archived_captures(spark, realistic_dir).drop("url_key", "timestamp"),
        expected,
    )


def test_token_counts_match_sentencepiece(spark, realistic_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    sizes = [
        (n, len(text.encode()), len(model.encode(text)))
        for n, text in read_texts_by_id(realistic_dir).items()
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, realistic_dir),
        [(*row, row[2] > 4096) for row in sizes],
    )


def test_token_round_trip_matches_reference_tokenizer(spark, realistic_dir):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in read_texts_by_id(realistic_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        serialized_ids = " ".join(map(str, ids))
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(serialized_ids.encode()),
                sha256(decoded.encode()),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, realistic_dir), expected)


def test_deduplicated_substrings_match_brute_force(spark, realistic_dir):
    texts = read_texts_by_id(realistic_dir)
    expected = [
        (doc_id, *row[1:-1], sha256(row[-1]))
        for doc_id, row in zip(texts, brute_force_dedup(texts.values(), 100))
    ]
    assert_rows_equal(queries.deduplicated_substrings(spark, realistic_dir), expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    data_dir = require_dataset("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.95
        and true_pos / (true_pos + false_neg) > 0.8
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.deduplicated_lines, queries.url_verdicts],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    stage_dfs, original_staged = [], staging.staged

    def staged_spy(df, **options):
        stage_dfs.append(df)
        return original_staged(df, **options)

    monkeypatch.setattr(staging, "staged", staged_spy)
    stage_dfs.append(query(spark, small_dir))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in stage_dfs
    )
    assert len(stage_dfs) > 2 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans
    )
