"""Queries that run each operator on a full table in a Parquet directory and summarize it as counts and digests.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.llm import byte_bpe
from fevercast.llm.alignment import TOTAL_COLUMNS, align_tokens
from fevercast.llm.bpe import decode, encode
from fevercast.llm.capture_index import build_capture_index
from fevercast.llm.decontamination import find_contamination
from fevercast.llm.digests import packed_ids_sha256
from fevercast.llm.documents import null_to_empty
from fevercast.llm.jaccard_join import with_components
from fevercast.llm.line_dedup import remove_repeated_lines
from fevercast.llm.quality import evaluate_quality
from fevercast.llm.shingles import SimilarityConfig
from fevercast.llm.substring_dedup import remove_repeated_substrings
from fevercast.llm.token_counts import count_tokens
from fevercast.llm.toxicity import score_toxicity
from fevercast.llm.url_filter import UrlRule, classify_urls
from fevercast.llm.warc import read_captures, write_archives
from fevercast.runtime import create_temp_folder
from fevercast.sources.stored import read_table

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record in merged index order."""
    archives = write_archives(
        read_table(spark, sf_dir, "pages"), create_temp_folder(spark, "warc")
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return build_capture_index(read_captures(archives)).select(
        *record_columns, "url_key", "timestamp"
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents that exceed the context window."""
    token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
    n_bytes = F.octet_length(null_to_empty()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using per-language cutoffs that bound false rejections."""
    evaluated = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", "false_rejection_bound"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and return each document's text and removal counts."""
    deduplicated = remove_repeated_lines(
        read_table(spark, sf_dir, "documents"), window_lines=3
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "n_spans", "text")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and return removal counts and a digest of the kept bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the character models."""
    classified = classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign connected components, linking documents whose four-word shingles have Jaccard similarity >= 0.85."""
    components = with_components(
        read_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest_match.n_words", F.lit(0)).alias("longest_match_words"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the ids are held out for evaluation."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    training_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), training_labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return decode(
        encode(read_table(spark, sf_dir, "documents"), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE, returning its token count and digests of the ids and text."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, sf_dir, "documents"), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        packed_ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its links are in the corpus."""
    tokenizer_paths = [
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, SENTENCEPIECE_MODEL)
    ]
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = (
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256")
    )
    return align_tokens(docs, *tokenizer_paths, as_text=True).documents.select(
        "doc_id", *TOTAL_COLUMNS, digest
    )
