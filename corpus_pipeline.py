"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the Parquet folder that also contains ``labels`` and
``benchmark``. All stages but the last preserve the input columns, regardless of their names, and empty input gives
empty output. Null and duplicate ids are ordered as described in :mod:`fevercast.llm`, and every stage processes the
full text without truncation.

Usage: ``spark-submit corpus_pipeline.py <Parquet folder> <new output folder>``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.llm.bpe import decode, encode
from fevercast.llm.decontamination import drop_contaminated
from fevercast.llm.jaccard_join import drop_near_duplicates
from fevercast.llm.line_dedup import drop_repeated_lines
from fevercast.llm.quality import drop_low_quality
from fevercast.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from fevercast.llm.shingles import SimilarityConfig
from fevercast.llm.staging import stage_result
from fevercast.runtime import build_session
from fevercast.sources.stored import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or per-language thresholds, including null and empty texts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, recompute ``n_chars``, and drop documents emptied as a result."""
    return drop_repeated_lines(docs, window_lines=3)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of the earliest document per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, the token count ``n_tokens`` and the round-tripped ``decoded`` text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return decode(encode(docs, tokenizer_path), tokenizer_path).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_result(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the encoded documents, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
