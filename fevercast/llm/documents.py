"""Helpers for building document keys and joining per-document results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that orders and identifies documents: the id, plus a content hash to distinguish rows with the same id.
KEY_COLUMNS = ("rank", "variant")
KEY_DDL = "rank long, variant long"
NULL_RANK = 2**63 - 1

WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column))


def text_bytes(column: str = "text") -> Column:
    """Apply :func:`null_to_empty` and cast the result to UTF-8 bytes."""
    return null_to_empty(column).cast("binary")


def key_columns(
    id_column: str = "doc_id", content_column: str = "text"
) -> list[Column]:
    """Return the expressions for :data:`KEY_COLUMNS`. Neither is ever null."""
    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_RANK))
    return [
        rank.alias("rank"),
        F.xxhash64(null_to_empty(content_column)).alias("variant"),
    ]


def rank_to_id(rank: Column) -> Column:
    """Convert a rank back to a document id, mapping ``NULL_RANK`` to null."""
    return F.nullif(rank, F.lit(NULL_RANK))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it doesn't collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _expand_struct(
    df: DataFrame, struct_column: str, fields: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row, and add or replace a column for each of its fields."""
    struct_column = unused_column_name(df, "_fields")
    struct_df = df.select("*", F.explode(F.array(struct)).alias(struct_column))
    return _expand_struct(
        struct_df, struct_column, struct_df.schema[struct_column].dataType.names
    )


def join_by_document_key(
    docs: DataFrame,
    results: DataFrame,
    id_column: str = "doc_id",
    content_column: str = "text",
) -> DataFrame:
    """Left join ``results`` (at most one row per key), adding or replacing its columns. Unmatched rows get nulls."""
    key_column = unused_column_name(docs, "_key")
    result_column = unused_column_name(docs, "_found")
    keyed = docs.withColumn(
        key_column, F.struct(*key_columns(id_column, content_column))
    )
    join_condition = [
        F.col(key_column)[field] == F.col(result_column)[field] for field in KEY_COLUMNS
    ]
    joined = keyed.join(
        results.select(F.struct("*").alias(result_column)), join_condition, "left"
    ).drop(key_column)
    return _expand_struct(
        joined,
        result_column,
        [name for name in results.columns if name not in KEY_COLUMNS],
    )


def _with_key_columns(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_names = [unused_column_name(docs, f"_{name}") for name in KEY_COLUMNS]
    return docs.withColumns(dict(zip(key_names, key_columns()))), key_names


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the original rows of the documents whose key isn't in ``keys``."""
    keyed, key_names = _with_key_columns(docs)
    return keyed.join(
        keys.select(*KEY_COLUMNS).toDF(*key_names), key_names, "left_anti"
    ).drop(*key_names)


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the original rows of the documents whose key is in ``keys``, deduplicated by key."""
    keyed, key_names = _with_key_columns(docs)
    return (
        keyed.dropDuplicates(key_names)
        .join(keys.select(*KEY_COLUMNS).toDF(*key_names), key_names, "left_semi")
        .drop(*key_names)
    )
