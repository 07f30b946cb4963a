"""Deduplicate sequences of lines across a corpus, using only DataFrame functions.

Texts are split on ``\\n`` and scanned with a sliding window of consecutive lines. Only the first occurrence of each
window is kept, ordered by document and then by position. The lines covered by later occurrences are merged into spans
and removed. Duplicates are detected on the original input and are not re-evaluated after removal.

Lines are trimmed before comparison. Blank lines don't count towards the window size and are removed only if they fall
inside a removed window. A text shorter than one window is never changed, and a very long one expands to a row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.documents import (
    KEY_COLUMNS,
    WHITESPACE,
    unused_column_name,
    key_columns,
    let,
    null_to_empty,
    with_struct_fields,
    join_by_document_key,
)
from fevercast.llm.spans import merge_spans, slice_outside_spans, with_removed_spans
from fevercast.llm.staging import stage, stage_result
from fevercast.operators.keys import with_key_aggregates

# Use two 64-bit hashes, because one would have collisions among the hundreds of billions of windows in a large corpus.
_HASH_COLUMNS = ("high", "low")


def _hash_line(line: Column, number: Column) -> Column:
    def hash_content(content: Column) -> Column:
        hashes = [
            F.xxhash64(F.lit(name), content).alias(name) for name in _HASH_COLUMNS
        ]
        return F.when(content != "", F.struct(number.alias("number"), *hashes))

    return let(F.btrim(line, F.lit(WHITESPACE)), hash_content)


def build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its document key, two hashes, and ``start`` and ``end`` line numbers."""

    def build_windows(lines: Column) -> Column:
        def build_window(first_line: Column, index: Column) -> Column:
            window = [lines[index + offset] for offset in range(window_lines)]
            hashes = [
                F.xxhash64(*[line[name] for line in window]).alias(name)
                for name in _HASH_COLUMNS
            ]
            return F.struct(
                *hashes,
                first_line["number"].alias("start"),
                (window[-1]["number"] + 1).alias("end"),
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))),
            build_window,
        )

    nonblank_lines = F.array_compact(
        F.transform(F.split(null_to_empty(), "\n"), _hash_line)
    )
    return docs.select(*key_columns(), "text").select(
        *KEY_COLUMNS, F.inline(let(nonblank_lines, build_windows))
    )


def find_duplicate_windows(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the windows that duplicate an earlier one. Frequent windows are salted across tasks to avoid skew."""
    position = F.struct(*KEY_COLUMNS, "start")
    windows = with_key_aggregates(
        stage(build_line_windows(docs, window_lines)),
        _HASH_COLUMNS,
        KEY_COLUMNS,
        first=(F.min, position),
    )
    return windows.filter(position > F.col("first")).select(
        *KEY_COLUMNS, "start", "end"
    )


def _find_spans_to_remove(docs: DataFrame, window_lines: int) -> DataFrame:
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    # Hint a sort-merge join: the spans grow with the corpus and shouldn't be broadcast, even if their files are small.
    return stage_result(
        docs.sparkSession,
        lambda: merge_spans(find_duplicate_windows(docs, window_lines)),
    ).hint("merge")


def _remove_line_spans(spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_slices = slice_outside_spans(
            spans, F.size(lines), lambda start, length: F.slice(lines, start, length)
        )
        return F.array_join(F.flatten(remaining_slices), "\n")

    return F.when(
        F.array_size(spans) > 0,
        let(F.split(null_to_empty(), "\n"), join_remaining_lines),
    ).otherwise(F.col("text"))


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows from ``text``, keeping the first occurrence of each.

    Adds ``n_lines`` (before removal), ``removed_spans`` (line numbers), ``n_spans`` and ``n_removed``. A text becomes
    empty if all its lines are removed. Texts with no removed lines, including nulls, are unchanged.
    """
    n_lines = (
        F.when(null_to_empty() == "", 0)
        .otherwise(F.size(F.split(null_to_empty(), "\n")))
        .cast("long")
    )
    with_spans = with_removed_spans(docs, _find_spans_to_remove(docs, window_lines))
    return with_spans.withColumns(
        {"n_lines": n_lines, "text": _remove_line_spans(F.col("removed_spans"))}
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines` without adding columns, and drop documents that become blank.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    spans_column = unused_column_name(docs, "_spans")
    with_spans = join_by_document_key(
        docs, _find_spans_to_remove(docs, window_lines).toDF(*KEY_COLUMNS, spans_column)
    )
    is_modified = F.col(spans_column).isNotNull()
    deduplicated = with_struct_fields(
        with_spans, F.struct(_remove_line_spans(F.col(spans_column)).alias("text"))
    )
    if "n_chars" in docs.columns:
        new_n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(is_modified, new_n_chars).otherwise(F.col("n_chars"))
        )
    return deduplicated.filter(
        ~is_modified | (F.btrim("text", F.lit(WHITESPACE)) != "")
    ).drop(spans_column)
