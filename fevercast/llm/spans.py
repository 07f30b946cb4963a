"""Document spans: zero-based, half-open intervals of lines, words or bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.llm.documents import KEY_COLUMNS, join_by_document_key

SPANS_DDL = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per document with its sorted ``removed_spans``."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    span_groups = with_group_starts.select(
        *KEY_COLUMNS, F.max("opening").over(doc_window).alias("start"), "end"
    )
    merged_spans = span_groups.groupBy(*KEY_COLUMNS, "start").agg(
        F.max("end").alias("end")
    )
    return merged_spans.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")
    )


def with_removed_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` from :func:`merge_spans`, with their count ``n_spans`` and total length ``n_removed``."""
    spans = F.coalesce("removed_spans", F.array().cast(SPANS_DDL))
    return join_by_document_key(docs, merged_spans).withColumns(
        {
            "removed_spans": spans,
            "n_removed": covered_length(spans),
            "n_spans": F.size(spans).cast("long"),
        }
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["length"] + added_length).alias("length"), max_end.alias("reach")
        )

    initial_value = F.struct(
        F.lit(0).cast("long").alias("length"), F.lit(0).alias("reach")
    )
    return F.aggregate(spans, initial_value, add_span)["length"]


def slice_outside_spans(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the slices outside sorted, disjoint spans. ``slice_fn`` takes a one-based start and a length."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return slice_fn(
            start + 1, F.coalesce(F.get(spans, index)["start"], length) - start
        )

    return F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap)
