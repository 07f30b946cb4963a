"""Skew-safe deduplication, aggregation and validation by key. A key's rows are never all shuffled to one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.runtime import staged

SALT_BUCKETS = 1024
LEADING_ROWS = 8192


class KeyViolationError(ValueError):
    """Raised when rows would violate a table's key constraint."""


def _pick_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_fn: Callable, totals
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in key and name not in order
    ]
    deduped = rows.groupBy(*key).agg(
        agg_fn(F.struct(*order, *value_columns)).alias("_row"), *totals
    )
    return deduped.select("*", "_row.*").select(
        *rows.columns, *deduped.columns[len(key) + 1 :]
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the first row per key by ``order``, appending any ``totals`` aggregated over all of the key's rows.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    return _pick_per_key(rows, key, order, F.min, totals)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``. See :func:`first_per_key`."""
    return _pick_per_key(rows, key, order, F.max, totals)


def with_key_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-key aggregates to every row. Null is treated as a regular key value.

    Each total is a ``(function, input)`` pair. The function must be able to merge its own partial results: ``sum``,
    ``min`` or ``max``. Keys are salted by ``row_id``, so the final merge sees only one partial aggregate per salt.
    """
    salted = rows.withColumns(
        {
            "_key": F.struct(*key),
            "_salt": F.pmod(F.xxhash64(*row_id), F.lit(SALT_BUCKETS)),
        }
    )
    aggregates = [agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]
    partial_aggs = salted.groupBy("_key", "_salt").agg(*aggregates)
    key_window = Window.partitionBy("_key")
    merged = partial_aggs.withColumns(
        {
            name: agg_fn(F.col(name)).over(key_window)
            for name, (agg_fn, _) in totals.items()
        }
    )
    return salted.join(merged, ["_key", "_salt"]).drop("_key", "_salt")


def find_duplicate_rows(
    rows: DataFrame, key: Sequence[str], row_id: Sequence[str], **totals
) -> DataFrame:
    """Return rows with duplicate keys, adding the key's row count as ``copies`` and any extra ``totals``."""
    return with_key_aggregates(
        rows, key, row_id, copies=(F.sum, F.lit(1)), **totals
    ).filter(F.col("copies") > 1)


def _null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[F.col(name).alias(f"_other_{name}") for name in key])
    return rows.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key],
        how,
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, key, "left_anti")


def stage_distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stage the distinct keys so that Spark has accurate size statistics and can broadcast a small key set."""
    return staged(rows.select(*key).distinct())


def collect_distinct(rows: DataFrame, expr: Column, enough: int) -> set:
    """Collect at least ``enough`` distinct values of an expression, or all of them if there are fewer.

    The first ``LEADING_ROWS`` rows usually suffice. Falls back to a full scan and shuffle only if they have too few
    distinct values.
    """
    values = rows.select(expr)
    collected = values.take(LEADING_ROWS)
    if len(collected) == LEADING_ROWS and len(set(collected)) < enough:
        collected = values.distinct().take(enough)
    return {row[0] for row in collected}


def require_unique_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`KeyViolationError` with a few example keys if any key is null or duplicated."""
    has_null_key = reduce(operator.or_, [F.col(name).isNull() for name in key])
    examples = (
        rows.groupBy(*key).count().filter((F.col("count") > 1) | has_null_key).take(3)
    )
    if examples:
        raise KeyViolationError(
            f"Null or repeated keys, for example {[row.asDict() for row in examples]}"
        )
