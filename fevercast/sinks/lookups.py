"""Parquet layout and filters for point lookups without a full scan.

Rows are sorted by key hash and written in small pages, with a Bloom filter on the hash. When a batch's hashes are
pushed down to the scan, the Bloom filters skip non-matching row groups and the page index skips non-matching pages in
the remaining ones. Each lookup then reads about one page per key, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.operators.keys import collect_distinct
from fevercast.schemas import TableSpec

KEY_HASH = "key_hash"
PAGE_ROWS = 64
# Larger batches are joined to their buckets instead, since planning the filters would take longer than a parallel scan.
MAX_PUSHED_KEYS = 4096
KEYS_PER_SCAN = 512
WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
    f"parquet.bloom.filter.fpp#{KEY_HASH}": 0.0001,
    f"parquet.enable.dictionary#{KEY_HASH}": False,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 10,
    "parquet.block.row.count.limit": 1 << 18,
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.page.size.row.check.min": PAGE_ROWS,
}

# Spark pushes longer IN lists down to Parquet as a set, for which the page index uses only the min and max values.
_VALUES_PER_LIST = 10


def key_hash(spec: TableSpec) -> Column:
    """Return a non-negative hash of the table's bucket columns, falling back to its key columns."""
    typed_columns = [
        F.col(name).cast(spec.columns[name][0])
        for name in spec.bucket_columns or spec.key
    ]
    return F.shiftrightunsigned(F.xxhash64(*typed_columns), 1)


def hash_bucket(spec: TableSpec) -> Column:
    """Return each row's bucket. Buckets are equal ranges of :func:`key_hash`, so they share the pages' sort order."""
    return F.shiftright(F.shiftright(key_hash(spec), 32) * spec.buckets, 31)


def get_bucket_for_hash(hash_value: int, spec: TableSpec) -> int:
    """Return the bucket for a single hash value, matching :func:`hash_bucket`."""
    return (hash_value >> 32) * spec.buckets >> 31


def collect_pushdown_hashes(df: DataFrame, spec: TableSpec) -> list[list[int]] | None:
    """Collect the sorted, distinct key hashes in one batch per scan. Return None if there are too many to push down."""
    hashes = sorted(collect_distinct(df, key_hash(spec), enough=MAX_PUSHED_KEYS + 1))
    if len(hashes) > MAX_PUSHED_KEYS:
        return None
    return [
        hashes[start : start + KEYS_PER_SCAN]
        for start in range(0, len(hashes) or 1, KEYS_PER_SCAN)
    ]


def build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a SQL predicate that is pushed down to Parquet as one equality filter per hash."""
    if len(hashes) <= _VALUES_PER_LIST:
        return f"{KEY_HASH} IN ({', '.join(f'{hash_value}L' for hash_value in hashes) or 'NULL'})"
    middle = len(hashes) // 2
    return f"({build_hash_predicate(hashes[:middle])} OR {build_hash_predicate(hashes[middle:])})"
