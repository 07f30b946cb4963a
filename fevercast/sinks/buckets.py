"""Partition a batch by date so that deduplication and the write share a single shuffle.

Buckets are ordered by month and roughly equal in size, so each task writes few files. A large month spans several
buckets, with its rows distributed by key hash, which also splits a heavily skewed day.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.runtime import get_parallelism
from fevercast.schemas import TableSpec

BUCKET = "bucket"
# Small batches still get one bucket per core, provided each is large enough to justify the task overhead.
MIN_BUCKET_ROWS = 20_000
MAX_BUCKET_ROWS = 4_000_000
# Clamp dates to this range when bucketing, to bound the number of months collected to the driver.
_FIRST_YEAR, _LAST_YEAR = 1900, 2100


def _clamped_month_index(spec: TableSpec) -> Column:
    month_index = F.year(spec.date_column) * 12 + F.month(spec.date_column)
    return F.least(
        F.greatest(month_index, F.lit(_FIRST_YEAR * 12)), F.lit(_LAST_YEAR * 12)
    )


@dataclass(frozen=True)
class BucketLayout:
    """The partitioning of a batch. Estimates affect only row placement: equal keys always share a bucket.

    ``rows_before`` holds the cumulative row count before each month from ``first_month`` on, followed by the total.
    ``crowded`` holds the hashes of skewed keys. Each exceeds a bucket on its own, so there are fewer of them than buckets.
    """

    spec: TableSpec
    count: int
    first_month: int
    rows_before: tuple[int, ...]
    crowded: tuple[int, ...]

    @classmethod
    def sized_by(
        cls, sample_df: DataFrame, scale_factor: int, spec: TableSpec
    ) -> BucketLayout:
        """Estimate a batch's layout from a sample of one in every ``scale_factor`` rows."""
        key_counts = sample_df.groupBy(
            _clamped_month_index(spec).alias("month"),
            F.xxhash64(*spec.key).alias("key"),
        )
        key_counts = key_counts.agg((F.count("*") * scale_factor).alias("rows"))
        month_stats = (
            key_counts.groupBy("month")
            .agg(F.sum("rows").alias("rows"), F.max("rows").alias("most_copies"))
            .collect()
        )
        month_sizes = {row.month: row.rows for row in month_stats} or {
            _FIRST_YEAR * 12: 1
        }
        cumulative_rows = (
            0,
            *accumulate(
                month_sizes.get(month, 0)
                for month in range(min(month_sizes), max(month_sizes) + 1)
            ),
        )
        total_rows = cumulative_rows[-1]
        min_buckets = min(
            get_parallelism(sample_df.sparkSession),
            math.ceil(total_rows / MIN_BUCKET_ROWS),
        )
        num_buckets = max(min_buckets, math.ceil(total_rows / MAX_BUCKET_ROWS))
        has_skew = any(
            row.most_copies > total_rows / num_buckets for row in month_stats
        )
        skewed_hashes = (
            [
                row.key
                for row in key_counts.filter(
                    F.col("rows") > total_rows / num_buckets
                ).collect()
            ]
            if has_skew
            else []
        )
        return cls(
            spec, num_buckets, min(month_sizes), cumulative_rows, tuple(skewed_hashes)
        )

    def is_crowded(self) -> Column:
        """Return a predicate for rows with skewed keys, which must be pre-aggregated rather than shuffled directly."""
        return (
            F.xxhash64(*self.spec.key).isin(list(self.crowded))
            if self.crowded
            else F.lit(False)
        )

    def arrange(self, df: DataFrame, *extra_hash_columns: Column) -> DataFrame:
        """Repartition ``df`` by :data:`BUCKET`. An aggregation that also groups by it needs no further shuffle."""
        row_offsets = F.expr(
            f"array({', '.join(f'{offset}D' for offset in self.rows_before)})"
        )
        month_index = F.least(
            F.greatest(_clamped_month_index(self.spec) - self.first_month, F.lit(0)),
            F.lit(len(self.rows_before) - 2),
        )
        hash_fraction = (
            F.shiftrightunsigned(F.xxhash64(*self.spec.key, *extra_hash_columns), 32)
            / 2**32
        )
        position = (
            F.get(row_offsets, month_index) * (1 - hash_fraction)
            + F.get(row_offsets, month_index + 1) * hash_fraction
        )
        bucket = F.least(
            F.floor(position * (self.count / self.rows_before[-1])),
            F.lit(self.count - 1),
        ).cast("int")
        return df.withColumn(BUCKET, bucket).repartitionById(self.count, BUCKET)
