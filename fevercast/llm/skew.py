"""Helpers for lookup joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.operators.keys import SALT_BUCKETS


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per join key, salting ``df`` by a hash of ``id_columns``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*id_columns), F.lit(SALT_BUCKETS))
    )
    replicated_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def find_broadcast_threshold(df: DataFrame, count_column: str, max_rows: int) -> int:
    """Return the smallest power of two that ``count_column`` meets or exceeds in at most ``max_rows`` rows.

    Rows at or above this threshold can be broadcast.
    """
    bit_length = F.length(F.bin(count_column)).alias("octave")
    cumulative_rows = 0
    for n_bits, n_rows in sorted(
        df.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return 1 << n_bits
    return 1
