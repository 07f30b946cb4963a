"""Stateful streaming operators that keep per-key state in Spark's state store.

A micro-batch loads and saves state only for its own keys. Data may be years late, so state is small and never expires.
Rows are pre-aggregated before the shuffle, so a skewed key doesn't overload the task that holds its state.
Pass-through values are serialized as JSON, since pandas would convert nullable ids to floats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fevercast.features.strains import NULL_COUNT_SENTINEL
from fevercast.features.weeks import assign_return_weeks_in_period
from fevercast.functions.codes import STRAIN_LABELS, is_strain_label, strain_code
from fevercast.functions.values import matching_numbers

_NULLS_FIRST = -(2**63)


def _as_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns))


def track_first_row_changes(
    stream: DataFrame, key: str, order_by: Sequence[Column], *columns: str
) -> DataFrame:
    """Track the first row per non-null key by the integer ``order_by`` columns, regardless of arrival order.

    Emits the ``columns`` of each new first row with ``sign`` 1, and retracts the previous one, if any, with ``sign`` -1.

    Keys that differ only in their last two digits share a state entry, so an entry holds at most 111 keys. Such keys
    tend to arrive together, and the Python overhead is about a millisecond per entry regardless of its size.
    """
    rank_cols = [f"rank_{i}" for i in range(len(order_by))]
    fields = ["key", *rank_cols, "payload"]

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pdf.sort_values(fields).drop_duplicates("key") for pdf in batches)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = {row[0]: row for row in zip(*(state.getOption or ()))}
        updates = {}
        for row in (
            row
            for pdf in batches
            for row in zip(*[pdf[name].tolist() for name in fields])
        ):
            first_row = updates.get(row[0], stored.get(row[0]))
            if first_row is None or row < first_row:
                updates[row[0]] = row
        if updates:
            state.update(tuple(map(list, zip(*(stored | updates).values()))))
            retractions = [
                (stored[row_key][-1], -1) for row_key in updates.keys() & stored.keys()
            ]
            yield pd.DataFrame(
                [*retractions, *[(row[-1], 1) for row in updates.values()]],
                columns=["payload", "sign"],
            )

    rank_exprs = [
        F.coalesce(rank.cast("long"), F.lit(_NULLS_FIRST)) for rank in order_by
    ]
    keyed_df = (
        stream.dropna(subset=key)
        .select(F.col(key).cast("string"), *rank_exprs, _as_json(columns))
        .toDF(*fields)
    )
    entries_df = keyed_df.mapInPandas(deduplicate_batches, keyed_df.schema).withColumn(
        "entry", F.regexp_replace("key", r"[0-9]{1,2}\z", "")
    )
    state_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in keyed_df.dtypes)
    changes_df = entries_df.groupBy("entry").applyInPandasWithState(
        update_state,
        "payload string, sign int",
        state_ddl,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumn(
        "row", F.from_json("payload", stream.select(*columns).schema)
    ).select("row.*", "sign")


def _aggregate_max_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_counts = (
            pa.table(batch)
            .group_by(["key", "week", "code"], use_threads=False)
            .aggregate([("count", "max")])
        )
        yield from max_counts.rename_columns({"count_max": "count"}).select(
            batch.column_names
        ).to_batches()


def _update_strain_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a series' state and emit its latest dominant strains.

    The state holds each reported week's maximum count and a bitmask of the strains with that count.
    """
    max_by_week = {
        week: (max_count, mask)
        for week, max_count, mask in zip(*(state.getOption or ()))
    }
    for pdf in batches:
        for week, code, count in zip(
            *[pdf[name].tolist() for name in ("week", "code", "count")]
        ):
            max_count, top_strains = max_by_week.get(week, (count, 0))
            if count >= max_count:
                max_by_week[week] = (
                    count,
                    (top_strains if count == max_count else 0) | 1 << code,
                )
    weeks, max_counts, top_strains = map(
        list, zip(*[(week, *max_by_week[week]) for week in sorted(max_by_week)])
    )
    state.update((weeks, max_counts, top_strains))

    dominant = [
        prev if prev.bit_count() == 1 and prev & curr else curr
        for prev, curr in pairwise([0, *top_strains])
    ]
    current_run = list(takewhile(dominant[-1].__eq__, reversed(dominant)))
    yield pd.DataFrame(
        {
            "key": key,
            "week": weeks[-1],
            "strains": dominant[-1],
            "run_age": len(current_run) - 1,
        }
    )


def track_dominant_strains(strain_weeks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit ``last_week``, dominant ``strains`` and ``days_since_switch`` for every series in each micro-batch.

    Matches :func:`fevercast.features.strains.find_dominant_strains` for single-district series. A correction to an
    earlier week can split or merge runs, so each series keeps a small amount of state for every reported week.
    """
    label = F.col("serotype_strain")
    counts_df = assign_return_weeks_in_period(
        strain_weeks.where(is_strain_label(label))
    ).select(
        _as_json(keys).alias("key"),
        F.unix_date("week_start").alias("week"),
        strain_code(label).alias("code"),
        F.coalesce(
            F.col("serotype_count").cast("long"), F.lit(NULL_COUNT_SENTINEL)
        ).alias("count"),
    )
    by_series = counts_df.mapInArrow(
        _aggregate_max_counts, "key string, week int, code int, count long"
    ).groupBy("key")
    updates_df = by_series.applyInPandasWithState(
        _update_strain_state,
        "key string, week int, strains int, run_age int",
        "weeks array<int>, top_counts array<long>, leaders array<int>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.withColumn(
        "key", F.from_json("key", strain_weeks.select(*keys).schema)
    ).select(
        "key.*",
        F.date_from_unix_date("week").alias("last_week"),
        matching_numbers(
            {code: F.getbit("strains", F.lit(code)) == 1 for code in STRAIN_LABELS}
        ).alias("strains"),
        (F.col("run_age") * 7).alias("days_since_switch"),
    )
