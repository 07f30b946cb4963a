"""Key-based inserts and merges on plain Parquet, which has neither primary keys nor ``MERGE INTO``.

A table is split into logical partitions called sections (months or hash buckets). A part is the data that one load
wrote to one section. Users query a view that selects the current parts from the backing table ``<name>_parts``. A write
adds new parts and then redefines the view. This is a single catalog change, so each load becomes visible atomically,
and a merge rewrites only the parts that contain its keys. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fevercast.functions.dates import truncate_to_grain, year_month_code
from fevercast.functions.values import zero_if_null
from fevercast.operators.frames import union_by_name
from fevercast.operators.keys import (
    KeyViolationError,
    collect_distinct,
    stage_distinct_keys,
    require_unique_key,
    semi_join,
    anti_join,
)
from fevercast.runtime import cached, get_file_system, staged, generate_unique_id
from fevercast.schemas import TableSpec
from fevercast.sinks import lookups
from fevercast.sinks.key_index import PART, KeyIndex, get_load_ids
from fevercast.sinks.warehouse import Warehouse, sql_text

log = logging.getLogger(__name__)

# Parts are named <section>-<load_id>, e.g. 20230101-05f0c2a9d7b3. The first digit of the load ID is its tier: the
# number of times its rows have been compacted. Rows without a date go to section 0. Adjacent parts of a load, such as
# those of one year, share a folder.
_FOLDER = "folder"
_LABEL_PREFIX = "label-"
_BUCKETS_PER_FOLDER = 8
PARTS_PER_TIER = 4
SMALL_LOAD_BYTES = 1 << 20
MAX_BROADCAST_CONFLICTS = 500_000


@dataclass(frozen=True)
class WriteResult:
    """Result of a write: rows written, parts created, and rows skipped because their key already existed."""

    rows: int = 0
    parts: frozenset[str] = frozenset()
    skipped: int = 0


def _filter_parts_by_section(parts: set[str], sections: Collection[int]) -> set[str]:
    section_names = set(map(str, sections))
    return {part for part in parts if part.rpartition("-")[0] in section_names}


def _find_parts_to_compact(parts: set[str]) -> set[str]:
    """Return the parts whose section contains at least ``PARTS_PER_TIER`` of the given parts."""
    parts_per_section = Counter(part.rpartition("-")[0] for part in parts)
    return {
        part
        for part in parts
        if parts_per_section[part.rpartition("-")[0]] >= PARTS_PER_TIER
    }


class KeyedTable:
    """A table with one row per key, created if it does not exist. Batches must not contain duplicate keys.

    ``condense`` is applied during compaction and may drop rows that are no longer needed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        spec: TableSpec,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spec = spec
        self.name = warehouse.qualified(name)
        self._spark = warehouse.spark
        self._folder = warehouse.location(name)
        self._condense = condense
        self._key_tells_section = (
            bool(spec.bucket_columns) or spec.date_column in spec.key
        )
        needs_index = spec.key and spec.date_column and not self._key_tells_section
        self._index = KeyIndex(spec, self._folder) if needs_index else None
        layout = f"{'indexed key' if self._index else 'key'} ({', '.join(spec.key)})"
        if spec.date_column:
            layout += f" by {spec.grain} of {spec.date_column}"
        if spec.bucket_columns:
            layout += (
                f" by {spec.buckets} hash ranges of {', '.join(spec.bucket_columns)}"
            )
        if warehouse.exists(name):
            warehouse.require_columns(name, spec)
            # With a different key or partitioning, a write would look for existing rows in the wrong parts.
            if (
                dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                    "layout"
                )
                != layout
            ):
                raise ValueError(
                    f"{self.name} exists, but not as a keyed table with the layout '{layout}'"
                )
            return
        meta_columns = {
            PART: ("string", "Section and load of the row"),
            _FOLDER: ("string", "Folder of that part"),
        }
        if spec.bucket_columns:
            meta_columns[lookups.KEY_HASH] = (
                "bigint",
                "Hash by which the row is looked up",
            )
        warehouse.create(
            f"{name}_parts",
            spec.with_columns(spec.comment, **meta_columns),
            self._folder,
            _FOLDER,
        )
        self._spark.sql(
            f"CREATE VIEW {self.name} COMMENT {sql_text(spec.comment)} "
            f"TBLPROPERTIES ('layout' = {sql_text(layout)}) AS {self._view_of(())}"
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given parts, that is unaffected by later writes."""
        return self._spark.sql(self._view_of(self.parts() if parts is None else parts))

    def read_around(self, df: DataFrame, series_key: Sequence[str] = ()) -> DataFrame:
        """Read only the sections that ``df`` maps to, or only the matching Parquet pages if it has few keys.

        ``series_key`` lists the columns that identify a series, such as the station. If given, section scans are
        filtered to the series present in ``df``.
        """
        parts = self.parts()
        hash_batches = (
            lookups.collect_pushdown_hashes(df, self.spec)
            if parts and self.spec.bucket_columns
            else None
        )
        if hash_batches is None:
            matching_parts = self._sharing_section(df, parts)
            existing_df = self.read(matching_parts)
            return (
                semi_join(existing_df, stage_distinct_keys(df, series_key), series_key)
                if matching_parts and series_key
                else existing_df
            )
        queries = [
            self._view_of(
                _filter_parts_by_section(
                    parts, [lookups.get_bucket_for_hash(h, self.spec) for h in hashes]
                )
            )
            for hashes in hash_batches
        ]
        return union_by_name(
            self._spark.sql(f"{query} AND {lookups.build_hash_predicate(hashes)}")
            for query, hashes in zip(queries, hash_batches)
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows that match ``df`` on the table's bucket columns."""
        keys_df = stage_distinct_keys(df, self.spec.bucket_columns)
        return semi_join(self.read_around(keys_df), keys_df, self.spec.bucket_columns)

    def parts(self) -> set[str]:
        """Return the names of the table's current parts."""
        return {
            entry for entry in self._listed() if not entry.startswith(_LABEL_PREFIX)
        }

    def label(self) -> str | None:
        """Return the label of the most recent labelled write, if any."""
        return next(
            (
                entry.removeprefix(_LABEL_PREFIX)
                for entry in self._listed()
                if entry.startswith(_LABEL_PREFIX)
            ),
            None,
        )

    def append(self, batch_df: DataFrame, label: str | None = None) -> WriteResult:
        """Append all rows without checking for existing keys."""
        return self._commit(self.spec.conform(batch_df), self.parts(), label)

    def insert_new(
        self, batch_df: DataFrame, on_conflict: str = "skip", arranged: bool = False
    ) -> WriteResult:
        """Insert rows with new keys. With ``on_conflict="error"``, any existing key fails the whole batch.

        Set ``arranged`` if the batch is already partitioned by :mod:`.buckets`, to write it without repartitioning.
        The conflict check then shuffles only its keys, unless there are too many conflicts to broadcast.
        """
        if on_conflict not in ("skip", "error"):
            raise ValueError(
                f"on_conflict must be 'skip' or 'error', not {on_conflict!r}"
            )
        batch_df = self.spec.conform(batch_df)
        current_parts = self.parts()
        if not current_parts:
            if self.spec.date_column and not arranged:
                batch_df = self._by_section(batch_df)
                arranged = True
            return self._commit(batch_df, current_parts, arranged=arranged)
        series_key = (
            [name for name in self.spec.key if name != self.spec.date_column]
            if self.spec.date_column
            else ()
        )
        with cached(batch_df):
            existing_df = (
                self.read_around(batch_df, series_key)
                if self._key_tells_section
                else self._keys_around(batch_df, current_parts)
            )
            # Filter the table to the batch's keys first, so a small batch can be checked without shuffling the table.
            conflicts_df, observation = (
                semi_join(existing_df.select(*self.spec.key), batch_df, self.spec.key),
                Observation(),
            )
            conflicts_df = staged(
                conflicts_df.observe(observation, F.count("*").alias("rows"))
            )
            if (conflict_count := observation.get["rows"]) and on_conflict == "error":
                raise KeyViolationError(
                    f"{self.name} already holds keys of the batch, for example {conflicts_df.take(3)}"
                )
            skip_shuffle = arranged and conflict_count <= MAX_BROADCAST_CONFLICTS
            new_df = anti_join(
                batch_df,
                F.broadcast(conflicts_df) if skip_shuffle else conflicts_df,
                self.spec.key,
            )
            return replace(
                self._commit(
                    new_df if conflict_count else batch_df,
                    current_parts,
                    arranged=skip_shuffle,
                ),
                skipped=conflict_count,
            )

    def insert_checked(
        self, batch_df: DataFrame, on_conflict: str = "skip"
    ) -> WriteResult:
        """Validate that the batch has no null or duplicate keys, then insert it with :meth:`insert_new`."""
        with cached(batch_df):
            require_unique_key(batch_df, self.spec.key)
            return self.insert_new(batch_df, on_conflict)

    def upsert(self, batch_df: DataFrame) -> WriteResult:
        """Insert rows with new keys and replace existing rows with matching keys."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return anti_join(existing_df, updates_df, self.spec.key).unionByName(
                updates_df
            )

        return self.merge(batch_df, upsert_rows)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> WriteResult:
        """Replace the parts that contain any of the batch's keys with ``merge_fn(existing_df, batch_df)``.

        If no parts match, the batch is appended as is. Give non-idempotent merges, such as adding counts, a ``label``:
        retrying the latest merge with the same label is a no-op. If the section cannot be derived from the key, it is
        looked up in the key index. Prefer :mod:`.versioned` for changes that span many sections.
        """
        if label and label == self.label():
            return WriteResult()
        batch_df = self.spec.conform(batch_df)
        current_parts = self.parts()
        if not current_parts:
            return self._commit(batch_df, current_parts, label)
        with cached(batch_df):
            candidate_parts = (
                self._sharing_section(batch_df, current_parts)
                if self._key_tells_section
                else current_parts
            )
            affected_parts = self._holding(batch_df, candidate_parts)
            merged_df = (
                self.spec.conform(merge_fn(self.read(affected_parts), batch_df))
                if affected_parts
                else batch_df
            )
            return self._commit(merged_df, current_parts - affected_parts, label)

    def retire_old_parts(self) -> list[str]:
        """Drop catalog partitions with no current parts, and return the stale paths for a retention policy to delete.

        Call this only when no reader still holds a DataFrame from before the latest write.
        """
        partitions = self._spark.sql(f"SHOW PARTITIONS {self.name}_parts").collect()
        stale_folders = sorted(
            {row[0].partition("=")[2] for row in partitions}
            - self._folders(self.parts())
        )
        if stale_folders:
            partition_specs = ", ".join(
                f"PARTITION ({_FOLDER} = {sql_text(folder)})"
                for folder in stale_folders
            )
            self._spark.sql(f"ALTER TABLE {self.name}_parts DROP {partition_specs}")
        stale_load_ids = (
            sorted(get_load_ids(stale_folders) - get_load_ids(self.parts()))
            if self._index
            else ()
        )
        return [self._path_of(folder) for folder in stale_folders] + [
            self._index.path_of(load_id) for load_id in stale_load_ids
        ]

    @property
    def _sections_per_folder(self) -> int:
        return 10_000 if self.spec.date_column else _BUCKETS_PER_FOLDER

    def _folders(self, parts: Collection[str]) -> set[str]:
        parsed_parts = (part.rpartition("-") for part in parts)
        return {
            f"{int(section) // self._sections_per_folder}-{load_id}"
            for section, _, load_id in parsed_parts
        }

    def _path_of(self, folder: str) -> str:
        range_id, _, load_id = folder.rpartition("-")
        return f"{self._folder}/{load_id}/range={range_id}"

    def _section(self) -> Column:
        if self.spec.bucket_columns:
            return lookups.hash_bucket(self.spec)
        if not self.spec.date_column:
            return F.lit(0)
        period_start = truncate_to_grain(self.spec.date_column, self.spec.grain)
        return zero_if_null(
            year_month_code(period_start) * 100 + F.day(period_start), "int"
        )

    def _by_section(self, df: DataFrame) -> DataFrame:
        """Rebalance the initial load of a date-partitioned table by section in a single pass.

        Range partitioning would need an extra scan to sample its bounds. Adaptive query execution coalesces small
        sections and splits large ones, so the task count scales with the data.
        """
        return (
            df.withColumn("section", self._section())
            .hint("rebalance", "section")
            .drop("section")
        )

    def _sharing_section(self, df: DataFrame, parts: set[str]) -> set[str]:
        """Filter ``parts`` to the sections in ``df``. The collect is bounded by the number of periods or buckets."""
        if parts and self.spec.bucket_columns:
            return _filter_parts_by_section(
                parts, collect_distinct(df, self._section(), enough=self.spec.buckets)
            )
        sections = df.select(self._section()).distinct().collect() if parts else ()
        return _filter_parts_by_section(parts, [section for (section,) in sections])

    def _keys_around(self, batch_df: DataFrame, parts: set[str]) -> DataFrame:
        """Return the keys in ``parts`` with their part names. The index, if any, prunes most keys not in the batch."""
        if self._index:
            return self._index.around(batch_df, parts)
        return self._spark.sql(self._view_of(parts, columns=[PART, *self.spec.key]))

    def _holding(self, batch_df: DataFrame, parts: set[str]) -> set[str]:
        """Return the subset of ``parts`` that contain any of the batch's keys."""
        keys_df = self._keys_around(batch_df, parts)
        return {
            part
            for (part,) in semi_join(keys_df, batch_df, self.spec.key)
            .select(PART)
            .distinct()
            .collect()
        }

    def _view_of(
        self,
        parts: Collection[str],
        label: str | None = None,
        columns: Collection[str] = (),
    ) -> str:
        """Build the query that selects ``parts``. A label is persisted in the query text as a dummy part name."""
        filters = {
            _FOLDER: self._folders(parts),
            PART: [*parts, f"{_LABEL_PREFIX}{label}"] if label else parts,
        }
        predicates = [
            f"{name} IN ({','.join(map(sql_text, sorted(values))) or 'NULL'})"
            for name, values in filters.items()
        ]
        return f"SELECT {', '.join(columns or self.spec.columns)} FROM {self.name}_parts WHERE {' AND '.join(predicates)}"

    def _listed(self) -> list[str]:
        view_metadata = {
            row[0]: row[1]
            for row in self._spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        return re.findall(
            r"'([\w-]+)'", view_metadata["View Text"].rpartition(f" {PART} IN ")[2]
        )

    def _commit(
        self,
        df: DataFrame,
        retained_parts: set[str],
        label: str | None = None,
        tier: int = 0,
        arranged: bool = False,
    ) -> WriteResult:
        if label and not re.fullmatch(r"\w+", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        load_id = f"{tier}{generate_unique_id()[:11]}"
        observation = Observation()
        options = {}
        sort_column = self.spec.date_column
        if self.spec.bucket_columns:
            options = lookups.WRITE_OPTIONS
            sort_column = lookups.KEY_HASH
            df = df.withColumn(sort_column, lookups.key_hash(self.spec))
        order_by = [sort_column, *self.spec.key] if sort_column else self.spec.key
        if not arranged:
            # Range partitioning yields a few sorted files per folder and splits skewed sections or days.
            df = (
                df.repartitionByRange(*order_by)
                if sort_column
                else df.hint("rebalance", *order_by)
            )
        (
            df.withColumn("section", self._section())
            .observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set("section").alias("sections"),
            )
            .withColumn("range", F.floor(F.col("section") / self._sections_per_folder))
            .sortWithinPartitions("range", *order_by)
            .select(
                *df.columns,
                F.concat("section", F.lit(f"-{load_id}")).alias(PART),
                "range",
            )
            .write.options(**options)
            .partitionBy("range")
            .parquet(f"{self._folder}/{load_id}")
        )
        result = WriteResult(
            observation.get["rows"],
            frozenset(
                f"{section}-{load_id}" for section in observation.get["sections"]
            ),
        )
        if paths := {
            folder: sql_text(self._path_of(folder))
            for folder in self._folders(result.parts)
        }:
            partition_specs = [
                f"PARTITION ({_FOLDER}='{folder}') LOCATION {path}"
                for folder, path in paths.items()
            ]
            self._spark.sql(
                f"ALTER TABLE {self.name}_parts ADD {' '.join(partition_specs)}"
            )
            if self._index:
                self._index.add(
                    load_id,
                    self._spark.sql(
                        self._view_of(result.parts, columns=[PART, *self.spec.key])
                    ),
                )
        self._spark.sql(
            f"ALTER VIEW {self.name} AS {self._view_of(retained_parts | result.parts, label or self.label())}"
        )
        log.info("Wrote %d rows to %s", result.rows, self.name)
        self._compact(retained_parts | result.parts, tier)
        return result

    def _compact(self, parts: set[str], tier: int) -> None:
        """Compact a section's parts in ``tier`` into one part in the next tier once it reaches ``PARTS_PER_TIER``.

        This keeps both the part count and write amplification logarithmic in the number of loads. A load much larger
        than the others, such as a full backfill, is not compacted until there are loads of a similar size.
        """
        parts_to_compact = _find_parts_to_compact(
            {part for part in parts if part.rpartition("-")[2][0] == str(tier)}
        )
        load_sizes = {
            load_id: self._bytes_of(load_id)
            for load_id in get_load_ids(parts_to_compact)
        }
        max_load_bytes = max(
            SMALL_LOAD_BYTES,
            sum(load_sizes.values()) * PARTS_PER_TIER / (PARTS_PER_TIER + 1),
        )
        if parts_to_compact := _find_parts_to_compact(
            {
                part
                for part in parts_to_compact
                if load_sizes[part.rpartition("-")[2]] <= max_load_bytes
            }
        ):
            self._commit(
                self._condense(self.read(parts_to_compact)),
                parts - parts_to_compact,
                tier=min(tier + 1, 9),
            )

    def _bytes_of(self, load_id: str) -> int:
        fs, path = get_file_system(self._spark, f"{self._folder}/{load_id}")
        return fs.getContentSummary(path).getLength()


def append_rows(
    warehouse: Warehouse, df: DataFrame, name: str, comment: str = ""
) -> int:
    """Append ``df`` to an unkeyed table, creating it from the DataFrame's schema if needed. Return the row count."""
    return KeyedTable(warehouse, name, TableSpec.of(df, comment)).append(df).rows
