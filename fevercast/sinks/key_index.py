"""A secondary index for key lookups in tables partitioned by a non-key column, such as cases by month of onset.

Each load also writes its keys and the part containing each, using the layout in :mod:`.lookups`. An entry is valid only
while its part is current, so the index needs no separate commit and an interrupted load can't leave it inconsistent.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.operators.frames import union_by_name
from fevercast.schemas import TableSpec
from fevercast.sinks import lookups

PART = "part"


def get_load_ids(parts: Collection[str]) -> set[str]:
    """Extract the load IDs from part or folder names."""
    return {part.rpartition("-")[2] for part in parts}


@dataclass(frozen=True)
class KeyIndex:
    """A key-to-part index for the table stored in ``folder``."""

    spec: TableSpec
    folder: str

    def path_of(self, load_id: str) -> str:
        return f"{self.folder}/keys-{load_id}"

    def add(self, load_id: str, written_df: DataFrame) -> None:
        """Index the rows written by a load, before they are committed."""
        entries = written_df.select(
            lookups.key_hash(self.spec).alias(lookups.KEY_HASH), PART, *self.spec.key
        )
        sorted_entries = entries.repartitionByRange(
            lookups.KEY_HASH
        ).sortWithinPartitions(lookups.KEY_HASH)
        sorted_entries.write.options(**lookups.WRITE_OPTIONS).parquet(
            self.path_of(load_id)
        )

    def around(self, batch_df: DataFrame, parts: Collection[str]) -> DataFrame:
        """Return candidate keys from ``parts``, each with its ``part``: a superset of those that match the batch."""
        key_ddl = ", ".join(
            f"{name} {self.spec.columns[name][0]}" for name in self.spec.key
        )
        reader = batch_df.sparkSession.read.schema(
            f"{lookups.KEY_HASH} bigint, {PART} string, {key_ddl}"
        )
        entries = reader.parquet(*map(self.path_of, get_load_ids(parts))).filter(
            F.col(PART).isin(sorted(parts))
        )
        hash_groups = lookups.collect_pushdown_hashes(batch_df, self.spec)
        return (
            entries
            if hash_groups is None
            else union_by_name(
                entries.filter(lookups.build_hash_predicate(hashes))
                for hashes in hash_groups
            )
        )
