"""Access to the catalog database that jobs read tables from and publish results to."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fevercast.operators.keys import require_unique_key
from fevercast.runtime import get_file_system, new_scratch_path, generate_unique_id
from fevercast.schemas import TableSpec

log = logging.getLogger(__name__)


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal, since DDL does not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_columns_ddl(columns: Mapping[str, tuple[str, str]]) -> str:
    """Build the column definitions for a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"`{name}` {data_type}" + (f" COMMENT {sql_text(comment)}" if comment else "")
        for name, (data_type, comment) in columns.items()
    )


def validate_table_name(name: str) -> str:
    """Validate that a table name, optionally database-qualified, is safe to use in SQL and paths, and return it."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"Not a plain table or database name: {name!r}")
    return name


@dataclass(frozen=True)
class Warehouse:
    """A catalog database and the root folder for the tables written through it."""

    spark: SparkSession = field(repr=False)
    database: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, folder: str | None = None
    ) -> Warehouse:
        """Open a database, creating it if it does not exist. ``folder`` defaults to the database location."""
        location_clause = f"LOCATION {sql_text(folder)}" if folder else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {validate_table_name(database)} {location_clause}"
        )
        return cls(
            spark, database, folder or spark.catalog.getDatabase(database).locationUri
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch database in the cluster's shared folder."""
        return cls.open(
            spark,
            f"scratch_{generate_unique_id()}",
            new_scratch_path(spark, "warehouse"),
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name. Already qualified names are returned unchanged."""
        return validate_table_name(name if "." in name else f"{self.database}.{name}")

    def location(self, name: str) -> str:
        """Return the storage location of a table."""
        return f"{self.folder}/{validate_table_name(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def create(
        self, name: str, spec: TableSpec, folder: str, partitioned_by: str | None = None
    ) -> None:
        """Create an external Parquet table at ``folder`` with the spec's schema and comments, if it does not exist."""
        table = self.qualified(name)
        if "." in name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]}")
        fs, path = get_file_system(self.spark, folder)
        fs.mkdirs(path)
        partition_clause = (
            f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({build_columns_ddl(spec.columns)}) USING parquet {partition_clause} "
            f"LOCATION {sql_text(folder)} COMMENT {sql_text(spec.comment)}"
        )

    def require_columns(self, name: str, spec: TableSpec) -> None:
        """Raise ``ValueError`` if the existing table's schema does not match ``spec``."""
        actual_dtypes = self.read(name).dtypes
        if actual_dtypes != [
            (column, data_type) for column, (data_type, _) in spec.columns.items()
        ]:
            raise ValueError(
                f"{self.qualified(name)} exists with other columns: {actual_dtypes}"
            )

    def publish(
        self,
        df: DataFrame,
        name: str,
        spec_or_comment: TableSpec | str,
        unique: Sequence[str] = (),
    ) -> int:
        """Atomically overwrite a table with ``df`` and return the row count.

        ``spec_or_comment`` is the table's specification, or just its comment. Rows are written to a new folder, and the
        table location is switched only after the write completes and the ``unique`` key is checked for duplicates.
        Until then readers see the previous data, whose files are left in place.
        """
        spec = (
            TableSpec.of(df, spec_or_comment)
            if isinstance(spec_or_comment, str)
            else spec_or_comment
        )
        df = spec.conform(df)
        table_exists = self.exists(name)
        if table_exists:
            self.require_columns(name, spec)

        folder = f"{self.location(name)}/{generate_unique_id()}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
        if unique:
            require_unique_key(
                self.spark.read.schema(df.schema).parquet(folder), unique
            )

        if table_exists:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {sql_text(folder)}"
            )
        else:
            self.create(name, spec, folder)
        log.info(
            "Published %d rows as %s", observation.get["rows"], self.qualified(name)
        )
        return observation.get["rows"]
