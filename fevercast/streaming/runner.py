"""Read incoming files as streams and merge each micro-batch into keyed tables.

Data may arrive years late and is never dropped, so there are no watermarks. Where possible, the target table is a job's
only state; other jobs use Spark's state store. Every merge is either idempotent or labelled with its batch ID, so the
batch that Spark replays after a restart is not double-counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fevercast.runtime import staged, staging_scope, generate_unique_id
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.versioned import VersionedTable
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.files import decode_text, source_file_path, source_file_mtime
from fevercast.sources.stored import SCHEMAS

# Spark's default state store keeps all state on the heap and copies it for each batch. RocksDB saves only the changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH = "batch"
_start_lock = Lock()


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder, using the schema of the stored table ``table_name``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    name_pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the text files under a folder as numbered lines.

    Each file is read whole, which suits weekly files and bulletins; ``name_pattern`` should exclude the archives.
    """
    files = (
        _build_stream_reader(spark, files_per_batch)
        .option("pathGlobFilter", name_pattern)
        .text(folder, wholetext=True)
    )
    line_texts = F.split(decode_text(F.col("value"), F.lit(False)), r"\r\n|\r|\n")
    lines = files.select(
        source_file_path(),
        F.posexplode(line_texts).alias("line_no", "line_text"),
        source_file_mtime(),
    )
    return lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def merge_by_sum(
    key_columns: Sequence[str], *measures: str
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that merges a batch with existing rows by summing the measures per key."""

    def combine(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            existing.unionByName(batch)
            .groupBy(*key_columns)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )

    return combine


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any :data:`STATE_SETTINGS` missing from the session so that a query copies them on start."""
    with _start_lock:
        missing_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start(
    warehouse: Warehouse,
    target: KeyedTable | VersionedTable,
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, str], object],
    interval: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch(batch, label)`` for each micro-batch.

    The callback must merge into ``target`` under that label. With an ``interval`` such as ``"5 minutes"`` the query
    keeps running; without one it stops after processing all available data. The checkpoint is stored next to the
    table's files. If either is lost, the query fails rather than produce incorrect counts. Computing a batch of a
    ``stateful`` stream updates the state, so it is materialised exactly once, however often ``merge_batch`` uses it.
    """
    spark = warehouse.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_merged_id = (
            int(label.removeprefix(_BATCH)) if (label := target.label()) else -1
        )
        if batch_id - last_merged_id not in (0, 1):
            raise RuntimeError(
                f"{target.name} is at batch {last_merged_id}, but its checkpoint is at batch {batch_id}"
            )
        with staging_scope(spark):
            # A streaming query runs in its own session. Pass the batch to the caller's session through a global temp
            # view to use that session's adaptive query execution and catalog state.
            view_name = f"batch_{generate_unique_id()}"
            (staged(batch) if stateful else batch).createGlobalTempView(view_name)
            try:
                merge_batch(
                    spark.table(
                        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                    ),
                    f"{_BATCH}{batch_id}",
                )
            finally:
                spark.catalog.dropGlobalTempView(view_name)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.location(f"{target.name}_checkpoint")
    )
    with _apply_state_settings(spark):
        return (
            writer.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
