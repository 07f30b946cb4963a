"""Spark session setup, shared scratch storage, and staging and caching of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fevercast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def generate_unique_id() -> str:
    """Generate a random ID that is safe to use in file, table and partition names."""
    return uuid.uuid4().hex[:16]


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fevercast-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_id()}"


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and host, so that tasks resolve it to the same location."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder shared by all executors, with the same lifetime as :func:`staged` data."""
    scope_folder = _staging_folder.get()
    folder = qualify_path(
        spark,
        f"{scope_folder or get_shared_folder(spark)}/{prefix}-{generate_unique_id()}",
    )
    fs, path = get_file_system(spark, folder)
    fs.mkdirs(path)
    if scope_folder is None:
        fs.deleteOnExit(path)
    return folder


def staged(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder, truncating lineage. The result survives executor loss.

    The files are deleted when the enclosing :func:`staging_scope` exits, or on application exit if there is none.
    """
    spark = rows.sparkSession
    scope_folder = _staging_folder.get()
    folder = f"{scope_folder or get_shared_folder(spark)}/stage-{generate_unique_id()}"
    rows.write.parquet(folder, compression=compression)
    if scope_folder is None:
        fs, path = get_file_system(spark, folder)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new staging folder within the context and delete it on exit."""
    folder = new_scratch_path(spark, "staging")
    token = _staging_folder.set(folder)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        fs, path = get_file_system(spark, folder)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across actions. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy work, which adaptive execution would coalesce into too few tasks."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
