"""Stage intermediate results of corpus-scale jobs, minimizing disk usage and retention time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from fevercast.runtime import staged, staging_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup while any thread is staging in this session. The last to exit restores the setting."""
    with _lock:
        _original_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        _active_writers[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _original_settings.pop(spark))


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared staging directory and let Spark delete the upstream shuffle files immediately."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return staged(rows, compression="zstd")


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build``, then delete any intermediate results it staged."""
    outer_context = copy_context()
    with staging_scope(spark):
        return outer_context.run(stage, build())
