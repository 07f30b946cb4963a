"""CSV exports for tools outside Spark.

Each export is a subfolder named after its dataset. A rerun writes to a staging folder and replaces the export only when
complete, so reading that path returns exactly the latest rows. Nothing is deleted: the previous export is archived under
``_superseded``, which Spark's readers skip, and the folder's other contents are left untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fevercast.runtime import get_file_system, generate_unique_id
from fevercast.sinks.warehouse import validate_table_name
from fevercast.sources.csv import CSV_OPTIONS

_MARKER_FILE = "_EXPORT"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = get_file_system(
        spark, source
    ), get_file_system(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def export_csv(df: DataFrame, folder: str | os.PathLike, name: str) -> str:
    """Write ``df`` to ``<folder>/<name>`` as CSV with headers and return that path.

    Raises ``FileExistsError`` without modifying the path if it exists and is not a previous export.
    """
    spark = df.sparkSession
    export_path = f"{folder}/{validate_table_name(name)}"
    run_id = f"{name}-{generate_unique_id()}"
    is_rerun = _exists(spark, export_path)
    if is_rerun and not _exists(spark, f"{export_path}/{_MARKER_FILE}"):
        raise FileExistsError(f"{export_path} exists and is not an export")
    staging_path = f"{folder}/_incoming-{run_id}"
    df.write.options(**CSV_OPTIONS).csv(staging_path)
    fs, marker_path = get_file_system(spark, f"{staging_path}/{_MARKER_FILE}")
    fs.createNewFile(marker_path)
    if is_rerun:
        _move(spark, export_path, f"{folder}/_superseded/{run_id}")
    _move(spark, staging_path, export_path)
    return export_path
