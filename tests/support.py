"""Test helpers for querying tables with DuckDB and comparing results."""

import json
import math
import tempfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from fevercast.sources.stored import SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), round(value, 7))
        for value in row
        if isinstance(value, float)
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if hasattr(result, "to_pydict"):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(_values_equal, *pair))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_rows_equal(actual_df, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def finished_tasks(spark):
    """Yield a list that is populated on exit with each task's input, shuffle write and output record counts."""
    tasks, jvm, sc = [], spark._jvm, spark._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *log_args, log_conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, (Path(log_dir) / "events").read_text().splitlines()
        ):
            if metrics := event.get("Task Metrics"):
                shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                read, written = (
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Output Metrics"]["Records Written"],
                )
                tasks.append({"read": read, "shuffled": shuffled, "written": written})


def total(tasks, metric):
    return sum(task[metric] for task in tasks)


class SimulatedInterrupt(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def stopping(monkeypatch, owner, name, when=lambda *args, **kwargs: True):
    """Patch a function to raise :class:`SimulatedInterrupt` instead of running for calls that match ``when``."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedInterrupt(name)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield


def negative_binomial_logpmf(counts, mean, size):
    """Compute the negative binomial log-PMF directly from its definition."""
    counts = np.asarray(counts, float)
    mean = np.asarray(mean, float)
    lgamma = np.vectorize(math.lgamma)
    log_coefficient = lgamma(counts + size) - lgamma(size) - lgamma(counts + 1)
    return (
        log_coefficient
        + size * np.log(size / (size + mean))
        + counts * np.log(mean / (size + mean))
    )
