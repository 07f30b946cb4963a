"""Helpers for creating, reshaping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def unpack_rows(
    df: DataFrame, unpack: Callable[..., Iterable[tuple]], ddl: str, batch_size: int
) -> DataFrame:
    """Flat-map ``unpack`` over the values of each row (e.g. a file), in output batches of up to ``batch_size`` rows."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            [value.as_py() for value in values]
            for batch in batches
            for values in zip(*batch.columns)
        )
        rows = chain.from_iterable(starmap(unpack, inputs))
        while chunk := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(unpack_batches, ddl)


def conform_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their SQL types, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in column_types.items()
        ]
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each once per row regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which re-evaluates chained parsing steps many
    times. Spark does not push such filters through a generator, so a single-row generator produces the columns.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], F.inline(F.array(values))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like :func:`union_by_name`, prepending a column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
