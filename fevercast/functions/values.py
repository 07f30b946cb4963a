"""Column expressions for null handling and validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_measured(column: str) -> Column:
    """Check whether a value is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return F.when(~F.isnan(column), F.col(column))


def sentinel_to_null(value: Column, sentinel: object) -> Column:
    """Replace a source's missing-value sentinel with null."""
    return F.nullif(value, F.lit(sentinel))


def zero_if_null(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to the given type."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def matching_numbers(conditions: Mapping[int, Column]) -> Column:
    """Return an array of the keys whose condition is true, in mapping order. Keys must be non-negative."""
    candidates = [
        F.when(condition, number).otherwise(-1)
        for number, condition in conditions.items()
    ]
    return F.array_remove(F.array(*candidates), -1)


def log_exposure(population: Column | str, per: float = 100_000) -> Column:
    """Return the rate model offset ``ln(population / per)``, or null if the population is not positive."""
    return F.ln(F.try_divide(population, F.lit(float(per))))
