"""Parse and validate the strain and cluster codes in case data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fevercast.functions.parsing import parse_digits
from fevercast.functions.values import sentinel_to_null

# The four serotypes of the virus. Weekly returns label a strain with a capital D followed by any single digit.
SEROTYPES = (1, 2, 3, 4)
STRAIN_LABELS = {code: f"D{code}" for code in range(10)}


def is_strain_label(label: Column) -> Column:
    """Return true for a valid label such as ``D2``, and false for ``d2`` or ``untyped``."""
    return label.isin(*STRAIN_LABELS.values())


def strain_code(label: Column) -> Column:
    """Extract the numeric code from a label, e.g. 2 from ``D2``. Return null for a malformed label."""
    return F.when(is_strain_label(label), label.substr(2, 1).try_cast("int"))


def contains_serotype(serotypes: Column, serotype: int) -> Column:
    """Check whether a comma-separated string contains the serotype as a token. The result is never null."""
    return F.coalesce(serotypes.rlike(rf"(?:^|,) *{serotype} *(?:,|\z)"), F.lit(False))


def cluster_number(text: Column) -> Column:
    """Parse a cluster number from a string of digits. Return null (no cluster) for 0 or any other text."""
    return sentinel_to_null(parse_digits(text), 0)
