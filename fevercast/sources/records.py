"""Read CSV files whose quoted cells may contain line breaks.

Spark's built-in ``multiLine`` reader uses one task per file. This module reads file splits as plain lines and then
determines which lines fall inside quotes, so a file of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.parsing import split_cells
from fevercast.operators.lines import assemble_multiline_records
from fevercast.sources.files import Delivery, read_lines


def read_records(
    spark: SparkSession, delivery: Delivery, name_pattern: str = "*"
) -> DataFrame:
    """Read all non-empty CSV records under a folder, including headers, keyed by ``file_path`` and ``record_no``.

    ``start_line`` is the line on which a record starts. Its ``cells`` have double quotes removed and are then trimmed
    of spaces, but are otherwise unchanged.
    """
    records = assemble_multiline_records(
        read_lines(spark, delivery, name_pattern, verbatim=True)
    )
    cells = F.transform(
        split_cells(F.col("line_text")),
        lambda cell: F.trim(F.replace(cell, F.lit('"'))),
    )
    return records.select(
        "file_path",
        "record_no",
        F.col("line_no").alias("start_line"),
        cells.alias("cells"),
    )
