"""Transformations on text files represented as rows of ``file_path``, ``line_no`` and ``line_text``.

File sizes can be heavily skewed, so no transformation shuffles a whole file to one task. Files are split into blocks
of consecutive line numbers; file-level values are aggregated from one summary row per block and joined back by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from fevercast.runtime import staged, get_parallelism

BLOCK_LINES = 1 << 16
BLOCK_KEY = ["file_path", "block"]


def _with_block_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))


def get_block_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file block with the line number and text of the file's header (its lowest-numbered line).

    Line numbers are computed first, because including the text in the aggregate would sort all lines. The text is then
    read only from lines up to the highest header line number.
    """
    block_starts = (
        _with_block_id(lines).groupBy(*BLOCK_KEY).agg(F.min("line_no").alias("first"))
    )
    observation = Observation()
    header_numbers = block_starts.select(
        *BLOCK_KEY,
        F.min("first").over(Window.partitionBy("file_path")).alias("header_no"),
    )
    header_numbers = staged(
        header_numbers.observe(observation, F.max("header_no").alias("header_no"))
    )
    candidates = lines.filter(F.col("line_no") <= (observation.get["header_no"] or 0))
    header_texts = candidates.selectExpr(
        "file_path", "line_no AS header_no", "line_text AS header_text"
    )
    return header_numbers.join(header_texts, ["file_path", "header_no"])


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header, joined with all columns of ``headers``.

    ``headers`` comes from :func:`get_block_headers`. Callers can add file-level columns to it and filter out unwanted
    files. It is staged so that Spark has accurate size statistics when choosing between a broadcast and a shuffle join.
    """
    non_empty = _with_block_id(lines.filter(F.col("line_text") != ""))
    return non_empty.join(staged(headers), BLOCK_KEY).filter(
        F.col("line_no") > F.col("header_no")
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_text`` and ``data_lines`` count."""
    header = F.min_by("line_text", "line_no")
    non_empty_count = F.count_if(F.col("line_text") != "")
    return lines.groupBy("file_path").agg(
        header.alias("header_text"),
        (non_empty_count - (header != "").cast("int")).alias("data_lines"),
    )


def skip_leading_lines(lines: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` lines of each file. Spark applies the rank limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    leading = lines.select("file_path", "line_no", position.alias("position")).filter(
        F.col("position") <= count
    )
    return lines.join(leading, ["file_path", "line_no"], "left_anti")


def number_data_lines(lines: DataFrame, drop_first_if: Column) -> DataFrame:
    """Add a 1-based ``row_no`` to each file's data lines, after dropping the first if it matches ``drop_first_if``."""
    data = data_lines(lines, get_block_headers(lines).drop("header_text"))
    blocks = data.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("size"),
        F.min("line_no").alias("first"),
        F.min(F.when(drop_first_if, F.col("line_no"))).alias("first_match"),
    )
    file_window = Window.partitionBy("file_path")
    first_line_no = F.min("first").over(file_window)
    offsets = blocks.select(
        *BLOCK_KEY,
        (F.sum("size").over(file_window.orderBy("block")) - F.col("size")).alias(
            "lines_before"
        ),
        first_line_no.eqNullSafe(F.min("first_match").over(file_window))
        .cast("int")
        .alias("dropped"),
    )
    block_row_no = F.row_number().over(
        Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    )
    row_no = F.col("lines_before") + block_row_no - F.col("dropped")
    return (
        data.join(offsets, BLOCK_KEY)
        .select(*lines.columns, row_no.alias("row_no"))
        .filter(F.col("row_no") > 0)
    )


def without_second_header(lines: DataFrame) -> DataFrame:
    """Return numbered data lines, dropping a file's first one as a repeated header if it contains "date"."""
    return number_data_lines(lines, drop_first_if=F.col("line_text").rlike("(?i)date"))


def _cumulative_window(window: WindowSpec, this_row: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if this_row else -1
    )


def _block_quote_states(parity_df: DataFrame) -> DataFrame:
    """Return each block's initial parser state: ``in_quotes``, the open record's first line and the prior record count.

    Whether a block starts inside quotes depends on the preceding blocks, so its records are counted for both cases.
    """
    start_conditions = [F.col("odd_before") == in_quotes for in_quotes in (0, 1)]
    blocks = parity_df.groupBy(*BLOCK_KEY).agg(
        F.bit_xor("odd").alias("odd"),
        F.array(
            *[
                F.max(F.when(is_start, F.col("line_no")))
                for is_start in start_conditions
            ]
        ).alias("last_start"),
        F.array(
            *[
                F.count_if(is_start & (F.col("line_text") != ""))
                for is_start in start_conditions
            ]
        ).alias("records"),
    )
    preceding_window = _cumulative_window(
        Window.partitionBy("file_path").orderBy("block"), this_row=False
    )
    return blocks.withColumn(
        "in_quotes", F.zeroifnull(F.bit_xor("odd").over(preceding_window))
    ).select(
        *BLOCK_KEY,
        "in_quotes",
        F.max(F.get("last_start", "in_quotes"))
        .over(preceding_window)
        .alias("open_since"),
        F.zeroifnull(F.sum(F.get("records", "in_quotes")).over(preceding_window)).alias(
            "records_before"
        ),
    )


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field and add a 1-based ``record_no`` to each file's non-empty records.

    A line ends a record only after an even number of double quotes, so an unclosed quote runs to the end of its file.
    Each record keeps the ``line_no`` of its first line.
    """
    text = F.col("line_text")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    line_parity = _with_block_id(lines).withColumn(
        "odd", (F.length(text) - F.length(F.replace(text, F.lit('"')))) % 2
    )
    parity_df = line_parity.withColumn(
        "odd_before",
        F.zeroifnull(
            F.bit_xor("odd").over(_cumulative_window(block_window, this_row=False))
        ),
    )
    is_start = F.col("odd_before") == F.col("in_quotes")
    running_window = _cumulative_window(block_window, this_row=True)
    numbered = parity_df.join(_block_quote_states(parity_df), BLOCK_KEY).withColumns(
        {
            "first_line": F.coalesce(
                F.max(F.when(is_start, F.col("line_no"))).over(running_window),
                "open_since",
            ),
            "record_no": F.col("records_before")
            + F.count_if(is_start & (text != "")).over(running_window),
        }
    )
    record_key = ["file_path", "first_line", "record_no"]
    record_lines = numbered.filter(~is_start | (text != ""))
    # Most records are a single line, so partial aggregation before the shuffle would only take memory from the windows.
    grouped = record_lines.repartition(
        get_parallelism(lines.sparkSession), *record_key
    ).groupBy(*record_key)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"], "\n"
    )
    records = grouped.agg(
        record_text.alias("line_text"), F.min("received_at").alias("received_at")
    )
    return records.selectExpr(
        "file_path", "first_line AS line_no", "line_text", "received_at", "record_no"
    )
