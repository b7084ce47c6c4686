"""Read raw text as ``(line_no, raw_line)`` rows.

The suffix of the file or folder path determines the format:

* ``.parquet``: a table with these two columns.
* ``.numbered``: text in which the producer prefixes each line with a line number and a tab, so that
  late and redelivered lines can be detected. The only line separator is a line feed.
* anything else: plain text, numbered from 1 by position, with files in natural sort order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    size,
    when,
)

from starcast import schemas
from starcast.cluster import materialize, repartition_small_input
from starcast.operators.ordering import add_row_numbers_from_runs
from starcast.sources import files

# A transformation that adds columns to raw lines without dropping or reordering rows.
Parser = Callable[[DataFrame], DataFrame]


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has the ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")


def is_numbered_text(path: str) -> bool:
    """Return whether ``path`` has the ``.numbered`` suffix used for text with line numbers."""
    return path.rstrip("/").endswith(".numbered")


def has_sender_line_numbers(path: str) -> bool:
    """Return whether line numbers under ``path`` are producer-assigned rather than positional."""
    return is_parquet(path) or is_numbered_text(path)


def parse_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Split ``value`` into ``line_no`` and ``raw_line``; a missing line number fails the job."""
    parts = F.split("value", "\t", 2)
    line_no = when(size(parts) == 2, parts[0].try_cast("bigint"))
    parse_error = raise_error(concat(lit("line without a number and a tab: "), "value"))
    columns = {"line_no": coalesce(line_no, parse_error), "raw_line": get(parts, 1)}
    return text_df.withColumns(columns).drop("value")


def _split_sort_key(split: Row) -> tuple:
    return files.natural_order(split.file_path), split.file_path, split.file_block_start


def _read_plain_text(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    raw_df = spark.read.text(path).select(
        col("value").alias("raw_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    numbered_df = add_row_numbers_from_runs(
        parse(raw_df), ["file_path", "file_block_start"], "line_no", _split_sort_key
    )
    return numbered_df.selectExpr("line_no", "* EXCEPT (line_no)")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, including redelivered duplicates."""
    if is_parquet(path):
        return spark.read.schema(schemas.LINES).parquet(path)
    if is_numbered_text(path):
        return parse_numbered_lines(spark.read.text(path, lineSep="\n"))
    return _read_plain_text(spark, path, lambda lines: lines)


def store_parsed_lines(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    """Parse the lines under ``path`` and materialise the result without the raw text."""

    def parse_and_drop_raw(lines: DataFrame) -> DataFrame:
        return parse(lines).drop("raw_line")

    if has_sender_line_numbers(path):
        return materialize(
            parse_and_drop_raw(repartition_small_input(read_lines(spark, path)))
        )
    return _read_plain_text(spark, path, parse_and_drop_raw)


def read_distinct_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under ``path``, deduplicating redelivered lines."""
    lines = read_lines(spark, path)
    return lines.distinct() if has_sender_line_numbers(path) else lines
