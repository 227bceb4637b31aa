"""Read text and JSON Lines files as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by, with_columns
from wordweir.scaling.joins import lookup_join, measure
from wordweir.session import materialize
from wordweir.sources.tables import (
    LINE_SCHEMA,
    build_file_stream_reader,
    stream_parquet,
)

_LINE_SOURCE_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line_text",
)


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read a line table, text file or directory as ``line_id, file_name, line_no, line_text``."""
    if is_parquet_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    raw_lines = spark.read.text(path, recursiveFileLookup=True)
    return add_line_numbers(raw_lines.selectExpr(*_LINE_SOURCE_COLUMNS), first_id)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream a line table or text file directory. Apply ``add_line_numbers`` to each batch."""
    if is_parquet_table(path):
        return stream_parquet(spark, path, LINE_SCHEMA)
    return (
        build_file_stream_reader(spark)
        .text(path, recursiveFileLookup=True)
        .selectExpr(*_LINE_SOURCE_COLUMNS)
    )


def add_line_numbers(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Add line numbers, if missing, to lines read directly from complete text files.

    ``line_no`` starts at 1 in each file. ``line_id`` starts at ``first_id`` and runs across all
    files in name order. Large files are read in parallel splits, and numbering their lines needs
    only one row count per split.
    """
    if "line_no" in lines.columns:
        return lines
    indexed_lines = materialize(
        with_columns(lines, row_id="monotonically_increasing_id()")
    )
    split_keys = ["file_name", "split_start"]
    split_offsets = aggregate_by(
        indexed_lines, split_keys, n="count(*)", last_row_id="max(row_id)"
    ).selectExpr(
        *split_keys,
        "last_row_id",
        "sum(n) OVER (PARTITION BY file_name ORDER BY split_start) AS last_line_no",
        f"sum(n) OVER (ORDER BY file_name, split_start) + {first_id - 1} AS last_line_id",
    )
    return lookup_join(indexed_lines, measure(split_offsets), split_keys).selectExpr(
        "last_line_id - (last_row_id - row_id) AS line_id",
        "file_name",
        "last_line_no - (last_row_id - row_id) AS line_no",
        "line_text",
    )
