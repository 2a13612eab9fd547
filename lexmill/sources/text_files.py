"""Read plain-text files as tables of numbered lines.

Files are read in splits like any other text input, so a file need not fit in a single task. Lines
end in LF or CRLF, and one byte order mark at the start of a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.text import strip
from lexmill.relational.joins import lookup_join
from lexmill.relational.ranking import with_running_total
from lexmill.storage.scratch import materialize

_SPLIT_KEYS = ["file", "offset"]


def read_books(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one file per book as ``(book_id, line_no, text)``.

    The id is the first number in the file name, or a hash of the name if it has no number. Files
    that share a number are treated as volumes of one book, ordered by file name.
    """
    lines, splits = _read_splits(spark, folder, F.col("_metadata.file_name"))
    parsed_id = F.regexp_extract("file", r"^-\d+|\d+", 0).try_cast("long")
    splits = splits.withColumn("book_id", F.coalesce(parsed_id, F.xxhash64("file")))
    book_window = Window.partitionBy("book_id").orderBy(*_SPLIT_KEYS)
    splits = splits.withColumn("last_line", F.sum("n").over(book_window))
    return _with_line_numbers(lines, splits).select("book_id", "line_no", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as ``(line_no, line)``, numbering lines consecutively across files."""
    lines, splits = _read_splits(spark, path, F.col("_metadata.file_path"))
    splits = with_running_total(
        splits, [F.col(name) for name in _SPLIT_KEYS], F.col("n"), "last_line"
    )
    return _with_line_numbers(lines, splits).select(
        "line_no", F.col("text").alias("line")
    )


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """Read one query per line as ``(query_id, query)``, using the line number as the id."""
    return read_lines(spark, path).toDF("query_id", "query")


def read_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Read one token per line from a file or folder as ``term``, with whitespace trimmed."""
    return spark.read.text(path, lineSep="\n").select(strip("value").alias("term"))


def _read_splits(
    spark: SparkSession, path: str, file_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the lines, with a ``serial`` that increments within each split, and split stats."""
    line = F.col("value")
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            file_col.alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("serial"),
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
            .otherwise(line)
            .alias("text"),
        )
    )
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    return lines, splits


def _with_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    splits = materialize(splits)
    line_no = F.col("last_line") - (F.col("last_serial") - F.col("serial"))
    return lookup_join(lines, splits, _SPLIT_KEYS, traffic=splits).withColumn(
        "line_no", line_no
    )
