"""Input table schemas, and loaders for Parquet and raw files."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.sources import feed, mail, text_files
from lexmill.storage import files

Source = DataFrame | str | os.PathLike
Data = Mapping[str, Source] | str | os.PathLike

SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, text string",
    "annal_lines": "book_id bigint, line_no bigint, text string",
    "name_types": "entry_id bigint, name string, label string",
    "mentions": "term string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<token: string, tag: string>>",
    "plot_lines": "line_no bigint, line string",
    "title_lines": "line_no bigint, line string",
    "plot_edits": (
        "edit_id bigint, edited_at timestamp_ltz, movie_id string, kind string, summary string"
    ),
    "search_queries": "query_id bigint, query string",
    "stop_words": "word string",
    "emails": "email_id bigint, label string, text string",
    "feed_pages": "page_id bigint, fetched_at timestamp_ltz, body string",
    "documents": "doc_id bigint, text string",
}

# Primary key columns per table. Tables not listed here may contain duplicates.
KEYS = {
    "book_lines": ["book_id", "line_no"],
    "annal_lines": ["book_id", "line_no"],
    "tagged_sentences": ["sentence_id"],
    "plot_lines": ["line_no"],
    "title_lines": ["line_no"],
    "search_queries": ["query_id"],
    "emails": ["email_id"],
    "documents": ["doc_id"],
}

RAW_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "book_lines": text_files.read_books,
    "annal_lines": text_files.read_books,
    "mentions": text_files.read_mentions,
    "plot_lines": text_files.read_lines,
    "title_lines": text_files.read_lines,
    "search_queries": text_files.read_queries,
    "stop_words": lambda spark, path: spark.read.text(path).toDF("word"),
    "emails": mail.read_mail_csv,
    "feed_pages": feed.read_responses,
}

MAX_STOP_WORDS = 100_000


def resolve_source(data: Data, table: str) -> DataFrame | str:
    """Resolve a table name to its source DataFrame or path.

    ``data`` is either a folder containing ``<table>.parquet``, or a mapping from table name to a
    DataFrame or a path. Paths ending in ``.parquet`` are read as Parquet, all others as raw files.
    """
    if not isinstance(data, Mapping):
        return f"{os.fspath(data).rstrip('/')}/{table}.parquet"
    if table not in data:
        raise ValueError(
            f"This job needs the input {table!r}; it was given {sorted(data)}."
        )
    source = data[table]
    return source if isinstance(source, DataFrame) else os.fspath(source).rstrip("/")


def is_given(spark: SparkSession, data: Data, table: str) -> bool:
    """Return whether ``data`` provides an optional input table."""
    return (
        table in data
        if isinstance(data, Mapping)
        else files.exists(spark, resolve_source(data, table))
    )


def is_parquet(source: DataFrame | str) -> bool:
    """Return whether a resolved source is the path of a Parquet file or folder."""
    return isinstance(source, str) and source.endswith(".parquet")


def load(spark: SparkSession, data: Data, table: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra DataFrame columns."""
    source = resolve_source(data, table)
    if isinstance(source, DataFrame):
        schema = StructType.fromDDL(SCHEMAS[table])
        return source.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        )
    if is_parquet(source):
        return spark.read.schema(SCHEMAS[table]).parquet(source)
    if table not in RAW_READERS:
        raise ValueError(
            f"{table!r} has no raw file format; pass a path that ends in .parquet."
        )
    return RAW_READERS[table](spark, source)


def load_stop_words(spark: SparkSession, data: Data) -> frozenset[str]:
    """Load the stop words from ``data``, falling back to Spark's English list.

    Stop words are treated as configuration and embedded in query plans, so their number is limited.
    """
    if not is_given(spark, data, "stop_words"):
        return english_stop_words()
    rows = load(spark, data, "stop_words").select("word").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may have at most {MAX_STOP_WORDS} entries.")
    return frozenset(row.word for row in rows if row.word is not None)


def english_stop_words() -> frozenset[str]:
    """Return Spark's default English stop words."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
