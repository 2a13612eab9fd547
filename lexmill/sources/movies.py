"""Parsers for the raw lines of the plot file and of the movie metadata file.

Movie ids are kept as strings, so ``007`` and ``7`` are different movies.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import WHITE_SPACE, strip

# Zero-based field positions in a metadata line.
ID_FIELD = 0
TITLE_FIELD = 2
GENRE_FIELD = 5


def parse_plot_lines(plot_lines: DataFrame) -> DataFrame:
    """Add ``movie_id`` (the line's leading digits, or null) and ``summary`` (the remainder).

    Uses trimming to find the id, because a regular expression would have to decode the summary.
    """
    record = F.ltrim("line", F.lit(WHITE_SPACE))
    summary = F.ltrim(record, F.lit(string.digits))
    digits = F.left(record, F.octet_length(record) - F.octet_length(summary))
    return plot_lines.withColumns(
        {"movie_id": _null_if_empty(digits), "summary": summary}
    )


def parse_title_lines(title_lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genre`` (null if missing or empty), plus ``n_fields``.

    Fields are tab-delimited and read verbatim; quotes have no special meaning.
    """
    fields = F.split("line", r"\t")
    return title_lines.withColumns(
        {
            "movie_id": _null_if_empty(F.get(fields, ID_FIELD)),
            "title": _null_if_empty(F.get(fields, TITLE_FIELD)),
            "genre": _null_if_empty(F.get(fields, GENRE_FIELD)),
            "n_fields": F.array_size(fields),
        }
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed plot or title lines that have a movie id."""
    return parsed_lines.filter(F.col("movie_id").isNotNull())


def filter_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return ``(line_no, line)`` for the parsed plot or title lines that have no movie id."""
    return parsed_lines.filter(F.col("movie_id").isNull()).select("line_no", "line")


def extract_plot_texts(plot_lines: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for every valid line, the schema used to index plots."""
    return filter_valid_lines(parse_plot_lines(plot_lines)).select(
        F.col("movie_id").alias("doc_id"), F.col("summary").alias("text")
    )


def merge_plots(plot_lines: DataFrame) -> DataFrame:
    """Concatenate each movie's summaries in file order, separated by spaces.

    Returns ``(movie_id, text, n_lines)``, so a movie's full text must fit in one row. Indexing and
    classification use :func:`extract_plot_texts` instead and have no such limit.
    """
    numbered_summary = F.when(F.col("summary") != "", F.struct("line_no", "summary"))
    text = F.array_join(F.sort_array(F.collect_list(numbered_summary))["summary"], " ")
    return (
        filter_valid_lines(parse_plot_lines(plot_lines))
        .withColumn("summary", strip("summary"))
        .groupBy("movie_id")
        .agg(text.alias("text"), F.count("*").alias("n_lines"))
    )


def get_latest_titles(title_lines: DataFrame) -> DataFrame:
    """Return ``(movie_id, title, genre, line_no)`` from each movie's last line, including nulls."""
    return (
        filter_valid_lines(parse_title_lines(title_lines))
        .groupBy("movie_id")
        .agg(
            F.max_by("title", "line_no").alias("title"),
            F.max_by("genre", "line_no").alias("genre"),
            F.max("line_no").alias("line_no"),
        )
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
