"""Data quality checks for the raw inputs.

Each returns ``(record_id, outcome)``, where ``outcome`` is the first failed check or ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import is_blank, null_to_empty
from lexmill.relational.joins import lookup_join, with_merge_hint
from lexmill.sources import mail, movies
from lexmill.storage.scratch import materialize

OK = "ok"


def check_books(book_lines: DataFrame, header: int, footer: int) -> DataFrame:
    """Flag a book as ``no_body`` if trimming the boilerplate would leave no lines."""
    line_no = F.col("line_no")
    has_body = F.min(F.when(line_no > header, line_no)) <= F.max(line_no) - footer
    books = book_lines.groupBy("book_id").agg(has_body.alias("has_body"))
    return _select_outcomes(
        books, "book_id", no_body=~F.col("has_body").eqNullSafe(True)
    )


def check_plots(plot_lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Flag lines as ``blank``, ``no_id``, ``repeated_id`` (ID seen earlier) or ``no_title``."""
    lines = movies.parse_plot_lines(plot_lines)
    title_flags = titles.select(
        "movie_id", F.col("title").isNotNull().alias("has_title")
    )
    movie_lookup = materialize(
        movies.filter_valid_lines(lines)
        .groupBy("movie_id")
        .agg(F.min("line_no").alias("first_line"))
        .join(with_merge_hint(title_flags), "movie_id", "left")
    )
    return _check_lines(
        lines,
        movie_lookup,
        repeated_id=F.col("line_no") > F.col("first_line"),
        no_title=~F.col("has_title").eqNullSafe(True),
    )


def check_titles(title_lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Flag lines as ``blank``, ``no_id``, ``short`` (too few fields) or ``superseded``.

    A line is superseded by a later line for the same movie.
    """
    return _check_lines(
        movies.parse_title_lines(title_lines),
        titles.select("movie_id", F.col("line_no").alias("last_line")),
        short=F.col("n_fields") <= movies.TITLE_FIELD,
        superseded=F.col("line_no") < F.col("last_line"),
    )


def check_emails(emails: DataFrame) -> DataFrame:
    """Flag emails as ``no_label``, ``bad_label`` or ``no_text``."""
    return _select_outcomes(
        emails,
        "email_id",
        no_label=F.col("label").isNull(),
        bad_label=mail.normalize_label().isNull(),
        no_text=null_to_empty("text") == "",
    )


def _check_lines(
    lines: DataFrame, movie_lookup: DataFrame, **checks: Column
) -> DataFrame:
    """Validate lines, checking for blanks before the join to avoid shuffling the text."""
    lines = lines.withColumns(
        {"is_blank": is_blank("line"), "movie_id": null_to_empty("movie_id")}
    )
    return _select_outcomes(
        lookup_join(lines, movie_lookup, "movie_id", "left"),
        "line_no",
        blank=F.col("is_blank"),
        no_id=F.col("movie_id") == "",
        **checks,
    )


def _select_outcomes(records: DataFrame, key: str, **checks: Column) -> DataFrame:
    failures = [F.when(condition, outcome) for outcome, condition in checks.items()]
    return records.select(
        F.col(key).alias("record_id"), F.coalesce(*failures, F.lit(OK)).alias("outcome")
    )
