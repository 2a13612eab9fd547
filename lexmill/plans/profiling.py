"""Input profiling jobs: data quality checks, text normalization and size estimates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions import text
from lexmill.operators import sketches, validation
from lexmill.operators.corpus import document_lengths
from lexmill.operators.names import FOOTER_LINES, HEADER_LINES
from lexmill.plans.job import Data, Job, Output
from lexmill.sources import movies
from lexmill.storage.scratch import materialize

PERCENTILES = (10, 50, 90, 99)


def validate_inputs(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Count books, plots, titles and emails by validation outcome, and save the failures."""
    job = Job(spark, data, output)
    titles = materialize(
        movies.get_latest_titles(job.table("title_lines")).drop("genre")
    )
    checks = {
        "book_lines": validation.check_books(job.table("book_lines"), header, footer),
        "plot_lines": validation.check_plots(job.table("plot_lines"), titles),
        "title_lines": validation.check_titles(job.table("title_lines"), titles),
        "emails": validation.check_emails(job.table("emails")),
    }
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*") for name, df in checks.items()
    ]
    outcomes = materialize(reduce(DataFrame.unionByName, tagged_dfs))
    job.store("findings").replace(
        findings=outcomes.filter(F.col("outcome") != validation.OK)
    )
    return outcomes.groupBy("source", "outcome").agg(F.count("*").alias("n"))


def normalize_text(spark: SparkSession, data: Data) -> DataFrame:
    """Normalize each text in ``documents`` for entity extraction, search and classification."""
    documents = Job(spark, data).spread_table("documents")
    return documents.select(
        "doc_id",
        text.entity_text("text").alias("entity_text"),
        text.search_text("text").alias("search_text"),
        text.classify_text("text").alias("classify_text"),
    )


def approx_frequent_terms(
    spark: SparkSession,
    data: Data,
    *,
    min_share: float = 0.001,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Estimate which terms have a relative frequency of at least ``min_share`` across all books.

    Avoids counting the full vocabulary.
    """
    return sketches.estimate_frequent_terms(
        _book_terms(Job(spark, data), header, footer), min_share
    )


def approx_vocabulary_size(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Estimate the number of distinct terms per book and across all books."""
    sizes = sketches.estimate_vocabulary_sizes(
        _book_terms(Job(spark, data), header, footer), "book_id"
    )
    return sizes.withColumnRenamed("overall_estimate", "library_estimate")


def approx_length_quantiles(
    spark: SparkSession, data: Data, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the term count per document for plots, spam and ham."""
    job = Job(spark, data)
    plots = document_lengths(
        movies.extract_plot_texts(job.spread_table("plot_lines")), job.stop_words
    )
    emails = job.labeled_mail().select("label", F.array_size("words"))
    lengths = plots.select(F.lit("plots"), "n_terms").union(emails)
    return sketches.estimate_length_quantiles(
        lengths.toDF("corpus", "length"), percentiles
    )


def _book_terms(job: Job, header: int, footer: int) -> DataFrame:
    terms = F.explode(text.search_terms("text", job.stop_words))
    return job.body(header, footer).select("book_id", terms.alias("term"))
