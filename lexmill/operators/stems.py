"""Corpus stemming that stems each distinct word once and joins the stems back.

A *document* here is a row with a ``words`` array; its other columns form its key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.stemming import porter_stem
from lexmill.functions.text import null_to_empty
from lexmill.relational.joins import lookup_join
from lexmill.storage.scratch import materialize

Stemmer = Callable[[Column], Column]

# Sentinel token that keeps empty documents from being dropped by joins and aggregations.
EMPTY_DOC_TOKEN = ""


def document_keys(documents: DataFrame) -> list[str]:
    """Return the names of the columns that identify a document."""
    return [name for name in documents.columns if name != "words"]


def word_occurrences(documents: DataFrame) -> DataFrame:
    """Explode ``words`` into ``pos`` and ``word``; an empty document gets one ``EMPTY_DOC_TOKEN`` row."""
    occurrence = F.posexplode_outer("words").alias("pos", "word")
    exploded = documents.select(*document_keys(documents), occurrence)
    return exploded.withColumn("word", null_to_empty("word"))


def dictionary(occurrences: DataFrame, stemmer: Stemmer = porter_stem) -> DataFrame:
    """Return ``(word, n, stem)`` for every distinct word in ``occurrences``."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.withColumn("stem", stemmer(F.col("word")))


def stem_vocabulary(documents: DataFrame) -> DataFrame:
    """Return ``(word, stem, n, n_stem)``: each word's count and the total count for its stem."""
    occurrences = word_occurrences(documents).filter(F.col("word") != EMPTY_DOC_TOKEN)
    n_stem = F.sum("n").over(Window.partitionBy("stem"))
    return dictionary(occurrences).select("word", "stem", "n", n_stem.alias("n_stem"))


def stem_occurrences(documents: DataFrame, stemmer: Stemmer = porter_stem) -> DataFrame:
    """Return :func:`word_occurrences` with each ``word`` replaced by its ``stem``."""
    occurrences = word_occurrences(documents)
    stem_lookup = materialize(dictionary(occurrences, stemmer))
    return lookup_join(
        occurrences, stem_lookup.drop("n"), "word", traffic=stem_lookup
    ).drop("word")


def stem_documents(documents: DataFrame) -> DataFrame:
    """Replace ``words`` with ``stems``, preserving order, duplicates and empty documents."""
    stem_with_pos = F.when(F.col("stem") != EMPTY_DOC_TOKEN, F.struct("pos", "stem"))
    stems = F.sort_array(F.collect_list(stem_with_pos))["stem"]
    return (
        stem_occurrences(documents)
        .groupBy(*document_keys(documents))
        .agg(stems.alias("stems"))
    )


def stem_counts(documents: DataFrame, stemmer: Stemmer = porter_stem) -> DataFrame:
    """Return each document's distinct stems as ``term``, with their count ``n``.

    An empty document gets one ``EMPTY_DOC_TOKEN`` row.
    """
    return (
        stem_occurrences(documents, stemmer)
        .groupBy(*document_keys(documents), F.col("stem").alias("term"))
        .agg(F.count("pos").alias("n"))
    )
