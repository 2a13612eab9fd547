"""Build a sparse document-term count matrix from texts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import total
from lexmill.functions.text import (
    null_to_empty,
    remove_stop_words,
    search_terms,
    search_tokens,
)
from lexmill.limits import GIANT_DOCUMENT_BYTES
from lexmill.operators.stems import Stemmer
from lexmill.relational.joins import SkewAwareLookup, lookup_join
from lexmill.storage.scratch import materialize

COUNT_COLUMNS = ["doc_id", "term", "n", "n_terms"]

_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Corpus:
    """The term counts of a set of documents.

    ``counts`` is ``(doc_id, term, n, n_terms)``, where ``n_terms`` is the document length.
    ``doc_ids`` includes documents with no terms, and ``size`` is the total document count. Both
    tables are materialized or stored, so they are cheap to reuse.

    ``neighbours``, if set, is ``counts`` plus the previous (``before``) and next (``after``) term
    in the document's sort order. Both are null for oversized documents, which are never sorted.
    """

    doc_ids: DataFrame
    counts: DataFrame
    size: int
    neighbours: DataFrame | None = None

    @classmethod
    def from_texts(cls, texts: DataFrame, stop_words: Collection[str]) -> Corpus:
        """Count the search terms in ``(doc_id, text)``, where a document may span many rows.

        A regular document's text is shuffled once into a single row and counted there, so its
        counts are co-located and never shuffled. An oversized document stays distributed: its rows
        are counted within their partitions and the partial counts are aggregated by term.
        """
        max_bytes = GIANT_DOCUMENT_BYTES.value(texts.sparkSession)
        n_bytes = total(F.octet_length("text")) + _BYTES_PER_ROW * F.count("*")
        documents = materialize(
            texts.groupBy("doc_id").agg(
                F.count("*").alias("n"), (n_bytes > max_bytes).alias("is_giant")
            )
        )
        size, n_oversized = documents.agg(F.count("*"), F.count_if("is_giant")).first()
        terms = search_terms("text", stop_words)
        if n_oversized:
            oversized = SkewAwareLookup(
                documents.filter("is_giant").select("doc_id"), "doc_id", documents
            )
            counts = _count_by_document(
                oversized.join(texts, "anti"), terms
            ).unionByName(
                _count_distributed(oversized.join(texts, "semi"), terms),
                allowMissingColumns=True,
            )
        else:
            counts = _count_by_document(texts, terms)
        return cls(
            documents.select("doc_id"), counts.select(*COUNT_COLUMNS), size, counts
        )

    def stemmed(self, stemmer: Stemmer) -> Corpus:
        """Return a corpus of the same documents with counts aggregated by stem.

        If all words start with their stem's prefix, so does any term that sorts between two forms
        of that stem. A term whose neighbours lack the prefix is then the only form in its document
        and needs no aggregation. Only the remaining counts are shuffled.
        """
        vocab = self.counts.groupBy("term").agg(F.count("*").alias("n"))
        vocab = materialize(vocab.withColumn("stem", stemmer(F.col("term"))))
        inflected = vocab.filter("stem != term").drop("n")
        stem = F.coalesce("stem", "term")
        # Drop the stem's last letter, which may differ from the word's ("happy" -> "happi").
        prefix = F.left(stem, F.length(stem) - 1)
        if (
            self.neighbours is None
            or not inflected.filter(~F.startswith("term", prefix)).isEmpty()
        ):
            counts = lookup_join(self.counts, inflected, "term", "left", traffic=vocab)
            return Corpus(
                self.doc_ids, merge_counts_by_stem(counts, "doc_id", stem), self.size
            )

        may_merge = F.startswith("before", prefix) | F.startswith("after", prefix)
        counts = materialize(
            lookup_join(self.neighbours, inflected, "term", "left", traffic=vocab)
            .withColumns(
                {"term": stem, "may_merge": F.coalesce(may_merge, F.lit(True))}
            )
            .select(*COUNT_COLUMNS, "may_merge")
        )
        singletons = counts.filter("NOT may_merge").drop("may_merge")
        merged = merge_counts_by_stem(
            counts.filter("may_merge"), "doc_id", F.col("term")
        )
        return Corpus(self.doc_ids, singletons.unionByName(merged), self.size)

    def statistics(self) -> DataFrame:
        """Return one row of ``(n_docs, n_termless, n_terms, vocab_size, n_postings, max_terms)``.

        A document's relative term frequencies sum to 1, so their grand total is the number of
        non-empty documents. This allows all statistics to be computed in a single pass.
        """
        n_docs = F.lit(self.size).cast("long")
        term_stats = self.counts.groupBy("term").agg(
            F.sum(F.col("n") / F.col("n_terms")).alias("shares"),
            F.sum("n").alias("n"),
            F.count("*").alias("df"),
            F.max("n_terms").alias("longest"),
        )
        return term_stats.agg(
            n_docs.alias("n_docs"),
            (n_docs - F.round(total("shares")).cast("long")).alias("n_termless"),
            total("n").alias("n_terms"),
            F.count("*").alias("vocab_size"),
            total("df").alias("n_postings"),
            F.coalesce(F.max("longest"), F.lit(0)).alias("max_terms"),
        )


def document_lengths(texts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return ``(doc_id, n_terms)`` for ``(doc_id, text)``, shuffling only one count per row."""
    lengths = texts.withColumn(
        "n_terms", F.array_size(search_terms("text", stop_words))
    )
    return lengths.groupBy("doc_id").agg(F.sum("n_terms").alias("n_terms"))


def ordered_terms(
    df: DataFrame, key: str, order_col: str, text_col: str, stop_words: Collection[str]
) -> DataFrame:
    """Return ``(key, terms, n_tokens, n_terms)`` per document, with terms in ``order_col`` order.

    Rows are tokenized before the shuffle, but each document's terms must fit in one output row.
    """
    chunk = F.struct(order_col, remove_stop_words("tokens", stop_words).alias("terms"))
    return (
        df.withColumn("tokens", search_tokens(text_col))
        .select(key, chunk.alias("piece"), F.array_size("tokens").alias("n_tokens"))
        .groupBy(key)
        .agg(
            F.flatten(F.sort_array(F.collect_list("piece"))["terms"]).alias("terms"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.array_size("piece.terms")).alias("n_terms"),
        )
    )


def count_within_rows(
    df: DataFrame, key: str, terms: Column, neighbours: bool = False
) -> DataFrame:
    """Count each row's array of terms as ``(key, term, n, n_terms)``, without a shuffle.

    The array is sorted and run-length encoded: each count is the difference between consecutive
    run end offsets. The counts are materialized as arrays, which take a third of the space of
    exploded rows. ``neighbours`` adds the previous (``before``) and next (``after``) term in sort
    order, using empty strings at the boundaries.
    """
    end_or_null = "(term, i) -> if(term <=> get(ordered, i + 1), NULL, i)"
    count_arrays = materialize(
        df.select(key, F.sort_array(terms).alias("ordered"))
        .withColumn("ends", F.expr(f"array_compact(transform(ordered, {end_or_null}))"))
        .selectExpr(
            key,
            "transform(ends, last -> ordered[last]) AS term",
            "transform(ends, (last, run) -> bigint(last - coalesce(get(ends, run - 1), -1))) AS n",
            "bigint(array_size(ordered)) AS n_terms",
        )
    )
    if not neighbours:
        return count_arrays.select(key, F.inline(F.arrays_zip("term", "n")), "n_terms")
    positions = F.sequence(F.lit(0), F.array_size("term") - 1).alias("pos")
    return (
        count_arrays.filter("n_terms > 0")
        .withColumn("terms", F.col("term"))
        .select(key, F.inline(F.arrays_zip("term", "n", positions)), "n_terms", "terms")
        .withColumn("before", null_to_empty(F.get("terms", F.col("pos") - 1)))
        .withColumn("after", null_to_empty(F.get("terms", F.col("pos") + 1)))
        .drop("pos", "terms")
    )


def merge_counts_by_stem(counts: DataFrame, key: str, stem: Column) -> DataFrame:
    """Sum the counts by ``key`` and ``stem``, returning the stem as ``term``."""
    merged = counts.groupBy(key, stem.alias("term"), "n_terms").agg(
        F.sum("n").alias("n")
    )
    return materialize(merged.select(key, "term", "n", "n_terms"))


def _count_by_document(texts: DataFrame, terms: Column) -> DataFrame:
    full_text = F.array_join(F.collect_list("text"), " ")
    documents = texts.groupBy("doc_id").agg(full_text.alias("text"))
    return count_within_rows(documents, "doc_id", terms, neighbours=True)


def _count_distributed(texts: DataFrame, terms: Column) -> DataFrame:
    counts = materialize(
        texts.select("doc_id", F.explode(terms).alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count("*").alias("n"))
    )
    lengths = materialize(
        counts.groupBy("doc_id").agg(
            F.sum("n").alias("n_terms"), F.count("*").alias("n")
        )
    )
    return lookup_join(counts, lengths.drop("n"), "doc_id", traffic=lengths)
