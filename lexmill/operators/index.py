"""The TF-IDF index of a corpus, computed on demand or read from storage.

A term's weight in a document is its relative frequency (``tf``) times ``ln(N / df)``, where
``N`` counts all documents, including those without terms. No smoothing is applied.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import total
from lexmill.limits import TERM_RANGE_DOCUMENTS
from lexmill.operators.corpus import COUNT_COLUMNS, Corpus
from lexmill.relational.joins import (
    SkewAwareLookup,
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    with_merge_hint,
)
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore, sum_by_keys

# Table that tracks the versions of edited documents. Created on an index's first edit.
VERSIONS = "versions"


def term_frequency() -> Column:
    """Compute ``tf`` from the term count columns."""
    return (F.col("n") / F.col("n_terms")).alias("tf")


def document_frequency(counts: DataFrame) -> DataFrame:
    """Return ``(term, df)``: the number of documents containing each term."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def with_idf(frequencies: DataFrame, n_documents: int | Column) -> DataFrame:
    """Add an ``idf`` column computed from the ``df`` column."""
    return frequencies.withColumn("idf", F.log(n_documents / F.col("df")))


def document_statistics(postings: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_terms, n_distinct, norm)``. A document without terms has a null norm."""
    return (
        postings.select("doc_id", "n", "weight")
        .unionByName(doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            total("n").alias("n_terms"),
            F.count("n").alias("n_distinct"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        )
    )


class SearchIndex:
    """A TF-IDF index whose tables are computed lazily and cached."""

    def __init__(self, corpus: Corpus):
        self.corpus = corpus
        self.counts = corpus.counts

    @cached_property
    def terms(self) -> DataFrame:
        """The vocabulary as ``(term, df, idf)``."""
        return materialize(with_idf(document_frequency(self.counts), self.corpus.size))

    @cached_property
    def postings(self) -> DataFrame:
        """The term counts with ``tf`` and ``weight`` columns."""
        return self.counts_with_idf().select(
            *COUNT_COLUMNS,
            term_frequency(),
            (term_frequency() * F.col("idf")).alias("weight"),
        )

    @cached_property
    def documents(self) -> DataFrame:
        """Per-document statistics. See :func:`document_statistics`."""
        return materialize(document_statistics(self.postings, self.corpus.doc_ids))

    def with_norms(self, rows: DataFrame) -> DataFrame:
        """Add the ``norm`` of each row's document."""
        norms = self.documents.select("doc_id", "norm")
        if self.norms_fit:
            return rows.join(F.broadcast(norms), "doc_id")
        rows = materialize(rows)
        return rows.join(
            with_merge_hint(prefilter_by_keys(norms, rows, "doc_id")), "doc_id"
        )

    def counts_with_idf(self) -> DataFrame:
        """Return the term counts with each term's ``df`` and ``idf``.

        Most terms occur in only one document, so they skip the join and default to ``df = 1``.
        """
        shared_terms = self.terms.filter("df > 1").select("term", "df")
        key_counts = shared_terms.withColumnRenamed("df", "n")
        joined = lookup_join(self.counts, shared_terms, "term", "left", key_counts)
        return with_idf(joined.fillna({"df": 1}), self.corpus.size)

    def save(self, store: TableStore, **extra_tables: DataFrame) -> StoredIndex:
        """Overwrite the stored index in a single commit and return the stored copy.

        Every file is sorted by term, so a search reads only the pages containing its terms. A large
        index is also range-partitioned by term, which adds a shuffle but enables file skipping.
        """
        is_large = self.corpus.size >= TERM_RANGE_DOCUMENTS.value(store.spark)
        with store.replacing(n_documents=self.corpus.size) as write:
            write("terms", self.terms.sortWithinPartitions("term"))
            if is_large:
                postings = materialize(self.postings)
                partitioned = postings.repartitionByRange("term", "doc_id")
                write("postings", partitioned.sortWithinPartitions("term", "doc_id"))
            else:
                postings = write("postings", self.postings.sortWithinPartitions("term"))
            write("documents", document_statistics(postings, self.corpus.doc_ids))
            for name, table in extra_tables.items():
                write(name, table)
        return StoredIndex(store, saved_counts=self.counts)

    @cached_property
    def norms_fit(self) -> bool:
        """Whether the norms of all documents can be broadcast."""
        return fits_broadcast(self.documents.select("doc_id", "norm"))


class StoredIndex(SearchIndex):
    """An index whose tables are all read from a store.

    Edits are stored as deltas, tagged with their batch number as ``edition``. Postings older than
    a document's latest edition are filtered out, and weights are then computed at read time.
    ``version`` changes with every commit, so derived tables can detect that they are stale.

    The run that wrote the store can pass in results to avoid recomputing them: ``saved_counts``,
    the term counts before any edit, and ``edited_terms``, the vocabulary with all deltas applied.
    """

    def __init__(
        self,
        store: TableStore,
        saved_counts: DataFrame | None = None,
        edited_terms: DataFrame | None = None,
    ):
        self.version = store.version
        self.documents = store.read_latest("documents")
        self.saved_counts = saved_counts
        self._editions = self._edits = None
        postings = store.read("postings")
        terms = store.read("terms")
        n_documents = store.facts["n_documents"]
        if "edition" in postings.columns:
            editions = (
                store.read(VERSIONS)
                .groupBy("doc_id")
                .agg(F.max("edition").alias("latest"))
            )
            editions = materialize(editions.filter("latest IS NOT NULL"))
            self._editions = SkewAwareLookup(
                editions, "doc_id", self.postings_per_document
            )
            self._edits = store.read_appended("postings")
            postings = self._current(postings)
            self.terms = (
                aggregate_term_changes(terms, n_documents)
                if edited_terms is None
                else edited_terms
            )
        else:
            self.postings, self.terms = postings, terms
        counts = postings.select(*COUNT_COLUMNS)
        super().__init__(Corpus(self.documents.select("doc_id"), counts, n_documents))

    @cached_property
    def counts_by_document(self) -> DataFrame:
        """The same rows as ``counts``, optimized for joins and aggregations by document.

        Stored postings are sorted by term, which scatters each document's rows. ``saved_counts``
        keeps them co-located, so a join can filter documents before their counts are exploded.
        """
        if self.saved_counts is None:
            return self.counts
        if self._editions is None:
            return self.saved_counts
        unedited_counts = self._editions.join(self.saved_counts, "anti")
        return unedited_counts.unionByName(self._current(self._edits))

    @property
    def postings_per_document(self) -> DataFrame:
        """Posting counts as ``(doc_id, n)``, used to detect skew in joins on ``doc_id``."""
        return self.documents.select("doc_id", F.col("n_distinct").alias("n"))

    def _current(self, postings: DataFrame) -> DataFrame:
        latest_postings = self._editions.join(postings, "left").filter(
            "edition <=> latest"
        )
        return latest_postings.select(*COUNT_COLUMNS)


def aggregate_term_changes(deltas: DataFrame, n_documents: int) -> DataFrame:
    """Aggregate signed ``(term, df)`` deltas into ``(term, df, idf)``."""
    return with_idf(
        sum_by_keys("term")(deltas.select("term", "df")).filter("df > 0"), n_documents
    )
