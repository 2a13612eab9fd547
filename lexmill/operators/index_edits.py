"""Apply document upserts and deletes to a stored index.

An edit is ``(doc_id, edited_at, edit_id, kind, text)``. The store tracks the latest edit version of
every document, including deleted ones, so edits are idempotent and may arrive out of order.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import search_terms
from lexmill.operators.corpus import Corpus, count_within_rows
from lexmill.operators.index import (
    VERSIONS,
    SearchIndex,
    StoredIndex,
    document_statistics,
    aggregate_term_changes,
)
from lexmill.relational.joins import SkewAwareLookup, with_merge_hint
from lexmill.relational.ranking import top_per_group
from lexmill.storage.scratch import materialize
from lexmill.storage.store import COMPACT_EVERY, TableStore, sum_by_keys

PUT = "put"
DELETE = "delete"


def is_valid_edit(doc_id: str = "doc_id") -> Column:
    """Check that an edit has a document id and a supported kind. The result is never null."""
    return F.col(doc_id).isNotNull() & F.col("kind").isin(PUT, DELETE).eqNullSafe(True)


def apply_edits(
    store: TableStore,
    edits: DataFrame,
    stop_words: Collection[str],
    index: StoredIndex | None = None,
) -> StoredIndex:
    """Apply a batch of edits to the stored index in a single commit.

    Only upserted documents are tokenized, and only their postings are written. Document frequencies
    and the document count are updated incrementally. The norms depend on both and are recomputed in
    one scan of the postings. A batch with no new edits writes nothing. Once enough batches have
    accumulated, the index is compacted to remove obsolete postings.

    Pass the ``index`` returned by the build or the previous batch to reuse its computed results.
    It is ignored if the store has changed since.
    """
    if index is None or index.version != store.version:
        index = StoredIndex(store)
    new_edits = _latest_per_document(edits)
    stored_versions = (
        store.read(VERSIONS) if VERSIONS in store.tables else new_edits.limit(0)
    )
    applied_versions = _newest_versions(stored_versions).withColumnRenamed(
        "version", "applied"
    )
    new_edits = materialize(
        new_edits.join(with_merge_hint(applied_versions), "doc_id", "left").filter(
            "applied IS NULL OR version > applied"
        )
    )
    if new_edits.isEmpty():
        return index

    edited_docs = SkewAwareLookup(
        new_edits.select("doc_id"), "doc_id", index.postings_per_document
    )
    upserts = new_edits.filter(F.col("kind") == PUT)
    added_counts = count_within_rows(
        upserts, "doc_id", search_terms("text", stop_words)
    )
    doc_ids = edited_docs.join(index.corpus.doc_ids, "anti").unionByName(
        upserts.select("doc_id")
    )
    counts = edited_docs.join(index.counts_by_document, "anti").unionByName(
        added_counts
    )
    updated_index = SearchIndex(Corpus(doc_ids, counts, n_documents := doc_ids.count()))
    if len(store.folders("postings")) >= COMPACT_EVERY:
        versions = _newest_versions(stored_versions, new_edits).withColumn(
            "edition", F.lit(None).cast("int")
        )
        updated_index.save(store, **{VERSIONS: versions})
        # Don't reuse these counts: their plan joins the tables that compaction just replaced.
        return StoredIndex(store)

    removed_terms = edited_docs.join(index.counts_by_document, "semi").selectExpr(
        "term", "-1L AS df"
    )
    deltas = sum_by_keys("term")(
        added_counts.selectExpr("term", "1L AS df").unionByName(removed_terms)
    )
    batch_id = F.lit(store.next_batch)
    with store.appending(n_documents=n_documents) as write:
        write(
            "postings",
            added_counts.withColumn("edition", batch_id).sortWithinPartitions("term"),
        )
        write(
            VERSIONS, new_edits.select("doc_id", "version", batch_id.alias("edition"))
        )
        deltas = write("terms", deltas.filter("df != 0")).unionByName(
            index.terms.drop("idf")
        )
        updated_index.terms = materialize(aggregate_term_changes(deltas, n_documents))
        write("documents", document_statistics(updated_index.postings, doc_ids))
    return StoredIndex(store, index.saved_counts, updated_index.terms)


def _latest_per_document(edits: DataFrame) -> DataFrame:
    newest_first = [F.col("edited_at").desc(), F.col("edit_id").desc()]
    return top_per_group(
        edits.filter(is_valid_edit()), "doc_id", newest_first, 1
    ).select(
        "doc_id", F.struct("edited_at", "edit_id").alias("version"), "kind", "text"
    )


def _newest_versions(*tables: DataFrame) -> DataFrame:
    versions = reduce(
        DataFrame.union, [table.select("doc_id", "version") for table in tables]
    )
    return versions.groupBy("doc_id").agg(F.max("version").alias("version"))
