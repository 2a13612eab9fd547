"""Batch search against an index, using a single join on the query terms."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.numeric import ranking_order, stable_sum, total
from lexmill.functions.text import is_one_of, null_to_empty, search_terms, strip
from lexmill.operators.corpus import count_within_rows, merge_counts_by_stem
from lexmill.operators.index import SearchIndex, term_frequency
from lexmill.operators.stems import Stemmer
from lexmill.relational.joins import lookup_join, prefilter_by_keys, with_merge_hint
from lexmill.relational.ranking import top_per_group
from lexmill.session import run_concurrently
from lexmill.storage.scratch import materialize

TERM = "term"
COSINE = "cosine"

# Placeholder for a movie without a title; the document id is appended to it.
MISSING_TITLE = "Movie title not in metadata Id is "

# Maximum number of distinct query terms to push down as a filter on the index scans.
MAX_PUSHED_TERMS = 2_000


def route_queries(queries: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Assign each query a search mode, returning ``(query_id, query, mode, terms)``.

    A query with an inner space is a cosine search; any other is a term lookup. The mode is
    determined before stop words are removed.
    """
    mode = F.when(F.col("query").contains(" "), COSINE).otherwise(TERM)
    return queries.select(
        "query_id", strip(F.lower(null_to_empty("query"))).alias("query")
    ).withColumns({"mode": mode, "terms": search_terms("query", stop_words)})


def rank_results(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents per query, with a 1-based ``rank``."""
    return top_per_group(scores, "query_id", ranking_order("score", "doc_id"), k)


def attach_titles(
    hits: DataFrame, titles: DataFrame, fallback_prefix: str = MISSING_TITLE
) -> DataFrame:
    """Add ``title`` from ``(doc_id, title)``, defaulting to ``fallback_prefix`` plus the id.

    There are far fewer hits than titles, so the titles are prefiltered by ``doc_id`` before the join.
    """
    hits = materialize(hits)
    matched_titles = prefilter_by_keys(titles, hits, "doc_id")
    title = F.coalesce(
        "title", F.concat(F.lit(fallback_prefix), F.col("doc_id").cast("string"))
    )
    return hits.join(with_merge_hint(matched_titles), "doc_id", "left").select(
        *hits.columns, title.alias("title")
    )


def answer_queries(
    index: SearchIndex,
    queries: DataFrame,
    titles: DataFrame,
    stop_words: Collection[str],
    k: int,
) -> DataFrame:
    """Run raw queries and return the top hits as ``(query_id, mode, rank, doc_id, score, title)``."""
    scores = QueryBatch(index, route_queries(queries, stop_words)).routed_scores()
    hits = attach_titles(rank_results(scores, k), titles)
    return hits.select("query_id", "mode", "rank", "doc_id", "score", "title")


def get_top_documents_per_term(index: SearchIndex, k: int) -> DataFrame:
    """Return the top ``k`` documents for every indexed term as ``(term, rank, doc_id, score)``."""
    scores = index.postings.select("term", "doc_id", F.col("weight").alias("score"))
    top_documents = top_per_group(scores, "term", ranking_order("score", "doc_id"), k)
    return top_documents.select("term", "rank", "doc_id", "score")


def extract_keywords(index: SearchIndex, k: int) -> DataFrame:
    """Return each document's ``k`` highest-weighted terms as ``(doc_id, rank, term, weight)``."""
    weights = index.postings.select("doc_id", "term", "weight")
    top_terms = top_per_group(weights, "doc_id", ranking_order("weight", "term"), k)
    return top_terms.select("doc_id", "rank", "term", "weight")


class QueryBatch:
    """A batch of queries from :func:`route_queries` to score against an index.

    Pass the ``stemmer`` that the index was built with, if any.
    """

    def __init__(
        self, index: SearchIndex, queries: DataFrame, stemmer: Stemmer | None = None
    ):
        self._index = index
        self._queries = queries
        self._stemmer = stemmer

    @cached_property
    def vectors(self) -> DataFrame:
        """TF-IDF query vectors: ``(query_id, mode, n_terms, term, tf, idf, df, weight, query_norm)``.

        An out-of-vocabulary term has no row but counts towards ``n_terms``, the query length.
        """
        known_terms = lookup_join(
            self._only_asked(self._index.terms), self._counts, "term"
        )
        weight = F.col("weight")
        squared_norm = F.sum(weight * weight).over(
            Window.partitionBy("query_id")
            .orderBy("term")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return materialize(
            known_terms.select(
                "query.*", "n_terms", "term", term_frequency(), "idf", "df"
            )
            .withColumn("weight", F.col("tf") * F.col("idf"))
            .withColumn("query_norm", F.sqrt(squared_norm))
        )

    def dot_products(self) -> DataFrame:
        """Return ``(query_id, doc_id, n_shared, dot)`` for query-document pairs that share a term."""
        return self._dot_products(self.vectors)

    def cosine_scores(self) -> DataFrame:
        """Return :meth:`dot_products` with cosine similarity as ``score``, excluding zero norms."""
        dot_products = self._index.with_norms(
            self._dot_products(self.vectors, "query_norm")
        )
        return dot_products.filter(_norm_product() > 0).select(
            "query_id",
            "doc_id",
            "n_shared",
            "dot",
            (F.col("dot") / _norm_product()).alias("score"),
        )

    def routed_scores(self) -> DataFrame:
        """Score each query according to its mode, returning ``(query_id, mode, doc_id, score)``.

        The score is the term's weight for a lookup and the cosine similarity otherwise. A lookup
        requires exactly one term. Both modes share a single pass over the index.
        """
        self._prepare()
        is_lookup = F.col("mode") == TERM
        vectors = self.vectors.filter(~is_lookup | (F.col("n_terms") == 1)).withColumn(
            "weight", F.when(is_lookup, 1.0).otherwise(F.col("weight"))
        )
        dot_products = self._index.with_norms(
            self._dot_products(vectors, "mode", "query_norm")
        )
        divisor = F.when(is_lookup, 1.0).otherwise(_norm_product())
        return dot_products.filter(divisor > 0).select(
            "query_id", "mode", "doc_id", (F.col("dot") / divisor).alias("score")
        )

    def coverage(self) -> DataFrame:
        """Return ``(query_id, n_terms, unknown_terms, n_any, n_all)`` over each query's distinct terms.

        ``n_any`` and ``n_all`` count the documents that contain any and all of the query's terms.
        """
        known_terms = self.vectors.groupBy("query_id").agg(
            F.collect_list("term").alias("known")
        )
        overlaps = (
            self.dot_products()
            .groupBy("query_id", "n_shared")
            .agg(F.count("*").alias("n_docs"))
            .groupBy("query_id")
            .agg(
                total("n_docs").alias("n_any"),
                F.max("n_shared").alias("most_shared"),
                F.max_by("n_docs", "n_shared").alias("n_closest"),
            )
        )
        terms = F.array_distinct("terms")
        n_all = F.when(F.col("most_shared") == F.array_size(terms), F.col("n_closest"))
        return (
            self._queries.join(with_merge_hint(known_terms), "query_id", "left")
            .join(with_merge_hint(overlaps), "query_id", "left")
            .select(
                "query_id",
                F.array_size(terms).alias("n_terms"),
                F.sort_array(F.coalesce(F.array_except(terms, "known"), terms)).alias(
                    "unknown_terms"
                ),
                F.zeroifnull("n_any").alias("n_any"),
                F.zeroifnull(n_all).alias("n_all"),
            )
        )

    @cached_property
    def _counts(self) -> DataFrame:
        queries = self._queries.withColumn("query", F.struct("query_id", "mode"))
        counts = count_within_rows(queries, "query", F.col("terms"))
        if self._stemmer is None:
            return counts
        return merge_counts_by_stem(counts, "query", self._stemmer(F.col("term")))

    @cached_property
    def _pushed_terms(self) -> list[str] | None:
        rows = self._counts.select("term").distinct().take(MAX_PUSHED_TERMS + 1)
        return (
            sorted(row.term for row in rows) if len(rows) <= MAX_PUSHED_TERMS else None
        )

    def _prepare(self) -> None:
        """Compute the query vectors concurrently with the index's term statistics and norms."""
        spark = self._queries.sparkSession
        index = self._index
        run_concurrently(spark, lambda: index.terms, lambda: self._pushed_terms)
        run_concurrently(spark, lambda: index.norms_fit, lambda: self.vectors)

    def _only_asked(self, df: DataFrame) -> DataFrame:
        terms = self._pushed_terms
        return df if terms is None else df.filter(is_one_of("term", terms))

    def _traffic(self) -> DataFrame:
        return self._only_asked(self._index.terms).select(
            "term", F.col("df").alias("n")
        )

    def _matches(self, query_terms: DataFrame) -> DataFrame:
        """Join the index's ``(doc_id, tf)`` to ``query_terms`` on ``term``."""
        counts = self._only_asked(self._index.counts).select(
            "doc_id", "term", term_frequency()
        )
        return lookup_join(counts, query_terms, "term", traffic=self._traffic())

    def _dot_products(self, vectors: DataFrame, *extra_cols: str) -> DataFrame:
        product = F.col("tf") * F.col("idf") * F.col("weight")
        return (
            self._matches(
                vectors.select("query_id", "term", "idf", "weight", *extra_cols)
            )
            .groupBy("query_id", "doc_id", *extra_cols)
            .agg(F.count("*").alias("n_shared"), stable_sum(product).alias("dot"))
        )


def _norm_product() -> Column:
    return F.col("norm") * F.col("query_norm")
