"""Ranked search: building and refreshing the index, and running ``search_queries`` against it.

Plots, titles and queries may each be given as a table or as the raw text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.stemming import stem_if_ascii
from lexmill.functions.text import search_text
from lexmill.operators import index_edits, search
from lexmill.operators.corpus import Corpus
from lexmill.operators.impacts import ImpactLists
from lexmill.operators.index import SearchIndex
from lexmill.operators.names import FOOTER_LINES, HEADER_LINES
from lexmill.operators.search import QueryBatch
from lexmill.plans.job import (
    INDEX,
    TOP_K,
    Data,
    Job,
    Output,
    rename_to_movie_id,
    split_into_batches,
)
from lexmill.session import run_concurrently


def search_movies(
    spark: SparkSession, data: Data, *, output: Output = None, k: int = TOP_K
) -> DataFrame:
    """Return each query's top ``k`` movies with titles, by term weight or cosine similarity."""
    job = Job(spark, data, output)
    index, _ = run_concurrently(spark, job.plot_index, job.set_aside_bad_plot_lines)
    queries = job.table("search_queries")
    hits = search.answer_queries(index, queries, job.titles(), job.stop_words, k)
    return rename_to_movie_id(hits)


def build_search_index(
    spark: SparkSession, data: Data, *, output: Output = None
) -> DataFrame:
    """Build the TF-IDF index of all plots, overwrite the stored one, and return its postings."""
    return _select_postings(Job(spark, data, output).stored_plot_index(rebuild=True))


def refresh_search_index(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = 2
) -> DataFrame:
    """Merge ``plot_edits`` into the stored index, and return its postings.

    The index is built first if it does not exist. Invalid edits are quarantined.
    """
    job = Job(spark, data, output)
    index = job.stored_plot_index()
    edits = job.table("plot_edits")
    job.set_aside(
        "plot_edits", edits.filter(~index_edits.is_valid_edit("movie_id")).distinct()
    )
    edits = edits.withColumnsRenamed({"movie_id": "doc_id", "summary": "text"})
    for batch in split_into_batches(edits, "edit_id", batches):
        index = index_edits.apply_edits(job.store(INDEX), batch, job.stop_words, index)
    return _select_postings(index)


def search_cosine(
    spark: SparkSession, data: Data, *, output: Output = None, k: int = TOP_K
) -> DataFrame:
    """Run a cosine similarity search per query on the stored index, building it if missing."""
    job = Job(spark, data, output)
    return rename_to_movie_id(
        _get_top_hits(
            QueryBatch(job.stored_plot_index(), job.queries()).cosine_scores(), k
        )
    )


def search_term(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    k: int = TOP_K,
    word: str = "",
) -> DataFrame:
    """Save and return the top ``k`` movies per term by TF-IDF weight, sorted by term.

    If ``word`` is given, return only its rows, reusing the stored results if they exist.
    """
    job = Job(spark, data, output)
    store = job.store("term_answers")
    if store.is_empty or not word:
        hits = rename_to_movie_id(
            search.get_top_documents_per_term(job.plot_index(), k)
        )
        store.replace(answers=hits.sortWithinPartitions("term"))
    hits = store.read("answers")
    return hits.filter(F.col("term") == search_text(F.lit(word))) if word else hits


def search_stemmed(spark: SparkSession, data: Data, *, k: int = TOP_K) -> DataFrame:
    """Run a cosine similarity search over stems, so queries also match other word forms."""
    job = Job(spark, data)
    index = SearchIndex(job.plot_corpus().stemmed(stem_if_ascii))
    return rename_to_movie_id(
        _get_top_hits(
            QueryBatch(index, job.queries(), stem_if_ascii).cosine_scores(), k
        )
    )


def approx_search(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    k: int = TOP_K,
    greed: float = 1.0,
) -> DataFrame:
    """Run a cosine similarity search with candidate pruning. A ``greed`` above 1 reduces recall.

    Uses the stored index and an impact-ordered copy of its postings. That copy is written by the
    first search after the index is built or edited, and reused by all later searches.
    """
    job = Job(spark, data, output)
    index = job.stored_plot_index()
    impact_lists, vectors = run_concurrently(
        spark,
        lambda: ImpactLists.stored(index, job.store("impact_lists"), k),
        lambda: QueryBatch(index, job.queries()).vectors,
    )
    return rename_to_movie_id(
        _get_top_hits(impact_lists.search(vectors, greed).scores, k)
    )


def search_books(
    spark: SparkSession,
    data: Data,
    *,
    k: int = TOP_K,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Run a cosine similarity search over book bodies. Books without a body still count in IDF."""
    job = Job(spark, data)
    doc_id = F.col("book_id").alias("doc_id")
    texts = job.body(header, footer, reused=True).select(doc_id, "text")
    body_corpus = Corpus.from_texts(texts, job.stop_words)
    books = job.table("book_lines").select(doc_id).distinct()
    index = SearchIndex(Corpus(books, body_corpus.counts, books.count()))
    top_hits = _get_top_hits(QueryBatch(index, job.queries()).cosine_scores(), k)
    return top_hits.withColumnRenamed("doc_id", "book_id")


def route_queries(spark: SparkSession, data: Data) -> DataFrame:
    """Normalize each query and classify it as a term lookup or a cosine similarity search."""
    return Job(spark, data).queries()


def query_vectors(spark: SparkSession, data: Data) -> DataFrame:
    """Return each query's in-vocabulary terms, weighted by their IDF in the plot corpus."""
    vectors = Job(spark, data).plot_queries().vectors
    return vectors.select("query_id", "term", "tf", "weight", "query_norm")


def cosine_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return the cosine similarity of every query-movie pair that shares a term."""
    return rename_to_movie_id(Job(spark, data).plot_queries().cosine_scores())


def query_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report each query's out-of-vocabulary terms and how many plots match any or all terms."""
    return Job(spark, data).plot_queries().coverage()


def _get_top_hits(scores: DataFrame, k: int) -> DataFrame:
    top_hits = search.rank_results(scores.select("query_id", "doc_id", "score"), k)
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _select_postings(index: SearchIndex) -> DataFrame:
    return rename_to_movie_id(
        index.postings.select("doc_id", "term", "n", "tf", "weight")
    )
