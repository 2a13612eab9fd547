"""Streaming jobs that answer search queries and incrementally index movie plots."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.operators.corpus import Corpus
from lexmill.operators.index import SearchIndex, with_idf
from lexmill.operators.search import answer_queries
from lexmill.relational.joins import lookup_join, with_merge_hint, with_join_hint
from lexmill.sources import movies
from lexmill.storage.scratch import materialize
from lexmill.storage.store import sum_by_keys
from lexmill.streaming.base import StreamJob, deduplicate_stream


@dataclass(kw_only=True)
class QueryAnswers(StreamJob):
    """Appends the top ``k`` hits, with titles, for each ``(query_id, query)`` to ``answers``."""

    index: SearchIndex
    titles: DataFrame
    stop_words: Collection[str]
    k: int

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "answers": answer_queries(
                self.index, batch, self.titles, self.stop_words, self.k
            )
        }

    def result(self) -> DataFrame:
        return self.store.read("answers")


@dataclass(kw_only=True)
class PlotIndexer(StreamJob):
    """Maintains term counts per movie, term statistics and the movie count as plot lines arrive.

    The streaming state identifies new movies. Stored counts are read only for previously seen
    movies, and only from the buckets that contain them.
    """

    stop_words: Collection[str]

    merges = {
        "counts": sum_by_keys("doc_id", "term"),
        "terms": sum_by_keys("term"),
        "corpus": sum_by_keys(),
    }
    keys = {"counts": "doc_id"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the plot lines with one ``doc_id`` row for each movie not seen before."""
        new_movies = deduplicate_stream(
            movies.extract_plot_texts(stream).select("doc_id"), ["doc_id"]
        )
        return stream.unionByName(new_movies, allowMissingColumns=True)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        lines = batch.filter("doc_id IS NULL").drop("doc_id")
        new_movies = batch.filter("doc_id IS NOT NULL").select("doc_id")
        corpus = Corpus.from_texts(movies.extract_plot_texts(lines), self.stop_words)
        counts = corpus.counts.drop("n_terms")
        flagged_counts = counts.withColumn("known", F.lit(None))
        if not self.store.is_empty:
            existing_movies = materialize(
                corpus.doc_ids.join(with_merge_hint(new_movies), "doc_id", "anti")
            )
            flagged_counts = counts.join(
                with_join_hint(self._postings_of(existing_movies)),
                ["doc_id", "term"],
                "left",
            )
        term_stats = flagged_counts.groupBy("term").agg(
            F.sum("n").alias("n"), F.count_if(F.isnull("known")).alias("df")
        )
        return {
            "counts": counts,
            "terms": term_stats,
            "movies": new_movies,
            "corpus": new_movies.agg(F.count("*").alias("n_movies")),
            "rejected_lines": movies.filter_invalid_lines(
                movies.parse_plot_lines(lines)
            ),
        }

    def result(self) -> DataFrame:
        """Return the term statistics as ``(term, n, df, idf)``."""
        return with_idf(self.store.read("terms"), self.store.read("corpus").scalar())

    def _postings_of(self, doc_ids: DataFrame) -> DataFrame:
        postings = self.store.read_for("counts", doc_ids).select("doc_id", "term")
        matched_postings = lookup_join(postings, doc_ids, "doc_id", "semi").distinct()
        return materialize(matched_postings.withColumn("known", F.lit(True)))
