"""Deduplication, paginated keyword search and trending terms for news articles.

The input is the article deliveries from :mod:`lexmill.sources.feed`.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numeric import ranking_order
from lexmill.functions.text import search_terms, search_text
from lexmill.functions.times import utc_date
from lexmill.operators.corpus import Corpus, count_within_rows
from lexmill.operators.index import SearchIndex
from lexmill.operators.search import QueryBatch, route_queries
from lexmill.relational.joins import lookup_join, prefilter_by_keys, with_merge_hint
from lexmill.relational.ranking import (
    top_overall,
    top_per_group,
    with_rank,
    with_rank_per_group,
)
from lexmill.sources import feed
from lexmill.storage.scratch import materialize, materialize_as_table
from lexmill.storage.store import TableStore

# Search defaults: the top 100 English articles for a single keyword.
KEYWORD = "government"
LANGUAGE = "en"
PAGE_SIZE = 100

_VERSION_COLUMNS = ["fetched_at", "page_id", "pos"]


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each article. Pages need not be deduplicated first."""
    newest_first = [F.col(name).desc() for name in _VERSION_COLUMNS]
    return top_per_group(deliveries, "article_id", newest_first, 1).drop("rank")


def filter_by_language(articles: DataFrame, language: str) -> DataFrame:
    """Return the articles whose ``lang`` exactly matches ``language``."""
    return articles.filter(F.col("lang") == language)


def mentions_keyword(
    text: Column | str, keyword: str, stop_words: Collection[str]
) -> Column:
    """Return whether the text's terms contain the keyword, after normalizing both the same way."""
    return F.array_contains(search_terms(text, stop_words), _normalize_keyword(keyword))


def filter_articles(
    articles: DataFrame, keyword: str, language: str, stop_words: Collection[str]
) -> DataFrame:
    """Filter articles by language and keyword. Supports batch and streaming DataFrames."""
    return filter_by_language(articles, language).filter(
        mentions_keyword("text", keyword, stop_words)
    )


def prune_unmatched_texts(
    parsed_pages: DataFrame, keyword: str, language: str
) -> DataFrame:
    """Clear texts that cannot match, and the raw bodies of valid pages, before checkpointing."""

    def prune_text(article: Column) -> Column:
        may_match = (article.lang == language) & search_text(article.text).contains(
            _normalize_keyword(keyword)
        )
        return article.withField("text", F.when(may_match, article.text))

    pages = feed.clear_valid_bodies(parsed_pages)
    return pages.withColumn("articles", F.transform("articles", prune_text))


def score_keyword(
    deliveries: DataFrame,
    keyword: str,
    language: str,
    stop_words: Collection[str],
    fields: Sequence[str] = tuple(feed.ARTICLE_FIELDS),
) -> DataFrame:
    """Return ``article_id``, ``score`` and ``fields`` for current articles containing the keyword.

    The score is the keyword's TF-IDF weight among the current articles in the language. Matching
    runs before deduplication, so ``fields`` are only shuffled for matching deliveries.
    """
    in_language = F.col("lang") == language
    has_keyword = F.col("tf") > 0
    n_terms = F.array_size("terms")
    n_hits = n_terms - F.array_size(
        F.array_remove("terms", _normalize_keyword(keyword))
    )
    with_tf = (
        deliveries.withColumn(
            "terms", F.when(in_language, search_terms("text", stop_words))
        )
        .withColumn("tf", F.try_divide(n_hits, n_terms))
        .withColumn("fields", F.when(has_keyword, F.struct(*fields)))
    )
    current = materialize(
        latest_versions(with_tf)
        .filter(in_language)
        .select("article_id", "tf", "fields")
    )
    n_articles, n_matching = current.agg(F.count("*"), F.count_if(has_keyword)).first()
    score = F.col("tf") * (math.log(n_articles / n_matching) if n_matching else 0.0)
    return current.filter(has_keyword).select(
        "article_id", score.alias("score"), "fields.*"
    )


def paginate(matches: DataFrame, page_size: int) -> DataFrame:
    """Add a relevance ``rank`` and a ``page`` number, both 1-based, to all scored articles."""
    _check_page(1, page_size)
    ranked = with_rank(matches, ranking_order("score", "article_id"))
    return ranked.withColumn("page", F.ceil(F.col("rank") / page_size))


def result_page(matches: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return one page of :func:`paginate`, avoiding a full sort for early pages."""
    _check_page(page, page_size)
    top_matches = top_overall(
        matches, ranking_order("score", "article_id"), page * page_size
    )
    return top_matches.filter(F.col("rank") > (page - 1) * page_size).withColumn(
        "page", F.lit(page)
    )


def search_articles(
    deliveries: DataFrame,
    queries: DataFrame,
    language: str,
    stop_words: Collection[str],
    page: int | None,
    page_size: int,
) -> DataFrame:
    """Return ``(query_id, mode, article_id, page, rank, score, title)`` for raw user queries.

    Current articles in the language are scored like any other corpus: by term weight for a single
    word, otherwise by cosine similarity. All pages are returned unless ``page`` is given.
    """
    _check_page(1 if page is None else page, page_size)
    in_language = F.col("lang") == language
    current = latest_versions(
        deliveries.withColumn("text", F.when(in_language, F.col("text")))
    )
    current = current.filter(in_language).selectExpr(
        "article_id AS doc_id", "title", "text"
    )
    current = materialize_as_table(current)
    counts = count_within_rows(current, "doc_id", search_terms("text", stop_words))
    index = SearchIndex(Corpus(current.select("doc_id"), counts, current.count()))
    scores = QueryBatch(index, route_queries(queries, stop_words)).routed_scores()

    order = ranking_order("score", "doc_id")
    if page is None:
        ranked = with_rank_per_group(materialize(scores), "query_id", order)
    else:
        ranked = top_per_group(scores, "query_id", order, page * page_size)
        ranked = materialize(ranked.filter(F.col("rank") > (page - 1) * page_size))
    return lookup_join(ranked, current.select("doc_id", "title"), "doc_id").select(
        "query_id",
        "mode",
        F.col("doc_id").alias("article_id"),
        F.ceil(F.col("rank") / page_size).alias("page"),
        F.col("rank").cast("long"),
        "score",
        "title",
    )


def trending_terms(
    deliveries: DataFrame, language: str, stop_words: Collection[str], k: int
) -> DataFrame:
    """Return each day's top ``k`` rising terms as ``(day, rank, term, n_articles, n_before)``.

    Only current articles in the language are counted. Each daily count is emitted twice, for its
    own day and as the next day's ``n_before``, to avoid a self-join or a window partitioned by term.
    """
    day = F.col("day")
    n = F.col("n")
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(F.lit(2), day, n, zero, F.date_add(day, 1), zero, n)
    terms = F.array_distinct(search_terms("text", stop_words))
    is_eligible = (F.col("lang") == language) & F.col("published_at").isNotNull()
    rising_terms = (
        latest_versions(
            deliveries.withColumn("text", F.when(is_eligible, F.col("text")))
        )
        .select(utc_date("published_at").alias("day"), F.explode(terms).alias("term"))
        .groupBy("day", "term")
        .agg(F.count("*").alias("n"))
        .select("term", stacked_counts.alias("day", "n_articles", "n_before"))
        .groupBy("day", "term")
        .agg(
            F.sum("n_articles").alias("n_articles"), F.sum("n_before").alias("n_before")
        )
        .filter("n_articles > n_before")
    )
    order = [(F.col("n_articles") - F.col("n_before")).desc(), F.col("term").asc()]
    top_terms = top_per_group(rising_terms, "day", order, k)
    return top_terms.select("day", "rank", "term", "n_articles", "n_before")


class ArticleTable:
    """A persisted table of each article's latest version, maintained by upserting feed pages.

    A merge appends only the incoming changes; the store merges batches on read and compacts them
    as they accumulate. Processed page IDs are tracked, so merges are idempotent even when a page
    is repeated within or across batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder, {"articles": _merge_articles})

    def merge(self, pages: DataFrame) -> None:
        """Upsert a batch of raw pages and quarantine the invalid ones in a single commit."""
        new_pages = feed.deduplicate_pages(pages)
        if not self.store.is_empty:
            processed_pages = prefilter_by_keys(
                self.store.read("pages"), pages, "page_id"
            )
            new_pages = new_pages.join(
                with_merge_hint(processed_pages), "page_id", "anti"
            )
        parsed = materialize(feed.clear_valid_bodies(feed.parse_pages(new_pages)))
        if parsed.isEmpty() and not self.store.is_empty:
            return
        changes = feed.extract_deliveries(parsed).select(
            "article_id",
            F.struct(*_VERSION_COLUMNS, *feed.ARTICLE_FIELDS).alias("latest"),
            F.col("fetched_at").alias("first_fetched_at"),
            F.lit(1).alias("n_deliveries"),
        )
        tables = {
            "articles": _merge_articles(changes),
            "pages": parsed.select("page_id"),
            "bad_pages": feed.bad_pages(parsed),
        }
        self.store.append(self.store.next_batch, tables)

    def read(self) -> DataFrame:
        """Return each article's latest fields, first and last fetch times, and ``n_deliveries``."""
        return self.store.read("articles").select(
            "article_id",
            *[f"latest.{name}" for name in feed.ARTICLE_FIELDS],
            "first_fetched_at",
            F.col("latest.fetched_at").alias("last_fetched_at"),
            "n_deliveries",
        )


def _merge_articles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("article_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )


def _normalize_keyword(keyword: str) -> Column:
    if len(keyword.split()) != 1:
        raise ValueError(f"A keyword is a single word, not {keyword!r}")
    return search_text(F.lit(keyword))


def _check_page(page: int, page_size: int) -> None:
    if page < 1 or page_size < 1:
        raise ValueError(f"page and page_size count from 1, not {page} and {page_size}")
