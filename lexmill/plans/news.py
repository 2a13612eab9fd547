"""Batch jobs over the news archive.

They read ``feed_pages``, given as a table or as a directory of saved responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators import articles
from lexmill.operators.articles import KEYWORD, LANGUAGE, PAGE_SIZE, ArticleTable
from lexmill.plans.job import TOP_K, Data, Job, Output, split_into_batches
from lexmill.session import run_concurrently
from lexmill.sources import feed
from lexmill.storage.scratch import materialize
from lexmill.storage.snapshots import publish_snapshot


def write_snapshot(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Overwrite the stored snapshot with one page of the most relevant articles, and return it."""
    job = Job(spark, data, output)
    pages = feed.parse_pages(job.spread_table("feed_pages"))
    pages = materialize(articles.prune_unmatched_texts(pages, keyword, language))
    deliveries = feed.extract_deliveries(pages)
    fields = ["source", "title", "published_at", "text"]
    matches, _ = run_concurrently(
        spark,
        lambda: articles.score_keyword(
            deliveries, keyword, language, job.stop_words, fields
        ),
        lambda: job.set_aside(
            "feed_pages", feed.deduplicate_pages(feed.bad_pages(pages))
        ),
    )
    snapshot = articles.result_page(matches, page, page_size).select(
        "rank", *matches.columns
    )
    return publish_snapshot(snapshot, job.folder("snapshot"))


def paginate_articles(
    spark: SparkSession,
    data: Data,
    *,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate the articles matching a keyword. Return all pages, or only ``page`` if given."""
    job = Job(spark, data)
    deliveries = feed.extract_deliveries(
        feed.parse_pages(job.spread_table("feed_pages"))
    )
    matches = articles.score_keyword(
        deliveries, keyword, language, job.stop_words, ["title"]
    )
    if page is None:
        paginated = articles.paginate(matches, page_size)
    else:
        paginated = articles.result_page(matches, page, page_size)
    return paginated.select(
        "article_id",
        F.col("page").cast("long"),
        F.col("rank").cast("long"),
        "score",
        "title",
    )


def search_news(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    query: str = "",
    language: str = LANGUAGE,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Run a free-text search over the archive and paginate each query's matches.

    Runs ``query`` with id 1 if given, otherwise all of ``search_queries``. Returns all result
    pages, or only ``page`` if given. Invalid feed pages are quarantined.
    """
    job = Job(spark, data, output)
    pages = materialize(
        feed.clear_valid_bodies(feed.parse_pages(job.spread_table("feed_pages")))
    )
    job.set_aside("feed_pages", feed.deduplicate_pages(feed.bad_pages(pages)))
    if query:
        queries = spark.range(1, 2).toDF("query_id").withColumn("query", F.lit(query))
    else:
        queries = job.table("search_queries")
    deliveries = feed.extract_deliveries(pages)
    return articles.search_articles(
        deliveries, queries, language, job.stop_words, page, page_size
    )


def read_articles(
    spark: SparkSession, data: Data, *, output: Output = None
) -> DataFrame:
    """Return one row per article delivery, quarantining invalid pages and articles with no id."""
    job = Job(spark, data, output)
    pages = feed.parse_pages(feed.deduplicate_pages(job.table("feed_pages")))
    pages = materialize(feed.clear_valid_bodies(pages))
    job.set_aside("feed_pages", feed.bad_pages(pages))
    job.set_aside("articles", feed.get_articles_without_id(pages))
    return feed.extract_deliveries(pages)


def feed_page_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each saved response: its top-level keys, status and article counts."""
    pages = feed.deduplicate_pages(Job(spark, data).table("feed_pages"))
    return feed.summarize_pages(feed.parse_pages(pages))


def upsert_articles(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = 2
) -> DataFrame:
    """Upsert articles from the feed pages into the current articles table, and return the table."""
    job = Job(spark, data, output)
    table = ArticleTable(spark, job.folder("articles"))
    for batch in split_into_batches(job.table("feed_pages"), "page_id", batches):
        table.merge(batch)
    return table.read()


def trending_terms(
    spark: SparkSession, data: Data, *, k: int = TOP_K, language: str = LANGUAGE
) -> DataFrame:
    """Return each day's top ``k`` terms by day-over-day increase in article count."""
    job = Job(spark, data)
    deliveries = feed.extract_deliveries(
        feed.parse_pages(job.spread_table("feed_pages"))
    )
    return articles.trending_terms(deliveries, language, job.stop_words, k)
