"""Streaming jobs that run until all available input is processed.

Each job streams its main input in about ``batches`` micro-batches, writes its tables and checkpoint
under ``output``, and returns its result table. Rerunning with the same ``output`` resumes from the
checkpoint. To keep a job running, start its class from :mod:`lexmill.streaming` with a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.articles import KEYWORD, LANGUAGE
from lexmill.plans.job import TOP_K, Data, Job, Output, rename_to_movie_id
from lexmill.sources.streams import BATCHES, load_stream
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore
from lexmill.streaming import mail, news, search
from lexmill.streaming.base import StreamJob


def stream_articles(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
) -> DataFrame:
    """Ingest article deliveries matching a keyword exactly once, and quarantine invalid pages."""
    job = Job(spark, data, output)
    stream_job = news.ArticleIngest(
        spark,
        job.folder("article_stream"),
        stop_words=job.stop_words,
        language=language,
        keyword=keyword,
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_term_counts(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Maintain running term counts over the news feed."""
    job = Job(spark, data, output)
    stream_job = news.TermCounts(
        spark, job.folder("term_counts"), stop_words=job.stop_words, language=language
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_daily_term_counts(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    language: str = LANGUAGE,
    max_delay_hours: int = news.MAX_DELAY_HOURS,
) -> DataFrame:
    """Count articles per term and publication date, separating out late-arriving articles."""
    job = Job(spark, data, output)
    stream_job = news.DailyTermCounts(
        spark,
        job.folder("daily_counts"),
        stop_words=job.stop_words,
        language=language,
        max_delay_hours=max_delay_hours,
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_keyword_volume(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    window_hours: int = news.WINDOW_HOURS,
) -> DataFrame:
    """Track each news source's coverage of a keyword in sliding windows."""
    job = Job(spark, data, output)
    stream_job = news.KeywordVolume(
        spark,
        job.folder("keyword_volume"),
        stop_words=job.stop_words,
        language=language,
        keyword=keyword,
        window_hours=window_hours,
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_news_names(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    k: int = TOP_K,
    language: str = LANGUAGE,
) -> DataFrame:
    """Maintain a running list of the ``k`` most frequent proper nouns in the news feed."""
    job = Job(spark, data, output)
    stream_job = news.TopNames(
        spark,
        job.folder("news_names"),
        stop_words=job.stop_words,
        language=language,
        k=k,
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_search_alerts(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    language: str = LANGUAGE,
) -> DataFrame:
    """For each query in ``search_queries``, emit one alert per article containing all its terms."""
    job = Job(spark, data, output)
    stream_job = news.SearchAlerts(
        spark,
        job.folder("alerts"),
        stop_words=job.stop_words,
        language=language,
        queries=job.table("search_queries"),
    )
    return _run_stream_job(job, stream_job, "feed_pages", batches)


def stream_feed_health(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = BATCHES
) -> DataFrame:
    """Track hourly counts of successful, failed and unreadable news feed fetches."""
    job = Job(spark, data, output)
    return _run_stream_job(
        job, news.FeedHealth(spark, job.folder("feed_health")), "feed_pages", batches
    )


def stream_search(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    batches: int = BATCHES,
    k: int = TOP_K,
) -> DataFrame:
    """Run incoming movie queries against an index persisted before the stream starts."""
    job = Job(spark, data, output)
    index = job.stored_plot_index()
    titles = materialize(job.titles())
    stream_job = search.QueryAnswers(
        spark,
        job.folder("answers"),
        index=index,
        titles=titles,
        stop_words=job.stop_words,
        k=k,
    )
    return rename_to_movie_id(
        _run_stream_job(job, stream_job, "search_queries", batches)
    )


def stream_index_plots(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the index's term statistics as plot lines arrive."""
    job = Job(spark, data, output)
    stream_job = search.PlotIndexer(
        spark, job.folder("plot_stream"), stop_words=job.stop_words
    )
    return _run_stream_job(job, stream_job, "plot_lines", batches)


def stream_spam_filter(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = BATCHES
) -> DataFrame:
    """Route emails to a spam or ham folder using a model persisted before the stream starts."""
    job = Job(spark, data, output)
    stream_job = mail.SpamFilter(
        spark,
        job.folder("mailbox"),
        model=job.stored_spam_model(),
        stop_words=job.stop_words,
    )
    return _run_stream_job(job, stream_job, "emails", batches).drop("text")


def stream_nb_update(
    spark: SparkSession, data: Data, *, output: Output = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally train a spam model on all labeled emails as they arrive."""
    job = Job(spark, data, output)
    stream_job = mail.ModelUpdater(
        spark, job.folder("live_spam_model"), stop_words=job.stop_words
    )
    return _run_stream_job(job, stream_job, "emails", batches).withColumnRenamed(
        "term", "stem"
    )


def _run_stream_job(
    job: Job, stream_job: StreamJob, table_name: str, batches: int
) -> DataFrame:
    staging_store = TableStore(job.spark, f"{stream_job.folder}/inbox")
    return stream_job.run(
        load_stream(job.spark, job.data, table_name, staging_store, batches)
    )
