"""Intermediate results of the main jobs, one function per stage, using default settings.

Use them to debug a movie's search ranking or an email's spam classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.metrics import ratios
from lexmill.functions.text import remove_stop_words, search_terms, search_tokens
from lexmill.operators import articles, bayes, index, names, search, spam, stems
from lexmill.operators.corpus import document_lengths
from lexmill.plans.job import TOP_K, Data, Job, rename_to_movie_id
from lexmill.sources import feed, movies


def remove_stopwords(spark: SparkSession, data: Data) -> DataFrame:
    """Return the non-stop-word terms and removed token count for each row of ``documents``."""
    job = Job(spark, data)
    n_removed = F.array_size("tokens") - F.array_size("terms")
    return (
        job.spread_table("documents")
        .withColumn("tokens", search_tokens("text"))
        .withColumn("terms", remove_stop_words("tokens", job.stop_words))
        .select("doc_id", "terms", n_removed.alias("n_removed"))
    )


def corpus_size(spark: SparkSession, data: Data) -> DataFrame:
    """Return the movie count used to compute IDF, including movies with no terms."""
    texts = movies.extract_plot_texts(Job(spark, data).table("plot_lines"))
    return texts.agg(F.count_distinct("doc_id").alias("n_movies"))


def doc_lengths(spark: SparkSession, data: Data) -> DataFrame:
    """Return the total number of term occurrences per movie."""
    job = Job(spark, data)
    texts = movies.extract_plot_texts(job.spread_table("plot_lines"))
    return rename_to_movie_id(document_lengths(texts, job.stop_words))


def doc_term_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the occurrences of each term in each movie."""
    return rename_to_movie_id(Job(spark, data).plot_corpus().counts.drop("n_terms"))


def normalized_tf(spark: SparkSession, data: Data) -> DataFrame:
    """Return each movie's term frequencies, normalized by document length."""
    counts = Job(spark, data).plot_corpus().counts
    return rename_to_movie_id(counts.select("doc_id", "term", index.term_frequency()))


def document_frequency(spark: SparkSession, data: Data) -> DataFrame:
    """Count the movies that contain each term."""
    return index.document_frequency(Job(spark, data).plot_corpus().counts)


def tfidf(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the TF-IDF weight of each term in each movie without persisting an index."""
    return rename_to_movie_id(
        Job(spark, data).plot_index().postings.select("doc_id", "term", "weight")
    )


def top_terms(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten most frequent plot terms, which are the top stop word candidates."""
    job = Job(spark, data)
    terms = F.explode(search_terms("text", job.stop_words)).alias("term")
    occurrences = movies.extract_plot_texts(job.spread_table("plot_lines")).select(
        terms
    )
    return names.top_terms(names.count_terms(occurrences), TOP_K)


def dot_products(spark: SparkSession, data: Data) -> DataFrame:
    """Return the unnormalized dot product of each query-movie pair that shares a term."""
    return rename_to_movie_id(Job(spark, data).plot_queries().dot_products())


def rank_results(spark: SparkSession, data: Data) -> DataFrame:
    """Return each query's top ten movies for its search mode, before titles are joined."""
    top_hits = search.rank_results(
        Job(spark, data).plot_queries().routed_scores(), TOP_K
    )
    return rename_to_movie_id(
        top_hits.select("query_id", "mode", "rank", "doc_id", "score")
    )


def attach_titles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the title displayed in search results for each movie that has a plot."""
    job = Job(spark, data)
    doc_ids = (
        movies.extract_plot_texts(job.table("plot_lines")).select("doc_id").distinct()
    )
    return rename_to_movie_id(search.attach_titles(doc_ids, job.titles()))


def class_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the training emails in each class."""
    training = Job(spark, data).training_mail()
    return bayes.count_classes(training).withColumnRenamed("n_docs", "n_emails")


def class_term_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the occurrences of each stem per class in the training emails."""
    training = Job(spark, data).training_mail()
    return bayes.count_class_terms(training).withColumnRenamed("term", "stem")


def class_token_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Return the total number of stem occurrences per class in the training emails."""
    training = Job(spark, data).training_mail()
    return training.groupBy("label").agg(F.sum(F.array_size("words")).alias("n_stems"))


def vocabulary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the distinct stems in the training emails."""
    return _distinct_stems(Job(spark, data).training_mail())


def term_likelihoods(spark: SparkSession, data: Data) -> DataFrame:
    """Return per-class log-likelihoods for all held-out stems, including those unseen in training."""
    job = Job(spark, data)
    likelihoods = job.spam_model().likelihoods(
        _distinct_stems(job.held_out_mail()).toDF("term")
    )
    return likelihoods.withColumnRenamed("term", "stem")


def class_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return the per-class scores of each held-out email."""
    job = Job(spark, data)
    scored = job.spam_model().score(job.held_out_mail().drop("label"))
    return scored.select("email_id", F.explode("scores").alias("label", "score"))


def confusion_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Return the spam model's confusion matrix on the held-out emails."""
    job = Job(spark, data)
    return spam.confusion_matrix(
        spam.predict(job.spam_model(), job.held_out_mail())
    ).drop("n_test")


def classification_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Return the spam model's accuracy, precision, recall and F1 on the held-out emails."""
    return confusion_matrix(spark, data).select(*ratios())


def filter_articles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the deliveries that pass the news ingestion filter, computed in a single batch."""
    job = Job(spark, data)
    deliveries = feed.extract_deliveries(
        feed.parse_pages(feed.deduplicate_pages(job.table("feed_pages")))
    )
    return articles.filter_articles(
        deliveries, articles.KEYWORD, articles.LANGUAGE, job.stop_words
    )


def _distinct_stems(documents: DataFrame) -> DataFrame:
    return stems.stem_vocabulary(documents).select("stem").distinct()
