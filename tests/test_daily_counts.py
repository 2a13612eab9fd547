"""Tests that daily term counts deduplicate articles and diff terms only for revised articles."""

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from lexmill.sources.tables import SCHEMAS
from lexmill.streaming.news import DailyTermCounts
from tests.support import create_input_tables, collect_sorted_rows, count_shuffled_rows

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
FETCHED_AT = datetime(2025, 3, 2, 12, tzinfo=timezone.utc)


def make_article(article_id, text, day=FIRST):
    # Synthetic test data.
    return {
        "article_id": article_id,
        "lang": "en",
        "publishedAt": f"{day}T08:00:00Z",
        "text": text,
    }


def ingest_page(job, page_id, *articles):
    """Write two copies of a page to the landing directory and process them as one micro-batch."""
    landing_dir = f"{job.folder}/landing"
    page = (page_id, FETCHED_AT, json.dumps({"status": "ok", "articles": articles}))
    create_input_tables(job.spark, feed_pages=[page, page])["feed_pages"].write.parquet(
        landing_dir, mode="append"
    )
    return job.run(
        job.spark.readStream.schema(SCHEMAS["feed_pages"]).parquet(landing_dir)
    )


def test_unrevised_articles_are_not_shuffled_or_stored_per_term(spark, tmp_path):
    n_articles = 200
    words = [f"word{i}" for i in range(100)]
    articles = [
        make_article(article_id, " ".join(words)) for article_id in range(n_articles)
    ]
    job = DailyTermCounts(spark, tmp_path, stop_words=[])

    assert (
        count_shuffled_rows(spark, lambda: ingest_page(job, 1, *articles))
        < n_articles * len(words) / 4
    )
    assert collect_sorted_rows(job.result()) == [
        (FIRST, word, n_articles) for word in sorted(words)
    ]
    counted_df = job.store.read("counted")
    assert counted_df.count() == n_articles
    bucket_dirs = [Path(file).parent for file in counted_df.inputFiles()]
    assert len(bucket_dirs) == len(set(bucket_dirs))


def test_resumes_from_state_with_one_row_per_term(spark, tmp_path):
    class ExplodedTermCounts(DailyTermCounts):
        def changes(self, batch_df):
            tables = super().changes(batch_df)
            term_expr = "explode(split(terms, ' ')) AS term"
            return {
                **tables,
                "counted": tables["counted"].selectExpr("article_id", "day", term_expr),
            }

    ingest_page(
        ExplodedTermCounts(spark, tmp_path, stop_words=[]),
        1,
        make_article(1, "tax vote"),
    )
    job = DailyTermCounts(spark, tmp_path, stop_words=[])
    ingest_page(job, 2, make_article(1, "tax war"))
    counts_df = ingest_page(job, 3, make_article(1, "vote war"))
    assert collect_sorted_rows(counts_df) == [
        (FIRST, "tax", 1),
        (FIRST, "vote", 1),
        (FIRST, "war", 1),
    ]
