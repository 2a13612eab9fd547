"""Tests for snapshots, pagination and the current articles table."""

import pytest
from pyspark.sql import functions as F

from lexmill.operators.articles import ArticleTable
from lexmill.plans import news, news_sql
from lexmill.plans.job import Job
from tests import awkward
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def test_single_page_matches_slice_of_full_results(spark, awkward_data):
    search_options = {"keyword": "Storm!", "page_size": 7}
    pages_df = news.paginate_articles(spark, awkward_data, **search_options)
    third_page = collect_sorted_rows(
        news.paginate_articles(spark, awkward_data, page=3, **search_options)
    )
    assert third_page == collect_sorted_rows(pages_df.filter("page = 3"))
    assert sorted(row[2] for row in third_page) == list(range(15, 22))


def test_single_word_search_matches_keyword_pagination(spark, awkward_data):
    search_options = {"language": "en", "page": 2, "page_size": 7}
    hits_df = news.search_news(spark, awkward_data, query=" Storm!", **search_options)
    page_rows = collect_sorted_rows(
        news.paginate_articles(spark, awkward_data, keyword="storm", **search_options)
    )
    assert len(page_rows) == 7
    assert_rows(hits_df, [(1, "term", *row) for row in page_rows])


def test_snapshot_replaces_previous_snapshot(spark, awkward_data, tmp_path):
    job = Job(spark, awkward_data, tmp_path)
    french_df = news.write_snapshot(
        spark, awkward_data, output=tmp_path, language="fr", page_size=2
    )
    assert collect_sorted_rows(french_df.select("rank")) == [(1,), (2,)]
    news.write_snapshot(spark, awkward_data, output=tmp_path, keyword="nowhere")
    assert spark.read.parquet(job.folder("snapshot")).collect() == []
    assert spark.read.parquet(job.folder("snapshot_history/*")).count() == 2
    assert job.quarantined("feed_pages").count() == len(awkward.MALFORMED_BODIES) - 1


def test_non_snapshot_directory_is_not_overwritten(spark, empty_data, tmp_path):
    (tmp_path / "snapshot").mkdir()
    (tmp_path / "snapshot/notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        news.write_snapshot(spark, empty_data, output=tmp_path)
    assert (tmp_path / "snapshot/notes.txt").read_text() == "not ours"


@pytest.mark.parametrize(
    "options", [{"page": 0}, {"page_size": 0}, {"keyword": "two words"}]
)
def test_rejects_invalid_search_options(spark, empty_data, options):
    with pytest.raises(ValueError):
        news.paginate_articles(spark, empty_data, **options)


def test_page_merge_is_order_independent_and_idempotent(spark, awkward_data, tmp_path):
    pages_df = Job(spark, awkward_data).table("feed_pages")
    later_pages_df = pages_df.filter(F.dayofmonth("fetched_at") > 2)
    for batch_df in (later_pages_df, later_pages_df, pages_df, pages_df):
        ArticleTable(spark, tmp_path).merge(batch_df)

    table = ArticleTable(spark, tmp_path)
    assert_matches_sql(table.read(), news_sql.CURRENT_ARTICLES, awkward_data)
    assert table.store.next_batch == 2
    assert table.store.read("bad_pages").count() == len(awkward.MALFORMED_BODIES) - 1
