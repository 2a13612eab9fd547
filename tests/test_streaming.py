"""Streaming jobs process records exactly once across failures and restarts."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexmill.operators import spam
from lexmill.plans import common_sql, news_sql, search_sql, streams, streams_sql
from lexmill.plans.job import Job
from lexmill.storage import files
from lexmill.streaming import mail, news
from lexmill.streaming.base import STATE_SETTINGS
from tests import awkward
from tests.support import assert_matches_sql, create_input_tables, collect_sorted_rows

REFERENCE_SQL_BY_STREAM = {
    streams.stream_articles: streams_sql.KEYWORD_DELIVERIES,
    streams.stream_term_counts: streams_sql.TERM_COUNTS,
    streams.stream_daily_term_counts: streams_sql.DAILY_TERM_COUNTS,
    streams.stream_keyword_volume: streams_sql.KEYWORD_WINDOWS,
    streams.stream_news_names: streams_sql.TOP_NAMES,
    streams.stream_search_alerts: streams_sql.ALERTS,
    streams.stream_feed_health: streams_sql.FEED_HOURS,
    streams.stream_search: search_sql.TITLED_HITS,
    streams.stream_index_plots: streams_sql.PLOT_TERM_STATISTICS,
    streams.stream_spam_filter: streams_sql.CLASSIFIED_MAIL,
    streams.stream_nb_update: streams_sql.FULL_CORPUS_MODEL,
}

SOURCE_TABLE_BY_STREAM = {
    streams.stream_search: "search_queries",
    streams.stream_index_plots: "plot_lines",
    streams.stream_spam_filter: "emails",
    streams.stream_nb_update: "emails",
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_with_failures(session, path, text):
        commit_number = next(commit_counter) if "/tables/" in path else 0
        if commit_number != 2:
            original_publish(session, path, text)
        if commit_number in (2, 3):
            raise OSError("stopped by the test")

    monkeypatch.setattr(files, "publish_text", publish_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, awkward_data, output=tmp_path)
    assert_matches_sql(
        job(spark, awkward_data, output=tmp_path),
        REFERENCE_SQL_BY_STREAM[job],
        awkward_data,
    )
    assert next(commit_counter) == 5


@pytest.fixture(scope="module")
def grown(spark, awkward_data, tmp_path_factory):
    """Run each job on 0, 1 or 2 files, add the rest and resume; return result futures by job."""

    def run_incrementally(job, n_initial_files, root):
        table_name = SOURCE_TABLE_BY_STREAM.get(job, "feed_pages")
        input_paths = {
            name: f"{awkward_data}/{name}.parquet" for name in awkward.SCHEMAS
        }
        rows, input_paths[table_name] = (
            pq.read_table(input_paths[table_name]),
            root / f"{table_name}.parquet",
        )
        input_paths[table_name].mkdir()
        if job is streams.stream_spam_filter:
            Job(spark, awkward_data, root / "out").stored_spam_model()
        for new_parts in (range(n_initial_files), range(n_initial_files, 4)):
            for part in new_parts:
                pq.write_table(
                    rows[part::4], input_paths[table_name] / f"{part}.parquet"
                )
            result = job(spark, input_paths, output=root / "out").toArrow()
            assert new_parts or len(result) == 0
        return result

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                run_incrementally, job, i % 3, tmp_path_factory.mktemp("growing")
            )
            for i, job in enumerate(REFERENCE_SQL_BY_STREAM)
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM)
def test_incremental_run_matches_full_run(grown, awkward_data, job):
    assert_matches_sql(grown[job].result(), REFERENCE_SQL_BY_STREAM[job], awkward_data)


def test_resume_fails_when_raw_input_folder_has_new_files(spark, tmp_path):
    (tmp_path / "mail").mkdir()
    input_paths = {"emails": tmp_path / "mail"}
    (tmp_path / "mail/a.csv").write_text("label,text\nSpam,cash\n")
    for _ in range(2):
        assert (
            streams.stream_nb_update(
                spark, input_paths, output=tmp_path / "out"
            ).count()
            == 1
        )
    (tmp_path / "mail/b.csv").write_text("label,text\nHam,lunch\n")
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_nb_update(spark, input_paths, output=tmp_path / "out")


def test_ingests_new_landing_files_across_runs(spark, awkward_data, tmp_path):
    pages_df = Job(spark, awkward_data).table("feed_pages")
    landing_dir = str(tmp_path / "feed.parquet")
    input_paths = {
        "feed_pages": landing_dir,
        "stop_words": f"{awkward_data}/stop_words.parquet",
    }
    for n_files, new_pages_df in (
        (2, pages_df.filter("page_id > 40")),
        (4, pages_df.filter("page_id < 60")),
    ):
        new_pages_df.repartition(2).write.parquet(landing_dir, mode="append")
        ingested_df = streams.stream_articles(
            spark, input_paths, output=tmp_path / "out", batches=n_files
        )

    assert_matches_sql(ingested_df, streams_sql.KEYWORD_DELIVERIES, awkward_data)
    store = Job(spark, input_paths, tmp_path / "out").store("article_stream/tables")
    assert store.next_batch == 4
    quarantined = [
        row.body for row in store.read("bad_pages").orderBy("fetched_at").collect()
    ]
    assert quarantined == awkward.MALFORMED_BODIES[:-1]


def test_ingests_new_response_files_with_old_modification_times(spark, tmp_path):
    # Synthetic feed response.
    body = '{"status":"ok","articles":[{"article_id":1,"lang":"en","text":"Tax vote"}]}'
    (tmp_path / "feed").mkdir()
    input_paths = {"feed_pages": tmp_path / "feed"}
    for page_id, mtime in enumerate([2e9, 1e9]):
        (tmp_path / f"feed/{page_id}.json").write_text(body)
        os.utime(tmp_path / f"feed/{page_id}.json", (mtime, mtime))
        ingested_df = streams.stream_articles(
            spark, input_paths, output=tmp_path / "out", keyword="vote"
        )
    assert collect_sorted_rows(
        ingested_df.selectExpr("page_id", "unix_seconds(fetched_at)")
    ) == [(0, 2e9), (1, 1e9)]


def test_processing_time_trigger_picks_up_new_files(spark, awkward_data, tmp_path):
    pages_df = Job(spark, awkward_data).table("feed_pages")
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    feed_health = news.FeedHealth(spark, tmp_path / "out")
    stream_df = spark.readStream.schema(pages_df.schema).parquet(str(landing_dir))
    query = feed_health.start(stream_df, processingTime="100 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
        pages_df.write.parquet(str(landing_dir), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(feed_health.result(), streams_sql.FEED_HOURS, awkward_data)


def test_rejects_tables_without_matching_checkpoint(spark, awkward_data, tmp_path):
    streams.stream_feed_health(spark, awkward_data, output=tmp_path / "first")
    shutil.copytree(
        tmp_path / "first/feed_health/tables", tmp_path / "second/feed_health/tables"
    )
    with pytest.raises(StreamingQueryException, match="does not belong to its tables"):
        streams.stream_feed_health(spark, awkward_data, output=tmp_path / "second")


def test_deliveries_outside_lateness_bounds_go_to_side_table(
    spark, awkward_data, tmp_path
):
    streams.stream_daily_term_counts(spark, awkward_data, output=tmp_path)
    not_on_time_df = (
        Job(spark, {}, tmp_path).store("daily_counts/tables").read("not_on_time")
    )
    expected_sql = common_sql.build_query(
        news_sql.DELIVERIES,
        """FROM deliveries WHERE lang = 'en'
        AND (epoch(fetched_at) - epoch(published_at) BETWEEN 0 AND 48 * 3600) IS NOT TRUE""",
    )
    assert_matches_sql(not_on_time_df, expected_sql, awkward_data)


def test_plot_lines_without_an_id_are_quarantined(spark, tmp_path):
    lines = [(i, "7 war war") for i in range(6)] + [(6, "no id"), (7, "8")]
    streams.stream_index_plots(
        spark, create_input_tables(spark, plot_lines=lines), output=tmp_path
    )
    store = Job(spark, {}, tmp_path).store("plot_stream/tables")
    assert collect_sorted_rows(store.read("rejected_lines")) == [(6, "no id")]


def test_spam_filter_routes_emails_to_folders_and_preserves_text(
    spark, awkward_data, tmp_path
):
    streams.stream_spam_filter(spark, awkward_data, output=tmp_path)
    store = Job(spark, {}, tmp_path).store("mailbox/tables")
    for folder in spam.LABELS:
        expected_sql = f"""SELECT email_id, text FROM emails JOIN ({streams_sql.CLASSIFIED_MAIL})
            USING (email_id) WHERE folder = '{folder}'"""
        assert_matches_sql(
            store.read(folder).select("email_id", "text"), expected_sql, awkward_data
        )


def test_predictions_reflect_model_updates_between_batches(spark, tmp_path):
    landing_dir = str(tmp_path / "mail")
    updater = mail.ModelUpdater(spark, tmp_path / "out", stop_words=[])
    predictions = []
    for batch_rows in ([(1, "ham", "cash plan")], [(2, "spam", "cash cash")]):
        emails_df = create_input_tables(spark, emails=batch_rows)["emails"]
        emails_df.write.parquet(landing_dir, mode="append")
        updater.run(spark.readStream.schema(emails_df.schema).parquet(landing_dir))
        test_df = spark.createDataFrame(
            [(0, ["cash"])], "email_id long, words array<string>"
        )
        predictions.append(spam.predict(updater.model(), test_df).first().prediction)
    assert predictions == ["ham", "spam"]
