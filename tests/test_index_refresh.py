"""Tests that an index refresh reuses results from the same run and matches a full rebuild."""

from datetime import datetime, timezone

import pytest
from lexmill.operators import index_edits
from lexmill.plans import search
from lexmill.plans.job import INDEX, Job
from tests.support import create_input_tables, collect_sorted_rows, collect_task_metrics


def make_edit(edit_id, movie_id, summary, operation=index_edits.PUT):
    return (
        edit_id,
        datetime(2025, 3, 1, 0, edit_id, tzinfo=timezone.utc),
        movie_id,
        operation,
        summary,
    )


def create_plot_inputs(spark, lines, edits=()):
    return create_input_tables(
        spark, plot_lines=list(enumerate(lines)), plot_edits=list(edits), stop_words=[]
    )


def apply_edit_batch(job, index, *edits):
    batch_df = create_plot_inputs(job.spark, [], edits)["plot_edits"].coalesce(1)
    batch_df = batch_df.withColumnsRenamed({"movie_id": "doc_id", "summary": "text"})
    return index_edits.apply_edits(job.store(INDEX), batch_df, [], index)


def test_batches_do_not_rescan_postings_written_in_same_run(spark, tmp_path):
    n_movies = 200
    words = [f"word{i}" for i in range(100)]
    lines = [f"{movie_id} {' '.join(words)}" for movie_id in range(n_movies)]
    data = create_plot_inputs(
        spark, lines, [make_edit(i, str(i), "sea") for i in range(8)]
    )

    task_metrics = collect_task_metrics(
        spark, lambda: search.refresh_search_index(spark, data, output=tmp_path)
    )
    assert Job(spark, {}, tmp_path).store(INDEX).next_batch == 3
    assert sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    ) < 3 * n_movies * len(words)


def test_stale_index_is_not_reused(spark, tmp_path):
    job = Job(spark, create_plot_inputs(spark, ["1 war", "2 love"]), tmp_path)
    initial_index = job.stored_plot_index()
    apply_edit_batch(job, initial_index, make_edit(1, "1", "sea"))
    updated_index = apply_edit_batch(job, initial_index, make_edit(2, "1", "sun"))
    assert collect_sorted_rows(updated_index.terms.select("term", "df")) == [
        ("love", 1),
        ("sun", 1),
    ]
