"""Tests for ranked search on a small, hand-scored corpus and for the stored index lifecycle."""

import math
from datetime import datetime, timezone

import pytest
from lexmill.operators import index_edits
from lexmill.operators.impacts import ImpactLists
from lexmill.operators.search import QueryBatch
from lexmill.plans import search, search_sql
from lexmill.plans.job import INDEX, Job
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_input_tables,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

PLOTS = [
    "1\tWar and love, war!",
    "2\tA space war.",
    "3\tThe funny family comedy",
    "4\tLove in the family",
    "5\tThe and of",
]
STOP_WORDS = "a about and in of the with".split()


def create_search_inputs(spark, plots=PLOTS, queries=("war",), **tables):
    return create_input_tables(
        spark,
        plot_lines=list(enumerate(plots)),
        search_queries=list(enumerate(queries, 1)),
        title_lines=[],
        stop_words=STOP_WORDS,
        **tables,
    )


def test_search_from_raw_text_files(spark, tmp_path):
    files = {
        "plot_lines": [*PLOTS, "no id"],
        "title_lines": ["1\tx\tFirst Light", '2\tx\t"Far" Orbit', "3\tx\tHome Again"],
        "search_queries": [
            "war",
            "the war",
            "Family, comedy?",
            "zebra with stripes",
            "the",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    data = {name: tmp_path / name for name in files}
    assert_rows(
        search.search_movies(spark, data, output=tmp_path / "out"),
        [
            (1, "term", 1, "1", 0.610860, "First Light"),
            (1, "term", 2, "2", 0.458145, '"Far" Orbit'),
            (2, "cosine", 1, "1", 0.894427, "First Light"),
            (2, "cosine", 2, "2", 0.494759, '"Far" Orbit'),
            (3, "cosine", 1, "3", 0.754805, "Home Again"),
            (3, "cosine", 2, "4", 0.349848, "Movie title not in metadata Id is 4"),
        ],
        tolerance=1e-6,
    )
    assert collect_sorted_rows(
        Job(spark, data, tmp_path / "out").quarantined("plot_lines")
    ) == [(6, "no id")]


def test_zero_idf_term_scores_zero_and_has_no_cosine_hits(spark):
    data = create_search_inputs(spark, ["9 war", "10 war peace"], ["war", "the war"])
    hits_df = search.search_movies(spark, data, k=1).drop("title")
    assert collect_sorted_rows(hits_df) == [(1, "term", 1, "10", 0.0)]


def test_stored_index_is_reused_without_plots_until_rebuilt(spark, tmp_path):
    data = create_search_inputs(spark)
    search.build_search_index(spark, data, output=tmp_path)
    del data["plot_lines"]

    def search_movie_ids():
        return collect_sorted_rows(
            search.search_cosine(spark, data, output=tmp_path).select("movie_id")
        )

    assert search_movie_ids() == [("1",), ("2",)]
    search.build_search_index(
        spark, create_search_inputs(spark, ["8 war", "9 peace"]), output=tmp_path
    )
    assert search_movie_ids() == [("8",)]


def test_single_term_lookup_uses_precomputed_results(spark, tmp_path):
    search.search_term(spark, create_search_inputs(spark), output=tmp_path)
    hits_df = search.search_term(spark, {}, output=tmp_path, word="War!")
    assert "EqualTo(term,war)" in get_physical_plan(hits_df)
    assert collect_sorted_rows(hits_df.drop("score")) == [
        ("war", 1, "1"),
        ("war", 2, "2"),
    ]


def test_query_terms_are_pushed_down_to_index_scan(spark, tmp_path):
    job = Job(spark, create_search_inputs(spark, queries=["war love"]), tmp_path)
    plan = get_physical_plan(
        QueryBatch(job.stored_plot_index(), job.queries()).dot_products()
    )
    assert "In(term, [love,war])" in plan


def test_search_when_terms_exceed_pushdown_limit(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("lexmill.operators.search.MAX_PUSHED_TERMS", 2)
    hits_df = search.search_movies(spark, awkward_data)
    assert_matches_sql(hits_df, search_sql.TITLED_HITS, awkward_data)


def test_pruning_scores_fewer_movies_and_keeps_high_recall(spark, large, tmp_path):
    job = Job(spark, large, tmp_path)
    index = job.stored_plot_index()
    batch = QueryBatch(index, job.queries())
    impact_lists = ImpactLists.stored(index, job.store("impact_lists"), 10)
    approx_result, exact_result = (
        impact_lists.search(batch.vectors, greed) for greed in (1.5, 1.0)
    )
    assert (
        approx_result.scores.count()
        < exact_result.scores.count()
        < batch.cosine_scores().count() / 2
    )
    query_postings_df = index.counts.join(batch.vectors, "term", "semi")
    assert (
        exact_result.heads.count() + exact_result.fetched.count()
        < query_postings_df.count()
    )

    expected = {
        (row[0], row[2])
        for row in collect_sorted_rows(run_sql(search_sql.COSINE_HITS, large))
    }
    approx_df = search.approx_search(spark, large, output=tmp_path, greed=1.5)
    assert len(
        expected & set(collect_sorted_rows(approx_df.select("query_id", "movie_id")))
    ) >= 0.95 * len(expected)


def test_impact_lists_are_reused_until_index_changes(spark, tmp_path):
    edit = (1, datetime(2025, 3, 1, tzinfo=timezone.utc), "6", "put", "war")
    data = create_search_inputs(spark, plot_edits=[edit])

    def get_top_hit_and_version():
        top_movie_id = (
            search.approx_search(spark, data, output=tmp_path, k=1).first().movie_id
        )
        return top_movie_id, Job(spark, {}, tmp_path).store("impact_lists").version

    initial_result = get_top_hit_and_version()
    assert initial_result[0] == "1"
    assert get_top_hit_and_version() == initial_result
    search.refresh_search_index(spark, data, output=tmp_path, batches=1)
    assert get_top_hit_and_version()[0] == "6"


def test_pruning_when_keys_exceed_pushdown_limit(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("lexmill.operators.impacts.MAX_PUSHED_KEYS", 2)
    hits_df = search.approx_search(spark, awkward_data)
    assert_matches_sql(hits_df, search_sql.COSINE_HITS, awkward_data)


def test_edits_are_order_independent_and_idempotent(spark, tmp_path):
    def at_hour(hour):
        return datetime(2025, 3, 1, hour, tzinfo=timezone.utc)

    def refresh_index(*edits):
        data = create_search_inputs(spark, ["1 war", "2 peace"], plot_edits=list(edits))
        return search.refresh_search_index(spark, data, output=tmp_path, batches=1)

    newer_edits = [
        (1, at_hour(9), "1", "delete", None),
        (2, at_hour(9), "3", "put", None),
    ]
    newer_edits += [
        (3, at_hour(9), "4", "put", "love"),
        (4, at_hour(9), "2", "review", "spoiler"),
    ]
    expected = [("2", "peace", 1, 1.0, math.log(3)), ("4", "love", 1, 1.0, math.log(3))]
    job = Job(spark, {}, tmp_path)

    assert_rows(refresh_index(*newer_edits), expected)
    assert collect_sorted_rows(job.quarantined("plot_edits").select("edit_id")) == [
        (4,)
    ]
    committed_dirs = job.store(INDEX).folders("postings")
    assert_rows(
        refresh_index(*newer_edits, (5, at_hour(8), "1", index_edits.PUT, "revived")),
        expected,
    )
    assert job.store(INDEX).folders("postings") == committed_dirs
    assert job.store(INDEX).facts == {"n_documents": 3}
    assert_rows(
        job.stored_plot_index().documents,
        [("2", 1, 1, math.log(3)), ("3", 0, 0, None), ("4", 1, 1, math.log(3))],
    )


def test_edits_write_incremental_postings_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(index_edits, "COMPACT_EVERY", 3)
    plots = dict(plot.split("\t") for plot in PLOTS)
    written_counts = []
    upserts = [("2", "sea"), ("2", "war"), ("6", "sea"), ("1", "sun")]
    for day, (movie_id, text) in enumerate(upserts, 1):
        edit = (day, datetime(2025, 3, day, tzinfo=timezone.utc), movie_id, "put", text)
        data = create_search_inputs(spark, plot_edits=[edit])
        refreshed_df = search.refresh_search_index(
            spark, data, output=tmp_path, batches=1
        )
        plots[movie_id] = text
        rebuilt_index = Job(
            spark, create_search_inputs(spark, list(map("\t".join, plots.items())))
        ).plot_index()
        assert_rows(
            refreshed_df, collect_sorted_rows(rebuilt_index.postings.drop("n_terms"))
        )
        job = Job(spark, {}, tmp_path)
        assert_rows(
            job.stored_plot_index().documents,
            collect_sorted_rows(rebuilt_index.documents),
        )
        written_counts.append(job.store(INDEX).read_latest("postings").count())
    assert written_counts == [1, 1, 9, 1]


def test_rejects_greed_below_one(spark):
    with pytest.raises(ValueError):
        search.approx_search(spark, create_search_inputs(spark), greed=0.5)
