"""Tests for nearest neighbour search, validated against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.llm import queries
from lexmill.llm.neighbours.graph import NO_NODE, SmallWorldGraph
from lexmill.llm.neighbours.index import VectorIndex
from tests.llm import corpora
from tests.support import assert_rows, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def find_exact_neighbours(vectors, query_ids):
    return [
        (query_id, rank, neighbour_id, score)
        for query_id in query_ids
        for rank, (score, neighbour_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], v), i)
                for i, v in vectors.items()
                if i != query_id
            ),
            1,
        )
        if rank <= 10
    ]


def compute_recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_and_distances_on_sample_embeddings(spark, large):
    vectors = corpora.read_column_by_id(large, "embeddings", "embedding")
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, large))
    assert (
        compute_recall(
            actual, find_exact_neighbours(vectors, [i for i in vectors if i % 100 == 0])
        )
        >= 0.95
    )
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )


def test_saved_index_merges_shard_and_block_results_with_duplicate_vectors(
    spark, tmp_path
):
    points = np.random.default_rng(0).standard_normal((1500, 16)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    VectorIndex.build(embeddings_df, shard_size=400).shards.write.parquet(
        str(tmp_path / "index")
    )

    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    assert sorted(
        i for (ids,) in index.shards.select("ids").collect() for i in ids
    ) == [*vectors]
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    actual = collect_sorted_rows(index.search(query_df, block_size=8, skip_own_id=True))
    assert (
        compute_recall(actual, find_exact_neighbours(vectors, range(0, 1500, 50)))
        >= 0.98
    )
    assert sorted(row for row in actual if row[0] == 150) == find_exact_neighbours(
        vectors, [150]
    )


def test_search_visits_small_fraction_of_layered_graph(monkeypatch):
    points = np.random.default_rng(0).standard_normal((3000, 6))
    graph = SmallWorldGraph.build(points, degree=8, beam=32)
    assert len(graph.neighbours) == 3000 * 16 + (375 + 47 + 6) * 8
    assert (graph.neighbours[: 3000 * 16 : 16] != NO_NODE).all()

    distance_batches = []
    original_measure = graph._measure
    monkeypatch.setattr(
        graph,
        "_measure",
        lambda *args: distance_batches.append(original_measure(*args))
        or distance_batches[-1],
    )
    nodes, _ = graph.search(points[-100:], beam=10)
    assert np.mean(nodes[:, 0] == np.arange(2900, 3000)) >= 0.99
    assert (
        sum(np.isfinite(distances).sum() for distances in distance_batches) < 100 * 300
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        5: [0.0, 1.0],
        3: [0.0, -1.0],
        -100: [2.0**127, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_vectors.items(), *zip(range(100, 700, 100), invalid_vectors)]
    rows += [
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [9.0, 9.0]),
        (900, [1.0, 0.0, 0.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["dims", "shard", "block", "score", "rank"], F.lit("other")
    )
    embeddings_df = create_embeddings_df(spark, rows).withColumns(conflicting_columns)
    assert_rows(
        queries.nearest_neighbours(spark, {"embeddings": embeddings_df}),
        find_exact_neighbours(valid_vectors, [0, -100]),
    )
    assert (
        queries.nearest_neighbours(
            spark, {"embeddings": create_embeddings_df(spark, [])}
        ).collect()
        == []
    )
