"""Tests for PageRank against its exact solution and connected components on pathological graphs."""

import random

import numpy as np
import pytest
from lexmill.operators import graph
from lexmill.plans import books, books_sql
from tests.support import assert_rows, collect_sorted_rows, run_sql, settings

EDGE_SCHEMA = "a string, b string, weight long"


def assert_page_rank(ranks_df, edges, tolerance):
    node_index = {
        node: i
        for i, node in enumerate(sorted({n for edge in edges for n in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight, *_ in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )

    _, degrees, strengths, scores = zip(*sorted(ranks_df.collect()))
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert list(strengths) == list(weights.sum(axis=0))
    assert scores == pytest.approx(exact_scores, rel=tolerance)


@pytest.mark.parametrize("tables", ["medium", "awkward_data"])
def test_name_centrality_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = collect_sorted_rows(run_sql(books_sql.NAME_PAIRS, data_dir))
    assert_page_rank(books.name_centrality(spark, data_dir), edges, 0.01)


def test_connected_components_with_small_edge_chunks(spark, monkeypatch):
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 2)
    groups = [
        [f"chain{i:04}" for i in range(1000)],
        *([f"p{i}", f"q{i}"] for i in range(20)),
    ]
    edges = [(a, b, 1) for group in groups for a, b in zip(group, group[1:])]
    groups.append([*(f"leaf{i:03}" for i in range(500)), "star"])
    edges += [("star", leaf, 1) for leaf in groups[-1][:-1]]
    random.Random(0).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        components_df = graph.connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        )
    assert_rows(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )
