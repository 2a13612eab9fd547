"""Tests for the Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lexmill.llm import queries
from lexmill.llm.dedup.jaccard import JaccardJoin
from lexmill.llm.dedup.regions import RegionJoin
from lexmill.storage.scratch import ScratchFolder
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.support import assert_rows, collect_sorted_rows


def get_shingles(text, width):
    words = corpora.split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def components(ids, edges):
    groups = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_jaccard_matches(shingles, threshold_percent=80):
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = components(shingles, edges)
    return [
        (i, len(shingles[i]), component_ids[i], sum(i in edge for edge in edges))
        for i in shingles
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def test_matches_brute_force_on_sample_documents(spark, medium):
    texts = corpora.read_column_by_id(medium, "documents", "text")
    expected = brute_force_jaccard_matches(
        {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}
    )
    assert_rows(queries.near_duplicates(spark, medium), expected)


def test_handles_skew_chains_and_ties_with_small_region_capacity(spark):
    rng = random.Random(0)
    chain_words = prose("chain", 300).split()
    nine_word_text = prose("tie", 9)
    texts = [prose("copies", 40)] * 60
    texts += [
        apply_random_edits(prose("close", 300), rng, rng.randint(0, 6))
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 200, 5)]
    texts += [f"{prose('passage', 30)} {prose(i, i % 7)}" for i in range(30)]
    texts += [
        nine_word_text,
        nine_word_text.rsplit(" ", 1)[0],
        "A b",
        "a\tB ",
        "É",
        "é",
    ]
    texts += ["a b a b a b a", "b a b a b a"]
    rng.shuffle(texts)
    actual = JaccardJoin(capacity=12).components(documents(spark, texts))
    assert_rows(
        actual,
        brute_force_jaccard_matches(
            {i: get_shingles(text, 5) for i, text in enumerate(texts)}
        ),
    )


def test_finds_each_edge_once_across_voronoi_cell_boundaries(spark, monkeypatch):
    long_chain = range(0, 240, 2)
    short_chains = [
        1000 * chain + 2 * step for chain in range(1, 13) for step in range(10)
    ]
    shingles = {
        start: set(range(start, start + 20)) for start in [*long_chain, *short_chains]
    }
    schema = "doc_id long, size int, shingles array<long>"
    shingles_df = spark.createDataFrame(
        [(i, 20, sorted(shingle_set)) for i, shingle_set in shingles.items()], schema
    )
    members = shingles_df.selectExpr(
        "if(doc_id < 1000, 'long', 'short') AS region",
        "doc_id",
        "size",
        "1L AS copies",
        "CAST(array() AS array<string>) AS tags",
    )
    compared_rows = []
    original_compare = RegionJoin._compared
    monkeypatch.setattr(
        RegionJoin,
        "_compared",
        lambda join, df: compared_rows.extend(df.collect())
        or original_compare(join, df),
    )
    with ScratchFolder(spark) as scratch:
        edges = collect_sorted_rows(
            RegionJoin(scratch.table(shingles_df), 80, 20, scratch).links(members)
        )

    component_ids = components(shingles, [edge[:2] for edge in edges])
    actual = [
        (i, 20, component_ids[i], sum(n for doc_id, _, n in edges if doc_id == i))
        for i in shingles
    ]
    assert actual == brute_force_jaccard_matches(shingles)
    assert any(
        row.region.count("/") > 1 and "guest in short" in row.tags
        for row in compared_rows
    )


def test_handles_edge_case_rows(spark):
    docs = corpora.create_edge_case_documents(spark)
    extra_docs = documents(
        spark, [(8, None, None), (9, "", ""), (10, corpora.LONG_TEXT + " end", "")]
    )
    rows = (
        JaccardJoin()
        .deduplicate(docs.unionByName(extra_docs, allowMissingColumns=True))
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(
        {**corpora.EDGE_CASE_TEXTS, 8: None, 9: ""}.items()
    )
    assert corpora.get_preserved_columns(
        [row for row in rows if row.doc_id < 8]
    ) == set(corpora.CONFLICTING_COLUMNS)


@pytest.mark.parametrize("options", [{"width": 0}, {"percent": 0}, {"capacity": 1}])
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        JaccardJoin(**options)
