"""Corpus stemming sums counts per stem and shuffles only the rows that may need merging."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexmill.functions.stemming import stem_if_ascii
from lexmill.operators.corpus import Corpus
from lexmill.operators.index import SearchIndex
from tests.support import assert_rows, get_physical_plan, count_shuffled_rows, settings


def corpus(spark, rows):
    return Corpus.from_texts(
        spark.createDataFrame(rows, "doc_id string, text string"), ["the"]
    )


def test_stems_with_one_form_per_document_are_not_shuffled(spark):
    n_documents = 400
    words = [f"w{i}alk" for i in range(100)]
    texts = [" ".join(word + suffix for word in words) for suffix in ("s", "ing")]
    unstemmed = corpus(spark, [(str(i), texts[i % 2]) for i in range(n_documents)])

    n_shuffled = count_shuffled_rows(
        spark, lambda: SearchIndex(unstemmed.stemmed(stem_if_ascii)).documents
    )
    assert n_shuffled < n_documents * len(words) / 2


@pytest.mark.parametrize("limits", [{}])
def test_merges_counts_by_stem_for_non_adjacent_terms_and_edge_cases(spark, limits):
    rows = [
        ("between", "war warden warm wars wars"),
        ("respelled", "happy happier happiness hoping hope hop"),
        ("short", "i ies s"),
        ("foreign", "caf cafs cafés café"),
        *[("repeated", "walked")] * 2,
        ("repeated", "walks"),
        *[("giant", "sea seas sun")] * 9,
        (None, "runs"),
        (None, "running"),
        ("null", None),
        ("empty", ""),
        ("stop word", "The"),
    ]
    stems_by_doc_id = {
        "between": "war warden warm war war",
        "respelled": "happi happier happi hope hope hop",
        "short": "i i s",
        "foreign": "caf caf cafés café",
        "repeated": "walk walk walk",
        "giant": "sea sea sun " * 9,
        None: "run run",
    }
    expected = [
        (doc_id, stem, n, len(text.split()))
        for doc_id, text in stems_by_doc_id.items()
        for stem, n in Counter(text.split()).items()
    ]
    with settings(spark, limits):
        stemmed = corpus(spark, rows).stemmed(stem_if_ascii)
    assert_rows(stemmed.counts, expected)
    assert stemmed.size == 10


def test_custom_stemmer_can_merge_words_with_different_prefixes(spark):
    def lemmatize(word):
        return F.when(word == "went", "go").otherwise(word)

    stemmed = corpus(spark, [("1", "go home went")]).stemmed(lemmatize)
    assert_rows(stemmed.counts, [("1", "go", 2, 3), ("1", "home", 1, 3)])


def test_unstemmed_counts_prune_neighbour_columns_and_join_before_explode(spark):
    counts_df = corpus(spark, [("1", "war wars"), ("2", "sea")]).counts
    excluded_ids_df = F.broadcast(spark.createDataFrame([("1",)], "doc_id string"))
    plan = get_physical_plan(counts_df.join(excluded_ids_df, "doc_id", "anti"))
    assert "before#" not in plan
    assert plan.index("Generate") < plan.index("BroadcastHashJoin")
