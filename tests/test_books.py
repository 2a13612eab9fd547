"""Tests for book jobs: rule-based name extraction, saved mentions, POS tagging, entity typing."""

from collections import Counter, defaultdict

import pytest

from lexmill.operators import names, tagger
from lexmill.plans import books, books_sql, common_sql
from lexmill.plans.job import Job
from tests.support import create_input_tables, collect_sorted_rows, run_sql

BOOK = """Sample Archive Header
Release Notes
Mara met Tobin in Velden.
The road to Velden was long.

Long days tired Mara, and Mara's horse was slow.
End Of Archive
"""
TRIM_OPTIONS = {"header": 2, "footer": 1}
NO_TRIM_OPTIONS = {"header": 0, "footer": 0}


def create_book_inputs(spark, *lines):
    numbered_lines = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_input_tables(spark, book_lines=numbered_lines, stop_words=["the"])


def test_top_proper_nouns_reads_books_from_directory(spark, tmp_path):
    (tmp_path / "1.txt").write_text(BOOK)
    top_nouns_df = books.top_proper_nouns(
        spark, {"book_lines": tmp_path}, k=3, **TRIM_OPTIONS
    )
    assert collect_sorted_rows(top_nouns_df) == [
        (1, "Mara", 2),
        (2, "Velden", 2),
        (3, "Maras", 1),
    ]


def test_materialized_mentions_are_reused_until_refreshed(spark, tmp_path):
    def collect_top_nouns(inputs, **options):
        return collect_sorted_rows(
            books.top_proper_nouns(
                spark, inputs, output=tmp_path, **NO_TRIM_OPTIONS | options
            )
        )

    original_inputs = create_book_inputs(spark, "Mara", "Mara")
    updated_inputs = create_book_inputs(spark, "Tobin", "Tobin")
    assert collect_top_nouns(original_inputs) == [(1, "Mara", 2)]
    assert collect_top_nouns({"stop_words": original_inputs["stop_words"]}) == [
        (1, "Mara", 2)
    ]
    assert collect_top_nouns(updated_inputs, refresh=True) == [(1, "Tobin", 2)]
    assert collect_top_nouns(updated_inputs, header=1) == [(1, "Tobin", 1)]


def test_mentions_are_recomputed_after_interrupted_write(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("lexmill.storage.files.publish_text", raise_interrupt)
        books.materialize_mentions(
            spark, create_book_inputs(spark, "Mara"), output=tmp_path, **NO_TRIM_OPTIONS
        )
    mentions_df = books.materialize_mentions(
        spark, create_book_inputs(spark, "to Tobin"), output=tmp_path, **NO_TRIM_OPTIONS
    )
    assert collect_sorted_rows(mentions_df) == [(1, 1, 2, "Tobin")]


def test_tagger_outperforms_most_frequent_tag_baseline(spark, medium):
    training_tokens = run_sql(
        f"""SELECT t.token, t.tag FROM (SELECT unnest(tokens) AS t FROM tagged_sentences
        WHERE {common_sql.bucket("sentence_id")} < 80) WHERE t.tag IS NOT NULL""",
        medium,
    )
    tag_counts_by_token = defaultdict(Counter)
    for token, tag in collect_sorted_rows(training_tokens):
        tag_counts_by_token[token][tag] += 1
    global_tag_counts = Counter(training_tokens["tag"].to_pylist())

    def predict_baseline_tag(token):
        counts = tag_counts_by_token.get(token, global_tag_counts)
        return min(counts, key=lambda tag: (-counts[tag], tag))

    predictions = books.train_pos_tagger(spark, medium).collect()
    labelled_rows = [row for row in predictions if row.tag is not None]
    assert {row.predicted for row in predictions} <= set(global_tag_counts)
    n_errors = sum(row.predicted != row.tag for row in labelled_rows)
    assert n_errors < 0.6 * sum(
        predict_baseline_tag(row.token) != row.tag for row in labelled_rows
    )


def test_tagger_uses_suffix_capitalization_and_context_features(spark):
    corpus = ["the/DT run/NN"] * 5 + ["to/TO run/VB"] * 3
    corpus += [
        f"the/DT {stem}ly/RB {stem.title()}o/NNP" for stem in ("bad", "sad", "mad")
    ]
    sentences = [
        (i, [tuple(t.split("/")) for t in line.split()])
        for i, line in enumerate(corpus)
    ]
    sentences_df = create_input_tables(spark, tagged_sentences=sentences)[
        "tagged_sentences"
    ]
    model = tagger.Tagger.fit(tagger.explode_tagged_tokens(sentences_df))
    tokens_df = names.positioned_tokens(
        create_book_inputs(spark, "The run to run gladly Zed")["book_lines"]
    )
    predicted_tags = [
        row.predicted for row in model.tag(tokens_df).orderBy("pos").collect()
    ]
    assert predicted_tags == ["DT", "NN", "TO", "VB", "RB", "NNP"]


def test_tagger_tags_every_held_out_token_in_edge_case_data(spark, awkward_data):
    expected = run_sql(
        f"""SELECT sentence_id, pos::INT, t.token, t.tag
        FROM (SELECT sentence_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS t
              FROM tagged_sentences WHERE {common_sql.bucket("sentence_id")} >= 80)
        WHERE t.token IS NOT NULL""",
        awkward_data,
    )
    tagged_df = books.train_pos_tagger(spark, awkward_data).filter(
        "predicted IS NOT NULL"
    )
    assert collect_sorted_rows(tagged_df.drop("predicted")) == collect_sorted_rows(
        expected
    )


def test_tagger_proper_nouns_are_consistent_with_rule_based_extraction(spark, medium):
    frequencies = collect_sorted_rows(run_sql(books_sql.NAME_FREQUENCIES, medium))
    rule_based_counts = {term: n for term, n, _, rank in frequencies if rank <= 30}
    top_nouns = books.tagger_proper_nouns(spark, medium).collect()
    assert sorted(row.rank for row in top_nouns) == list(range(1, 11))
    assert all(
        rule_based_counts[row.term] / 2 <= row.n <= rule_based_counts[row.term]
        for row in top_nouns
    )


def test_materializes_and_counts_tagged_mentions_in_edge_case_data(
    spark, awkward_data, tmp_path
):
    top_nouns_df = books.tagger_proper_nouns(spark, awkward_data, output=tmp_path, k=3)
    saved_mentions = (
        Job(spark, {}, tmp_path).store("tagged_mentions").read("mentions").collect()
    )
    counts = Counter(row.term for row in saved_mentions)
    top_terms = sorted(counts, key=lambda term: (-counts[term], term))[:3]
    assert collect_sorted_rows(top_nouns_df) == [
        (rank, term, counts[term]) for rank, term in enumerate(top_terms, 1)
    ]
    rule_based_mentions = collect_sorted_rows(run_sql(books_sql.MENTIONS, awkward_data))
    assert {row for row in rule_based_mentions if row[3] == "Tobin"} <= set(
        saved_mentions
    )


def test_merges_consecutive_names_into_typed_entities_in_edge_case_data(
    spark, awkward_data
):
    entities = books.typed_named_entities(spark, awkward_data).collect()
    full_names = collect_sorted_rows(run_sql(books_sql.FULL_NAMES, awkward_data))
    assert sorted(
        (e.entity, e.n, e.n_books) for e in entities if " " in e.entity
    ) == sorted((name, n, n_books) for name, _, n, n_books in full_names)
    n_words = sum(entity.n * len(entity.entity.split()) for entity in entities)
    assert n_words == len(run_sql(books_sql.MENTIONS, awkward_data))
    assert {entity.entity_type for entity in entities} <= {
        "person",
        "place",
        "organization",
    }


def test_entity_typing_uses_context_features_learned_from_known_names(spark):
    lines = ["and Quill left", "zib Mara", "zib Oren", "Dunmor vok", "lum Orbex"]
    for letter in "abcdefgh":
        lines += [f"zib Captain Ra{letter}", f"Lake Se{letter} vok", f"lum Ti{letter}"]
    gazetteer = [
        (i, f" Ti{letter}", "Organization") for i, letter in enumerate("abcdefgh")
    ]
    gazetteer += [(8, "Oren", "place"), (9, "Mara", "unknown"), (10, None, "place")]
    inputs = create_book_inputs(spark, *lines) | create_input_tables(
        spark, name_types=gazetteer
    )
    entities = books.typed_named_entities(spark, inputs, **NO_TRIM_OPTIONS).collect()
    assert {
        row.entity: (row.entity_type, row.evidence) for row in entities
    }.items() >= {
        "Captain Raa": ("person", "name"),
        "Lake Seb": ("place", "name"),
        "Oren": ("place", "list"),
        "Mara": ("person", "context"),
        "Dunmor": ("place", "context"),
        "Orbex": ("organization", "context"),
        "Quill": ("place", "default"),
    }.items()
    assert all(1 / 3 <= row.confidence <= 1 for row in entities)


def test_held_out_entity_typing_outperforms_majority_class_baseline(spark, large):
    rows = (
        books.predict_held_out_entity_types(spark, large)
        .filter("label IS NOT NULL")
        .collect()
    )
    assert "list" not in {row.evidence for row in rows}
    baseline_accuracy = max(Counter(row.label for row in rows).values()) / len(rows)
    assert (
        sum(row.entity_type == row.label for row in rows) / len(rows)
        > baseline_accuracy + 0.2
    )


@pytest.mark.parametrize(
    "job",
    [
        books.typed_named_entities,
        books.name_centrality,
        books.train_pos_tagger,
        books.tagger_proper_nouns,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
