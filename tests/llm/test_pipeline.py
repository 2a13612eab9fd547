"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.llm.test_jaccard import brute_force_jaccard_matches, get_shingles
from tests.llm.test_packing import (
    assert_packing_matches_best_fit,
    compute_expected_pieces,
)
from tests.llm.test_pii import find_strict_spans


@pytest.fixture(scope="module")
def outputs(spark, medium, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    stage_outputs = {}
    docs = source_docs = spark.read.parquet(f"{medium}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_docs.dtypes
        stage(spark, docs, medium).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_quality_filter_matches_labels(outputs, medium):
    retained_ids = {row.doc_id for row in outputs["quality"]}
    true_labels = corpora.read_column_by_id(medium, "labels", "quality")
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in true_labels.items()
    ) >= 0.98 * len(true_labels)


def test_deduplication_keeps_one_document_per_component(outputs):
    matches = brute_force_jaccard_matches(
        {row.doc_id: get_shingles(row.text, 5) for row in outputs["quality"]}
    )
    canonical_ids = {component_id for _, _, component_id, _ in matches}
    assert len(canonical_ids) < len(matches)
    expected = [row for row in outputs["quality"] if row.doc_id in canonical_ids]
    assert sorted(outputs["near_duplicates"]) == sorted(expected)


def test_redacts_pii_and_leaves_other_documents_unchanged(outputs):
    input_rows = sorted(outputs["near_duplicates"])
    output_rows = sorted(outputs["personal_data"])
    assert input_rows != output_rows
    for input_row, output_row in zip(input_rows, output_rows, strict=True):
        assert (input_row != output_row) == bool(find_strict_spans(input_row.text))
        assert not find_strict_spans(output_row.text)
        assert output_row.n_chars == len(output_row.text)


def test_mixing_upsamples_whole_documents(outputs):
    input_rows = outputs["personal_data"]
    output_rows = outputs["mixing"]
    assert set(output_rows) < set(input_rows)
    assert max(Counter(output_rows).values()) == 2
    n_input_words, n_output_words = (
        sum(len(row.text.split()) for row in rows) for rows in (input_rows, output_rows)
    )
    assert n_output_words == pytest.approx(1.5 * n_input_words, rel=0.02)


def test_packing_includes_every_row_from_mixing(outputs):
    piece_counts = Counter((*row[:4], row.ids) for row in outputs["packing"])
    assert piece_counts == Counter(compute_expected_pieces(outputs["mixing"], 2048))
    assert_packing_matches_best_fit(outputs["packing"], 2048)


def run(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    rows = run(spark, corpora.create_edge_case_documents(spark), tmp_path)
    first_piece_counts = Counter(row.doc_id for row in rows if row.piece == 0)
    assert first_piece_counts == {4: 1, 5: 2, 6: 2, 7: 2, -(2**62): 2}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, documents(spark, []), tmp_path) == []
