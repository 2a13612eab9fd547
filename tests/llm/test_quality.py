"""Tests for the quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexmill.llm import queries
from lexmill.llm.scoring.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from lexmill.llm.scoring.quality import QualityClassifier
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.llm.gradients import assert_gradients_match_finite_differences


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_per_class_recall_on_held_out_documents(spark, large):
    true_labels = corpora.read_column_by_id(large, "labels", "quality")
    rows = queries.quality_scores(spark, large).collect()
    assert len(rows) == len(corpora.read_column_by_id(large, "documents", "n_chars"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 100


def test_scores_are_independent_of_held_out_labels_and_metadata(spark, small):
    docs, labels_df = (
        spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels")
    )
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    modified_inputs = {
        "documents": docs.withColumns(
            {"lang": F.lit("xx"), "source": F.lit("x")}
        ).repartition(3),
        "labels": labels_df.withColumn("quality", flipped_quality),
    }
    expected_df, actual_df = (
        queries.quality_scores(spark, inputs)["doc_id", "score"]
        for inputs in (small, modified_inputs)
    )
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-6
    )


def test_long_text_score_is_not_biased_towards_prefix(spark):
    def generate_low_quality_text(seed, n_words):
        # Deliberately corrupted text.
        return prose(seed, n_words).upper().replace(" ", "!! ")

    docs = documents(
        spark, [(prose, generate_low_quality_text)[i % 2](i, 80) for i in range(40)]
    )
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(40)])
    classifier = QualityClassifier.fit(docs, labels_df, max_documents=30, steps=100)
    texts = [
        prose("a", 500) + generate_low_quality_text("b", 5000),
        generate_low_quality_text("c", 500) + prose("d", 5000),
    ]
    assert [
        row.doc_id for row in classifier.keep_good(documents(spark, texts)).collect()
    ] == [1]


def test_handles_edge_case_rows(spark):
    docs = corpora.create_edge_case_documents(spark)
    label_rows = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (6, 1),
        (7, 0),
        (7, 1),
        (None, 1),
        (9, 5),
    ]
    rows = (
        QualityClassifier.fit(docs, labels(spark, label_rows), steps=100)
        .score(docs)
        .collect()
    )
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpora.EDGE_CASE_ROWS)
    assert 0 <= scores[1] == pytest.approx(scores[2], abs=1e-6)
    assert scores[2] < 0.3 < 0.7 < scores[4] <= 1
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS) - {
        "score"
    }


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = corpora.create_edge_case_documents(spark)
    rows = QualityClassifier.fit(docs, labels(spark, [])).keep_good(docs).collect()
    assert len(rows) == len(corpora.EDGE_CASE_ROWS)
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS)


@pytest.mark.parametrize("length", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 3000])
def test_chunks_cover_every_short_byte_window(length):
    text = "".join(f"{i:05}" for i in range(600))[:length]
    chunks, counts = chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = [chunk.tobytes().rstrip(b"\xff").decode() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 10] in chunk for chunk in text_chunks) for i in range(length)
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork()
    rng = np.random.default_rng(0)
    chunks = rng.integers(256, size=(6, CHUNK_BYTES), dtype=np.uint8)
    assert_gradients_match_finite_differences(
        network, chunks, np.array([1.0, 0.0, 1.0])
    )
