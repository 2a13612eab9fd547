"""A quality classifier that trains on a small labelled sample and scores the full corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.tables import limit_arrow_batch_size
from lexmill.llm.common.words import (
    flat_bytes,
    sizes_to_offsets,
    slice_bounds,
    text_slices,
)
from lexmill.llm.scoring.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from lexmill.relational.joins import with_merge_hint

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1 with a byte-level convolutional network, using no other features."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8192,
        max_chunks: int = 8,
        steps: int = 600,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``(doc_id, text)`` and ``(doc_id, quality)``, where 1 is good and 0 is bad.

        The training sample is deterministic and bounded: up to ``max_documents`` labelled
        documents, selected by id hash, with up to ``max_chunks`` evenly spaced chunks from each.
        Labels other than 0 or 1, null ids and labels with no matching document are ignored.
        Conflicting labels are averaged, and documents are deduplicated by id. With no labels, the
        classifier accepts every text.
        """
        doc_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .join(with_merge_hint(docs.select("doc_id").distinct()), "doc_id", "semi")
        )
        sampled_labels = doc_labels.orderBy(
            F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
        ).limit(max_documents)

        def extract_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                chunks = _sample_chunks(batch["text"], max_chunks)
                yield batch.select(["doc_id", "label"]).append_column("chunks", chunks)

        sample = (
            limit_arrow_batch_size(docs.select("doc_id", "text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .mapInArrow(
                extract_chunks, sampled_labels.withColumn("chunks", F.lit(b"")).schema
            )
            .groupBy("doc_id", "label")
            .agg(F.max("chunks").alias("chunks"))
            .toArrow()
            .sort_by("doc_id")
        )
        network = ByteNetwork(seed)
        if len(sample):
            data, offsets = flat_bytes(sample["chunks"].combine_chunks())
            targets = sample["label"].to_numpy().astype(np.float32)
            counts = np.diff(offsets) // CHUNK_BYTES
            network.train(data.reshape(-1, CHUNK_BYTES), counts, targets, steps)
        return cls(network)

    def probability(self, text: Column) -> Column:
        """Predict the probability that the full text is good. Nulls are scored as empty strings."""
        network = self.network

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = [
                network.probabilities(texts.slice(*bounds))
                for bounds in slice_bounds(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return predict_quality(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column for every row, including duplicates."""
        return docs.withColumn("score", self.probability(F.col("text")))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.probability(F.col("text")) >= threshold)


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    """Concatenate up to ``max_chunks`` evenly spaced chunks from each text."""
    chunks, counts = chunk_texts(texts)
    return pa.array(
        [
            group[
                np.linspace(0, len(group) - 1, min(len(group), max_chunks)).astype(int)
            ].tobytes()
            for group in np.split(chunks, sizes_to_offsets(counts)[1:-1])
        ],
        pa.binary(),
    )
