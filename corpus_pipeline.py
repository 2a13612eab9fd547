"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory, and consumes the full output of the previous stage. All stages except the last preserve
their input columns, and empty input produces empty output. See the operators in :mod:`lexmill.llm`
for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.batching.packing import pack
from lexmill.llm.common.tables import load
from lexmill.llm.dedup.jaccard import JaccardJoin
from lexmill.llm.detection.pii import PiiDetector
from lexmill.llm.detection.pii_examples import pii_examples
from lexmill.llm.queries import SEQUENCE_TOKENS, pieces_with_checksums, training_mixture
from lexmill.llm.scoring.quality import QualityClassifier
from lexmill.storage.scratch import ScratchFolder, materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and filter out low-quality documents."""
    return QualityClassifier.fit(docs, load(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return JaccardJoin().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = PiiDetector.fit(pii_examples(spark)).redacted(F.col("text"))
    return docs.withColumn("text", redacted).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source has its target share."""
    return training_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece, with its ``ids``, to a sequence and offset."""
    return pack(pieces_with_checksums(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchFolder(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))
