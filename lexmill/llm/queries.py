"""Jobs that run each operator over a full table with production parameters.

Each job takes ``(spark, data)``, where ``data`` is a directory of Parquet tables or a mapping from
table name to a path or a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.batching.mixing import Corpus, Mixture
from lexmill.llm.batching.packing import pack
from lexmill.llm.batching.tokens import token_pieces
from lexmill.llm.common.tables import load
from lexmill.llm.dedup.jaccard import JaccardJoin
from lexmill.llm.dedup.repeats import remove_repeats
from lexmill.llm.detection.pii import PiiDetector, kind_index
from lexmill.llm.detection.pii_examples import pii_examples
from lexmill.llm.detection.secret_examples import secret_examples
from lexmill.llm.detection.secrets import SecretScanner
from lexmill.llm.neighbours.index import VectorIndex
from lexmill.llm.scoring.likelihood import MaskedLanguageModel
from lexmill.llm.scoring.quality import THRESHOLD, QualityClassifier
from lexmill.sources.tables import Data

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
QUERY_ID_INTERVAL = 100


def personal_data(spark: SparkSession, data: Data) -> DataFrame:
    """Detect PII in each document.

    The counts and ``base_sha256`` cover strict format matches only, while ``spans`` also includes
    model detections. Spans are formatted as ``kind:start:end`` and sorted by kind, then start.
    """
    detections = PiiDetector.fit(pii_examples(spark)).redact(_load_texts(spark, data))
    strict_spans = F.filter("pii", lambda span: span["is_strict"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    n_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(_load_texts(spark, data)).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        n_chars.cast("long").alias("removed_chars"),
        "removed",
        "text",
    )


def nearest_neighbours(spark: SparkSession, data: Data) -> DataFrame:
    """Find the 10 nearest other vectors for each vector whose id is a multiple of 100."""
    vectors = load(spark, data, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return VectorIndex.build(vectors).search(queries, k=10, skip_own_id=True)


def source_mix(spark: SparkSession, data: Data) -> DataFrame:
    """Return the number of words that :func:`training_mixture` uses from each document."""
    return training_mixture(load(spark, data, "documents")).usage()


def packed_pieces(spark: SparkSession, data: Data) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return pack(
        pieces_with_checksums(_load_texts(spark, data)).drop("ids"), SEQUENCE_TOKENS
    )


def pseudo_likelihoods(spark: SparkSession, data: Data) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _load_texts(spark, data)
    return MaskedLanguageModel.fit(docs).score(docs, keep_text=False)


def leaked_secrets(spark: SparkSession, data: Data) -> DataFrame:
    """Locate credentials without returning their values, using ``source`` as the document path."""
    scanner = SecretScanner.fit(secret_examples(spark))
    return scanner.redact(load(spark, data, "documents"), path="source").select(
        "doc_id",
        F.size("candidates").cast("long").alias("n_candidates"),
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
    )


def near_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().components(_load_texts(spark, data))


def quality_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = _load_texts(spark, data)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = QualityClassifier.fit(
        docs, load(spark, data, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, cycling source weights 5, 2, 1, in at most 2 epochs."""
    corpus = Corpus.measure(docs)
    return Mixture(
        corpus, corpus.cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2,048 tokens and add a checksum of the token ids."""
    return token_pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


def _load_texts(spark: SparkSession, data: Data) -> DataFrame:
    return load(spark, data, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(kind_index(span), span["start"], formatted.alias("written"))

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["written"], ",")
