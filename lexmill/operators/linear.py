"""A TF-IDF logistic regression spam model, trained with MLlib and stored and applied as a table.

MLlib keeps a dense coefficient vector in every process, so stems are hashed into a fixed number of
features (Weinberger et al., 2009). There is no minimum frequency cutoff for stems.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.functions.numeric import sigmoid, stable_sum
from lexmill.operators import stems
from lexmill.operators.bayes import count_classes
from lexmill.operators.index import document_frequency
from lexmill.operators.stems import EMPTY_DOC_TOKEN
from lexmill.relational.joins import lookup_join, with_merge_hint
from lexmill.relational.partitions import ensure_parallelism
from lexmill.sources.mail import HAM, SPAM
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore

N_FEATURES = 2**18
ITERATIONS = 20

# L2 regularization strength, expressed as the precision of a Gaussian prior on each coefficient.
PENALTY = 0.25


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with ``weights`` stored as ``(term, idf, coefficient)``.

    ``intercept`` is ``None`` unless the training data contains both classes. An email's feature
    vector holds ``(1 + ln(count)) * idf`` for each known stem and is L2-normalized.
    """

    weights: DataFrame
    intercept: float | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_features: int = N_FEATURES,
        l2_penalty: float = PENALTY,
        max_iterations: int = ITERATIONS,
    ) -> LinearModel:
        """Train on ``(email_id, label, words)``, hashing all stems into ``n_features`` features."""
        class_counts = dict(count_classes(documents).collect())
        n_docs = sum(class_counts.values())
        counts = materialize(
            stems.stem_counts(documents).filter(F.col("term") != EMPTY_DOC_TOKEN)
        )
        terms = materialize(
            document_frequency(counts).select(
                "term",
                F.pmod(F.hash("term"), F.lit(n_features)).alias("feature"),
                (1 + F.log(n_docs / F.col("df"))).alias("idf"),
            )
        )
        if len(class_counts) < 2 or terms.isEmpty():
            intercept = (
                math.log(class_counts[SPAM] / class_counts[HAM])
                if len(class_counts) == 2
                else None
            )
            return cls(
                terms.select("term", "idf", F.lit(0.0).alias("coefficient")), intercept
            )

        training_data = _examples(lookup_join(counts, terms, "term"), n_features)
        model = LogisticRegression(
            featuresCol="unit",
            regParam=l2_penalty / n_docs,
            maxIter=max_iterations,
            standardization=False,
        ).fit(training_data)
        coefficient_data = {
            "feature": np.arange(n_features),
            "coefficient": model.coefficients.toArray(),
        }
        coefficients = documents.sparkSession.createDataFrame(
            pa.table(coefficient_data)
        )
        return cls(
            terms.join(with_merge_hint(coefficients), "feature").drop("feature"),
            model.intercept,
        )

    @classmethod
    def load(cls, store: TableStore) -> LinearModel:
        """Load a stored model."""
        return cls(store.read("weights"), store.facts["intercept"])

    def save(self, store: TableStore) -> LinearModel:
        """Overwrite the stored model and return the stored copy."""
        with store.replacing(intercept=self.intercept) as write:
            write("weights", self.weights)
        return self.load(store)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ``spam_probability`` and ``prediction``; empty if untrained."""
        weight = _tfidf_weight()
        dot_product = F.try_divide(
            stable_sum(weight * F.col("coefficient")),
            F.sqrt(stable_sum(weight * weight)),
        )
        probability = sigmoid(F.zeroifnull(dot_product) + (self.intercept or 0.0))
        return (
            lookup_join(stems.stem_counts(documents), self.weights, "term", "left")
            .filter(F.lit(self.intercept is not None))
            .groupBy(*stems.document_keys(documents))
            .agg(probability.alias("spam_probability"))
            .withColumn(
                "prediction",
                F.when(F.col("spam_probability") > 0.5, SPAM).otherwise(HAM),
            )
        )


def _tfidf_weight() -> Column:
    return (1 + F.log("n")) * F.col("idf")


def _examples(counts: DataFrame, n_features: int) -> DataFrame:
    """Return ``(unit, label)``: each email's sparse feature vector, and 1 for spam or 0 for ham."""
    entries = materialize(
        counts.groupBy("email_id", "label", "feature")
        .agg(
            F.sum(_tfidf_weight()).alias("value"),
            F.sum(_tfidf_weight() ** 2).alias("square"),
        )
        .groupBy("email_id", "label")
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("entries"),
            F.sqrt(F.sum("square")).alias("norm"),
        )
    )
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_features).alias("size"),
        F.col("entries.feature").alias("indices"),
        F.transform("entries.value", lambda value: value / F.col("norm")).alias(
            "values"
        ),
    )
    # Spark has no function to build a sparse vector, but a JSON round trip does it within the JVM.
    vector_json = F.to_json(F.struct(vector_struct.alias("unit")))
    features = F.from_json(vector_json, StructType().add("unit", VectorUDT()))[
        "unit"
    ].alias("unit")
    label = (F.col("label") == SPAM).cast("double").alias("label")
    return materialize(ensure_parallelism(entries, "email_id").select(features, label))
