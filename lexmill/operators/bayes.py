"""Multinomial Naive Bayes, with the model stored as a table and scoring implemented as a join.

A class's score is ``ln(prior)`` plus ``ln((c + 1) / (T + V))`` per term occurrence, where ``c`` is
the term's count in the class, ``T`` the class's total term count, and ``V`` the vocabulary size.
Unlike in MLlib, priors are not smoothed and out-of-vocabulary terms are also scored.

Documents are rows with a ``words`` array, as in :mod:`lexmill.operators.stems`. Words are counted
before stemming, so the stemmer runs on the vocabulary rather than on every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lexmill.functions.numeric import ranking_order, stable_sum, total
from lexmill.functions.stemming import porter_stem
from lexmill.operators import stems
from lexmill.operators.stems import EMPTY_DOC_TOKEN, Stemmer
from lexmill.relational.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    with_merge_hint,
)
from lexmill.relational.ranking import top_per_group
from lexmill.session import run_concurrently
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore

# Scoring all classes needs one aggregate per class, so the class count is capped. The limit does
# not apply when predicting only the best class.
MAX_CLASSES = 1_000


def count_classes(documents: DataFrame) -> DataFrame:
    """Count documents per class as ``(label, n_docs)``. Expects one row per document."""
    return documents.groupBy("label").agg(F.count("*").alias("n_docs"))


def count_class_terms(
    documents: DataFrame, stemmer: Stemmer = porter_stem
) -> DataFrame:
    """Count term occurrences per class as ``(label, term, n)``."""
    return (
        stems.word_occurrences(documents)
        .filter(F.col("word") != EMPTY_DOC_TOKEN)
        .groupBy("label", "word")
        .agg(F.count("*").alias("n"))
        .groupBy("label", stemmer(F.col("word")).alias("term"))
        .agg(F.sum("n").alias("n"))
    )


def unseen_log_likelihood(n_terms: float, vocab_size: int, alpha: float = 1.0) -> float:
    """Return the log likelihood of a term unseen in a class, or 0 if the vocabulary is empty."""
    return math.log(alpha / (n_terms + alpha * vocab_size)) if vocab_size else 0.0


def sum_word_weights(
    documents: DataFrame, weights: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the given ``columns`` of ``weights`` over each document's word occurrences.

    ``weights`` must have a row for every ``word`` in the documents, with its frequency as ``n``.
    """
    occurrences = stems.word_occurrences(documents)
    return (
        lookup_join(
            occurrences, weights.select("word", *columns), "word", traffic=weights
        )
        .groupBy(*stems.document_keys(documents))
        .agg(*[stable_sum(F.col(name)).alias(name) for name in columns])
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A trained multinomial Naive Bayes model.

    ``counts`` is ``(label, term, n)``. ``classes`` is ``(label, n_docs, n_terms, n_distinct,
    vocab_size, prior, log_prior)``. A ``closed`` model ignores out-of-vocabulary terms.
    """

    counts: DataFrame
    classes: DataFrame
    closed: bool = False

    @classmethod
    def fit(cls, documents: DataFrame, stemmer: Stemmer = porter_stem) -> NaiveBayes:
        """Train on documents with a ``label`` column."""
        return cls.from_counts(
            count_classes(documents), count_class_terms(documents, stemmer)
        )

    @classmethod
    def from_counts(
        cls, class_sizes: DataFrame, counts: DataFrame, closed: bool = False
    ) -> NaiveBayes:
        """Build a model from the output of :func:`count_classes` and :func:`count_class_terms`."""
        counts = materialize(counts)
        prior = F.col("n_docs") / class_sizes.agg(F.sum("n_docs")).scalar()
        classes = (
            class_sizes.unionByName(counts, allowMissingColumns=True)
            .groupBy("label")
            .agg(
                total("n_docs").alias("n_docs"),
                total("n").alias("n_terms"),
                F.count("term").alias("n_distinct"),
            )
            .withColumn("vocab_size", counts.agg(F.count_distinct("term")).scalar())
            .withColumn("prior", prior)
            .withColumn("log_prior", F.log("prior"))
        )
        return cls(counts, materialize(classes), closed)

    @classmethod
    def load(cls, store: TableStore) -> NaiveBayes:
        """Load a stored model."""
        return cls(store.read("counts"), store.read("classes"), store.facts["closed"])

    def save(self, store: TableStore) -> NaiveBayes:
        """Overwrite the entire stored model and return the reloaded copy."""
        with store.replacing(closed=self.closed) as write:
            run_concurrently(
                store.spark,
                lambda: write("counts", self.counts),
                lambda: write("classes", self.classes),
            )
        return self.load(store)

    @cached_property
    def class_rows(self) -> dict[str, Row]:
        """The rows of ``classes``, collected to the driver and keyed by label."""
        rows = self.classes.take(MAX_CLASSES + 1)
        if len(rows) > MAX_CLASSES:
            raise ValueError(
                f"Beyond {MAX_CLASSES} classes, a model can only give the best class."
            )
        return {row.label: row for row in sorted(rows)}

    def with_counts(self, terms: DataFrame) -> DataFrame:
        """Join per-class counts onto a vocabulary for :meth:`count_in` and :meth:`log_likelihood`.

        ``known`` is null for an unseen ``term``. Large models are prefiltered to reduce the shuffle.
        """
        counts = self.counts
        if self._is_large:
            terms = materialize(terms)
            counts = prefilter_by_keys(counts, terms, "term")
        return terms.join(with_merge_hint(self._by_term(counts)), "term", "left")

    def count_in(self, label: str) -> Column:
        """Return a term's count in a class, for use on :meth:`with_counts` output."""
        return F.expr(f"coalesce({self._columns.get(label, 'NULL')}, 0L)")

    def log_likelihood(self, label: str) -> Column:
        """Return the class's log likelihood for each :meth:`with_counts` term, even if unseen."""
        class_stats = self.class_rows[label]
        unseen = unseen_log_likelihood(class_stats.n_terms, class_stats.vocab_size)
        return F.log1p(self.count_in(label)) + unseen

    def likelihoods(self, terms: DataFrame | None = None) -> DataFrame:
        """Return ``(label, term, n, log_likelihood)`` per class for ``terms`` (default: all)."""
        term_counts = (
            self._by_term(self.counts) if terms is None else self.with_counts(terms)
        )
        structs = [
            F.struct(F.lit(label).alias("label"), self.count_in(label).alias("n"))
            for label in self.class_rows
        ]
        counts = (
            term_counts.select("term", F.inline(F.array(*structs)))
            if structs
            else self.counts
        )
        return self.with_likelihood(counts).select(
            "label", "term", "n", "log_likelihood"
        )

    def with_likelihood(self, counts: DataFrame) -> DataFrame:
        """Add ``log_likelihood`` and the ``classes`` columns to rows with ``label`` and ``n``."""
        likelihood = F.try_divide(
            F.col("n") + 1, F.col("n_terms") + F.col("vocab_size")
        )
        return lookup_join(counts, self.classes, "label").withColumn(
            "log_likelihood", F.log(likelihood)
        )

    def score(self, documents: DataFrame, stemmer: Stemmer = porter_stem) -> DataFrame:
        """Return one row per document, replacing ``words`` with a ``scores`` map keyed by label."""
        columns = self._columns
        if not columns:
            keys = documents.select(*stems.document_keys(documents)).distinct()
            return keys.withColumn("scores", F.create_map().cast("map<string, double>"))

        words = stems.dictionary(stems.word_occurrences(documents), stemmer)
        is_scored = F.col("known") if self.closed else F.col("word") != EMPTY_DOC_TOKEN
        by_class = [
            F.when(is_scored, self.log_likelihood(label)).otherwise(0.0).alias(name)
            for label, name in columns.items()
        ]
        weights = materialize(
            self.with_counts(words.withColumnRenamed("stem", "term")).select(
                "word", "n", *by_class
            )
        )
        scores = [
            F.col(name) + self.class_rows[label].log_prior
            for label, name in columns.items()
        ]
        return sum_word_weights(documents, weights, list(columns.values())).select(
            *stems.document_keys(documents),
            F.map_from_arrays(F.lit(list(columns)), F.array(*scores)).alias("scores"),
        )

    def best_class(self, documents: DataFrame, key: str) -> DataFrame:
        """Return ``(key, predicted, score)`` for any number of classes. Ties go to the lowest label.

        ``words`` are used as terms without stemming, and a document may span several rows. A class
        is scored only if it shares a term with the document or could rank first without one.
        """
        unseen = F.zeroifnull(-F.log(F.col("n_terms") + F.col("vocab_size"))).alias(
            "unseen"
        )
        predicted = F.col("label").alias("predicted")
        classes = materialize(self.classes.select(predicted, "log_prior", unseen))
        lengths = documents.groupBy(key).agg(
            F.sum(F.array_size("words")).alias("length")
        )
        gains = self.counts.select("term", predicted, F.log1p("n").alias("gain"))
        matched = (
            lookup_join(
                documents.select(key, F.explode("words").alias("term")), gains, "term"
            )
            .groupBy(key, "predicted")
            .agg(stable_sum(F.col("gain")).alias("gain"))
            .join(with_merge_hint(lengths), key)
        )
        fallbacks = lengths.withColumns(
            {"gain": F.lit(0.0), "contenders": _contenders(classes)}
        )
        fallbacks = fallbacks.withColumn("predicted", F.explode("contenders")).drop(
            "contenders"
        )
        scored = lookup_join(
            matched.unionByName(fallbacks), classes, "predicted"
        ).selectExpr(key, "predicted", "log_prior + length * unseen + gain AS score")
        return top_per_group(scored, key, ranking_order("score", "predicted"), 1).drop(
            "rank"
        )

    def indicator_terms(self, label_a: str, label_b: str, k: int) -> DataFrame:
        """Return the most discriminative terms as ``(label, rank, term, log_ratio, n, n_other)``."""
        both_exist = label_a in self.class_rows and label_b in self.class_rows

        def compare(label: str, other: str) -> Column:
            ratio = (
                self.log_likelihood(label) - self.log_likelihood(other)
                if both_exist
                else 0.0
            )
            return F.struct(
                F.lit(label).alias("label"),
                F.lit(ratio).alias("log_ratio"),
                self.count_in(label).alias("n"),
                self.count_in(other).alias("n_other"),
            )

        comparisons = F.inline(
            F.array(compare(label_a, label_b), compare(label_b, label_a))
        )
        ratios = (
            self._by_term(self.counts)
            .filter(F.lit(both_exist))
            .select("term", comparisons)
        )
        top_terms = top_per_group(
            ratios, "label", ranking_order("log_ratio", "term"), k
        )
        return top_terms.select("label", "rank", "term", "log_ratio", "n", "n_other")

    @cached_property
    def _columns(self) -> dict[str, str]:
        return {label: f"class_{i}" for i, label in enumerate(self.class_rows)}

    @cached_property
    def _is_large(self) -> bool:
        return not fits_broadcast(self.counts)

    def _by_term(self, counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(F.when(F.col("label") == label, F.col("n"))).alias(name)
            for label, name in self._columns.items()
        ]
        return counts.groupBy("term").agg(F.lit(True).alias("known"), *sums)


def _contenders(classes: DataFrame) -> Column:
    """Return an array of the classes that can rank first without sharing a term with a document.

    For each prior, keep the class with the highest unseen-term likelihood, its near ties, and the
    lowest label, which breaks the tie for an empty document.
    """
    prior_stats = classes.groupBy("log_prior").agg(
        F.max("unseen").alias("kindest"), F.min("predicted").alias("lowest")
    )
    is_candidate = F.expr("predicted = lowest OR unseen >= kindest - 1e-6")
    candidates = classes.join(with_merge_hint(prior_stats), "log_prior").filter(
        is_candidate
    )
    deduped = candidates.groupBy("log_prior", "unseen").agg(
        F.min("predicted").alias("predicted")
    )
    return deduped.agg(F.collect_list("predicted")).scalar()
