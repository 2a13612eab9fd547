"""Streaming jobs for incoming email: spam filtering and incremental model training."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.operators import bayes, spam
from lexmill.operators.bayes import NaiveBayes
from lexmill.relational.joins import with_merge_hint
from lexmill.sources import mail
from lexmill.sources.mail import HAM, SPAM
from lexmill.storage.scratch import materialize
from lexmill.storage.store import sum_by_keys
from lexmill.streaming.base import StreamJob


@dataclass(kw_only=True)
class SpamFilter(StreamJob):
    """Routes each email, with its text and scores, to the ``spam`` or ``ham`` table."""

    model: NaiveBayes
    stop_words: Collection[str]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("email_id", "text")

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        predictions = spam.predict(self.model, spam.mail_words(batch, self.stop_words))
        classified_df = materialize(
            batch.join(with_merge_hint(predictions), "email_id").select(
                "email_id",
                F.coalesce("prediction", F.lit(HAM)).alias("folder"),
                "spam_score",
                "ham_score",
                "text",
            )
        )
        return {
            label: classified_df.filter(F.col("folder") == label)
            for label in spam.LABELS
        }

    def result(self) -> DataFrame:
        return self.store.read(SPAM).unionByName(self.store.read(HAM))


@dataclass(kw_only=True)
class ModelUpdater(StreamJob):
    """Incrementally updates Naive Bayes counts from labeled emails, without rereading old ones."""

    stop_words: Collection[str]

    merges = {"sizes": sum_by_keys("label"), "counts": sum_by_keys("label", "term")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mail.filter_labeled(stream).select("label", "text")

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        documents = spam.mail_words(batch, self.stop_words)
        return {
            "sizes": bayes.count_classes(documents),
            "counts": bayes.count_class_terms(documents),
        }

    def model(self) -> NaiveBayes:
        """Return the model as of the last committed batch, ready for scoring."""
        return NaiveBayes.from_counts(
            self.store.read("sizes"), self.store.read("counts")
        )

    def result(self) -> DataFrame:
        """Return ``(label, term, n, log_likelihood, log_prior)`` for the terms of each class."""
        model = self.model()
        return model.with_likelihood(model.counts).select(
            "label", "term", "n", "log_likelihood", "log_prior"
        )
