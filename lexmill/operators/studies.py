"""Evaluation of multiple spam model variants using shared passes over the data.

The first pass computes the counts for all variants as columns of a single word table, and the
second scores them. Input documents have the schema ``(email_id, label, bucket, words)``.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lexmill.functions.metrics import OUTCOMES, confusion_counts, ratios
from lexmill.functions.numeric import MILLION, to_millionths, total
from lexmill.functions.stemming import porter_stem
from lexmill.functions.text import is_one_of
from lexmill.operators import stems
from lexmill.operators.bayes import sum_word_weights, unseen_log_likelihood
from lexmill.operators.spam import LABELS
from lexmill.operators.stems import EMPTY_DOC_TOKEN
from lexmill.relational.ranking import with_running_total
from lexmill.sources.mail import HAM, SPAM
from lexmill.storage.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """Configuration of one model variant: train and test buckets, smoothing and preprocessing."""

    name: str | int | float
    train: Collection[int]
    test: Collection[int]
    alpha: float = 1.0
    stemmed: bool = True
    ignored_words: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError(f"alpha must be positive, not {self.alpha}")


def run_trials(documents: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Return ``trial, n_train, n_test, vocab_size``, confusion counts and metrics for each trial."""
    test_buckets = {bucket for trial in trials for bucket in trial.test}
    word_counts = materialize(_count_words(documents, trials, test_buckets))
    totals = _compute_totals(word_counts, trials)
    doc_counts = documents.groupBy("label", "bucket").count().collect()

    weights = {
        f"weight_{i}": _log_ratio(i, trial, totals) for i, trial in enumerate(trials)
    }
    margins = sum_word_weights(
        documents.filter(_in_buckets(test_buckets)),
        word_counts.filter("n > 0").withColumns(weights),
        list(weights),
    )
    results = []
    for i, trial in enumerate(trials):
        n_spam, n_ham = (
            sum(
                n
                for doc_label, bucket, n in doc_counts
                if doc_label == label and bucket in trial.train
            )
            for label in LABELS
        )
        predicted_spam = F.when(
            _in_buckets(trial.test), _predict_spam(F.col(f"weight_{i}"), n_spam, n_ham)
        )
        results.append(
            F.struct(
                F.lit(trial.name).alias("trial"),
                F.lit(n_spam + n_ham).cast("long").alias("n_train"),
                F.count_if(_in_buckets(trial.test)).alias("n_test"),
                F.lit(totals[f"vocab_{i}"]).cast("long").alias("vocab_size"),
                *confusion_counts(F.col("label") == SPAM, predicted_spam),
            )
        )
    summary = margins.agg(F.array(*results).alias("results")).select(
        F.inline_outer("results")
    )
    return summary.select("*", *ratios())


def threshold_curve(predictions: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return confusion counts, ``precision`` and ``recall`` at each decision ``threshold``.

    An email is classified as spam when its margin exceeds the threshold. ``auc`` is the probability
    that a spam email has a greater margin than a ham email. It is computed exactly from a cumulative
    count of ham over the distinct margins, which avoids pairwise comparison.
    """
    margin = F.col("margin")
    spam = F.col(SPAM)
    ham = F.col(HAM)
    margins = predictions.groupBy(
        to_millionths(F.col("spam_score") - F.col("ham_score")).alias("margin")
    ).agg(*[F.count_if(F.col("label") == label).alias(label) for label in LABELS])
    margins = with_running_total(margins, [margin], ham, "ham_so_far")

    # All margins in a bin exceed the same thresholds, so per-bin counts suffice and fit in one row.
    margin_bin = F.least(F.ceil(margin / MILLION), F.lit(max(thresholds) + 1))
    bin_counts = margins.groupBy(
        F.greatest(margin_bin, F.lit(min(thresholds))).alias("step")
    ).agg(
        F.sum(spam).alias(SPAM),
        F.sum(ham).alias(HAM),
        F.sum(spam * (F.col("ham_so_far") - ham / 2)).alias("wins"),
    )
    summary = bin_counts.agg(
        F.collect_list(F.struct("step", SPAM, HAM)).alias("steps"),
        F.try_divide(F.sum("wins"), F.sum(spam).cast("double") * F.sum(ham)).alias(
            "auc"
        ),
    )
    is_above = F.col("step") > F.col("threshold")
    cells = zip(
        OUTCOMES, (is_above, is_above, ~is_above, ~is_above), (spam, ham, ham, spam)
    )
    return (
        summary.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .select("threshold", "auc", F.inline_outer("steps"))
        .groupBy("threshold", "auc")
        .agg(
            *[
                total(F.when(condition, n)).alias(outcome)
                for outcome, condition, n in cells
            ]
        )
        .select("threshold", *OUTCOMES, *ratios("precision", "recall"), "auc")
    )


def _in_buckets(buckets: Collection[int]) -> Column:
    return F.expr(
        f"bucket IN ({', '.join(map(str, sorted(buckets)))})" if buckets else "false"
    )


def _is_term(trial: Trial) -> Column:
    return ~is_one_of("word", {EMPTY_DOC_TOKEN, *trial.ignored_words})


def _count_words(
    documents: DataFrame, trials: Sequence[Trial], test_buckets: set[int]
) -> DataFrame:
    """Return each word's test count ``n`` and its term's training count per trial and class.

    ``leads`` flags one word per stem, so that totals do not double-count stems.
    """
    stem_window = Window.partitionBy("stem")
    count_exprs, term_counts = [], {}
    for i, trial in enumerate(trials):
        is_train = _in_buckets(trial.train)
        is_term = _is_term(trial)
        for label in LABELS:
            name = f"{label}_{i}"
            count_exprs.append(
                F.count_if(is_train & (F.col("label") == label)).alias(name)
            )
            count = F.when(is_term, F.col(name)).otherwise(0)
            term_counts[name] = (
                F.sum(count).over(stem_window) if trial.stemmed else count
            )
    return (
        stems.word_occurrences(documents)
        .groupBy("word")
        .agg(F.count_if(_in_buckets(test_buckets)).alias("n"), *count_exprs)
        .withColumn("stem", porter_stem(F.col("word")))
        .withColumns(
            {**term_counts, "leads": F.col("word") == F.min("word").over(stem_window)}
        )
    )


def _compute_totals(word_counts: DataFrame, trials: Sequence[Trial]) -> Row:
    agg_exprs = []
    for i, trial in enumerate(trials):
        should_count = F.col("leads") | F.lit(not trial.stemmed)
        count_cols = [f"{label}_{i}" for label in LABELS]
        agg_exprs += [
            total(F.when(should_count, F.col(name))).alias(name) for name in count_cols
        ]
        agg_exprs.append(
            F.count_if(should_count & (F.greatest(*count_cols) > 0)).alias(f"vocab_{i}")
        )
    return word_counts.agg(*agg_exprs).first()


def _log_ratio(i: int, trial: Trial, totals: Row) -> Column:
    """Return the spam-to-ham log-likelihood ratio for one occurrence of a word in a trial."""
    spam, ham = (
        F.log1p(F.col(f"{label}_{i}") / trial.alpha)
        + unseen_log_likelihood(
            totals[f"{label}_{i}"], totals[f"vocab_{i}"], trial.alpha
        )
        for label in LABELS
    )
    return F.when(_is_term(trial), spam - ham).otherwise(0.0)


def _predict_spam(log_ratio: Column, n_spam: int, n_ham: int) -> Column:
    if n_spam and n_ham:
        return to_millionths(log_ratio + math.log(n_spam / n_ham)) > 0
    return F.when(F.lit(n_spam + n_ham > 0), n_spam > 0)
