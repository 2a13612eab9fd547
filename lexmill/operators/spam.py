"""Spam classification: prediction, evaluation, feature selection and self-training."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.metrics import confusion_counts, ratios
from lexmill.functions.numeric import ranking_order, to_millionths, sigmoid, total
from lexmill.functions.stemming import porter_stem
from lexmill.functions.text import classify_tokens, remove_stop_words
from lexmill.operators import stems
from lexmill.operators.bayes import NaiveBayes, count_classes, unseen_log_likelihood
from lexmill.operators.stems import EMPTY_DOC_TOKEN
from lexmill.relational.joins import SkewAwareLookup, lookup_join, with_join_hint
from lexmill.relational.ranking import top_overall
from lexmill.sources.mail import HAM, SPAM
from lexmill.storage.scratch import materialize

SELF_TRAINING_ITERATIONS = 5
COMPACT_VOCAB_SIZE = 1_000

LABELS = (SPAM, HAM)


def mail_words(
    emails: DataFrame, stop_words: Collection[str], line_feed: str = ""
) -> DataFrame:
    """Replace ``text`` with ``words``: cleaned, unstemmed tokens with stop words removed."""
    words = remove_stop_words(classify_tokens("text", line_feed), stop_words)
    return emails.withColumn("words", words).drop("text")


def has_both_classes(model: NaiveBayes) -> bool:
    """Return whether the model was trained on both spam and ham."""
    return all(label in model.class_rows for label in LABELS)


def predict(model: NaiveBayes, documents: DataFrame) -> DataFrame:
    """Classify documents, replacing ``words`` with ``spam_score``, ``ham_score`` and ``prediction``.

    Spam requires a positive margin at six decimal places, so ties are classified as ham. A class
    with no training examples has a null score and is never predicted.
    """
    spam_score = F.col("scores")[SPAM]
    ham_score = F.col("scores")[HAM]
    is_spam = F.coalesce(
        to_millionths(spam_score - ham_score) > 0, spam_score.isNotNull()
    )
    prediction = F.when(is_spam, SPAM).when(ham_score.isNotNull(), HAM)
    return (
        model.score(documents)
        .withColumns(
            {"spam_score": spam_score, "ham_score": ham_score, "prediction": prediction}
        )
        .drop("scores")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row of ``n_test`` and the confusion counts, with spam as the positive class."""
    outcome_counts = confusion_counts(
        F.col("label") == SPAM, F.col("prediction") == SPAM
    )
    return predictions.agg(F.count("*").alias("n_test"), *outcome_counts)


def build_evaluation_report(model: NaiveBayes, predictions: DataFrame) -> DataFrame:
    """Return one row of train and test sizes, class priors, confusion counts and metrics."""
    class_sizes = {label: row.n_docs for label, row in model.class_rows.items()}
    n_train = F.lit(sum(class_sizes.values())).cast("long")
    priors = [
        F.try_divide(F.lit(class_sizes.get(label, 0)), n_train).alias(f"{label}_prior")
        for label in LABELS
    ]
    return confusion_matrix(predictions).select(
        n_train.alias("n_train"), "n_test", *priors, "tp", "fp", "tn", "fn", *ratios()
    )


def explain_errors(model: NaiveBayes, documents: DataFrame) -> DataFrame:
    """Return ``(email_id, outcome, n_stems, top_stem)`` for each misclassified labeled document.

    ``top_stem`` is the stem whose occurrences contribute most to the incorrect prediction.
    """
    error_ids = materialize(
        predict(model, documents).filter("prediction != label").select("email_id")
    )
    counts = materialize(
        stems.word_occurrences(
            documents.join(with_join_hint(error_ids), "email_id", "semi")
        )
        .groupBy("email_id", "label", porter_stem(F.col("word")).alias("term"))
        .agg(F.count("pos").alias("n"))
    )
    is_ham = F.col("label") == HAM
    top_stem = F.lit(None).cast("string")
    if has_both_classes(model):
        model_counts = materialize(model.with_counts(counts.select("term").distinct()))
        counts = lookup_join(counts, model_counts, "term", "left")
        log_ratio = F.col("n") * (
            model.log_likelihood(SPAM) - model.log_likelihood(HAM)
        )
        contribution = to_millionths(F.when(is_ham, log_ratio).otherwise(-log_ratio))
        top_stem = F.min(
            F.when(F.col("term") != EMPTY_DOC_TOKEN, F.struct(-contribution, "term"))
        )["term"]
    return counts.groupBy(
        "email_id", F.when(is_ham, "FP").otherwise("FN").alias("outcome")
    ).agg(F.sum("n").alias("n_stems"), top_stem.alias("top_stem"))


def fit_compact(
    documents: DataFrame, vocab_size: int = COMPACT_VOCAB_SIZE
) -> NaiveBayes:
    """Fit a closed-vocabulary model on the top ``vocab_size`` stems by chi-square of stem presence."""
    class_sizes = materialize(count_classes(documents))
    n_docs = dict(class_sizes.collect())
    term_stats = (
        stems.stem_counts(documents)
        .filter(F.col("term") != EMPTY_DOC_TOKEN)
        .groupBy("term")
        .agg(
            *[
                F.count_if(F.col("label") == label).alias(f"{label}_docs")
                for label in LABELS
            ],
            *[
                total(F.when(F.col("label") == label, F.col("n"))).alias(label)
                for label in LABELS
            ],
        )
        .withColumn("chi_square", _chi_square(n_docs.get(SPAM, 0), n_docs.get(HAM, 0)))
    )
    top_terms = top_overall(term_stats, ranking_order("chi_square", "term"), vocab_size)
    return NaiveBayes.from_counts(
        class_sizes, _unpivot_labels(top_terms).filter("n > 0"), closed=True
    )


def self_train(
    model: NaiveBayes, unlabeled: DataFrame, iterations: int = SELF_TRAINING_ITERATIONS
) -> NaiveBayes:
    """Refine a model with unlabeled emails by expectation maximization (Nigam et al., 2000).

    Each iteration scores the unlabeled emails and adds their term counts, weighted by class
    probability, to the original counts of both classes. Only these expected counts change, so only
    they are recomputed. ``EMPTY_DOC_TOKEN`` is appended once to every email, so its counts give
    the class sizes.
    """
    if iterations < 1 or not has_both_classes(model):
        return model
    class_sizes = model.classes.select(
        "label", F.lit(EMPTY_DOC_TOKEN).alias("term"), F.col("n_docs").alias("n")
    )
    base_model = NaiveBayes(model.counts.unionByName(class_sizes), model.classes)
    with_sentinel = unlabeled.select(
        "email_id", F.array_append("words", EMPTY_DOC_TOKEN).alias("words")
    )
    doc_terms = materialize(stems.stem_counts(with_sentinel))
    terms = materialize(
        base_model.with_counts(
            doc_terms.groupBy("term").agg(F.count("*").alias("n"))
        ).select(
            "term",
            "n",
            "known",
            *[base_model.count_in(label).alias(label) for label in LABELS],
        )
    )
    base_counts = terms.select("term", *LABELS)
    lookup = SkewAwareLookup(base_counts, "term", traffic=terms)
    vocab_size = model.class_rows[SPAM].vocab_size
    expanded_vocab_size = vocab_size + terms.filter(F.isnull("known")).count()
    base_totals = [model.class_rows[label].n_terms for label in LABELS]

    expected_counts = _expected_counts(lookup.join(doc_terms), base_totals, vocab_size)
    for _ in range(iterations - 1):
        expected_totals = (
            expected_counts.filter(F.col("term") != EMPTY_DOC_TOKEN)
            .agg(*map(total, LABELS))
            .first()
        )
        counts = _sum_by_term(base_counts.unionByName(expected_counts))
        totals = [
            base + expected for base, expected in zip(base_totals, expected_totals)
        ]
        expected_counts = _expected_counts(
            lookup.with_values(counts).join(doc_terms), totals, expanded_vocab_size
        )

    is_sentinel = F.col("term") == EMPTY_DOC_TOKEN
    counts = base_model.counts.unionByName(_unpivot_labels(expected_counts))
    counts = counts.groupBy("label", "term").agg(F.sum("n").alias("n"))
    class_sizes = counts.filter(is_sentinel).select("label", F.col("n").alias("n_docs"))
    return NaiveBayes.from_counts(class_sizes, counts.filter(~is_sentinel))


def _expected_counts(
    doc_terms: DataFrame, class_totals: Sequence[float], vocab_size: int
) -> DataFrame:
    """Return ``(term, spam, ham)`` counts weighted by each email's class probabilities (E-step).

    ``doc_terms`` must already be joined to the model's per-class counts.
    """
    unseen_spam, unseen_ham = (
        unseen_log_likelihood(n, vocab_size) for n in class_totals
    )
    spam, ham, n = F.col(SPAM), F.col(HAM), F.col("n")
    log_ratio = F.when(F.col("term") == EMPTY_DOC_TOKEN, F.log(spam / ham)).otherwise(
        n * (F.log1p(spam) - F.log1p(ham) + (unseen_spam - unseen_ham))
    )
    scored = doc_terms.withColumn(
        "margin", F.sum(log_ratio).over(Window.partitionBy("email_id"))
    )
    margin = F.col("margin")
    return materialize(
        _sum_by_term(
            scored.withColumns({SPAM: n * sigmoid(margin), HAM: n * sigmoid(-margin)})
        )
    )


def _sum_by_term(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(*[F.sum(label).alias(label) for label in LABELS])


def _unpivot_labels(counts: DataFrame) -> DataFrame:
    return counts.unpivot("term", list(LABELS), "label", "n").select(
        "label", "term", "n"
    )


def _chi_square(n_spam: int, n_ham: int) -> Column:
    a = F.col("spam_docs").cast("double")
    b = F.col("ham_docs").cast("double")
    c, d = n_spam - a, n_ham - b
    determinant = a * d - b * c
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return F.zeroifnull(
        F.try_divide((n_spam + n_ham) * determinant * determinant, marginal_product)
    )
