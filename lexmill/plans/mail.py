"""Jobs over labeled emails: training, applying, explaining and tuning the spam model.

Each job reads ``emails``, given as a table or as CSV files. An email's train/test assignment
depends only on its id, ``seed`` and ``train_percent``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.metrics import OUTCOMES
from lexmill.functions.splits import BUCKETS, SEED, TRAIN_PERCENT, bucket, is_training
from lexmill.operators import spam, stems, studies
from lexmill.operators.linear import N_FEATURES, LinearModel
from lexmill.operators.studies import Trial
from lexmill.plans.job import TOP_K, Data, Job, Output
from lexmill.session import run_concurrently
from lexmill.sources import mail
from lexmill.storage.scratch import materialize

ALPHAS = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0)
TRAIN_PERCENTS = (10, 20, 40, 60, 80)
THRESHOLDS = range(-20, 21)


def evaluate_classifier(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Train Naive Bayes and report its priors, confusion matrix and metrics on the test set."""
    job = Job(spark, data, output)
    model, test_df, _ = run_concurrently(
        spark,
        lambda: job.spam_model(train_percent, seed),
        lambda: job.held_out_mail(train_percent, seed),
        lambda: job.set_aside("emails", mail.filter_unlabeled(job.table("emails"))),
    )
    return spam.build_evaluation_report(model, spam.predict(model, test_df))


def nb_fit(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Train the spam model, overwrite the saved model, and return its likelihoods."""
    model = Job(spark, data, output).stored_spam_model(
        train_percent, seed, retrain=True
    )
    return _rename_to_stem(model.likelihoods())


def nb_predict(spark: SparkSession, data: Data, *, output: Output = None) -> DataFrame:
    """Score every email with the saved model and write the predictions.

    A model is trained only if no saved model exists.
    """
    job = Job(spark, data, output)
    words = job.mail_words(job.spread_table("emails").drop("label"))
    model, documents = run_concurrently(
        spark, job.stored_spam_model, lambda: materialize(words)
    )
    store = job.store("predictions")
    store.replace(predictions=spam.predict(model, documents))
    return store.read("predictions")


def stem_corpus(spark: SparkSession, data: Data) -> DataFrame:
    """Map each word in the email corpus to its stem, showing which forms share a stem."""
    job = Job(spark, data)
    return stems.stem_vocabulary(job.mail_words(job.spread_table("emails")))


def prepare_labeled_corpus(
    spark: SparkSession, data: Data, *, output: Output = None
) -> DataFrame:
    """Return each labeled email's normalized label and stems.

    Emails without a valid label are quarantined.
    """
    job = Job(spark, data, output)
    job.set_aside("emails", mail.filter_unlabeled(job.table("emails")))
    return stems.stem_documents(job.labeled_mail())


def train_test_split(
    spark: SparkSession,
    data: Data,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labeled email a bucket and split, deterministically across runs and clusters."""
    email_id = F.col("email_id")
    split = F.when(is_training(email_id, train_percent, seed), "train").otherwise(
        "test"
    )
    return mail.filter_labeled(Job(spark, data).table("emails")).select(
        email_id, "label", bucket(email_id, seed).alias("bucket"), split.alias("split")
    )


def class_priors(
    spark: SparkSession,
    data: Data,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return the training set's email count, stem count, vocabulary size and prior per class."""
    model = Job(spark, data).spam_model(train_percent, seed)
    return model.classes.withColumnsRenamed(
        {"n_docs": "n_emails", "n_terms": "n_stems"}
    )


def spam_indicator_terms(
    spark: SparkSession,
    data: Data,
    *,
    k: int = TOP_K,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``k`` stems most indicative of each class."""
    model = Job(spark, data).spam_model(train_percent, seed)
    return _rename_to_stem(model.indicator_terms(*spam.LABELS, k))


def misclassified_emails(
    spark: SparkSession,
    data: Data,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return misclassified test emails, each with the stem that contributed most to the error."""
    job = Job(spark, data)
    model = job.spam_model(train_percent, seed)
    return spam.explain_errors(model, job.held_out_mail(train_percent, seed))


def threshold_curve(
    spark: SparkSession,
    data: Data,
    *,
    thresholds: Sequence[int] = THRESHOLDS,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Compute the trade-off between spam recall and false positives across decision thresholds."""
    job = Job(spark, data)
    model = job.spam_model(train_percent, seed)
    predictions = spam.predict(model, job.held_out_mail(train_percent, seed))
    curve = studies.threshold_curve(predictions, thresholds)
    return curve.filter(F.lit(spam.has_both_classes(model)))


def cross_validate_classifier(
    spark: SparkSession, data: Data, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Run k-fold cross-validation on the labeled emails and return the metrics for each fold."""
    if folds < 2 or BUCKETS % folds:
        raise ValueError(f"folds must be at least 2 and divide {BUCKETS}, not {folds}")
    fold_size = BUCKETS // folds
    fold_buckets = [
        range(fold * fold_size, (fold + 1) * fold_size) for fold in range(folds)
    ]
    trials = [
        Trial(i, set(range(BUCKETS)) - set(ids), ids)
        for i, ids in enumerate(fold_buckets)
    ]
    job = Job(spark, data)
    return _run_experiment(job, trials, seed, job.stop_words).withColumnRenamed(
        "trial", "fold"
    )


def smoothing_sweep(
    spark: SparkSession,
    data: Data,
    *,
    alphas: Sequence[float] = ALPHAS,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each smoothing parameter in ``alphas`` on the same test set."""
    trials = [
        Trial(float(alpha), *_split_buckets(train_percent), alpha=alpha)
        for alpha in alphas
    ]
    job = Job(spark, data)
    return _run_experiment(job, trials, seed, job.stop_words).select(
        F.col("trial").alias("alpha"), *OUTCOMES, "accuracy", "f1"
    )


def learning_curve(
    spark: SparkSession,
    data: Data,
    *,
    train_percents: Sequence[int] = TRAIN_PERCENTS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each training set size on the emails held out from the largest training set."""
    _, test_buckets = _split_buckets(max(train_percents))
    trials = [
        Trial(percent, range(percent), test_buckets) for percent in train_percents
    ]
    job = Job(spark, data)
    return _run_experiment(job, trials, seed, job.stop_words).select(
        F.col("trial").alias("train_percent"),
        "n_train",
        "vocab_size",
        *OUTCOMES,
        "accuracy",
        "f1",
    )


def compare_preprocessing(
    spark: SparkSession,
    data: Data,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Run an ablation study of stemming, stop word removal and line feed removal."""
    job = Job(spark, data)
    split = _split_buckets(train_percent)
    stop_words = job.stop_words
    shared_token_trials = [
        Trial("standard", *split, ignored_words=stop_words),
        Trial("no_stemming", *split, ignored_words=stop_words, stemmed=False),
        Trial("keep_stop_words", *split),
    ]
    results = _run_experiment(
        job, shared_token_trials, seed, stop_words=()
    ).unionByName(
        _run_experiment(
            job, [Trial("line_feed_as_space", *split)], seed, stop_words, line_feed=" "
        )
    )
    variant = F.col("trial").alias("variant")
    return results.select(variant, "vocab_size", *OUTCOMES, "accuracy", "f1")


def self_train_classifier(
    spark: SparkSession,
    data: Data,
    *,
    iterations: int = spam.SELF_TRAINING_ITERATIONS,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Self-train the model on the unlabeled emails, then predict their labels."""
    job = Job(spark, data)
    emails = mail.filter_unlabeled(job.spread_table("emails")).drop("label")
    unlabeled = materialize(job.mail_words(emails))
    model = spam.self_train(job.spam_model(train_percent, seed), unlabeled, iterations)
    return spam.predict(model, unlabeled).filter(F.lit(spam.has_both_classes(model)))


def compact_spam_classifier(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    n_terms: int = spam.COMPACT_VOCAB_SIZE,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a model on the ``n_terms`` most informative stems, then score the test set."""
    job = Job(spark, data, output)
    model = spam.fit_compact(job.training_mail(train_percent, seed), n_terms)
    saved_model = model.save(job.store("compact_spam_model"))
    return spam.predict(saved_model, job.held_out_mail(train_percent, seed))


def linear_spam_classifier(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    n_features: int = N_FEATURES,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a logistic regression model on TF-IDF features, then score the test set."""
    job = Job(spark, data, output)
    model = LinearModel.fit(job.training_mail(train_percent, seed), n_features)
    saved_model = model.save(job.store("linear_spam_model"))
    return saved_model.predict(job.held_out_mail(train_percent, seed))


def _rename_to_stem(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("term", "stem")


def _split_buckets(train_percent: int) -> tuple[range, range]:
    return range(train_percent), range(train_percent, BUCKETS)


def _run_experiment(
    job: Job,
    trials: Sequence[Trial],
    seed: int,
    stop_words: Collection[str],
    line_feed: str = "",
) -> DataFrame:
    emails = mail.filter_labeled(job.spread_table("emails"))
    emails = emails.withColumn("bucket", bucket(F.col("email_id"), seed))
    return studies.run_trials(spam.mail_words(emails, stop_words, line_feed), trials)
