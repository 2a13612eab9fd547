"""Tests for the spam models on hand-scored synthetic emails and held-out sample emails."""

import math

import pytest

from lexmill.operators import spam
from lexmill.operators.bayes import NaiveBayes
from lexmill.operators.linear import LinearModel
from lexmill.plans import mail, mail_sql
from lexmill.plans.job import Job
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_input_tables,
    collect_sorted_rows,
    run_sql,
)

TRAINING_EMAILS = [
    ("spam", "Win cash!"),
    ("spam", "cash offer"),
    ("ham", "Team lunch plan"),
    ("ham", "lunch offer plan"),
]


def create_email_inputs(spark, messages):
    emails = [(i, *message) for i, message in enumerate(messages)]
    return create_input_tables(spark, emails=emails, stop_words=["the"])


def documents(spark, messages):
    return spam.mail_words(create_email_inputs(spark, messages)["emails"], ["the"])


def test_naive_bayes_scores_and_evaluation_report(spark):
    model = NaiveBayes.fit(documents(spark, TRAINING_EMAILS))
    test_emails = [
        ("spam", "cash cash"),
        ("spam", "wins offered"),
        ("ham", "lunch plan"),
    ]
    test_emails += [("ham", "zork"), ("spam", "the")]
    predictions_df = spam.predict(model, documents(spark, test_emails))
    assert_rows(
        predictions_df.drop("label"),
        [
            (0, -3.101093, -5.662960, "spam"),
            (1, -3.912023, -4.969813, "spam"),
            (2, -5.298317, -3.465736, "ham"),
            (3, -2.995732, -3.178054, "spam"),
            (4, -0.693147, -0.693147, "ham"),
        ],
        tolerance=1e-6,
    )
    expected = (4, 5, 0.5, 0.5, 2, 1, 1, 1, 0.6, 2 / 3, 2 / 3, 2 / 3)
    assert_rows(spam.build_evaluation_report(model, predictions_df), [expected])


def test_evaluation_from_csv_quarantines_unlabeled_emails(spark, tmp_path):
    (tmp_path / "mail.csv").write_text(
        'label,text\nSpam,"Win\n""cash"""\nHam,lunch\n,lost\nHam,\n'
    )
    data = {"emails": tmp_path / "mail.csv"}
    report_df = mail.evaluate_classifier(
        spark, data, output=tmp_path / "out", train_percent=100
    )
    assert_rows(report_df, [(3, 0, 1 / 3, 2 / 3, 0, 0, 0, 0, None, None, None, None)])
    assert collect_sorted_rows(
        Job(spark, data, tmp_path / "out").quarantined("emails")
    ) == [(3, None, "lost")]


def test_prediction_uses_stored_model_until_retrained(spark, tmp_path):
    def predict():
        return mail.nb_predict(
            spark, create_email_inputs(spark, [(None, "cash")]), output=tmp_path
        )

    mail.nb_fit(
        spark,
        create_email_inputs(spark, TRAINING_EMAILS),
        output=tmp_path,
        train_percent=100,
    )
    assert_rows(predict(), [(0, math.log(0.5 * 3 / 10), math.log(0.5 / 12), "spam")])
    mail.nb_fit(
        spark,
        create_email_inputs(spark, [("ham", "cash")]),
        output=tmp_path,
        train_percent=100,
    )
    assert_rows(predict(), [(0, None, 0.0, "ham")])


@pytest.fixture(scope="module")
def only_spam_trains(tmp_path_factory):
    """Write the edge-case dataset with all ham removed from the training split."""
    tables = awkward.tables()
    data_dir = awkward.write(tables, tmp_path_factory.mktemp("all-mail"))
    split_rows = collect_sorted_rows(run_sql(mail_sql.SPLIT, data_dir))
    train_ham_ids = {
        row[0] for row in split_rows if (row[1], row[3]) == ("ham", "train")
    }
    tables["emails"] = [
        email for email in tables["emails"] if email[0] not in train_ham_ids
    ]
    return awkward.write(tables, tmp_path_factory.mktemp("only-spam-trains"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (mail.evaluate_classifier, mail_sql.REPORT),
        (mail.nb_fit, mail_sql.LIKELIHOODS),
        (mail.nb_predict, mail_sql.PREDICTIONS),
        (mail.spam_indicator_terms, mail_sql.INDICATORS),
        (mail.misclassified_emails, mail_sql.ERRORS),
        (mail.threshold_curve, mail_sql.THRESHOLD_CURVE),
        (mail.cross_validate_classifier, mail_sql.FOLDS),
        (mail.self_train_classifier, mail_sql.SELF_TRAINED_PREDICTIONS),
        (mail.compact_spam_classifier, mail_sql.COMPACT_PREDICTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_with_single_class_training_set(
    spark, only_spam_trains, job, sql
):
    assert_matches_sql(job(spark, only_spam_trains), sql, only_spam_trains)


def test_linear_model_holdout_accuracy_is_comparable_to_naive_bayes(spark, large):
    (bayes_report,) = run_sql(mail_sql.REPORT, large).to_pylist()
    rows = mail.linear_spam_classifier(spark, large).collect()
    assert len(rows) == bayes_report["n_test"]
    assert all(
        (row.spam_probability > 0.5) == (row.prediction == "spam") for row in rows
    )
    assert (
        sum(row.label == row.prediction for row in rows) / len(rows)
        > bayes_report["accuracy"] - 0.02
    )


def test_linear_model_detects_held_out_spam_campaign_in_edge_case_data(
    spark, awkward_data
):
    rows = mail.linear_spam_classifier(spark, awkward_data).collect()
    rows_by_id = {row.email_id: row for row in rows}
    split_rows = collect_sorted_rows(run_sql(mail_sql.SPLIT, awkward_data))
    assert set(rows_by_id) == {row[0] for row in split_rows if row[3] == "test"}
    campaign_ids = {
        email[0]
        for email in awkward.tables()["emails"]
        if email[2] == awkward.SPAM_CAMPAIGN_TEXT
    }
    (probability,) = {
        rows_by_id[email_id].spam_probability
        for email_id in campaign_ids & set(rows_by_id)
    }
    assert probability > 0.9


def test_linear_model_ignores_word_order_and_scores_empty_emails(spark):
    model = LinearModel.fit(documents(spark, TRAINING_EMAILS))
    messages = [("ham", "cash offer cash"), ("spam", "offers cash cash"), ("ham", None)]
    first, second, empty = sorted(model.predict(documents(spark, messages)).collect())
    assert first.spam_probability == second.spam_probability > 0.5
    assert empty.spam_probability == pytest.approx(1 / (1 + math.exp(-model.intercept)))


def test_linear_model_learns_from_stems_unique_to_one_email(spark):
    train_emails = [(("spam", "ham")[i % 2], f"hello there rare{i}") for i in range(20)]
    model = LinearModel.fit(documents(spark, train_emails))
    messages = [(label, text.split()[-1]) for label, text in train_emails]
    assert all(
        r.prediction == r.label
        for r in model.predict(documents(spark, messages)).collect()
    )


def test_linear_model_returns_no_predictions_without_both_classes(
    spark, only_spam_trains, empty_data
):
    assert mail.linear_spam_classifier(spark, only_spam_trains).collect() == []
    assert mail.linear_spam_classifier(spark, empty_data).collect() == []
