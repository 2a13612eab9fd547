"""Job tests on small inputs with hand-computed expected results. All text is synthetic."""

import hashlib
import json
from datetime import date, datetime, timezone
from itertools import count
from math import exp, log

import pytest

from lexmill.plans import books, mail, news, search, streams
from tests.support import assert_rows, create_input_tables

NO_TRIM_OPTIONS = {"header": 0, "footer": 0}


def get_ids_in_buckets(buckets):
    """Return a generator of the IDs that the default split hashes into the given buckets."""
    digests = ((i, hashlib.md5(f"56:{i}".encode()).hexdigest()) for i in count(1))
    return (i for i, digest in digests if int(digest[:8], 16) % 100 in buckets)


_HELD_OUT_IDS = get_ids_in_buckets(range(80, 100))
FIRST = next(get_ids_in_buckets(range(10)))
SECOND = next(get_ids_in_buckets(range(40, 50)))
CAUGHT = next(_HELD_OUT_IDS)
MISSED = next(_HELD_OUT_IDS)
PASSED = next(_HELD_OUT_IDS)


@pytest.fixture
def mailbox(spark):
    """Create emails with three training tokens per class, so smoothed likelihoods are in sixths.

    The (spam, ham) numerators are cash (3, 1), offer (2, 2), lunch (1, 3) and otherwise (1, 1).
    """
    train_emails = [
        (FIRST, "spam", "cash cash offers"),
        (SECOND, "ham", "the lunch lunch offer"),
    ]
    test_emails = [(CAUGHT, "spam", "cash cash"), (MISSED, "spam", "cash\noffer")]
    test_emails += [(PASSED, "ham", "lunch")]
    return create_input_tables(
        spark,
        emails=[*train_emails, *test_emails, (0, None, "cash")],
        stop_words=["the"],
    )


def test_threshold_curve(spark, mailbox):
    assert_rows(
        mail.threshold_curve(spark, mailbox, thresholds=[-2, -1, 0, 3]),
        [
            (-2, 2, 1, 0, 0, 2 / 3, 1.0, 1.0),
            (-1, 2, 0, 1, 0, 1.0, 1.0, 1.0),
            (0, 1, 0, 1, 1, 1.0, 0.5, 1.0),
            (3, 0, 0, 1, 2, None, 0.0, 1.0),
        ],
    )


def test_misclassified_emails(spark, mailbox):
    assert_rows(
        mail.misclassified_emails(spark, mailbox), [(MISSED, "FN", 1, "cashoff")]
    )


def test_compact_spam_classifier(spark, mailbox):
    assert_rows(
        mail.compact_spam_classifier(spark, mailbox, n_terms=2),
        [
            (CAUGHT, "spam", log(9 / 32), log(1 / 32), "spam"),
            (MISSED, "spam", log(1 / 2), log(1 / 2), "ham"),
            (PASSED, "ham", log(1 / 8), log(3 / 8), "ham"),
        ],
    )


def test_self_train_classifier(spark, mailbox):
    spam_score = log(1.75 / 3 * 3.75 / 6.75)
    ham_score = log(1.25 / 3 * 1.25 / 6.25)
    assert_rows(
        mail.self_train_classifier(spark, mailbox, iterations=1),
        [(0, spam_score, ham_score, "spam")],
    )


def test_cross_validate_classifier(spark, mailbox):
    assert_rows(
        mail.cross_validate_classifier(spark, mailbox, folds=2),
        [
            (0, 3, 2, 3, 1, 0, 1, 0, 1.0, 1.0, 1.0, 1.0),
            (1, 2, 3, 3, 1, 0, 1, 1, 2 / 3, 1.0, 0.5, 2 / 3),
        ],
    )


def test_smoothing_sweep(spark):
    """The spam-to-ham odds are (1 + alpha) / (1 + 2 * alpha) to 2 * alpha / (2 + 2 * alpha)."""
    emails = zip(
        get_ids_in_buckets(range(80)), ["spam", "ham", "ham"], ["cash", "plan", "plan"]
    )
    data = create_input_tables(
        spark, emails=[*emails, (CAUGHT, "spam", "cash")], stop_words=[]
    )
    assert_rows(
        mail.smoothing_sweep(spark, data, alphas=[1, 2]),
        [(1.0, 1, 0, 0, 0, 1.0, 1.0), (2.0, 0, 0, 0, 1, 0.0, None)],
    )


def test_learning_curve(spark, mailbox):
    assert_rows(
        mail.learning_curve(spark, mailbox, train_percents=[10, 80]),
        [(10, 1, 2, 2, 1, 0, 0, 2 / 3, 0.8), (80, 2, 3, 1, 0, 1, 1, 2 / 3, 2 / 3)],
    )


def test_compare_preprocessing(spark, mailbox):
    assert_rows(
        mail.compare_preprocessing(spark, mailbox),
        [
            ("standard", 3, 1, 0, 1, 1, 2 / 3, 2 / 3),
            ("no_stemming", 4, 1, 0, 1, 1, 2 / 3, 2 / 3),
            ("keep_stop_words", 4, 2, 0, 1, 0, 1.0, 1.0),
            ("line_feed_as_space", 3, 2, 0, 1, 0, 1.0, 1.0),
        ],
    )


@pytest.fixture
def shelf(spark):
    """Create three documents as both plots and books. They share no words, but two share a stem."""
    texts = {1: "storms", 2: "storming sea", 3: "inn"}
    return create_input_tables(
        spark,
        plot_lines=[(i, f"{i} {text}") for i, text in texts.items()],
        book_lines=[
            (i, *line)
            for i, text in texts.items()
            for line in enumerate(text.split(), 1)
        ],
        search_queries=[(1, "stormed"), (2, "sea inn")],
        stop_words=[],
    )


def test_search_stemmed(spark, shelf):
    norm = (log(1.5) ** 2 + log(3) ** 2) ** 0.5
    assert_rows(
        search.search_stemmed(spark, shelf),
        [
            (1, 1, "1", 1.0),
            (1, 2, "2", log(1.5) / norm),
            (2, 1, "3", 0.5**0.5),
            (2, 2, "2", 0.5**0.5 * log(3) / norm),
        ],
    )


def test_search_books(spark, shelf):
    assert_rows(
        search.search_books(spark, shelf, **NO_TRIM_OPTIONS),
        [(2, 1, 3, 0.5**0.5), (2, 2, 2, 0.5)],
    )


def test_query_coverage(spark, shelf):
    assert_rows(
        search.query_coverage(spark, shelf),
        [(1, 1, ["stormed"], 0, 0), (2, 2, [], 2, 0)],
    )


def test_multiword_names(spark):
    lines = [
        (1, 1, "Mara Vale met Mara Vale"),
        (1, 2, "Tobin ran"),
        (2, 1, "The Mara Vale, Tobin"),
    ]
    data = create_input_tables(spark, book_lines=lines, stop_words=["the"])
    names_df = books.multiword_names(spark, data, **NO_TRIM_OPTIONS)
    assert_rows(names_df, [("Mara Vale", 2, 2, 1), ("Mara Vale Tobin", 3, 1, 1)])


def test_filter_by_non_default_tag(spark):
    data = create_input_tables(
        spark, tagged_sentences=[(7, [("Mara", "NNP"), ("ran", "VBD"), ("sat", "vbd")])]
    )
    assert_rows(books.filter_by_tag(spark, data, tag="VBD"), [(7, 2, "ran")])


def make_timestamp(day, hour):
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


@pytest.fixture
def feed(spark):
    def make_page(day, hour, texts):
        common_fields = {
            "lang": "en",
            "source": "a",
            "publishedAt": f"2025-03-0{day}T00:00:00Z",
        }
        articles = [
            {"article_id": i, "text": text, **common_fields}
            for i, text in texts.items()
        ]
        return (
            24 * day + hour,
            make_timestamp(day, hour),
            json.dumps({"status": "ok", "articles": articles}),
        )

    pages = [
        make_page(1, 9, {1: "tax vote"}),
        make_page(2, 9, {2: "tax tax", 3: "Tax storm, vote"}),
    ]
    pages += [make_page(2, 10, {3: "Tax storm, vote"})]
    return create_input_tables(
        spark, feed_pages=pages, search_queries=[(5, "vote TAX")], stop_words=[]
    )


def test_trending_terms(spark, feed):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert_rows(
        news.trending_terms(spark, feed),
        [
            (first_day, 1, "tax", 1, 0),
            (first_day, 2, "vote", 1, 0),
            (second_day, 1, "storm", 1, 0),
            (second_day, 2, "tax", 2, 1),
        ],
    )


def test_stream_keyword_volume(spark, feed):
    assert_rows(
        streams.stream_keyword_volume(spark, feed, keyword="storm", window_hours=2),
        [
            (make_timestamp(1, 8), "a", 1, 0),
            (make_timestamp(1, 9), "a", 1, 0),
            (make_timestamp(2, 8), "a", 2, 1),
            (make_timestamp(2, 9), "a", 3, 2),
            (make_timestamp(2, 10), "a", 1, 1),
        ],
    )


def test_stream_search_alerts(spark, feed):
    assert_rows(
        streams.stream_search_alerts(spark, feed),
        [(5, 1, make_timestamp(1, 9)), (5, 3, make_timestamp(2, 9))],
    )
