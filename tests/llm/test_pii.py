"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.llm import queries
from lexmill.llm.common.spans import find_all
from lexmill.llm.detection.pii import _LOOSE_PATTERNS, _STRICT_PATTERNS, PiiDetector
from lexmill.llm.detection.pii_examples import pii_examples
from lexmill.llm.detection.trees import Sample, boosted_trees, random_forest
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import get_physical_plan, collect_sorted_rows


def extract_digits(value):
    return [int(c) for c in value if c in "0123456789"]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(pii_examples(spark))


def redacted(spark, detector, texts):
    return [
        row.text for row in sorted(detector.redact(documents(spark, texts)).collect())
    ]


def test_strict_patterns_match_reference_regexes(spark, medium):
    rng = random.Random(0)
    fragments = [*"0123456789..--++@  ()ab_é🙂\n", "a@b.c", "1.2.3", "255", "+1 23"]
    fragments += ["4111 1111 1111 1111"]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    sample_texts = list(corpora.read_column_by_id(medium, "documents", "text").values())
    texts = [
        *sample_texts,
        *fuzz_texts,
        None,
        "a@b.c+d@e.f",
        "0001.2.3.0255",
        "1.2.3.256",
    ]

    actual = sorted(
        queries.personal_data(spark, {"documents": documents(spark, texts)}).collect()
    )
    for text, row in zip(texts, actual, strict=True):
        expected = find_strict_spans(text)
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in STRICT_PII_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
    assert [row.spans for row in actual[: len(sample_texts)]] == [
        ",".join(find_strict_spans(t)) for t in sample_texts
    ]


def test_context_resolves_ambiguous_formats(spark, detector):
    cases = {
        "please dial 0301234567 tonight": "please dial [PHONE] tonight",
        "your invoice 0301234567 is late": None,
        "she has 415-555-0132 now": "she has [PHONE] now",
        "the SKU is 415-555-0132": None,
        "his passport X12345678 expired": "his passport [IDENTITY] expired",
        "Ana, born 04/07/1988, sings": "Ana, born [BIRTH], sings",
        "it rained on 04/07/1988 too": None,
        "we met Dr. Ines Vaal at 12 Elm Street.": "we met Dr. [NAME] at [ADDRESS].",
        "try jo [at] example [dot] org": "try [EMAIL]",
        "from 2001:db8::7334:12 at 10:45:59": "from [IP] at 10:45:59",
        "bank: DE44 5001 0517 5407 3249 31": "bank: [IBAN]",
        "🙂 +1 (516) 555-2642 or j@x.example\ufeff!": "🙂 [PHONE] or [EMAIL]\ufeff!",
    }
    assert redacted(spark, detector, list(cases)) == [
        expected or original for original, expected in cases.items()
    ]


def test_prefilter_does_not_drop_pattern_matches(spark):
    at_variants = ["@", " at ", "[at]", " (at) "]
    dot_variants = [".", " dot ", "[dot]", " (dot) "]
    email_parts = itertools.product(
        ["jo.smith"], at_variants, ["example", "x_1-" * 16], dot_variants, ["org", "UK"]
    )
    texts = [*map("".join, email_parts), "192.0.2.1", "+1 (516) 555-0142"]
    docs = (
        documents(spark, texts)
        .select("text")
        .union(pii_examples(spark, 20).select("text"))
    )
    docs = documents(spark, [row.text for row in docs.collect()])
    for finder in _STRICT_PATTERNS + _LOOSE_PATTERNS:
        match_columns = [
            find_all(F.col("text"), [variant])
            for variant in (finder, replace(finder, clue=""))
        ]
        with_prefilter, without_prefilter = zip(*docs.select(*match_columns).collect())
        assert (
            any(without_prefilter) and with_prefilter == without_prefilter
        ), finder.kind


def test_redacts_obfuscated_emails_and_preserves_website_mentions(spark, detector):
    cases = {
        "write to jo.smith at example.org": "write to [EMAIL]",
        "ask jo.smith at example.org today": "ask [EMAIL] today",
        "email me: jo at example.org": "email me: [EMAIL]",
        "try joanna at example dot org": "try [EMAIL]",
        "the manual is available at www.example.org": None,
        "look at example.org for more": None,
        "contact us at example.org": None,
        "We stayed at home.Then it rained": None,
        "the error is at main.py line two": None,
    }
    assert redacted(spark, detector, list(cases)) == [
        expected or original for original, expected in cases.items()
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = pii_examples(spark, 200).join(pii_examples(spark), "text", "anti")
    true_spans, predicted_spans = set(), set()
    for i, row in enumerate(detector.redact(held_out_df).collect()):
        true_spans |= {(i, span.start, span.end) for span in row.spans}
        predicted_spans |= {
            (i, span.start, span.end) for span in row.pii if not span.is_strict
        }
    assert len(true_spans & predicted_spans) >= 0.97 * len(predicted_spans)
    assert len(true_spans & predicted_spans) >= 0.95 * len(true_spans)


def test_handles_edge_case_rows(spark, detector):
    rows = detector.redact(corpora.create_edge_case_documents(spark)).collect()
    assert sorted(repr(row.text) for row in rows) == sorted(
        repr(r[1]) for r in corpora.EDGE_CASE_ROWS
    )
    assert all(row.pii == [] for row in rows)
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS) - {
        "pii"
    }
    assert detector.redact(documents(spark, [])).collect() == []


def test_handles_long_repetitive_texts_and_many_spans(spark, detector):
    non_pii_texts = ["7" * 100_000, "x" * 100_000 + " @", "1 " * 20_000]
    texts = [*non_pii_texts, "a@" + "b." * 50_000 + "c", "é a@b.example " * 20_000]
    assert redacted(spark, detector, texts) == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, detector, small):
    plan = get_physical_plan(
        detector.redact(spark.read.parquet(f"{small}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_fit_requires_positive_and_negative_labels(spark):
    with pytest.raises(ValueError, match="both true and false"):
        PiiDetector.fit(pii_examples(spark, 0))


@pytest.mark.parametrize("fit, middle", [(boosted_trees, 0), (random_forest, 0.5)])
def test_trees_learn_feature_interaction_and_spark_scores_match_local(
    spark, fit, middle
):
    features = np.random.default_rng(0).random((1500, 3))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    model = fit(
        Sample(features, labels.astype(float), np.arange(1500))[:1000], 20, 6, 1
    )
    local_scores = model.predict(features[1000:])
    assert np.mean((local_scores > middle) == labels[1000:]) > 0.93

    features_df = spark.createDataFrame(
        enumerate(features[1000:].tolist()), "id int, x array<double>"
    )
    spark_scores = dict(
        collect_sorted_rows(features_df.select("id", model.score(F.col("x"))))
    )
    assert spark_scores == pytest.approx(dict(enumerate(local_scores)))
