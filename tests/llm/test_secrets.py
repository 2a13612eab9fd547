"""Tests for secret scanning. All credentials are synthetic, generated from random characters."""

import random
import re
import string

import pytest

from lexmill.llm import queries
from lexmill.llm.detection.secret_examples import secret_examples
from lexmill.llm.detection.secrets import SecretScanner
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import get_physical_plan


def generate_random_string(
    length, alphabet=string.ascii_letters + string.digits, seed=0
):
    return "".join(random.Random(length + seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(secret_examples(spark))


def redacted(spark, scanner, rows):
    return [
        row.text
        for row in sorted(scanner.redact(documents(spark, rows), "source").collect())
    ]


def test_redacts_secrets_and_preserves_similar_non_secrets(spark, scanner):
    digest = generate_random_string(40, "0123456789abcdef")
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{generate_random_string(64)}\nab==\n-----END RSA PRIVATE KEY-----"
    cases = {
        f"🙂 use ghp_{generate_random_string(36)} here": "🙂 use [SECRET] here",
        f"service_token: {digest}": "service_token: [SECRET]",
        f"fixed in commit {digest}": None,
        f"mysql://root:{generate_random_string(14)}@db.example": "mysql://root:[SECRET]@db.example",
        f"found\n{private_key}\nthere": "found\n[SECRET]\nthere",
        "password=your_password_here": None,
        "secret = settings.default_value": None,
        "colour: turquoise": None,
    }
    assert redacted(spark, scanner, list(cases)) == [
        expected or original for original, expected in cases.items()
    ]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, scanner):
    held_out_df = secret_examples(spark, 500).join(
        secret_examples(spark), "text", "anti"
    )
    rows = scanner.redact(held_out_df).collect()
    positives = [r for r in rows if r.spans]
    negatives = [r for r in rows if r.candidates and not r.spans]
    exact_matches = [
        [s[:2] for s in r.secrets] == [s[1:] for s in r.spans] for r in positives
    ]
    assert sum(exact_matches) >= 0.97 * len(positives)
    assert len(negatives) > 100
    assert sum(bool(row.secrets) for row in negatives) <= 0.03 * len(negatives)


def test_scanner_learns_path_features_from_custom_findings(spark):
    findings = [
        (
            path,
            f"token={generate_random_string(20, seed=i)}",
            [(6, 26)] if path == ".env" else None,
        )
        for i, path in enumerate([".env", "tests/fixtures.py"] * 30)
    ]
    schema = "path string, text string, spans array<struct<start: int, end: int>>"
    custom_scanner = SecretScanner.fit(
        spark.createDataFrame(findings, schema), trees=15
    )
    text = f"token={generate_random_string(20, seed=99)}"
    rows = [(1, text, "deploy/app.yml"), (2, text, "docs/sample.md")]
    assert redacted(spark, custom_scanner, rows) == ["token=[SECRET]", text]


def test_detects_all_sample_secrets_without_false_positives(spark, medium):
    injected_secret_pattern = (
        r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]{18}|(?<=token = ")[0-9a-f]{40}'
    )
    expected = {
        doc_id: [match.span() for match in re.finditer(injected_secret_pattern, text)]
        for doc_id, text in corpora.read_column_by_id(
            medium, "documents", "text"
        ).items()
    }
    actual_df = queries.leaked_secrets(spark, medium)
    assert {
        row.doc_id: [s[:2] for s in row.secrets] for row in actual_df.collect()
    } == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(actual_df))


def test_handles_edge_case_rows(spark, scanner):
    rows = scanner.redact(corpora.create_edge_case_documents(spark), "source").collect()
    assert sorted(repr(row.text) for row in rows) == sorted(
        repr(r[1]) for r in corpora.EDGE_CASE_ROWS
    )
    assert all(row.candidates == row.secrets == [] for row in rows)
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS)
    assert redacted(spark, scanner, []) == []


def test_handles_long_repetitive_texts_and_many_secrets(spark, scanner):
    texts = ["x" * 200_000 + " 1", f"token={generate_random_string(24)} " * 2000]
    assert redacted(spark, scanner, texts) == [texts[0], "token=[SECRET] " * 2000]
