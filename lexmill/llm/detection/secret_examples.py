"""Default training set for the secret scanner: synthetic credentials and hard negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.detection.examples import ExampleTemplate, generate_examples

_PROSE_CONTEXTS = (
    "{l5} {l3} <> {l4} {l6}. | <> | {u1}{l4} {l2} <> {u1}{l5} | {l7}, {l2} <>\n{l3}"
)
_ASSIGNMENT_CONTEXTS = (
    '{l4} password=<> {l5} | {l3} token = "<>" {l6} | api_key: <>\n{l4}: {d2} | '
    'export SECRET_KEY=\'<>\' | "client_secret": "<>", | DB_PASSWORD=<> | {l5}?access_token=<> | '
    "passwd: <> | auth = '<>'"
)
_IDENTIFIER_CONTEXTS = (
    'commit <> {l5} | sha256: <> | checksum=<> {l4} | "request_id": "<>", | etag: "<>" | '
    "md5 = '<>' | uuid=<> | revision <>\n{l6} | integrity=\"<>\" | {l4}_id = <>"
)
_URL_CONTEXTS = "postgres://{l5}:<>@{l6}.example/{l4} | https://{l4}:<>@{l7}.example"
_RANDOM_STRINGS = (
    "{h40} | {h32} | {h64} | {h20} | {a24} | {a32} | {b40} | {h8}-{h4}-{h4}-{h4}-{h12}"
)
_PASSWORDS = (
    "{a10} | {a16} | {h12} | {h16} | {u1}{l5}{d3}{s1} | {a5}{s1}{a6} | {l7}{d4}"
)
_PLACEHOLDERS = (
    "changeme | your_api_key_here | ${u2}_PASSWORD | xxxxxxxxxxxx | ******** | <your-token> | "
    "REDACTED | password | os.environ.get | config.secret_key | example-secret | get_token() | "
    "0000000000000000 | insert-key-here | self.password | required | string | {{{l6}}}"
)

_TEMPLATES = [
    ExampleTemplate(
        "secret",
        "AKIA{k16} | ghp_{a36} | xoxb-{d11}-{d12}-{a24} | sk_live_{a24} | AIza{a35} | "
        "eyJ{a17}.eyJ{a40}.{a43} | glpat-{a20}",
        f"{_PROSE_CONTEXTS} | {_PROSE_CONTEXTS} | {_ASSIGNMENT_CONTEXTS}",
    ),
    ExampleTemplate(
        "secret",
        "-----BEGIN PRIVATE KEY-----\n{b64}\n{b64}\n-----END PRIVATE KEY-----",
        _PROSE_CONTEXTS,
    ),
    ExampleTemplate(
        "secret",
        _RANDOM_STRINGS,
        _ASSIGNMENT_CONTEXTS + " | Authorization: Bearer <> | my api key is <> {l4}",
    ),
    ExampleTemplate("secret", _PASSWORDS, f"{_ASSIGNMENT_CONTEXTS} | {_URL_CONTEXTS}"),
    ExampleTemplate("", _PLACEHOLDERS, f"{_ASSIGNMENT_CONTEXTS} | {_URL_CONTEXTS}"),
    ExampleTemplate(
        "",
        f"AKIA{{k9}}EXAMPLE | AKIA{'X' * 16} | ghp_{'x' * 36} | sk_live_{'0' * 24} | "
        "xoxb-your-token-here",
        f"{_PROSE_CONTEXTS} | {_ASSIGNMENT_CONTEXTS}",
    ),
    ExampleTemplate(
        "",
        _RANDOM_STRINGS + " | {h12} | {a10}",
        f"{_IDENTIFIER_CONTEXTS} | {_PROSE_CONTEXTS}",
    ),
    ExampleTemplate(
        "",
        "{l8} | {u1}{l9} | {d2}.{d1}.{d3} | {l4}_{l6} | /usr/local/lib/{l6}{d1}/{l5} | #{h6} | "
        "getUserAccountName{d2}Value | test_data_file_{d8} | 20{d2}-0{n1}-1{d1} | {d10} | "
        "//{l6}.example/{l4}/{d5}",
        _PROSE_CONTEXTS + ' | {l5}: <> {l3} | {l4}=<> | name = "<>" | version: <>',
    ),
]

# File paths for the examples. False positives occur in tests and docs more often than real leaks.
_PRODUCTION_PATHS = [
    ".env",
    "config/settings.yml",
    "deploy/secrets.json",
    "src/client.py",
    "web",
    None,
]
_SAMPLE_PATHS = [
    "tests/test_client.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
]


def secret_examples(spark: SparkSession, rows_per_template: int = 400) -> DataFrame:
    """Generate synthetic labelled snippets as ``(path, text, spans)``."""

    def choose_path(paths: list) -> Column:
        return F.lit(paths)[F.pmod(F.hash("id"), F.lit(len(paths)))]

    path = F.when(
        F.size("spans") > 0, choose_path(3 * _PRODUCTION_PATHS + _SAMPLE_PATHS)
    )
    path = path.otherwise(choose_path(_PRODUCTION_PATHS + _SAMPLE_PATHS))
    return generate_examples(spark, _TEMPLATES, rows_per_template).select(
        path.alias("path"), "text", "spans"
    )
