"""Detect leaked credentials, using a random forest to filter out false positives.

Regex patterns generate candidates: tokens in known formats, private keys, passwords in URLs,
assigned values and long opaque strings. Most candidates are digests, identifiers or placeholders.
The forest classifies them by length, character transitions, dictionary coverage, file path and
context keywords. Inference is a single projection of built-in functions, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.arrays import let
from lexmill.llm.common.spans import (
    SpanPattern,
    find_all,
    running_max_end,
    replace_spans,
)
from lexmill.llm.detection.trees import Ensemble, Sample, random_forest

PLACEHOLDER = "[SECRET]"

_SECRET_PATTERNS = [
    # Documented token prefixes of common providers, and JSON Web Tokens.
    SpanPattern(
        "token",
        r"(?=[Agxse])(?<![\w-])(?:A[KS]IA[A-Z0-9]{16}\b|gh[pousr]_\w{30,}+|glpat-[\w-]{20,}+"
        r"|xox[abprs]-[\w-]{10,}+|sk_live_\w{16,}+|AIza[\w-]{35}"
        r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)",
    ),
    SpanPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[\w+/=]{16,}+)++"
        r"(?:[\s\w+/=]{0,24}-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        clue="PRIVATE KEY-----",
    ),
    SpanPattern(
        "url_password",
        r"[^\s@/]{3,256}+(?=@)",
        lead=r"://[^\s:/@]{1,64}+:",
        clue="[:=]",
    ),
    SpanPattern(
        "assignment", r"""[^\s"',;]{6,}+""", lead=r"""[:=] ?+["']?+""", clue="[:=]"
    ),
    SpanPattern(
        "opaque",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        clue="[0-9]",
    ),
]

# Common words in identifiers and placeholders. Longer words must precede their prefixes.
_DICTIONARY = (
    "access|account|admin|api|auth|change|client|config|data|default|demo|dummy|environ|example|"
    "fake|false|file|get|here|insert|key|lib|local|name|none|null|password|pass|placeholder|"
    "redacted|replace|required|sample|secret|self|server|setting|string|test|todo|token|true|user|"
    "usr|value|your"
)
_SECRET_WORDS = "pass(?:word|wd)?|pwd|secret|token|key|auth|bearer|credentials?"
_DIGEST_WORDS = (
    r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|revision|integrity|version|_id"
)
_SAMPLE_PATH = r"(?i)test|example|sample|fixture|\bdocs?\b|\.md$|lock"
_CONFIG_PATH = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem)$"
)


@dataclass(frozen=True)
class SecretScanner:
    """A random forest classifier that flags candidates scoring at least ``threshold`` as secrets."""

    forest: Ensemble
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        trees: int = 40,
        depth: int = 10,
        max_candidates: int = 50_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on ``(path, text, spans)``, where ``spans`` lists each secret's ``(start, end)``.

        All other candidates in those texts are negatives. At most ``max_candidates`` are used.
        """
        rows = labelled_docs.select("path", "text", "spans")
        path = F.col("path")
        sample = Sample.draw(
            rows,
            _SECRET_PATTERNS,
            lambda match: _extract_features(match, path),
            ["start", "end"],
            max_candidates,
        )
        return cls(random_forest(sample, trees, depth, seed))

    def candidates(self, text: Column, path: Column) -> Column:
        """Return all candidate secrets as ``(start, end, kind, probability)``, sorted by start."""

        def score_match(match: Column, index: Column) -> Column:
            span_fields = [match[name].alias(name) for name in ("start", "end", "kind")]
            probability = F.least(
                self.forest.score(_extract_features(match, path)), F.lit(1.0)
            )
            sort_keys = F.array(match["start"], -match["end"], index)
            span = F.struct(*span_fields, probability.alias("probability"))
            return F.struct(sort_keys.alias("keys"), span.alias("span"))

        return F.sort_array(F.transform(find_all(text, _SECRET_PATTERNS), score_match))[
            "span"
        ]

    def redact(self, docs: DataFrame, path: str = "path") -> DataFrame:
        """Replace secrets in ``text`` with ``[SECRET]`` and add ``candidates`` and ``secrets``.

        ``secrets`` holds the :meth:`candidates` that meet the threshold and are not contained in
        another that does; for identical spans, the most specific kind is kept. Offsets refer to the
        original text. Both columns overwrite any existing column of the same name.

        Rows are processed independently, including duplicates, and all other columns pass through
        unchanged. Null and empty texts have no candidates and are left unchanged. There is no limit
        on text length, and a null path is treated as neutral.
        """

        def drop_covered_spans(spans: Column) -> Column:
            return let(
                running_max_end(spans),
                lambda max_ends: F.filter(spans, lambda s, i: s["end"] > max_ends[i]),
            )

        text = F.col("text")
        selected_spans = F.filter(
            "candidates", lambda span: span["probability"] >= self.threshold
        )
        return (
            docs.withColumn("candidates", self.candidates(text, F.col(path)))
            .withColumn("secrets", let(selected_spans, drop_covered_spans))
            .withColumn(
                "text",
                replace_spans(text, F.col("secrets"), lambda _: F.lit(PLACEHOLDER)),
            )
        )


def _extract_features(match: Column, path: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    length = F.length(value)
    path = F.coalesce(path, F.lit(""))

    def match_ratio(pattern: str) -> Column:
        """Return the fraction of the value's characters matched by ``pattern``."""
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    format_features = [
        *[match["kind"] == pattern.kind for pattern in _SECRET_PATTERNS],
        length,
        *map(match_ratio, ("[0-9]", "[A-Z]", r"[\W_]", "[0-9a-f]")),
        value.rlike(r"^[$<{/]|[(\[]|^[a-z_]++(?:\.[a-z_]++)++$"),
    ]
    transition_features = [
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    dictionary_features = [match_ratio(f"(?i){_DICTIONARY}")]
    path_features = [path.rlike(_SAMPLE_PATH), path.rlike(_CONFIG_PATH)]
    context_features = [
        before.rlike(rf"(?i)(?:{_SECRET_WORDS})(?: is)?\W{{1,5}}$"),
        before.rlike(rf"(?i)(?:{_DIGEST_WORDS})\W{{1,5}}$"),
        F.concat_ws(" ", before, after).rlike(rf"(?i)(?:{_SECRET_WORDS})\b"),
    ]
    features = (
        format_features
        + transition_features
        + dictionary_features
        + path_features
        + context_features
    )
    return F.array(*[feature.cast("double") for feature in features])
