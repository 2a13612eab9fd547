"""Detect and redact PII using gradient boosting over candidate spans.

Valid matches of four strict patterns are treated as PII regardless of context. Looser patterns
generate many more candidates, which may overlap: a digit sequence can be a phone number, an ID
number, a date or none of these. Boosted trees score each candidate on its format and context, and
per-kind thresholds calibrated on held-out examples determine what is redacted. Inference is a
single projection of built-in functions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions import numeric
from lexmill.llm.common.arrays import let
from lexmill.llm.common.spans import (
    CONTEXT_CHARS,
    SpanPattern,
    find_all,
    running_max_end,
    replace_spans,
)
from lexmill.llm.detection.trees import Ensemble, Sample, boosted_trees, sigmoid

KINDS = ["email", "ip", "card", "phone", "identity", "iban", "birth", "address", "name"]

_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

# The lookbehinds and possessive quantifiers do not change what matches. They prevent Java's regex
# engine from rescanning a long run once per character, or overflowing its stack on such a run.
_STRICT_PATTERNS = [
    SpanPattern(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    SpanPattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", clue=_DIGIT),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])++", clue=_DIGIT),
    SpanPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", clue=_DIGIT),
]

_LOOSE_PATTERNS = [
    SpanPattern(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,64}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z]{2,24}+){1,4}",
        clue=r"[\[(](?:at|dot)[\])]| dot | at [\w-]{1,64}+\.[A-Za-z]{2}",
    ),
    SpanPattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", clue=":"
    ),
    SpanPattern(
        "card",
        r"(?<!\w)\d{4}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{5})\b",
        clue=_DIGIT,
    ),
    SpanPattern(
        "phone", r"(?<![\w.-])(?:\(\d{2,5}\)|\d)[\d ().-]{4,18}\d\b", clue=_DIGIT
    ),
    SpanPattern(
        "identity",
        r"(?<![\w-])(?:\d{3}[ -]?\d\d[ -]?\d{4}|[A-Z]{1,2}\d{6,9})\b",
        clue=_DIGIT,
    ),
    SpanPattern(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        clue=_DIGIT,
    ),
    SpanPattern(
        "birth",
        r"(?<![\w./-])(?:\d{1,4}[./-]\d\d?[./-]\d{2,4}"
        rf"|(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}})\b",
        clue=_DIGIT,
    ),
    SpanPattern(
        "address",
        r"(?<!\w)\d{1,5} (?:\p{Lu}\p{Ll}{1,24} ){1,3}"
        r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Way|Terrace)\b",
        clue=_DIGIT,
    ),
    SpanPattern(
        "name",
        r"\p{Lu}[\p{L}'-]{1,24}+(?: \p{Lu}[\p{L}'-]{1,24}+){0,2}",
        lead=r"(?=[MDPSRNn])\b"
        r"(?:(?:Mrs?|Ms|Dr|Prof)\.?|Dear(?! (?:Mrs?|Ms|Dr|Prof)\b)|Sincerely,|Regards,|Patient:"
        r"|[Nn]ame(?::| is))\s",
    ),
]

# Context keywords that indicate each kind of PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e?-?mail|write|contact",
    "ip": "ip|ipv6|client|host|logged",
    "card": "card|visa|mastercard|amex|credit|debit|cvv|kreditkarte|carte|tarjeta",
    "phone": "call|t[eé]l|t[eé]l[eé](?:ph|f)on[eo]?|phone|mobile|cell|fax|reach|dial",
    "identity": "ssn|social security|passport|tax id|licen[cs]e|ausweis|passeport|pasaporte|dni",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "lives?|address|ship|deliver|apt|adresse",
    "name": "my name|full name|mrs?|ms|dr|prof|dear|patient|sincerely|regards",
}
# Keywords that precede a non-personal number or name, and units that follow a quantity.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|isbn|serial|ticket|sku|reference|part|version|transaction|patent|"
    "published|updated|cost|product|file|company|brand|project"
)
_UNITS = "people|km|kg|miles|bytes|eur|usd|dollars|euros|times|views"
_GENERIC_ADDRESSEES = "sir|madam|customer|reader|team|colleagues|friends|all|the|this|a"

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with Platt scaling and a decision threshold per kind."""

    trees: Ensemble
    slope: float
    intercept: float
    thresholds: list[float]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        precision: float = 0.97,
        trees: int = 60,
        depth: int = 5,
        max_candidates: int = 50_000,
    ) -> PiiDetector:
        """Train on ``(text, spans)``, where ``spans`` lists all PII as ``(kind, start, end)``.

        Uses at most ``max_candidates`` candidates. Candidates from a quarter of the texts are held
        out to calibrate probabilities and to select, for each kind, the lowest threshold of at
        least 0.5 that achieves ``precision``.
        """
        rows = labelled_docs.select("text", "spans")
        sample = Sample.draw(
            rows,
            _LOOSE_PATTERNS,
            _extract_features,
            ["kind", "start", "end"],
            max_candidates,
        )
        is_held_out = sample.origins % _CALIBRATION_FOLDS == 0
        model = boosted_trees(sample[~is_held_out], trees, depth, rate=0.3)

        held_out = sample[is_held_out]
        margins = model.predict(held_out.features)
        slope, intercept = _fit_platt_scaling(margins, held_out.labels)
        probs = sigmoid(slope * margins + intercept)
        kind_masks = [held_out.features[:, i] == 1 for i in range(len(KINDS))]
        thresholds = [
            _select_threshold(probs[mask], held_out.labels[mask], precision)
            for mask in kind_masks
        ]
        return cls(model, slope, intercept, thresholds)

    def spans(self, text: Column) -> Column:
        """Return PII spans as ``(start, end, kind, probability, is_strict)``, sorted by start.

        Every valid strict match is kept with probability 1, even inside another span. A candidate
        that meets its threshold is kept unless another span covers it. Null and empty texts have
        no spans.
        """
        strict_spans = F.transform(
            F.filter(find_all(text, _STRICT_PATTERNS), _is_valid),
            lambda match: _with_sort_keys(match, F.lit(1.0), is_strict=True),
        )
        scored_spans = F.transform(
            find_all(text, _LOOSE_PATTERNS),
            lambda match: _with_sort_keys(
                match, self._probability(match), is_strict=False
            ),
        )
        thresholds = F.lit(self.thresholds)
        selected_spans = F.filter(
            scored_spans,
            lambda s: s["span"]["probability"] >= thresholds[kind_index(s["span"])],
        )
        return let(
            F.sort_array(F.concat(strict_spans, selected_spans))["span"],
            _drop_covered_spans,
        )

    def redacted(self, text: Column) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
        return let(
            self.spans(text), lambda spans: replace_spans(text, spans, _placeholder)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its :meth:`redacted` form and add a ``pii`` column.

        ``pii`` holds the output of :meth:`spans`, with offsets into the original text, and
        overwrites any existing column of that name. Rows are processed independently, including
        duplicates, and all other columns pass through unchanged. Null texts stay null, and there
        is no limit on text length.
        """
        annotated = docs.withColumn("pii", self.spans(F.col("text")))
        return annotated.withColumn(
            "text", replace_spans(F.col("text"), F.col("pii"), _placeholder)
        )

    def _probability(self, match: Column) -> Column:
        return numeric.sigmoid(
            self.slope * self.trees.score(_extract_features(match)) + self.intercept
        )


def kind_index(span: Column) -> Column:
    """Return the zero-based index of a span's kind in :data:`KINDS`."""
    return (F.array_position(F.lit(KINDS), span["kind"]) - 1).cast("int")


def _placeholder(span: Column) -> Column:
    return F.lit([f"[{kind.upper()}]" for kind in KINDS])[kind_index(span)]


def _with_sort_keys(match: Column, probability: Column, is_strict: bool) -> Column:
    """Prefix a span with sort keys: by start, then longest, strict and most probable first."""

    def build_keyed_span(prob: Column) -> Column:
        span_fields = [match[name].alias(name) for name in ("start", "end", "kind")]
        span = F.struct(
            *span_fields, prob.alias("probability"), F.lit(is_strict).alias("is_strict")
        )
        sort_keys = F.array(
            match["start"], -match["end"], F.lit(int(not is_strict)), -prob
        )
        return F.struct(sort_keys.alias("keys"), span.alias("span"))

    return let(probability, build_keyed_span)


def _drop_covered_spans(spans: Column) -> Column:
    return let(
        running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: s["is_strict"] | (s["end"] > max_ends[i])
        ),
    )


def _is_valid(match: Column) -> Column:
    kind, value = match["kind"], match["value"]
    n_digits = _count_chars(value, "0-9")
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", n_digits.between(13, 19) & _passes_luhn(value))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit(_DIGIT), 0)).cast("array<int>")
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _count_chars(value: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{char_class}]", ""))


def _extract_features(match: Column) -> Column:
    """Build a candidate's feature vector, starting with its one-hot kind in :data:`KINDS` order."""
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )

    def distance_to_keyword(keywords: str) -> Column:
        """Return the distance to the last preceding keyword, or more than the context size if none."""
        tail = F.regexp_extract(
            F.concat(before, F.lit(" ")), rf"(?isu)^.*\b(?:{keywords})\b(.+)", 1
        )
        return F.pmod(F.length(tail) - 1, F.lit(2 * CONTEXT_CHARS))

    def apply_for_kind(feature_fn: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(kind == name, feature_fn(_CONTEXT_KEYWORDS[name]))
                for name in KINDS
            ]
        )

    pii_distance = apply_for_kind(distance_to_keyword)
    non_pii_distance = distance_to_keyword(_NON_PII_KEYWORDS)
    digit_groups = (r"(\d+)", r"\d\D+(\d+)", r"(\d*)$")
    format_features = [
        *[kind == name for name in KINDS],
        F.length(value),
        *[
            _count_chars(value, chars)
            for chars in ("0-9", "A-Za-z", " ", "-", ".", ":", r"(\[")
        ],
        *[F.length(F.regexp_extract(value, group, 1)) for group in digit_groups],
        value.contains("::"),
        value.rlike(rf"(?i)\b(?:{_GENERIC_ADDRESSEES})\b"),
        _passes_luhn(value),
        value.rlike(r"^[A-Za-z-]+ at [\w-]+\."),
        value.rlike(r"(?i)^(?:me|us|him|her|them) at [\w-]+\."),
    ]
    context_features = [
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        apply_for_kind(
            lambda keywords: after.rlike(rf"(?iu)^\W{{0,3}}(?:{keywords})\b")
        ),
        before.rlike(r"\p{Sc} ?$")
        | after.rlike(rf"(?i)^ ?(?:[%\p{{Sc}}]|(?:{_UNITS})\b)"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps, regularised towards slope 1 and intercept 0."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])
    coefs = identity.copy()
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (probs - labels) + coefs - identity
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(2)
        coefs -= np.clip(np.linalg.solve(hessian, gradient), -0.1, 0.1)
    return float(coefs[0]), float(coefs[1])


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
