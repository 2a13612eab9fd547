"""Generate synthetic labelled snippets from templates, for users without their own labelled data.

A template is literal text with placeholders such as ``{d4}``, which expands to four random digits.
All values are derived from hashes, so none comes from a real person or account.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.common.arrays import typed_literal

_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "o": "012",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "s": "!#%&*?",
}


@dataclass(frozen=True)
class ExampleTemplate:
    """Templates for values of one ``kind`` and for the sentences that contain them.

    An empty ``kind`` marks negative examples. ``values`` and ``sentences`` are lists of templates
    delimited by `` | ``. In a sentence, ``<>`` marks where the value is inserted.
    """

    kind: str
    values: str
    sentences: str


def generate_examples(
    spark: SparkSession, templates: list[ExampleTemplate], rows_per_template: int
) -> DataFrame:
    """Generate ``(id, text, spans)`` rows with ground-truth ``(kind, start, end)`` spans."""
    parts_type = "array<struct<choices: string, n: int>>"
    parsed_templates = typed_literal(
        [
            {
                "kind": template.kind,
                "values": [
                    _parse_template(value) for value in template.values.split(" | ")
                ],
                "sentences": [
                    [_parse_template(side) for side in sentence.split("<>")]
                    for sentence in template.sentences.split(" | ")
                ],
            }
            for template in templates
        ],
        f"array<struct<kind: string, values: array<{parts_type}>, sentences: array<array<{parts_type}>>>>",
    )
    template = F.col("form")
    sentence = _random_choice(template["sentences"], "sentence")
    snippets = (
        spark.range(len(templates) * rows_per_template)
        .withColumn(
            "form", parsed_templates[(F.col("id") % len(templates)).cast("int")]
        )
        .select(
            "id",
            template["kind"].alias("kind"),
            _fill_template(sentence[0], "before").alias("before"),
            _fill_template(
                _random_choice(template["values"], "template"), "value"
            ).alias("value"),
            _fill_template(sentence[1], "after").alias("after"),
        )
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return snippets.select(
        "id",
        F.concat("before", "value", "after").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )


def _parse_template(template: str) -> list[dict]:
    """Split a template into literals (``n = 0``) and placeholders (an alphabet and a length)."""
    tokens = re.split(rf"\{{([{''.join(_ALPHABETS)}]\d+)\}}", template)
    return [
        (
            {"choices": _ALPHABETS[token[0]], "n": int(token[1:])}
            if i % 2
            else {"choices": token, "n": 0}
        )
        for i, token in enumerate(tokens)
        if token
    ]


def _random_int(upper_bound: Column, salt: str, *indices: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt), *indices), upper_bound).cast("int")


def _random_choice(choices: Column, salt: str) -> Column:
    return choices[_random_int(F.size(choices), salt)]


def _fill_template(parts: Column, salt: str) -> Column:
    def fill_part(part: Column, i: Column) -> Column:
        choices = part["choices"]
        characters = F.transform(
            F.sequence(F.lit(1), part["n"]),
            lambda j: F.substring(
                choices, _random_int(F.length(choices), salt, i, j) + 1, 1
            ),
        )
        return F.when(part["n"] == 0, choices).otherwise(F.array_join(characters, ""))

    return F.array_join(F.transform(parts, fill_part), "")
