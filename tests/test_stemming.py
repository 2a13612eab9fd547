"""Test the Porter stemmer against the paper's examples and a Python reference implementation."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexmill.functions.stemming import (
    STEP_2,
    STEP_3,
    STEP_4,
    porter_stem,
    stem_if_ascii,
)
from lexmill.plans import common_sql

# Example words from Porter's paper, mapped to their final stems.
EXAMPLES = dict(pair.split(":") for pair in """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic
    operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form
    formalize:formal electriciti:electr electrical:electr hopeful:hope goodness:good revival:reviv
    allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
    defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular
    homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil
    """.split())


def is_consonant(word, i):
    if word[i] == "y":
        return i == 0 or not is_consonant(word, i - 1)
    return word[i] not in "aeiou"


def form(word):
    return "".join("c" if is_consonant(word, i) else "v" for i in range(len(word)))


def measure(word):
    return form(word).count("vc")


def ends_with_cvc(word):
    return form(word).endswith("cvc") and word[-1] not in "wxy"


def apply_longest_suffix_rule(word, rules, condition):
    suffix = max((s for s in rules if word.endswith(s)), key=len, default=None)
    if suffix is None or not condition(word[: -len(suffix)], suffix):
        return word, None
    return word[: -len(suffix)] + rules[suffix], suffix


def compute_reference_stem(word):
    if len(word) <= 2:
        return word
    word, _ = apply_longest_suffix_rule(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda *_: True
    )
    word, matched_suffix = apply_longest_suffix_rule(
        word,
        {"eed": "ee", "ed": "", "ing": ""},
        lambda stem, suffix: (
            measure(stem) > 0 if suffix == "eed" else "v" in form(stem)
        ),
    )
    if matched_suffix in ("ed", "ing"):
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif (
            form(word).endswith("cc") and word[-1] == word[-2] and word[-1] not in "lsz"
        ):
            word = word[:-1]
        elif measure(word) == 1 and ends_with_cvc(word):
            word += "e"
    word, _ = apply_longest_suffix_rule(
        word, {"y": "i"}, lambda stem, _: "v" in form(stem)
    )
    word, _ = apply_longest_suffix_rule(word, STEP_2, lambda stem, _: measure(stem) > 0)
    word, _ = apply_longest_suffix_rule(word, STEP_3, lambda stem, _: measure(stem) > 0)
    word, _ = apply_longest_suffix_rule(
        word,
        dict.fromkeys(STEP_4, ""),
        lambda stem, suffix: measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word, _ = apply_longest_suffix_rule(
        word,
        {"e": ""},
        lambda stem, _: measure(stem) > 1 or measure(stem) and not ends_with_cvc(stem),
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def compute_spark_stems(spark, words, stemmer=porter_stem):
    words_df = spark.createDataFrame(pa.table({"word": list(words)}))
    return dict(words_df.select("word", stemmer(F.col("word"))).collect())


@pytest.fixture(scope="module")
def random_words():
    rng = random.Random(0)
    suffixes = [
        *STEP_2,
        *STEP_3,
        *STEP_4,
        *"s ss sses ies eed ed ing y e ll at bl iz t".split(),
    ]
    return {
        "".join(rng.choices("aeiyybltswxz1_", k=rng.randint(0, 6)))
        + "".join(rng.choices(suffixes, k=rng.randint(0, 3)))
        for _ in range(150_000)
    }


def test_stems_match_porter_paper_examples(spark):
    assert compute_spark_stems(spark, EXAMPLES) == EXAMPLES
    assert {word: compute_reference_stem(word) for word in EXAMPLES} == EXAMPLES


def test_later_porter_revisions_are_not_applied(spark):
    expected = {
        "archaeology": "archaeologi",
        "possibly": "possibli",
        "dying": "dy",
        "as": "as",
    }
    assert compute_spark_stems(spark, expected) == expected


def test_spark_stemmer_matches_reference_on_random_words(spark, random_words):
    stems = compute_spark_stems(spark, random_words)
    assert [
        (w, stems[w]) for w in random_words if stems[w] != compute_reference_stem(w)
    ] == []


def test_sql_stemmer_matches_reference_on_random_words(random_words):
    with duckdb.connect() as connection:
        connection.register("vocabulary", pa.table({"term": list(random_words)}))
        sql = common_sql.build_query(common_sql.stems_cte("vocabulary"), "FROM stems")
        stems = dict(connection.sql(sql).fetchall())
    assert [
        (w, stems[w]) for w in random_words if stems[w] != compute_reference_stem(w)
    ] == []


def test_very_long_token_is_stemmed_without_truncation(spark):
    long_stem = "ab" * 200_000
    assert compute_spark_stems(spark, [long_stem + "izations"]) == {
        long_stem + "izations": long_stem
    }


def test_stem_if_ascii_skips_non_ascii_words(spark):
    expected = {"cafés": "cafés", "cats": "cat"}
    assert compute_spark_stems(spark, expected, stem_if_ascii) == expected
