"""Tests for column expressions, using Python's string, hash and time functions as the reference."""

import hashlib
import math
import random
import re
import sys
import unicodedata
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lexmill.functions import metrics, numeric, splits, text, times
from tests.support import assert_rows, collect_sorted_rows


def evaluate_expressions(spark, values, *expressions):
    df = spark.createDataFrame(
        pa.table({"i": range(len(values)), "value": pa.array(values)})
    )
    return [tuple(row)[1:] for row in sorted(df.select("i", *expressions).collect())]


def remove_punctuation(value):
    return re.sub(r"[^\w\s]", "", value)


def apply_reference_profiles(value):
    value = value or ""
    ascii_only = (
        remove_punctuation(value.replace("\n", ""))
        .lower()
        .strip()
        .encode("ascii", "ignore")
        .decode()
    )
    cleaned_texts = [
        remove_punctuation(value.strip()),
        remove_punctuation(value.lower().strip()),
        ascii_only,
    ]
    return (*cleaned_texts, *(cleaned_text.split() for cleaned_text in cleaned_texts))


def apply_spark_profiles(spark, values):
    cleaners = [text.entity_text, text.search_text, text.classify_text]
    tokenizers = [text.entity_tokens, text.search_tokens, text.classify_tokens]
    return evaluate_expressions(
        spark, values, *[transform("value") for transform in cleaners + tokenizers]
    )


def test_text_normalization_profiles(spark):
    (row,) = apply_spark_profiles(spark, [" Café\nmenu: don't a_b sci-fi\r½ !"])
    assert row[0] == "Café\nmenu dont a_b scifi\r½ "
    assert row[4] == ["café", "menu", "dont", "a_b", "scifi", "½"]
    assert row[5] == ["cafmenu", "dont", "a_b", "scifi"]


def test_profiles_match_python_on_stable_unicode_characters(spark):
    unicode_3_2 = unicodedata.ucd_3_2_0
    characters = [
        character
        for character in map(chr, range(0x21000))
        if unicode_3_2.category(character)
        == unicodedata.category(character)
        not in ("Cn", "Cs")
        and all(unicode_3_2.category(lowered) != "Cn" for lowered in character.lower())
    ]
    values = [f"{c}a{c}B{c}" for c in characters] + [None, "ΟΔΟΣ ΟΔΟΣ."]
    results = apply_spark_profiles(spark, values)
    assert [
        value
        for value, actual in zip(values, results)
        if actual != apply_reference_profiles(value)
    ] == []


def test_whitespace_constant_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("aZİ\u212a9_ .'\n\r\t\xa0\u0301𠀀🙂"), min_size=20)
)
def test_profiles_match_python_on_mixed_text(spark, values):
    assert apply_spark_profiles(spark, values) == [
        apply_reference_profiles(value) for value in values
    ]


@pytest.mark.parametrize(
    "stop_words", [[], ["b"], ["b", "it's", "\\", "${x}", "é", *"klmnopq"]]
)
def test_stop_word_removal_uses_exact_matching(spark, stop_words):
    tokens = ["a", "b", "B", "a", "it's", "its", "\\", "${x}", "é"]
    actual = evaluate_expressions(
        spark, [tokens], text.remove_stop_words("value", stop_words)
    )
    assert actual == [([token for token in tokens if token not in stop_words],)]


def test_capitalized_words_contain_only_letters(spark):
    tokens = ["Jo", "ÉMILE", "J", "jo", "Jo1", "Jo\n", "Jo's"]
    results = evaluate_expressions(
        spark, tokens, text.is_capitalized_word(F.col("value"))
    )
    assert [token for token, (is_word,) in zip(tokens, results) if is_word] == [
        "Jo",
        "ÉMILE",
    ]


def test_buckets_match_md5_of_seed_and_id(spark):
    ids = [0, -7, 2**62, *range(100, 200)]
    expected = [
        (int(hashlib.md5(f"9:{i}".encode()).hexdigest()[:8], 16) % 100,) for i in ids
    ]
    assert (
        evaluate_expressions(spark, ids, splits.bucket(F.col("value"), seed=9))
        == expected
    )
    with pytest.raises(ValueError):
        splits.is_training(F.col("value"), train_percent=101)


def test_stable_sum_is_identical_across_partition_counts(spark):
    rng = random.Random(0)
    values = [rng.uniform(-15, -1) for _ in range(20_000)]
    df = spark.createDataFrame(pa.table({"value": values}))
    sums = {
        df.repartition(n).agg(numeric.stable_sum(df.value)).first()[0]
        for n in (1, 3, 7)
    }
    assert sums == {math.fsum(values)}


def test_undefined_ratios_are_null(spark):
    outcomes = [(0, 0, 3, 1), (0, 0, 0, 0), (2, 1, 1, 1)]
    counts_df = spark.createDataFrame(outcomes, list(metrics.OUTCOMES))
    assert_rows(
        counts_df.select(*metrics.ratios()),
        [(0.75, None, 0.0, None), (None, None, None, None), (0.6, 2 / 3, 2 / 3, 2 / 3)],
    )


def test_timestamps_are_parsed_strictly_as_utc(spark):
    values = ["2025-03-01T23:59:59Z", "1969-12-31T23:30:00Z", "2025-02-29T00:00:00Z"]
    values += [
        "2025-03-01T23:59:60Z",
        "2025-03-01T10:00:00Z\n",
        "2025-03-01T10:00:00+00:00",
    ]
    timestamp = times.parse_utc(F.col("value"))
    valid_df = spark.createDataFrame(pa.table({"value": values})).filter(
        timestamp.isNotNull()
    )
    assert collect_sorted_rows(
        valid_df.select(times.utc_date(timestamp), times.utc_hour(timestamp))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
        (date(2025, 3, 1), datetime(2025, 3, 1, 23, tzinfo=timezone.utc)),
    ]
