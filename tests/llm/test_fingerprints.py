"""Tests that fingerprint operations treat texts as multisets of paragraphs."""

import pytest
from pyspark.sql import functions as F

from lexmill.llm.dedup import fingerprints
from lexmill.llm.dedup.fingerprints import (
    LANES,
    as_hex,
    subtract_fingerprint,
    add_fingerprint,
    estimate_similarity,
)
from tests.llm import corpora
from tests.llm.corpora import documents


def of(text):
    return fingerprints.fingerprint(F.lit(text).cast("string"))


def values(spark, *columns):
    return list(
        spark.range(1).select(*[c.alias(str(i)) for i, c in enumerate(columns)]).first()
    )


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_ignores_order_but_not_content_or_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a b\nc"]
    original, shuffled, *variants = values(spark, *[as_hex(of(text)) for text in texts])
    assert original == shuffled
    assert len(original) == 8 * LANES
    assert len({original, *variants}) == 4


def test_incremental_update_matches_full_recomputation(spark):
    updated = add_fingerprint(
        subtract_fingerprint(of("a\nb\nb\nc"), of("b\nc")), of("é")
    )
    assert values(spark, updated) == values(spark, of("a\nb\né"))


def test_arithmetic_wraps_on_overflow(spark):
    max_values = F.lit([2**31 - 1, -1])
    ones = F.lit([1, 1])
    wrapped = add_fingerprint(max_values, ones)
    assert values(spark, as_hex(wrapped)) == ["8" + "0" * 15]
    assert values(spark, subtract_fingerprint(wrapped, ones)) == values(
        spark, max_values
    )


def test_corpus_sum_equals_fingerprint_of_all_paragraphs(spark):
    docs = fingerprints.with_fingerprint(documents(spark, ["a\nb", None, "c", "a"]))
    total = fingerprints.sum_fingerprints(F.col("fingerprint")).alias("total")
    assert list(docs.agg(total).first()) == values(spark, of("a\na\nb\nc"))
    assert docs.filter("false").agg(total).first().total == [0] * LANES


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    reference = of(make_paragraphs(range(400)))
    variants = [
        of(make_paragraphs(range(shift, shift + 400))) for shift in (0, 40, 200, 400)
    ]
    actual = values(
        spark, *[estimate_similarity(reference, variant) for variant in variants]
    )
    assert actual == pytest.approx([1, 0.9, 0.5, 0], abs=0.15)
    assert values(
        spark,
        estimate_similarity(of(None), of("")),
        estimate_similarity(of(""), reference),
    ) == [1, 0]


def test_handles_edge_case_rows(spark):
    docs = corpora.create_edge_case_documents(spark)
    rows = fingerprints.with_fingerprint(
        docs.withColumn("fingerprint", docs.source)
    ).collect()
    assert len(rows) == len(corpora.EDGE_CASE_ROWS)
    assert all(any(row.fingerprint) == bool(row.text) for row in rows)
    assert len({tuple(row.fingerprint) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS)
    assert fingerprints.with_fingerprint(documents(spark, [])).collect() == []
