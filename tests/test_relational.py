"""Tests for the results and physical plans of skew-safe joins and distributed ranking."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from lexmill.relational import ranking
from tests.support import get_physical_plan, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and a lookup table.

    Two hot join keys each cover a third of the rows. Only one of them is in the lookup table.
    """
    join_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, -1)
        .otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), F.explode(F.lit(["x", "y"]))
    )
    return spark.range(0, 6000, 1, 8).withColumn("key", join_key), lookup_df


def test_running_total_accumulates_across_partitions(spark):
    amounts = random.Random(0).choices(range(5), k=3000)
    df = spark.createDataFrame(list(enumerate(amounts)), "key long, amount long")
    with settings(spark, NO_COALESCING):
        totals_df = ranking.with_running_total(
            df, [F.col("key").desc()], F.col("amount"), "total"
        )
        assert "SinglePartition" not in get_physical_plan(totals_df)
        actual = [row.total for row in sorted(totals_df.collect(), reverse=True)]
    assert actual == list(accumulate(reversed(amounts)))


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_with_skewed_groups(spark, k):
    df = spark.range(0, 5000, 1, 8).withColumn("group", F.col("id") >= 2)
    top_df = ranking.top_per_group(df, "group", [F.col("id").desc()], k)
    expected = [(1, False, 1), (0, False, 2)] + [
        (5000 - r, True, r) for r in range(1, k + 1)
    ]
    assert sorted(top_df.collect()) == sorted(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert "Partial" in get_physical_plan(
        ranking.top_per_group(df, "group", [F.col("id")], 10)
    )


@pytest.mark.parametrize("k", [2, ranking.MAX_HEAP_ROWS + 1])
def test_top_rows_overall(spark, k):
    top_df = ranking.top_overall(spark.range(20_000), [F.col("id").desc()], k)
    assert dict(top_df.collect()) == {20_000 - rank: rank for rank in range(1, k + 1)}


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        ranking.top_overall(spark.range(1), [F.col("id")], 0)
