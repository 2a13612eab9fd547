"""Approximate corpus statistics from mergeable sketches, without shuffling the vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

_MERGE_GROUPS = 256


def estimate_frequent_terms(occurrences: DataFrame, min_share: float) -> DataFrame:
    """Return ``(term, n_estimate, total)`` for terms with at least ``min_share`` of all occurrences.

    The frequent-items sketch is sized to keep the count error below ``min_share * total / 5``.
    There are no false negatives, and no term below half of ``min_share`` is reported.
    Per-partition sketches are merged in two stages, so no single task receives them all.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    max_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("term"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        occurrences.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant so that an empty corpus, which has no sketch to read, yields no rows.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)), "total"
        )
        .toDF("term", "n_estimate", "total")
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("total"))
    )


def estimate_vocabulary_sizes(occurrences: DataFrame, key: str) -> DataFrame:
    """Estimate vocabulary sizes with HyperLogLog.

    Returns each key's exact ``n_terms``, its ``vocab_estimate``, and the ``overall_estimate``
    across all keys.
    """
    sketches = materialize(
        occurrences.groupBy(key).agg(
            F.count("*").alias("n_terms"),
            F.hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
        )
    )
    overall_estimate = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    return sketches.select(
        key,
        "n_terms",
        F.hll_sketch_estimate("sketch").alias("vocab_estimate"),
        overall_estimate.scalar().alias("overall_estimate"),
    )


def estimate_length_quantiles(
    lengths: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(corpus, percentile, n_docs, length_estimate)`` from ``(corpus, length)`` rows."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("length", probabilities, PERCENTILE_ACCURACY)
    return (
        lengths.groupBy("corpus")
        .agg(F.count("*").alias("n_docs"), estimates.alias("estimates"))
        .select(
            "corpus",
            "n_docs",
            F.posexplode("estimates").alias("index", "length_estimate"),
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("corpus", "percentile", "n_docs", "length_estimate")
    )
