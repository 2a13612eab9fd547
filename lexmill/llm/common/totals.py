"""Cumulative sums within groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lexmill.relational.partitions import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def range_count(spark: SparkSession) -> int:
    """Return the number of range buckets, a power of two, that balances a group across tasks."""
    return 1 << (_RANGES_PER_PARTITION * get_shuffle_partitions(spark) - 1).bit_length()


def hash_range(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to its range bucket. The mapping is monotonically non-decreasing."""
    return F.shiftright(hash_col, 65 - range_count(spark).bit_length())


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each group.

    ``bucket`` range-partitions each group and must be non-decreasing in ``order_cols`` order. Each
    bucket is summed independently and offset by the pre-aggregated totals of earlier buckets, so
    no group has to fit in one partition. ``df`` is read twice, and ``group_col`` must not be null.
    """
    bucket_keys = [group_col, "_range"]
    df = df.withColumn("_range", bucket)
    preceding_buckets = _preceding_rows(Window.partitionBy(group_col).orderBy("_range"))
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *bucket_keys,
            F.zeroifnull(F.sum("_total").over(preceding_buckets)).alias("_base"),
        )
    )
    local_sum = F.zeroifnull(
        F.sum(amount).over(
            _preceding_rows(Window.partitionBy(*bucket_keys).orderBy(*order_cols))
        )
    )
    return (
        df.join(bucket_offsets.hint("shuffle_hash"), bucket_keys)
        .withColumn(output_col, F.col("_base") + local_sum)
        .drop("_range", "_base")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
