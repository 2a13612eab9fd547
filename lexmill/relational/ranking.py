"""Top-k lists, global ranks and running totals that never sort a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexmill.relational.joins import lookup_join
from lexmill.storage.scratch import materialize

# Largest k for which the top k rows of every partition can be merged in a single task.
MAX_HEAP_ROWS = 10_000

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALTS = 256


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark's window group limit reduces each partition to ``k`` rows per group before the shuffle, so
    skewed groups cost no more than others. If ``k`` is too large for that optimization, a salted
    top-k pass runs first instead.
    """
    _check_k(k)
    if k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SALTS))
        df = _limit_by_rank(
            df, Window.partitionBy(group_col, salt).orderBy(*order_by), k
        ).drop("rank")
    return _limit_by_rank(df, Window.partitionBy(group_col).orderBy(*order_by), k)


def top_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows, with a 1-based ``rank``."""
    _check_k(k)
    if k <= MAX_HEAP_ROWS:
        top_rows = df.orderBy(*order_by).limit(k)
        return top_rows.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order_by))
        )
    top_rows = with_rank(df, order_by).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("int"))


def with_rank(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number. The ordering must have no ties."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def with_rank_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Scales to groups of any size."""
    ranked = materialize(with_rank(df, [F.col(group_col), *order_by]))
    group_stats = materialize(
        ranked.groupBy(group_col).agg(F.min("rank"), F.count("*"))
    )
    group_stats = group_stats.toDF(group_col, "_first", "n")
    ranked = lookup_join(ranked, group_stats.drop("n"), group_col, traffic=group_stats)
    return ranked.withColumn("rank", F.col("rank") - F.col("_first") + 1).drop("_first")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``amount``, including the current row.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition computes a
    local running sum, offset by the total of the preceding partitions, so only one value per
    partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, partition_offset + F.sum(amount).over(window)
    ).drop("_range")


def _limit_by_rank(df: DataFrame, window: WindowSpec, k: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
