"""Partitioning helpers that increase parallelism for small tables with a high per-row cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a stored or materialized table if its scan would use at most half the cores.

    A table with enough partitions is returned unchanged. Passing a ``unique_key`` avoids the sort
    that round-robin repartitioning requires.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, *unique_key)
