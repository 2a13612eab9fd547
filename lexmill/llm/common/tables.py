"""Load input tables and prepare them for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.relational.joins import SkewAwareLookup
from lexmill.sources.tables import Data, resolve_source
from lexmill.storage.scratch import materialize

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def load(spark: SparkSession, data: Data, table: str) -> DataFrame:
    """Load a table from a directory of Parquet tables or a mapping to paths or DataFrames."""
    source = resolve_source(data, table)
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless a limit is already set.

    By default a batch of texts takes tens of megabytes. It is copied off-heap in both the JVM and
    the Python worker, and neither process releases that memory to the OS.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "3m")
    return df


def deduplicate_by_id(docs: DataFrame, *order_cols: str) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` per ``doc_id``, dropping null IDs.

    Only the IDs and the rows with duplicate IDs are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    id_lookup = SkewAwareLookup(
        duplicate_ids.select("doc_id"), "doc_id", traffic=duplicate_ids
    )
    max_row = F.max_by(F.struct("*"), F.struct(*order_cols)).alias("row")
    deduplicated = (
        id_lookup.join(docs, "semi").groupBy("doc_id").agg(max_row).select("row.*")
    )
    return (
        id_lookup.join(docs, "anti")
        .unionByName(deduplicated)
        .select(*column_names(docs))
    )


def join_digests(df: DataFrame, digests: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to a materialized digest table whose ``n`` column is the row count per digest.

    Nearly all digests are rare, so only the few hot keys shared by many documents are broadcast.
    """
    return SkewAwareLookup(
        digests, join_key, traffic=digests, budget_share=1 / 16
    ).join(df)


def column_names(df: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted so that any name is safe to select."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
