"""Read input tables as streams, for live folders and for backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lexmill.sources import feed, tables
from lexmill.storage import files
from lexmill.storage.store import TableStore

BATCHES = 3
MAX_FILES_PER_BATCH = 4096


def load_stream(
    spark: SparkSession,
    data: tables.Data,
    table: str,
    staging: TableStore,
    n_batches: int = BATCHES,
) -> DataFrame:
    """Stream an input table, delivering its existing rows in about ``n_batches`` micro-batches.

    A streaming DataFrame is used directly. A Parquet folder or a folder of saved responses is
    streamed in place, regardless of its file count, so a later run picks up newly added files.

    Any other source is copied once into ``staging`` as several files and replayed from there. Row
    numbers are assigned across the whole source, so resuming after its files grow raises an error.
    """
    if n_batches < 1:
        raise ValueError(f"batches must be at least 1, not {n_batches}")
    source = tables.resolve_source(data, table)
    is_path = isinstance(source, str)
    if staging.is_empty:
        df = tables.load(spark, data, table)
        if df.isStreaming:
            return df
        if is_path and files.is_folder(spark, source):
            if tables.is_parquet(source):
                return _build_reader(df, n_batches).schema(df.schema).parquet(source)
            if table == "feed_pages":
                return feed.stream_responses(_build_reader(df, n_batches), source)
        with staging.replacing(
            extent=files.extent(spark, source) if is_path else None
        ) as write:
            write("rows", df.repartition(n_batches * max(df.rdd.getNumPartitions(), 1)))
    elif is_path and staging.facts.get("extent") != files.extent(spark, source):
        raise ValueError(
            f"{source} has changed since this stream copied it. Only a Parquet folder or a folder"
            " of saved responses can grow; start any other input again with a new output."
        )
    df, (folder,) = staging.read("rows"), staging.folders("rows")
    return _build_reader(df, n_batches).schema(df.schema).parquet(folder)


def _build_reader(existing_df: DataFrame, n_batches: int) -> DataStreamReader:
    """Build a reader that splits existing files into micro-batches and never skips old files."""
    files_per_batch = (
        math.ceil(len(existing_df.inputFiles()) / n_batches) or MAX_FILES_PER_BATCH
    )
    return existing_df.sparkSession.readStream.options(
        maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
        maxFileAge="36500d",
    )
