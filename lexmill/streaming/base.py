"""Shared streaming infrastructure: exactly-once writes to a table store, and deduplication."""

from __future__ import annotations

import os
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexmill.storage.scratch import materialize, new_scratch_path, get_shared_folder
from lexmill.storage.store import MergeFn, TableStore

# Late data is never dropped, so deduplication state cannot expire. Unless the session overrides
# these settings, state is kept on disk in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_QUERY_START_LOCK = threading.Lock()


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update stored tables.

    The tables and the streaming checkpoint are stored under ``folder``. Each micro-batch updates
    all tables in one atomic commit keyed by batch id, so a batch that Spark replays after a restart
    is either written in full or skipped as already committed.
    """

    spark: SparkSession
    folder: str | os.PathLike

    merges: ClassVar[Mapping[str, MergeFn]] = {}
    keys: ClassVar[Mapping[str, str]] = {}

    @cached_property
    def store(self) -> TableStore:
        """The store that holds the job's tables."""
        return TableStore(self.spark, f"{self.folder}/tables", self.merges, self.keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append to each table for one prepared micro-batch."""

    def publish(self) -> None:
        """Refresh outputs derived from the tables. Runs after every batch, including replays."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process available input and stop."""
        get_shared_folder(self.spark)
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with _QUERY_START_LOCK, _with_default_settings(
            stream.sparkSession, STATE_SETTINGS
        ):
            return writer.start()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        if not self.store.is_empty:
            return self.result()
        # No input yet. Write an empty batch to a scratch store to get the correct output schema.
        scratch_job = replace(self, folder=new_scratch_path(self.spark))
        scratch_job._apply(
            self.spark.createDataFrame([], self.prepare(stream).schema), 0
        )
        return scratch_job.result()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if not 0 <= self.store.next_batch - batch_id <= 1:
            raise RuntimeError(
                f"The checkpoint in {self.folder} does not belong to its tables."
            )
        # Materialize replayed batches too, or Spark will not update its state store.
        batch = materialize(batch)
        if batch_id == self.store.next_batch:
            self.store.append(batch_id, self.changes(batch))
        self.publish()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream over its entire history, keeping the first row for each key.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would go to one
    task. Duplicates within an Arrow batch are therefore dropped before the shuffle. Only the key
    columns are sent to Python; the full rows, including their text, stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(values: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(values).append_column(
            "row", [np.arange(len(values))]
        )
        first_rows = table.group_by(list(keys), use_threads=False).aggregate(
            [("row", "min")]
        )
        is_first = np.zeros(len(values), bool)
        is_first[first_rows["row_min"].to_numpy()] = True
        return pa.array(is_first)

    is_first = is_first_in_batch.asNondeterministic()(F.struct(*keys))
    return stream.filter(is_first).dropDuplicates(list(keys))


@contextmanager
def adaptive_like(spark: SparkSession, stream_session: SparkSession) -> Iterator[None]:
    """Temporarily copy the adaptive query execution (AQE) setting of ``spark`` to a stream session.

    Spark disables AQE for stateful streams, whose partitioning must not change. A batch's stateful
    operators are planned before ``foreachBatch`` receives it, so the remaining work can use AQE.
    """
    previous_value = stream_session.conf.get(_AQE_ENABLED_KEY)
    stream_session.conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED_KEY, previous_value)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
