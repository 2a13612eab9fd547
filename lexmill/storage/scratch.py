"""Lineage truncation that tolerates executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lexmill.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables, shared by all executors.

    It must be configured except in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="lexmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/lexmill/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table that is kept until the application exits.

    Parquet provides compression, column pruning and predicate pushdown. It also resets the size
    estimate, which in a loop of checkpointed self-joins would multiply until planning stalls.
    """
    return ScratchFolder(df.sparkSession).table(df)


class ScratchFolder:
    """A temporary folder for intermediate tables.

    As a context manager, it is deleted when the block exits, so anything derived from its tables
    must be materialized elsewhere first. Otherwise it is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = itertools.count()
        self._file_system, self._location = files.resolve_hadoop_path(
            spark, self._folder
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet with shuffle file cleanup enabled, and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        conf = df.sparkSession.conf
        cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            if cleanup_was_disabled:
                conf.unset(_SHUFFLE_CLEANUP_CONF)
        return self._spark.read.schema(df.schema).parquet(path)
