"""Spark session setup with defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text needs far more CPU per byte than Spark assumes, so use all cores even for small inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that no DataFrame references. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "lexmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` extends and overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
