"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.tables import SCHEMAS


def create_input_tables(spark: SparkSession, **rows: list) -> dict[str, DataFrame]:
    """Create input DataFrames from lists of tuples. Stop words are passed as plain strings."""
    if "stop_words" in rows:
        rows["stop_words"] = [(word,) for word in rows["stop_words"]]
    return {
        name: spark.createDataFrame(values, SCHEMAS[name])
        for name, values in rows.items()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query with in-process DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, in an order robust to floating-point error."""
    columns = [column.to_pylist() for column in _to_arrow(table).columns]
    return sorted((tuple(map(_to_utc, row)) for row in zip(*columns)), key=_sort_key)


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match regardless of order, comparing floats within `tolerance`."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a SQL query."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(sql, data_dir)
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert_rows(actual_table, collect_sorted_rows(expected_table))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def measure_bytes_written(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and sum the shuffle write, disk spill and output bytes from its event log."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in collect_task_metrics(spark, job)
    )


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return the number of shuffle records written."""
    task_metrics = collect_task_metrics(spark, job)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[dict]:
    """Run a job and return the per-task metrics from its event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job().write.format("noop").mode("overwrite").save()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if event.get("Task Metrics")]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
