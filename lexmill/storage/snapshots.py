"""Plain Parquet snapshots of the latest data, for consumers that do not use a table store."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lexmill.storage import files

_MARKER_FILE = "_lexmill_snapshot"


def publish_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as the snapshot in ``folder`` and return the stored copy.

    The data is fully staged before it replaces the previous snapshot, which is archived under
    ``<folder>_history``. Raises ``FileExistsError`` if ``folder`` exists and is not a snapshot.
    """
    spark = df.sparkSession
    folder_exists = files.exists(df.sparkSession, folder)
    if folder_exists and not files.exists(spark, f"{folder}/{_MARKER_FILE}"):
        raise FileExistsError(f"{folder} exists and is not a snapshot.")
    snapshot_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}_history/draft-{snapshot_id}"
    df.write.parquet(staging_path)
    files.publish_text(spark, f"{staging_path}/{_MARKER_FILE}", snapshot_id)
    if folder_exists:
        files.rename(spark, folder, f"{folder}_history/until-{snapshot_id}")
    files.rename(spark, staging_path, folder)
    return spark.read.schema(df.schema).parquet(folder)
