"""Deterministic train/test splits based on a seeded hash of the row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default holdout split: 80% of ids go to the training set, using seed 56.
TRAIN_PERCENT = 80
SEED = 56

BUCKETS = 100


def bucket(key: Column, seed: int = SEED) -> Column:
    """Hash a key to a bucket (0-99): the first 32 bits of the MD5 of ``<seed>:<key>``, modulo 100.

    Unlike a random split, the assignment is stable across repartitioning and task retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % BUCKETS).cast(
        "int"
    )


def is_training(
    key: Column, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Return whether the key belongs to the training set."""
    if not 0 <= train_percent <= BUCKETS:
        raise ValueError(
            f"train_percent must lie between 0 and 100, not {train_percent}"
        )
    return bucket(key, seed) < train_percent
