"""Checkpoints and atomically committed Parquet tables on the cluster's shared storage."""
