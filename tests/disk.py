"""Helpers for measuring the disk usage of Spark operations."""

from collections.abc import Callable
from contextlib import nullcontext, suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession


def _measure_new_bytes(directory: str, pattern: str, action: Callable) -> int:
    existing_paths = set(Path(directory).rglob(pattern))
    total_bytes = 0
    action()
    for path in set(Path(directory).rglob(pattern)) - existing_paths:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> int:
    """Return the total size of the shuffle files written by `action`."""
    with patch("broadsheet.session.dropping_shuffle_files", nullcontext, create=True):
        return _measure_new_bytes(
            spark.conf.get("spark.local.dir"), "shuffle_*.data", action
        )


def measure_stored_bytes(
    spark: SparkSession, action: Callable, pattern: str = "part-*"
) -> int:
    """Return the total size of the files that `action` leaves in the checkpoint directory."""
    return _measure_new_bytes(spark.conf.get("spark.checkpoint.dir"), pattern, action)
