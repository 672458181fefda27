"""File listing and JSON metadata utilities for any file system that Spark can access."""

import json
import uuid
from contextlib import closing
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched from the JVM in one transfer."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_committed_size(spark: SparkSession, directory: str) -> int | None:
    """Return the size of `directory` in bytes, or None if it has no _SUCCESS marker."""
    if not exists(spark, f"{directory}/_SUCCESS"):
        return None
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Can't move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a new JSON metadata file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(document, indent=1).encode())
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a metadata file, or return None if it is missing, corrupt or not a JSON object."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            document = json.loads(stream.readAllBytes())
    except (Py4JJavaError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string, for use in metadata."""
    return datetime.now(UTC).isoformat()
