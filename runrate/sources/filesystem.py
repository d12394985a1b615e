"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder."""
    filesystem, path = _resolve(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = _resolve(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    filesystem, path = _resolve(spark, folder)
    filesystem.delete(path, True)


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
