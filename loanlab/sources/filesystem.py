"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matches_directory(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any directory."""
    fs, glob_path = _get_filesystem_and_path(spark, pattern)
    return any(status.isDirectory() for status in fs.globStatus(glob_path) or [])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """The names in a folder from last to first, fetched as they are consumed; none if it does not exist."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{folder}/*")
    statuses = fs.globStatus(glob_path) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
