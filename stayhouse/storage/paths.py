"""Folder operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# The value Spark uses in a partition folder's name when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Fail on unreadable files regardless of session config; otherwise a load would treat their keys as new.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_children(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def partitions(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the `column=value` partition folders directly under a folder."""
    return [name for name in list_children(spark, folder) if "=" in name]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/stayhouse-{uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` that is deleted when the context exits."""
    folder = _make_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written folder to `target`, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
